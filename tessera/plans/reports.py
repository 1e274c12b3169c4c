"""Text reports in the two house styles, and the whole report jobs.

``tabbed`` is the MapReduce-era style (title, a tab, then values); ``plain``
is the notebook style.  Means print with 2 decimals rounded half up on their
decimal form (3.625 gives 3.63), except the per-movie tabbed line and its
best-movie summary, which use 1 decimal.  A mean that does not exist prints
as ``NA`` (``0.00`` in the tabbed gender report).

Whole jobs read raw text lines, parse them (see :mod:`tessera.plans.ingest`),
aggregate, and return ``key, line``; :func:`write_report_job` writes the
lines in order plus the counts of rows left out.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cohorts import AGE_GROUPS
from tessera.functions.numeric import fixed
from tessera.operators.selection import rows_where
from tessera.operators.sinks import write_report
from tessera.plans import ingest, ratings
from tessera.sources.text import read_text_lines

BEST_SUFFIX = " among movies with at least {n} ratings."


def _num(x: Column, decimals: int, missing: str = "NA") -> Column:
    return F.coalesce(fixed(x, decimals), F.lit(missing))


def _s(x: Column | str) -> Column:
    return (F.col(x) if isinstance(x, str) else x).cast("string")


def movie_lines(stats: DataFrame, style: str = "tabbed") -> DataFrame:
    """Rows of movie_rating_stats to ``movie_id, line``."""
    if style == "tabbed":
        line = F.concat(F.col("title"), F.lit("\tAverage rating: "), _num(F.col("avg_rating"), 1),
                        F.lit(" (Total ratings: "), _s("n_ratings"), F.lit(")"))
    else:
        line = F.concat(F.col("title"), F.lit(" AverageRating: "), _num(F.col("avg_rating"), 2),
                        F.lit(" (TotalRatings: "), _s("n_ratings"), F.lit(")"))
    return stats.select("movie_id", line.alias("line"))


def best_movie_line(best: DataFrame, style: str = "tabbed", min_ratings: int = 5) -> DataFrame:
    """The best-movie summary (``movie_id`` NULL).  With no winner the tabbed
    style prints nothing and the plain style prints 'Not Found'."""
    decimals = 1 if style == "tabbed" else 2
    line = F.concat(F.col("title"), F.lit(" is the highest rated movie with an average rating of "),
                    _num(F.col("avg_rating"), decimals), F.lit(BEST_SUFFIX.format(n=min_ratings)))
    found = best.select(F.lit(None).cast("bigint").alias("movie_id"), line.alias("line"))
    if style == "tabbed":
        return found
    # One row either way: the winner's line, or 'Not Found' (a bounded one-row aggregate).
    return found.agg(F.max("line").alias("line")).select(
        F.lit(None).cast("bigint").alias("movie_id"), F.coalesce(F.col("line"), F.lit("Not Found")).alias("line")
    )


def genre_lines(stats: DataFrame, style: str = "tabbed") -> DataFrame:
    """Rows of genre_rating_stats to ``genre, line``."""
    if style == "tabbed":
        line = F.concat(F.format_string("%-12s", F.col("genre")), F.lit(" Avg: "), _num(F.col("avg_rating"), 2),
                        F.lit(", Count: "), _s("n_ratings"))
    else:
        line = F.concat(F.col("genre"), F.lit(" - AverageRating: "), _num(F.col("avg_rating"), 2),
                        F.lit(" (TotalRatings: "), _s("n_ratings"), F.lit(")"))
    return stats.select("genre", line.alias("line"))


def gender_lines(stats: DataFrame, style: str = "tabbed") -> DataFrame:
    """Rows of movie_rating_by_gender to ``movie_id, line``."""
    if style == "tabbed":
        line = F.concat(F.col("title"), F.lit("\tMale: "), _num(F.col("male_avg"), 2, "0.00"),
                        F.lit(", Female: "), _num(F.col("female_avg"), 2, "0.00"))
    else:
        line = F.concat(F.col("title"), F.lit(" - Male_Avg: "), _num(F.col("male_avg"), 2),
                        F.lit(", Female_Avg: "), _num(F.col("female_avg"), 2))
    return stats.select("movie_id", line.alias("line"))


def age_group_lines(stats: DataFrame, style: str = "tabbed") -> DataFrame:
    """Rows of movie_rating_by_age_group to ``movie_id, line``."""
    parts = [F.concat(F.lit(f"{label}: "), _num(F.col(name), 2)) for label, name in AGE_GROUPS]
    if style == "tabbed":
        line = F.concat(F.col("title"), F.lit("\t"), F.concat_ws("  ", *parts))
    else:
        line = F.concat(F.col("title"), F.lit(" ["), F.concat_ws(", ", *parts), F.lit("]"))
    return stats.select("movie_id", line.alias("line"))


def occupation_lines(stats: DataFrame) -> DataFrame:
    """Rows of occupation_rating_stats to ``occupation_id, line``."""
    line = F.concat(F.col("occupation"), F.lit(" - AverageRating: "), _num(F.col("avg_rating"), 2),
                    F.lit(" (TotalRatings: "), _s("n_ratings"), F.lit(")"))
    return stats.select("occupation_id", line.alias("line"))


def yearly_lines(stats: DataFrame) -> DataFrame:
    """Rows of yearly_rating_stats to ``year, line``."""
    line = F.concat(_s("year"), F.lit(" - TotalRatings: "), _s("n_ratings"), F.lit(", AverageRating: "),
                    _num(F.col("avg_rating"), 2))
    return stats.select("year", line.alias("line"))


def rating_report_lines(ratings_df: DataFrame, movies: DataFrame, users: DataFrame, occupations: DataFrame,
                        styles: tuple[str, ...] = ("tabbed", "plain")) -> DataFrame:
    """Every ratings result rendered in each style: ``report, style, key, line``.

    Occupation and yearly reports have one form, used for both styles."""
    results = {
        "movie": (ratings.movie_rating_stats(ratings_df, movies), "movie_id"),
        "best_movie": (ratings.top_rated_movie(ratings_df, movies), "movie_id"),
        "genre": (ratings.genre_rating_stats(ratings_df, movies), "genre"),
        "gender": (ratings.movie_rating_by_gender(ratings_df, users, movies), "movie_id"),
        "age_group": (ratings.movie_rating_by_age_group(ratings_df, users, movies), "movie_id"),
        "occupation": (ratings.occupation_rating_stats(ratings_df, users, occupations), "occupation_id"),
        "yearly": (ratings.yearly_rating_stats(ratings_df), "year"),
    }
    renderers = {
        "movie": movie_lines, "best_movie": best_movie_line, "genre": genre_lines, "gender": gender_lines,
        "age_group": age_group_lines, "occupation": lambda df, style: occupation_lines(df),
        "yearly": lambda df, style: yearly_lines(df),
    }
    out = None
    for style in styles:
        for name, (df, key) in results.items():
            rendered = renderers[name](df, style).select(
                F.lit(name).alias("report"), F.lit(style).alias("style"), _s(key).alias("key"), "line"
            )
            out = rendered if out is None else out.unionByName(rendered)
    return out


# Whole jobs over raw text lines ---------------------------------------------

def _parsed(lines: DataFrame):
    return ingest.parse_rating_lines(lines), ingest.parse_movie_lines(lines)


def movie_rating_report(lines: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Per-movie lines (tabbed) plus the best-movie summary with NULL movie_id."""
    r, m = _parsed(lines)
    stats = ratings.movie_rating_stats(r, m)
    best = ratings.top_rated_movie(r, m, min_ratings)
    return movie_lines(stats).unionByName(best_movie_line(best, "tabbed", min_ratings))


def genre_rating_report(lines: DataFrame) -> DataFrame:
    r, m = _parsed(lines)
    return genre_lines(ratings.genre_rating_stats(r, m))


def gender_rating_report(lines: DataFrame) -> DataFrame:
    r, m = _parsed(lines)
    return gender_lines(ratings.movie_rating_by_gender(r, ingest.parse_user_lines(lines), m))


def age_group_rating_report(lines: DataFrame) -> DataFrame:
    r, m = _parsed(lines)
    return age_group_lines(ratings.movie_rating_by_age_group(r, ingest.parse_user_lines(lines), m))


def occupation_rating_report(lines: DataFrame) -> DataFrame:
    r = ingest.parse_rating_lines(lines)
    stats = ratings.occupation_rating_stats(r, ingest.parse_user_lines(lines), ingest.parse_occupation_lines(lines))
    return occupation_lines(stats)


def yearly_rating_report(lines: DataFrame) -> DataFrame:
    return yearly_lines(ratings.yearly_rating_stats(ingest.parse_rating_lines(lines)))


def left_out_counts(lines: DataFrame) -> DataFrame:
    """Counts of rating lines a report leaves out: ``reason, n`` for rejected lines
    by reason and accepted ratings without genre, gender or age."""
    audit = ingest.rating_ingest_audit(lines)
    return audit.where(~F.col("outcome").isin("ok")).withColumnRenamed("outcome", "reason")


def keep_parsed(lines: DataFrame) -> list[DataFrame]:
    """Persist the tokenised rating, movie and user lines.  Later plans built
    from the same ``lines`` match them in the cache, so a report and its
    left-out counts tokenise the raw text once; lost blocks are recomputed."""
    parsed = [
        ingest.rating_line_outcomes(lines).persist(StorageLevel.MEMORY_AND_DISK),
        ingest.parse_movie_lines(lines).persist(StorageLevel.MEMORY_AND_DISK),
        ingest.parse_user_lines(lines).persist(StorageLevel.MEMORY_AND_DISK),
    ]
    return parsed


def write_report_job(report: DataFrame, lines: DataFrame, key: str, out_dir: str) -> DataFrame:
    """Write ``report`` (key, line) as parquet and as ordered text (NULL key last,
    i.e. the summary after the per-key lines), plus the left-out counts.
    Returns the written report."""
    spark = report.sparkSession
    report.write.parquet(f"{out_dir}/report")
    written = spark.read.parquet(f"{out_dir}/report")
    write_report(written, f"{out_dir}/report_text", key)
    left_out_counts(lines).write.parquet(f"{out_dir}/left_out")
    return written


def all_reports(r: DataFrame, m: DataFrame, u: DataFrame, o: DataFrame, min_ratings: int = 5) -> dict[str, tuple[DataFrame, str]]:
    """The six tabbed reports over typed ratings, movies, users and occupations, each with its key column."""
    best = best_movie_line(ratings.top_rated_movie(r, m, min_ratings), "tabbed", min_ratings)
    return {
        "movie": (movie_lines(ratings.movie_rating_stats(r, m)).unionByName(best), "movie_id"),
        "genre": (genre_lines(ratings.genre_rating_stats(r, m)), "genre"),
        "gender": (gender_lines(ratings.movie_rating_by_gender(r, u, m)), "movie_id"),
        "age_group": (age_group_lines(ratings.movie_rating_by_age_group(r, u, m)), "movie_id"),
        "occupation": (occupation_lines(ratings.occupation_rating_stats(r, u, o)), "occupation_id"),
        "year": (yearly_lines(ratings.yearly_rating_stats(r)), "year"),
    }


def reports_from_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """All six reports from one scan of the raw text files below ``folder``.

    ``folder`` holds ``ratings/``, ``movies/``, ``users/`` and ``occupation.txt``.  The typed tables are written
    to ``out_dir/typed``, each report as text in its own order to ``out_dir/<report>``, and the rejected
    rating lines, counted by reason while the ratings are written, to ``out_dir/rejected``.
    Returns report, item (the key as text, NULL for a summary) and line."""
    read_text_lines(spark, folder, base=folder).write.parquet(f"{out_dir}/lines")
    lines = spark.read.parquet(f"{out_dir}/lines")
    seen = Observation("rating lines")
    outcomes = ingest.rating_line_outcomes(lines).observe(
        seen, *[F.count_if(F.col("outcome") == reason).alias(reason) for reason in ingest.REJECT_REASONS]
    )
    tables = [
        ("ratings", rows_where(outcomes, F.col("outcome") == "ok", ingest.ACCEPTED_COLUMNS)),
        ("movies", ingest.parse_movie_lines(lines)),
        ("users", ingest.parse_user_lines(lines)),
        ("occupations", ingest.parse_occupation_lines(lines)),
    ]
    for name, df in tables:
        df.write.parquet(f"{out_dir}/typed/{name}")
    rejected = [(reason, seen.get[reason]) for reason in ingest.REJECT_REASONS]
    spark.createDataFrame(rejected, "reason string, n bigint").write.parquet(f"{out_dir}/rejected")
    result = None
    for name, (report, key) in all_reports(*[spark.read.parquet(f"{out_dir}/typed/{name}") for name, _ in tables]).items():
        report.write.parquet(f"{out_dir}/reports/{name}")
        report = spark.read.parquet(f"{out_dir}/reports/{name}")
        write_report(report, f"{out_dir}/{name}", key)
        rows = report.select(F.lit(name).alias("report"), _s(key).alias("item"), "line")
        result = rows if result is None else result.unionByName(rows)
    return result


# Checking SQL (DuckDB) over the text_lines view ---------------------------------
# A mean prints from its shortest decimal text, rounded half away from zero.

def _fmt(x: str, places: int) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), {places}) AS DECIMAL(38, {places}))"


_PARSED_SQL = f"""r AS ({ingest.PARSE_RATING_LINES_SQL}), m AS ({ingest.PARSE_MOVIE_LINES_SQL}),
u AS ({ingest.PARSE_USER_LINES_SQL}), o AS ({ingest.PARSE_OCCUPATION_LINES_SQL})"""
_TITLE_SQL = "coalesce(m.title, 'MovieID ' || CAST(r.movie_id AS VARCHAR))"

YEARLY_RATING_REPORT_SQL = f"""
WITH {_PARSED_SQL}
SELECT year, CAST(year AS VARCHAR) || ' - TotalRatings: ' || count(*) || ', AverageRating: '
         || {_fmt('avg(rating)', 2)} AS line
FROM (SELECT CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS year, rating FROM r WHERE ts IS NOT NULL)
GROUP BY year
"""

OCCUPATION_RATING_REPORT_SQL = f"""
WITH {_PARSED_SQL}
SELECT o.occupation_id,
       o.occupation || ' - AverageRating: ' || {_fmt('avg(r.rating)', 2)} || ' (TotalRatings: ' || count(*) || ')' AS line
FROM r JOIN u ON u.user_id = r.user_id JOIN o ON o.occupation_id = u.occupation_id
GROUP BY o.occupation_id, o.occupation
"""

GENRE_RATING_REPORT_SQL = f"""
WITH {_PARSED_SQL}, g AS (SELECT movie_id, unnest(genres) AS genre FROM m)
SELECT g.genre,
       CASE WHEN length(g.genre) >= 12 THEN g.genre ELSE rpad(g.genre, 12, ' ') END
         || ' Avg: ' || {_fmt('avg(r.rating)', 2)} || ', Count: ' || count(*) AS line
FROM r JOIN g ON g.movie_id = r.movie_id
GROUP BY g.genre
"""

GENDER_RATING_REPORT_SQL = f"""
WITH {_PARSED_SQL}
SELECT r.movie_id,
       {_TITLE_SQL} || chr(9) || 'Male: '
         || coalesce(CAST({_fmt("avg(CASE WHEN u.gender = 'M' THEN r.rating END)", 2)} AS VARCHAR), '0.00')
         || ', Female: '
         || coalesce(CAST({_fmt("avg(CASE WHEN u.gender = 'F' THEN r.rating END)", 2)} AS VARCHAR), '0.00') AS line
FROM r JOIN u ON u.user_id = r.user_id AND u.gender IS NOT NULL
LEFT JOIN m ON m.movie_id = r.movie_id
GROUP BY r.movie_id, m.title
"""

_AGE_GROUP_SQL = "CASE WHEN u.age < 18 THEN '0-18' WHEN u.age < 35 THEN '18-35' WHEN u.age < 50 THEN '35-50' ELSE '50+' END"
AGE_GROUP_RATING_REPORT_SQL = f"""
WITH {_PARSED_SQL}
SELECT r.movie_id,
       {_TITLE_SQL} || chr(9) || concat_ws('  ', {", ".join(
           f"'{label}: ' || coalesce(CAST({_fmt(f'avg(CASE WHEN {_AGE_GROUP_SQL} = ' + chr(39) + label + chr(39) + ' THEN r.rating END)', 2)} AS VARCHAR), 'NA')"
           for label in ('0-18', '18-35', '35-50', '50+'))}) AS line
FROM r JOIN u ON u.user_id = r.user_id AND u.age IS NOT NULL
LEFT JOIN m ON m.movie_id = r.movie_id
GROUP BY r.movie_id, m.title
"""

MOVIE_RATING_REPORT_SQL = f"""
WITH {_PARSED_SQL},
s AS (SELECT r.movie_id, {_TITLE_SQL} AS title, avg(r.rating) AS a, count(*) AS n
      FROM r LEFT JOIN m ON m.movie_id = r.movie_id GROUP BY r.movie_id, m.title)
SELECT movie_id, title || chr(9) || 'Average rating: ' || {_fmt('a', 1)} || ' (Total ratings: ' || n || ')' AS line FROM s
UNION ALL
SELECT NULL, title || ' is the highest rated movie with an average rating of ' || {_fmt('a', 1)}
       || ' among movies with at least 5 ratings.'
FROM (SELECT * FROM s WHERE n >= 5 ORDER BY a DESC, movie_id LIMIT 1)
"""
