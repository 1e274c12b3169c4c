"""Ingest of raw ratings, movies, users and occupation text lines.

Input is a ``path, line_no, value`` table of lines (see
:func:`tessera.sources.read_text_lines`).  Files are told apart by path: rating
files under ``ratings/``, movie files under ``movies/``, user files under
``users/`` and the occupation file ``occupation.txt``.

Every rating line gets exactly one outcome:

* ``ignored``        - empty after cleaning, or not starting with a digit or '-'
                       (headers, comments, prefixed ids)
* ``too_few_fields`` - fewer than 3 fields
* ``bad_number``     - movie id not a whole number, or rating not a finite number
* ``ok``             - accepted
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.cohorts import normalise_gender
from tessera.functions.genres import genre_pieces
from tessera.operators.selection import rows_where
from tessera.functions.parsing import (
    clean_line,
    field,
    finite_number,
    middle_text,
    split_fields,
    whole_number,
)

RATING_PREFIX = "ratings/"
MOVIE_PREFIX = "movies/"
USER_PREFIX = "users/"
OCCUPATION_FILE = "occupation.txt"

OUTCOMES = ["ignored", "too_few_fields", "bad_number", "ok"]
REJECT_REASONS = ["too_few_fields", "bad_number"]


def _tokenised(lines: DataFrame, keep: Column) -> DataFrame:
    return (
        lines.where(keep)
        .withColumn("cleaned", clean_line("value"))
        .withColumn("fields", split_fields(F.col("cleaned")))
    )


ACCEPTED_COLUMNS = ["path", "line_no", "user_id", "movie_id", "rating", "ts"]


def rating_line_outcomes(lines: DataFrame, prefix: str = RATING_PREFIX) -> DataFrame:
    """Every rating line with its outcome and, for accepted lines, typed fields.

    Columns: path, line_no, value, outcome, user_id, movie_id, rating, ts."""
    t = _tokenised(lines, F.col("path").startswith(prefix))
    fields = F.col("fields")
    movie_id = whole_number(field(fields, 2))
    rating = finite_number(field(fields, 3))
    t = t.withColumn("movie_id", movie_id).withColumn("rating", rating)
    outcome = (
        F.when((F.col("cleaned") == "") | ~F.col("cleaned").rlike("^[0-9-]"), "ignored")
        .when(F.size(fields) < 3, "too_few_fields")
        .when(F.col("movie_id").isNull() | F.col("rating").isNull(), "bad_number")
        .otherwise("ok")
    )
    return t.select(
        "path",
        "line_no",
        "value",
        outcome.alias("outcome"),
        whole_number(field(fields, 1)).alias("user_id"),
        "movie_id",
        "rating",
        whole_number(field(fields, 4)).alias("ts"),
    )


def parse_rating_lines(lines: DataFrame, prefix: str = RATING_PREFIX) -> DataFrame:
    """Accepted rating lines as typed ratings: path, line_no, user_id, movie_id, rating, ts."""
    return rows_where(rating_line_outcomes(lines, prefix), F.col("outcome") == "ok", ACCEPTED_COLUMNS)


def rejected_rating_lines(lines: DataFrame, prefix: str = RATING_PREFIX) -> DataFrame:
    """Quarantine: rejected rating lines with the raw value and the reason."""
    o = rating_line_outcomes(lines, prefix).withColumnRenamed("outcome", "reason")
    return rows_where(o, F.col("reason").isin(*REJECT_REASONS), ["path", "line_no", "value", "reason"])


def strict_rating_parse(lines: DataFrame, prefix: str = RATING_PREFIX) -> DataFrame:
    """Accepted rating lines, but evaluating the result fails on any rejected line.

    The check sits in the filter that selects accepted rows, so it cannot be
    optimised away; the error names the file and line number."""
    o = rating_line_outcomes(lines, prefix)
    rejected = F.col("outcome").isin(*REJECT_REASONS)
    message = F.concat(
        F.lit("rejected rating line: "), F.col("path"), F.lit(":"), F.col("line_no").cast("string"),
        F.lit(" ("), F.col("outcome"), F.lit(")"),
    )
    guard = F.when(rejected, F.raise_error(message).cast("boolean")).otherwise(F.col("outcome") == "ok")
    return rows_where(o, guard, ACCEPTED_COLUMNS)


def write_strict_ratings(lines: DataFrame, folder: str, prefix: str = RATING_PREFIX) -> DataFrame:
    """Write the strictly parsed ratings to a new ``folder`` and return them.

    The lines are checked first (at most one offending row reaches the
    driver), so a rejected line fails the job before anything is written."""
    o = rating_line_outcomes(lines, prefix)
    bad = rows_where(o, F.col("outcome").isin(*REJECT_REASONS), ["path", "line_no", "outcome"]).limit(1).collect()
    if bad:
        path, line_no, outcome = bad[0]
        raise ValueError(f"rejected rating line: {path}:{line_no} ({outcome})")
    strict_rating_parse(lines, prefix).write.parquet(folder)
    return lines.sparkSession.read.parquet(folder)


def rating_file_audit(lines: DataFrame, prefix: str = RATING_PREFIX) -> DataFrame:
    """Per rating file: all lines, ignored, too few fields, bad number and accepted."""
    o = rating_line_outcomes(lines, prefix)
    return o.groupBy("path").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("outcome") == "ignored").alias("n_ignored"),
        F.count_if(F.col("outcome") == "too_few_fields").alias("n_too_few_fields"),
        F.count_if(F.col("outcome") == "bad_number").alias("n_bad_number"),
        F.count_if(F.col("outcome") == "ok").alias("n_accepted"),
    )


def _last_line_wins(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per ``key``: the values of its last line by (path, line_no).

    ``max_by`` is aggregated partially on each executor, so a key repeated on
    many lines never gathers in one task."""
    best = F.max_by(F.struct(*values), F.struct("path", "line_no")).alias("v")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"v.{c}").alias(c) for c in values])


def parse_movie_lines(lines: DataFrame, prefix: str = MOVIE_PREFIX) -> DataFrame:
    """movie_id, title, genres_raw, genres (cleaned list); the last line per id wins."""
    t = _tokenised(lines, F.col("path").startswith(prefix))
    fields = F.col("fields")
    candidates = (
        t.withColumn("movie_id", whole_number(field(fields, 1)))
        .withColumn("title", middle_text(F.col("cleaned")))
        .withColumn("genres_raw", F.element_at(fields, -1))
    )
    ok = (F.col("cleaned") != "") & (F.size(fields) >= 3) & F.col("movie_id").isNotNull()
    kept = rows_where(candidates, ok, ["path", "line_no", "movie_id", "title", "genres_raw"])
    kept = kept.withColumn("genres", genre_pieces(F.col("genres_raw")))
    return _last_line_wins(kept, "movie_id", ["title", "genres_raw", "genres"])


def parse_user_lines(lines: DataFrame, prefix: str = USER_PREFIX) -> DataFrame:
    """user_id, gender (M, F or NULL), age, occupation_id, zip; the last line per id wins."""
    t = _tokenised(lines, F.col("path").startswith(prefix))
    fields = F.col("fields")
    zip_text = field(fields, 5)
    candidates = (
        t.withColumn("user_id", whole_number(field(fields, 1)))
        .withColumn("gender", normalise_gender(field(fields, 2)))
        .withColumn("age", whole_number(field(fields, 3), "int"))
        .withColumn("occupation_id", whole_number(field(fields, 4)))
        .withColumn("zip", F.when(zip_text != "", zip_text))
    )
    ok = (F.col("cleaned") != "") & (F.size(fields) >= 2) & F.col("user_id").isNotNull()
    columns = ["path", "line_no", "user_id", "gender", "age", "occupation_id", "zip"]
    return _last_line_wins(rows_where(candidates, ok, columns), "user_id", columns[3:])


def parse_occupation_lines(lines: DataFrame, path: str = OCCUPATION_FILE) -> DataFrame:
    """occupation_id, occupation; the last line per id wins."""
    t = _tokenised(lines, F.col("path") == path)
    fields = F.col("fields")
    candidates = t.withColumn("occupation_id", whole_number(field(fields, 1))).withColumn("occupation", field(fields, 2))
    ok = (F.col("cleaned") != "") & (F.size(fields) >= 2) & F.col("occupation_id").isNotNull()
    kept = rows_where(candidates, ok, ["path", "line_no", "occupation_id", "occupation"])
    return _last_line_wins(kept, "occupation_id", ["occupation"])


def rating_ingest_audit(lines: DataFrame) -> DataFrame:
    """Seven rows ``outcome, n``: the four line outcomes, and among accepted lines
    the overlapping flags no_genre, no_gender and no_age.

    Accepted ratings are first counted per movie and per user, so the joins with
    the parsed dimensions see one row per key, never the skewed fact."""
    o = rating_line_outcomes(lines)
    ok = rows_where(o, F.col("outcome") == "ok", ["movie_id", "user_id"])
    outcome_counts = o.agg(*[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES])

    movies = parse_movie_lines(lines).select("movie_id", (F.size("genres") > 0).alias("has_genre"))
    per_movie = ok.groupBy("movie_id").agg(F.count("*").alias("n"))
    no_genre = (
        per_movie.join(movies, "movie_id", "left")
        .agg(F.sum(F.when(~F.coalesce(F.col("has_genre"), F.lit(False)), F.col("n")).otherwise(0)).alias("no_genre"))
    )

    users = parse_user_lines(lines).select("user_id", "gender", "age", F.lit(True).alias("known"))
    per_user = ok.groupBy("user_id").agg(F.count("*").alias("n"))
    joined = per_user.join(users, "user_id", "left")
    missing_user = F.col("user_id").isNull() | F.col("known").isNull()
    no_user_fields = joined.agg(
        F.sum(F.when(missing_user | F.col("gender").isNull(), F.col("n")).otherwise(0)).alias("no_gender"),
        F.sum(F.when(missing_user | F.col("age").isNull(), F.col("n")).otherwise(0)).alias("no_age"),
    )
    # Three one-row aggregates: the cross join is bounded at one row.
    wide = outcome_counts.crossJoin(no_genre).crossJoin(no_user_fields)
    names = OUTCOMES + ["no_genre", "no_gender", "no_age"]
    long = wide.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("outcome"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("n")) for n in names])).alias("r")
    )
    return long.select("r.outcome", "r.n")


# Checking SQL (DuckDB) over the text_lines view ----------------------------------

_TOKENS_SQL = r"""
SELECT path, line_no, value, cleaned,
       list_transform(regexp_split_to_array(cleaned, '::|[,;]\s*|\t'),
                      lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
FROM (SELECT path, line_no, value,
             regexp_replace(regexp_replace(value, '[\x{FEFF}\r]', '', 'g'), '^[ \t]+|[ \t]+$', '', 'g') AS cleaned
      FROM text_lines WHERE starts_with(path, 'ratings/'))
"""
_WHOLE = r"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"
_NUMBER = r"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({x} AS DOUBLE) END"

_OUTCOMES_SQL = f"""
SELECT path, line_no, value,
       CASE WHEN cleaned = '' OR NOT regexp_matches(cleaned, '^[0-9-]') THEN 'ignored'
            WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN movie_id IS NULL OR rating IS NULL OR NOT isfinite(rating) THEN 'bad_number'
            ELSE 'ok' END AS outcome,
       user_id, movie_id, rating, ts
FROM (SELECT *, {_WHOLE.format(x='f[1]')} AS user_id, {_WHOLE.format(x='f[2]')} AS movie_id,
             {_NUMBER.format(x='f[3]')} AS rating, {_WHOLE.format(x='f[4]')} AS ts
      FROM ({_TOKENS_SQL}))
"""

PARSE_RATING_LINES_SQL = f"""
SELECT path, line_no, user_id, movie_id, rating, ts FROM ({_OUTCOMES_SQL}) WHERE outcome = 'ok'
"""

REJECTED_RATING_LINES_SQL = f"""
SELECT path, line_no, value, outcome AS reason FROM ({_OUTCOMES_SQL})
WHERE outcome IN ('too_few_fields', 'bad_number')
"""

RATING_FILE_AUDIT_SQL = f"""
SELECT path, count(*) AS n_lines,
       count(*) FILTER (WHERE outcome = 'ignored') AS n_ignored,
       count(*) FILTER (WHERE outcome = 'too_few_fields') AS n_too_few_fields,
       count(*) FILTER (WHERE outcome = 'bad_number') AS n_bad_number,
       count(*) FILTER (WHERE outcome = 'ok') AS n_accepted
FROM ({_OUTCOMES_SQL}) GROUP BY path
"""

_DIM_TOKENS_SQL = r"""
SELECT path, line_no, cleaned,
       list_transform(regexp_split_to_array(cleaned, '::|[,;]\s*|\t'),
                      lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
FROM (SELECT path, line_no,
             regexp_replace(regexp_replace(value, '[\x{{FEFF}}\r]', '', 'g'), '^[ \t]+|[ \t]+$', '', 'g') AS cleaned
      FROM text_lines WHERE {where})
WHERE cleaned <> ''
"""

PARSE_MOVIE_LINES_SQL = f"""
SELECT movie_id, title, genres_raw,
       list_filter(list_transform(string_split(genres_raw, '|'), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                   lambda x: x <> '' AND lower(x) <> '(no genres listed)') AS genres
FROM (
  SELECT {_WHOLE.format(x='f[1]')} AS movie_id,
         regexp_replace(regexp_extract(cleaned, '^(.*?)(?:::|[,;]\\s*|\\t)(.*)(?:::|[,;]\\s*|\\t)(.*)$', 2), '^\\s+|\\s+$', '', 'g') AS title,
         f[len(f)] AS genres_raw,
         row_number() OVER (PARTITION BY {_WHOLE.format(x='f[1]')} ORDER BY path DESC, line_no DESC) AS rn
  FROM ({_DIM_TOKENS_SQL.format(where="starts_with(path, 'movies/')")})
  WHERE len(f) >= 3 AND {_WHOLE.format(x='f[1]')} IS NOT NULL)
WHERE rn = 1
"""

PARSE_USER_LINES_SQL = f"""
SELECT user_id, gender, age, occupation_id, zip FROM (
  SELECT {_WHOLE.format(x='f[1]')} AS user_id,
         CASE WHEN upper(substr(f[2], 1, 1)) IN ('M', 'F') THEN upper(substr(f[2], 1, 1)) END AS gender,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age,
         {_WHOLE.format(x='f[4]')} AS occupation_id,
         CASE WHEN f[5] <> '' THEN f[5] END AS zip,
         row_number() OVER (PARTITION BY {_WHOLE.format(x='f[1]')} ORDER BY path DESC, line_no DESC) AS rn
  FROM ({_DIM_TOKENS_SQL.format(where="starts_with(path, 'users/')")})
  WHERE len(f) >= 2 AND {_WHOLE.format(x='f[1]')} IS NOT NULL)
WHERE rn = 1
"""

PARSE_OCCUPATION_LINES_SQL = f"""
SELECT occupation_id, occupation FROM (
  SELECT {_WHOLE.format(x='f[1]')} AS occupation_id, f[2] AS occupation,
         row_number() OVER (PARTITION BY {_WHOLE.format(x='f[1]')} ORDER BY path DESC, line_no DESC) AS rn
  FROM ({_DIM_TOKENS_SQL.format(where="path = 'occupation.txt'")})
  WHERE len(f) >= 2 AND {_WHOLE.format(x='f[1]')} IS NOT NULL)
WHERE rn = 1
"""

RATING_INGEST_AUDIT_SQL = f"""
WITH o AS ({_OUTCOMES_SQL}),
m AS ({PARSE_MOVIE_LINES_SQL}),
u AS ({PARSE_USER_LINES_SQL}),
ok AS (
  SELECT o.*, len(m.genres) AS n_genres, u.user_id AS known_user, u.gender, u.age
  FROM o LEFT JOIN m ON m.movie_id = o.movie_id LEFT JOIN u ON u.user_id = o.user_id
  WHERE o.outcome = 'ok'),
counts AS (
  SELECT 1 AS k, 'ignored' AS outcome, (SELECT count(*) FROM o WHERE outcome = 'ignored') AS n
  UNION ALL SELECT 2, 'too_few_fields', (SELECT count(*) FROM o WHERE outcome = 'too_few_fields')
  UNION ALL SELECT 3, 'bad_number', (SELECT count(*) FROM o WHERE outcome = 'bad_number')
  UNION ALL SELECT 4, 'ok', (SELECT count(*) FROM ok)
  UNION ALL SELECT 5, 'no_genre', (SELECT count(*) FROM ok WHERE coalesce(n_genres, 0) = 0)
  UNION ALL SELECT 6, 'no_gender', (SELECT count(*) FROM ok WHERE known_user IS NULL OR gender IS NULL)
  UNION ALL SELECT 7, 'no_age', (SELECT count(*) FROM ok WHERE known_user IS NULL OR age IS NULL))
SELECT outcome, n FROM counts ORDER BY k
"""
