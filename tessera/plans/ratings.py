"""Movie-rating analyses over typed tables.

Tables: ratings(user_id, movie_id, rating, ts), movies(movie_id, title, genres),
users(user_id, gender, age, occupation_id, zip), occupations(occupation_id, occupation).

Rules shared by every analysis:

* a rating is usable when its value is finite (NaN and infinities are ignored;
  finite values outside 0.5-5 count as given); every row counts, repeats included;
* means are unrounded and weighted by rating (a genre mean is never a mean of
  movie means);
* ratings are aggregated per movie (or per user) before any join with a
  dimension, so a hot movie or user is reduced by partial aggregation on the
  executors instead of skewing a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tessera.functions.cohorts import AGE_GROUPS, DEFAULT_AGE_BOUNDS, age_group, normalise_gender
from tessera.functions.genres import genre_pieces
from tessera.functions.numeric import local_year, utc_year
from tessera.functions.parsing import is_finite

UNKNOWN_TITLE_PREFIX = "MovieID "


def usable(ratings: DataFrame) -> DataFrame:
    """Ratings with a finite value."""
    return ratings.where(is_finite(F.col("rating")))


def movie_totals(ratings: DataFrame) -> DataFrame:
    """movie_id, avg_rating, n_ratings over usable ratings."""
    return usable(ratings).groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("*").alias("n_ratings")
    )


def attach_titles(stats: DataFrame, movies: DataFrame, unknown: str = "keep") -> DataFrame:
    """Add ``title`` after aggregation.  ``unknown='keep'`` labels ids absent from
    movies 'MovieID <id>'; ``unknown='drop'`` removes them."""
    titles = movies.select("movie_id", "title")
    if unknown == "drop":
        return stats.join(titles, "movie_id", "inner")
    joined = stats.join(titles, "movie_id", "left")
    label = F.coalesce(F.col("title"), F.concat(F.lit(UNKNOWN_TITLE_PREFIX), F.col("movie_id").cast("string")))
    return joined.withColumn("title", label)


def movie_rating_stats(ratings: DataFrame, movies: DataFrame, unknown: str = "keep") -> DataFrame:
    """Mean and count of usable ratings per rated movie, with its title."""
    stats = attach_titles(movie_totals(ratings), movies, unknown)
    return stats.select("movie_id", "title", "avg_rating", "n_ratings")


def movie_rating_stats_known_only(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """As :func:`movie_rating_stats`, dropping ratings of movies not in movies."""
    return movie_rating_stats(ratings, movies, unknown="drop")


def top_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = 5) -> DataFrame:
    """The k best movies with at least ``min_ratings`` ratings, ranked 1..k.

    Ties in the mean are broken by the lower movie id.  The ordering and limit
    are planned as a per-partition top-k; titles are attached to the k winners
    only, and the rank window runs over those k rows."""
    top = (
        movie_totals(ratings)
        .where(F.col("n_ratings") >= min_ratings)
        .orderBy(F.desc("avg_rating"), F.asc("movie_id"))
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("avg_rating"), F.asc("movie_id")))
    ranked = attach_titles(top, movies).withColumn("rank", rank.cast("int"))
    return ranked.select("rank", "movie_id", "title", "avg_rating", "n_ratings")


def top_rated_movie(ratings: DataFrame, movies: DataFrame, min_ratings: int = 5) -> DataFrame:
    """The single best movie with at least ``min_ratings`` ratings; no row if none qualifies."""
    return top_rated_movies(ratings, movies, k=1, min_ratings=min_ratings).drop("rank")


def movie_genres(movies: DataFrame) -> DataFrame:
    """movie_id, position (1-based among kept pieces), genre."""
    genres = F.col("genres")
    if not isinstance(movies.schema["genres"].dataType, ArrayType):
        genres = genre_pieces(genres)
    return movies.select("movie_id", F.posexplode(genres).alias("pos", "genre")).select(
        "movie_id", (F.col("pos") + 1).cast("int").alias("position"), "genre"
    )


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count per genre; a rating counts once per genre piece of its movie."""
    per_movie = usable(ratings).groupBy("movie_id").agg(F.sum("rating").alias("s"), F.count("*").alias("n"))
    joined = per_movie.join(movie_genres(movies), "movie_id")
    return joined.groupBy("genre").agg(
        (F.sum("s") / F.sum("n")).alias("avg_rating"), F.sum("n").cast("bigint").alias("n_ratings")
    )


def user_cohorts(users: DataFrame, bounds: tuple[int, int, int] = DEFAULT_AGE_BOUNDS) -> DataFrame:
    """user_id, normalised gender, age_group, occupation_id."""
    return users.select(
        "user_id",
        normalise_gender(F.col("gender")).alias("gender"),
        age_group(F.col("age"), bounds).alias("age_group"),
        "occupation_id",
    )


def _rated_by_cohort(ratings: DataFrame, users: DataFrame, cohort: str, bounds=DEFAULT_AGE_BOUNDS) -> DataFrame:
    """Usable ratings of known users whose ``cohort`` column is not NULL."""
    cohorts = user_cohorts(users, bounds).where(F.col(cohort).isNotNull()).select("user_id", cohort)
    return usable(ratings).where(F.col("user_id").isNotNull()).join(cohorts, "user_id")


def movie_rating_by_gender(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie: mean rating by male and by female users (NULL when none)."""
    rated = _rated_by_cohort(ratings, users, "gender")
    stats = rated.groupBy("movie_id").agg(
        F.avg(F.when(F.col("gender") == "M", F.col("rating"))).alias("male_avg"),
        F.avg(F.when(F.col("gender") == "F", F.col("rating"))).alias("female_avg"),
    )
    return attach_titles(stats, movies).select("movie_id", "title", "male_avg", "female_avg")


def movie_rating_by_age_group(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, bounds: tuple[int, int, int] = DEFAULT_AGE_BOUNDS
) -> DataFrame:
    """Per movie: mean rating within each of the four age groups (NULL when none)."""
    rated = _rated_by_cohort(ratings, users, "age_group", bounds)
    stats = rated.groupBy("movie_id").agg(
        *[F.avg(F.when(F.col("age_group") == label, F.col("rating"))).alias(name) for label, name in AGE_GROUPS]
    )
    return attach_titles(stats, movies).select("movie_id", "title", *[name for _, name in AGE_GROUPS])


def _per_user_totals(ratings: DataFrame) -> DataFrame:
    return (
        usable(ratings)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("rating").alias("s"), F.count("*").alias("n"))
    )


def occupation_rating_stats(ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Mean and count per occupation of known users with a known occupation."""
    per_user = _per_user_totals(ratings).join(
        users.where(F.col("occupation_id").isNotNull()).select("user_id", "occupation_id"), "user_id"
    )
    per_occ = per_user.groupBy("occupation_id").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    return per_occ.join(occupations.select("occupation_id", "occupation"), "occupation_id").select(
        "occupation_id", "occupation", (F.col("s") / F.col("n")).alias("avg_rating"), F.col("n").cast("bigint").alias("n_ratings")
    )


def occupation_gender_rating_stats(ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Mean and count per (occupation, normalised gender)."""
    cohorts = user_cohorts(users).where(F.col("gender").isNotNull() & F.col("occupation_id").isNotNull())
    per_user = _per_user_totals(ratings).join(cohorts.select("user_id", "occupation_id", "gender"), "user_id")
    per_group = per_user.groupBy("occupation_id", "gender").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    return per_group.join(occupations.select("occupation_id", "occupation"), "occupation_id").select(
        "occupation_id", "gender", "occupation",
        (F.col("s") / F.col("n")).alias("avg_rating"), F.col("n").cast("bigint").alias("n_ratings"),
    )


def gender_age_rating_stats(ratings: DataFrame, users: DataFrame, bounds: tuple[int, int, int] = DEFAULT_AGE_BOUNDS) -> DataFrame:
    """Mean and count per (gender, age group) over all movies; users with either
    cohort unknown are left out.  Ratings are summed per user first."""
    cohorts = user_cohorts(users, bounds).where(F.col("gender").isNotNull() & F.col("age_group").isNotNull())
    per_user = _per_user_totals(ratings).join(cohorts.select("user_id", "gender", "age_group"), "user_id")
    return per_user.groupBy("gender", "age_group").agg(
        (F.sum("s") / F.sum("n")).alias("avg_rating"), F.sum("n").cast("bigint").alias("n_ratings")
    )


def yearly_rating_stats(ratings: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Count and mean per calendar year of the rating time (UTC unless another
    zone is given; never the session zone), ascending."""
    dated = usable(ratings).where(F.col("ts").isNotNull())
    return (
        dated.groupBy(local_year(F.col("ts"), time_zone).alias("year"))
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating"))
        .orderBy("year")
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: count, mean, distinct movies, first and last rating time."""
    rated = usable(ratings).where(F.col("user_id").isNotNull())
    return rated.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _genre_cohort_means(per_movie_cohort: DataFrame, movies: DataFrame, cohort: str, columns: list[tuple[str, str]]) -> DataFrame:
    joined = per_movie_cohort.join(movie_genres(movies), "movie_id")
    means = [
        (F.sum(F.when(F.col(cohort) == value, F.col("s"))) / F.sum(F.when(F.col(cohort) == value, F.col("n")))).alias(name)
        for value, name in columns
    ]
    return joined.groupBy("genre").agg(*means, F.sum("n").cast("bigint").alias("n_ratings"))


def genre_rating_by_gender(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: mean rating by male and by female users, and the contribution count."""
    per = _rated_by_cohort(ratings, users, "gender").groupBy("movie_id", "gender").agg(
        F.sum("rating").alias("s"), F.count("*").alias("n")
    )
    out = _genre_cohort_means(per, movies, "gender", [("M", "male_avg"), ("F", "female_avg")])
    return out.select("genre", "male_avg", "female_avg", "n_ratings")


def genre_rating_by_age_group(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, bounds: tuple[int, int, int] = DEFAULT_AGE_BOUNDS
) -> DataFrame:
    """Per genre: mean rating within each age group."""
    per = _rated_by_cohort(ratings, users, "age_group", bounds).groupBy("movie_id", "age_group").agg(
        F.sum("rating").alias("s"), F.count("*").alias("n")
    )
    out = _genre_cohort_means(per, movies, "age_group", AGE_GROUPS)
    return out.select("genre", *[name for _, name in AGE_GROUPS])


def yearly_genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count per (UTC year, genre)."""
    per = (
        usable(ratings)
        .where(F.col("ts").isNotNull())
        .groupBy("movie_id", utc_year(F.col("ts")).alias("year"))
        .agg(F.sum("rating").alias("s"), F.count("*").alias("n"))
    )
    joined = per.join(movie_genres(movies), "movie_id")
    return joined.groupBy("year", "genre").agg(
        (F.sum("s") / F.sum("n")).alias("avg_rating"), F.sum("n").cast("bigint").alias("n_ratings")
    )


def top_rated_movie_per_genre(ratings: DataFrame, movies: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Per genre, the movie with the best mean among its movies with enough ratings.

    The winner is a partial ``max`` over (mean, -id), so a genre's candidates
    are never gathered into one task."""
    candidates = movie_totals(ratings).where(F.col("n_ratings") >= min_ratings)
    memberships = movie_genres(movies).select("movie_id", "genre").distinct()
    best = (
        candidates.join(memberships, "movie_id")
        .groupBy("genre")
        .agg(F.max(F.struct(F.col("avg_rating"), (-F.col("movie_id")).alias("neg_id"), F.col("n_ratings"))).alias("w"))
        .select("genre", (-F.col("w.neg_id")).alias("movie_id"), F.col("w.avg_rating").alias("avg_rating"), F.col("w.n_ratings").alias("n_ratings"))
    )
    return best.join(movies.select("movie_id", "title"), "movie_id").select(
        "genre", "movie_id", "title", "avg_rating", "n_ratings"
    )


def ratings_without_dimension(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """One row: all ratings, those of unknown movies, with NULL user, of unknown users.

    Ratings are counted per movie and per user first; the dimension joins then
    see one row per key."""
    per_movie = ratings.groupBy("movie_id").agg(F.count("*").alias("n"))
    unknown_movie = per_movie.join(movies.select("movie_id", F.lit(True).alias("known")), "movie_id", "left").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("n_unknown_movie")
    )
    per_user = ratings.groupBy("user_id").agg(F.count("*").alias("n"))
    user_side = per_user.join(users.select("user_id", F.lit(True).alias("known")), "user_id", "left").agg(
        F.sum(F.when(F.col("user_id").isNull(), F.col("n")).otherwise(0)).alias("n_null_user"),
        F.sum(F.when(F.col("user_id").isNotNull() & F.col("known").isNull(), F.col("n")).otherwise(0)).alias("n_unknown_user"),
    )
    out = unknown_movie.crossJoin(user_side)
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["n_rows", "n_unknown_movie", "n_null_user", "n_unknown_user"]])


# Checking SQL (DuckDB) for checking the analyses above --------------------------
# Views: ratings, movies, users, occupations, as the tables.

_GENRE_PIECES_SQL = r"""list_filter(
    list_transform(string_split(coalesce(genres, ''), '|'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
    lambda x: x <> '' AND lower(x) <> '(no genres listed)')"""
_MOVIE_GENRES_SQL = f"""SELECT movie_id, unnest(g) AS genre, CAST(generate_subscripts(g, 1) AS INTEGER) AS position
    FROM (SELECT movie_id, {_GENRE_PIECES_SQL} AS g FROM movies)"""
_COHORTS_SQL = r"""SELECT user_id,
    CASE WHEN upper(substr(regexp_replace(gender, '^\s+|\s+$', '', 'g'), 1, 1)) IN ('M', 'F')
         THEN upper(substr(regexp_replace(gender, '^\s+|\s+$', '', 'g'), 1, 1)) END AS gender,
    CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN '0-18' WHEN age < 35 THEN '18-35'
         WHEN age < 50 THEN '35-50' ELSE '50+' END AS age_group,
    occupation_id
  FROM users"""

MOVIE_RATING_STATS_SQL = """
SELECT r.movie_id, coalesce(m.title, 'MovieID ' || CAST(r.movie_id AS VARCHAR)) AS title,
       avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id
WHERE isfinite(r.rating)
GROUP BY r.movie_id, m.title
"""

MOVIE_RATING_STATS_KNOWN_ONLY_SQL = """
SELECT r.movie_id, m.title, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN movies m ON m.movie_id = r.movie_id
WHERE isfinite(r.rating)
GROUP BY r.movie_id, m.title
"""

TOP_RATED_MOVIES_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, movie_id, title, avg_rating, n_ratings FROM (
  SELECT *, row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS rank
  FROM ({MOVIE_RATING_STATS_SQL}) WHERE n_ratings >= 5)
WHERE rank <= 10
"""

TOP_RATED_MOVIE_SQL = f"""
SELECT movie_id, title, avg_rating, n_ratings FROM ({TOP_RATED_MOVIES_SQL}) WHERE rank = 1
"""

MOVIE_GENRES_SQL = f"SELECT movie_id, position, genre FROM ({_MOVIE_GENRES_SQL})"

GENRE_RATING_STATS_SQL = f"""
SELECT g.genre, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN ({_MOVIE_GENRES_SQL}) g ON g.movie_id = r.movie_id
WHERE isfinite(r.rating)
GROUP BY g.genre
"""

USER_COHORTS_SQL = _COHORTS_SQL

MOVIE_RATING_BY_GENDER_SQL = f"""
SELECT r.movie_id, coalesce(m.title, 'MovieID ' || CAST(r.movie_id AS VARCHAR)) AS title,
       avg(CASE WHEN u.gender = 'M' THEN r.rating END) AS male_avg,
       avg(CASE WHEN u.gender = 'F' THEN r.rating END) AS female_avg
FROM ratings r JOIN ({_COHORTS_SQL}) u ON u.user_id = r.user_id AND u.gender IS NOT NULL
LEFT JOIN movies m ON m.movie_id = r.movie_id
WHERE isfinite(r.rating)
GROUP BY r.movie_id, m.title
"""

MOVIE_RATING_BY_AGE_GROUP_SQL = f"""
SELECT r.movie_id, coalesce(m.title, 'MovieID ' || CAST(r.movie_id AS VARCHAR)) AS title,
       avg(CASE WHEN u.age_group = '0-18' THEN r.rating END) AS age_0_18,
       avg(CASE WHEN u.age_group = '18-35' THEN r.rating END) AS age_18_35,
       avg(CASE WHEN u.age_group = '35-50' THEN r.rating END) AS age_35_50,
       avg(CASE WHEN u.age_group = '50+' THEN r.rating END) AS age_50_plus
FROM ratings r JOIN ({_COHORTS_SQL}) u ON u.user_id = r.user_id AND u.age_group IS NOT NULL
LEFT JOIN movies m ON m.movie_id = r.movie_id
WHERE isfinite(r.rating)
GROUP BY r.movie_id, m.title
"""

OCCUPATION_RATING_STATS_SQL = """
SELECT o.occupation_id, o.occupation, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN users u ON u.user_id = r.user_id
JOIN occupations o ON o.occupation_id = u.occupation_id
WHERE isfinite(r.rating)
GROUP BY o.occupation_id, o.occupation
"""

OCCUPATION_GENDER_RATING_STATS_SQL = f"""
SELECT o.occupation_id, u.gender, o.occupation, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN ({_COHORTS_SQL}) u ON u.user_id = r.user_id AND u.gender IS NOT NULL
JOIN occupations o ON o.occupation_id = u.occupation_id
WHERE isfinite(r.rating)
GROUP BY o.occupation_id, u.gender, o.occupation
"""

YEARLY_RATING_STATS_SQL = """
SELECT CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS year, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings WHERE isfinite(rating) AND ts IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating, count(DISTINCT movie_id) AS n_movies,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE isfinite(rating) AND user_id IS NOT NULL
GROUP BY user_id
"""

GENRE_RATING_BY_GENDER_SQL = f"""
SELECT g.genre,
       avg(CASE WHEN u.gender = 'M' THEN r.rating END) AS male_avg,
       avg(CASE WHEN u.gender = 'F' THEN r.rating END) AS female_avg,
       count(*) AS n_ratings
FROM ratings r JOIN ({_COHORTS_SQL}) u ON u.user_id = r.user_id AND u.gender IS NOT NULL
JOIN ({_MOVIE_GENRES_SQL}) g ON g.movie_id = r.movie_id
WHERE isfinite(r.rating)
GROUP BY g.genre
"""

GENRE_RATING_BY_AGE_GROUP_SQL = f"""
SELECT g.genre,
       avg(CASE WHEN u.age_group = '0-18' THEN r.rating END) AS age_0_18,
       avg(CASE WHEN u.age_group = '18-35' THEN r.rating END) AS age_18_35,
       avg(CASE WHEN u.age_group = '35-50' THEN r.rating END) AS age_35_50,
       avg(CASE WHEN u.age_group = '50+' THEN r.rating END) AS age_50_plus
FROM ratings r JOIN ({_COHORTS_SQL}) u ON u.user_id = r.user_id AND u.age_group IS NOT NULL
JOIN ({_MOVIE_GENRES_SQL}) g ON g.movie_id = r.movie_id
WHERE isfinite(r.rating)
GROUP BY g.genre
"""

YEARLY_GENRE_RATING_STATS_SQL = f"""
SELECT CAST(year(epoch_ms(r.ts * 1000)) AS INTEGER) AS year, g.genre, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN ({_MOVIE_GENRES_SQL}) g ON g.movie_id = r.movie_id
WHERE isfinite(r.rating) AND r.ts IS NOT NULL
GROUP BY 1, 2
"""

TOP_RATED_MOVIE_PER_GENRE_SQL = f"""
SELECT genre, movie_id, title, avg_rating, n_ratings FROM (
  SELECT g.genre, s.movie_id, m.title, s.avg_rating, s.n_ratings,
         row_number() OVER (PARTITION BY g.genre ORDER BY s.avg_rating DESC, s.movie_id) AS rn
  FROM ({MOVIE_RATING_STATS_KNOWN_ONLY_SQL}) s
  JOIN (SELECT DISTINCT movie_id, genre FROM ({_MOVIE_GENRES_SQL})) g ON g.movie_id = s.movie_id
  JOIN movies m ON m.movie_id = s.movie_id
  WHERE s.n_ratings >= 5)
WHERE rn = 1
"""

RATINGS_WITHOUT_DIMENSION_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE m.movie_id IS NULL) AS n_unknown_movie,
       count(*) FILTER (WHERE r.user_id IS NULL) AS n_null_user,
       count(*) FILTER (WHERE r.user_id IS NOT NULL AND u.user_id IS NULL) AS n_unknown_user
FROM ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id LEFT JOIN users u ON u.user_id = r.user_id
"""

GENDER_AGE_RATING_STATS_SQL = f"""
SELECT u.gender, u.age_group, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN ({_COHORTS_SQL}) u ON u.user_id = r.user_id
WHERE isfinite(r.rating) AND u.gender IS NOT NULL AND u.age_group IS NOT NULL
GROUP BY u.gender, u.age_group
"""
