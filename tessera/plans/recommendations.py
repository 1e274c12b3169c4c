"""Recommend movies by tastes learned from all ratings.

Spark's alternating least squares gives each user and movie a short vector whose product
predicts a rating.  Users meet movies in blocks of a few thousand, so that one matrix
product scores many pairs, and only each block's best ones are kept."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.order_stats import number_rows
from tessera.plans.ratings import attach_titles, usable
from tessera.session import run_dir

USERS_PER_BLOCK = 1000
MOVIES_PER_BLOCK = 4000


def _blocks(rows: DataFrame, number: str, size: int, *more) -> DataFrame:
    """Vectors of ``size`` consecutive numbers per row, end to end."""
    return rows.groupBy(F.floor(F.col(number) / size).alias("block")).agg(
        F.collect_list(number).alias(f"{number}s"), F.flatten(F.collect_list("features")).alias(f"{number}_features"), *more
    ).drop("block")


def _best(k: int):
    """``mapInPandas`` function: each user's ``k`` best movies of a block that they haven't rated."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                users, movies = np.asarray(row.users), np.asarray(row.movies)
                order = np.argsort(movies)
                movies = movies[order]
                tastes = np.asarray(row.user_features, "f8").reshape(len(users), -1)
                scores = tastes @ np.asarray(row.movie_features, "f8").reshape(len(movies), -1)[order].T
                seen, owner = np.asarray(row.seen), np.repeat(np.arange(len(users)), np.asarray(row.n_seen))
                at = np.minimum(np.searchsorted(movies, seen), len(movies) - 1)
                known = movies[at] == seen
                scores[owner[known], at[known]] = -np.inf
                top = np.argpartition(-scores, min(k, len(movies)) - 1, axis=1)[:, :k]
                found = np.take_along_axis(scores, top, axis=1)
                keep = found > -np.inf
                yield pd.DataFrame({"user": np.repeat(users, top.shape[1])[keep.ravel()], "movie": movies[top][keep], "score": found[keep]})

    return run


def recommend_movies(ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = 5, factors: int = 8, seed: int = 1) -> DataFrame:
    """user_id, rank, movie_id, title, predicted: up to ``k`` movies for each user, the best first.

    Candidates are movies with ``min_ratings`` usable ratings that the user hasn't rated.  Several ratings
    of one movie by one user count as their mean.  Ratings without a user or a finite value are left
    out.  Ids may be any whole numbers: the model sees consecutive ones."""
    spark, out = ratings.sparkSession, run_dir(ratings.sparkSession, "recommendations")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    given = kept(
        usable(ratings).where("user_id IS NOT NULL AND movie_id IS NOT NULL").groupBy("user_id", "movie_id")
        .agg(F.avg("rating").alias("rating"), F.count("*").alias("n")),
        "ratings",
    )
    users = number_rows(given.select("user_id").distinct(), ["user_id"]).withColumnRenamed("row_number", "user")
    found = number_rows(given.groupBy("movie_id").agg(F.sum("n").alias("n")), ["movie_id"]).withColumnRenamed("row_number", "movie")
    users, found = kept(users, "users"), kept(found, "movies")
    mean = given.agg(F.avg("rating")).first()[0] or 0.0
    pairs = kept(
        given.drop("n").join(users, "user_id").join(found, "movie_id")
        .select(F.col("user").cast("int"), F.col("movie").cast("int"), (F.col("rating") - mean).alias("rating")),
        "pairs",
    )
    if pairs.isEmpty():
        return spark.createDataFrame([], "user_id bigint, rank int, movie_id bigint, title string, predicted double")
    model = ALS(userCol="user", itemCol="movie", ratingCol="rating", rank=factors, regParam=0.05, seed=seed).fit(pairs)

    seen = pairs.groupBy("user").agg(F.collect_list("movie").alias("seen"))
    tastes = model.userFactors.withColumnRenamed("id", "user").join(seen, "user")
    user_blocks = _blocks(tastes, "user", USERS_PER_BLOCK, F.flatten(F.collect_list("seen")).alias("seen"), F.collect_list(F.size("seen")).alias("n_seen"))
    candidates = model.itemFactors.withColumnRenamed("id", "movie").join(found.where(F.col("n") >= min_ratings), "movie")
    movie_blocks = _blocks(candidates, "movie", MOVIES_PER_BLOCK)
    # Every user is scored against every candidate, block by block.
    scored = user_blocks.crossJoin(movie_blocks).mapInPandas(_best(k), "user long, movie long, score double")
    best = Window.partitionBy("user").orderBy(F.desc("score"), "movie")
    top = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    named = top.join(users, "user").join(found.select("movie", "movie_id"), "movie")
    return attach_titles(named, movies).select("user_id", "rank", "movie_id", "title", (F.col("score") + mean).alias("predicted"))
