"""Streaming rating ingest and per-movie running statistics."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.selection import rows_where
from tessera.plans.ingest import ACCEPTED_COLUMNS, RATING_PREFIX, REJECT_REASONS, rating_line_outcomes
from tessera.plans.ratings import attach_titles, usable
from tessera.sources.tables import TABLE_SCHEMAS
from tessera.sources.text import number_lines, text_file_stream
from tessera.streaming.common import ensure_table, parquet_stream, read_batches, run_stream, write_batch

TYPED_SCHEMA = "path string, line_no bigint, user_id bigint, movie_id bigint, rating double, ts bigint"
QUARANTINE_SCHEMA = "path string, line_no bigint, value string, reason string"
MOVIE_TOTALS_SCHEMA = "movie_id bigint, title string, rating_sum double, n_ratings bigint"


def _ingest_batches(typed_table: str, quarantine: str, to_lines=lambda batch: batch):
    """foreachBatch handler: accepted rows to ``typed_table``, rejected lines with
    their reason to ``quarantine``; the outcomes are computed once per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        outcomes = rating_line_outcomes(to_lines(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(rows_where(outcomes, F.col("outcome") == "ok", ACCEPTED_COLUMNS), typed_table, batch_id)
        rejected = outcomes.withColumnRenamed("outcome", "reason")
        write_batch(rows_where(rejected, F.col("reason").isin(*REJECT_REASONS), ["path", "line_no", "value", "reason"]), quarantine, batch_id)
        outcomes.unpersist()

    return handle


def rating_lines_stream_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Ingest rating lines (``path, line_no, value`` files) as they arrive.

    Accepted rows go to ``out_dir/ratings``, rejected lines with their reason
    to ``out_dir/quarantine``; ignored lines go nowhere.  Returns the typed
    table once the stream has processed the available input."""
    typed_table, quarantine = f"{out_dir}/ratings", f"{out_dir}/quarantine"
    ensure_table(spark, typed_table, TYPED_SCHEMA)
    ensure_table(spark, quarantine, QUARANTINE_SCHEMA)
    lines = parquet_stream(spark, source, TABLE_SCHEMAS["text_lines"], glob, max_files_per_trigger)
    lines = lines.where(F.col("path").startswith(RATING_PREFIX))
    handle = _ingest_batches(typed_table, quarantine)
    query = run_stream(lines, handle, f"{out_dir}/checkpoint", available_now=available_now)
    if available_now:
        query.awaitTermination()
    return read_batches(spark, typed_table, TYPED_SCHEMA).drop("batch_id")


def rating_files_stream_ingest(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    base: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """As :func:`rating_lines_stream_ingest`, but for raw rating text files
    arriving in ``folder``; paths are made relative to ``base`` (so they start
    with ``ratings/``) and lines are numbered within each file."""
    typed_table, quarantine = f"{out_dir}/ratings", f"{out_dir}/quarantine"
    ensure_table(spark, typed_table, TYPED_SCHEMA)
    ensure_table(spark, quarantine, QUARANTINE_SCHEMA)
    raw = text_file_stream(spark, folder, max_files_per_trigger)
    handle = _ingest_batches(typed_table, quarantine, lambda batch: number_lines(batch, base))
    query = run_stream(raw, handle, f"{out_dir}/checkpoint", available_now=available_now)
    if available_now:
        query.awaitTermination()
    return read_batches(spark, typed_table, TYPED_SCHEMA).drop("batch_id")


def latest_movie_totals(spark: SparkSession, table: str) -> DataFrame:
    """The newest running totals per movie from the per-batch updates."""
    updates = read_batches(spark, table, MOVIE_TOTALS_SCHEMA)
    latest = updates.groupBy("movie_id").agg(
        F.max_by(F.struct("title", "rating_sum", "n_ratings"), F.col("batch_id")).alias("t")
    )
    return latest.select(
        "movie_id", "t.title", (F.col("t.rating_sum") / F.col("t.n_ratings")).alias("avg_rating"), F.col("t.n_ratings").alias("n_ratings")
    )


def movie_stats_stream(
    spark: SparkSession,
    source: str,
    movies: DataFrame,
    out_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Per-movie mean and count kept up to date while ratings arrive.

    Running sums and counts live in the streaming state store (in the
    checkpoint); each micro-batch writes the movies it changed, with titles
    from the static ``movies`` table, to ``out_dir/movie_totals``.  The result
    is the newest row per movie."""
    table = f"{out_dir}/movie_totals"
    ensure_table(spark, table, MOVIE_TOTALS_SCHEMA)
    ratings = parquet_stream(spark, source, TABLE_SCHEMAS["ratings"], glob, max_files_per_trigger)
    totals = usable(ratings).groupBy("movie_id").agg(F.sum("rating").alias("rating_sum"), F.count("*").alias("n_ratings"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = attach_titles(batch, movies).select("movie_id", "title", "rating_sum", "n_ratings")
        write_batch(changed, table, batch_id)

    query = run_stream(
        totals, handle, f"{out_dir}/checkpoint", output_mode="update", available_now=available_now, persist_batches=True
    )
    if available_now:
        query.awaitTermination()
    return latest_movie_totals(spark, table)
