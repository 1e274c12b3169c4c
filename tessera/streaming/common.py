"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def parquet_stream(
    spark: SparkSession, folder: str, schema: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only
    those whose name matches ``glob``)."""
    reader = spark.readStream.format("parquet").schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch to its own partition folder.  Overwrite replaces only
    a previous attempt of the same batch (written by this job), which is what
    makes a replayed batch leave no duplicates."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def ensure_table(spark: SparkSession, table: str, schema: str) -> None:
    """Create the table folder (an empty partition) so readers work before the
    first micro-batch."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{table}/batch_id=-1")


def read_batches(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """All micro-batches written to ``table`` (those before ``before`` if given)."""
    df = spark.read.schema(f"{schema}, batch_id bigint").parquet(table)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def run_stream(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    persist_batches: bool = False,
) -> StreamingQuery:
    """Start ``foreachBatch(handle_batch)`` with a checkpoint.  Empty micro-batches
    are skipped.  ``available_now`` processes what is there and stops.

    ``persist_batches`` keeps each micro-batch while it is checked and handled,
    so a stateful aggregation is not run twice; streams of raw rows leave it
    off, since the emptiness check then reads a single row."""

    def guarded(batch: DataFrame, batch_id: int) -> None:
        if persist_batches:
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not batch.isEmpty():
                handle_batch(batch, batch_id)
        finally:
            if persist_batches:
                batch.unpersist()

    writer = stream.writeStream.foreachBatch(guarded).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket as a stream (``value`` column), as a camera
    sender produces them.  Not replayable, so restarts can lose lines; prefer a
    file or message-queue source for production."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
