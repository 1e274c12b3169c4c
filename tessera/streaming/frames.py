"""Streaming frame-line parsing and background removal."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.frames import frame_fields, with_json_object
from tessera.operators.imaging import BrightnessSegmenter, PpmCodec, SegmenterFactory
from tessera.operators.sinks import MANIFEST_SCHEMA
from tessera.plans.frames import STATUS_COLUMNS, remove_background, removed_frames, with_write_errors, write_images
from tessera.sources.tables import TABLE_SCHEMAS
from tessera.streaming.common import ensure_table, parquet_stream, read_batches, run_stream, write_batch

FRAME_SCHEMA = "seq bigint, timestamp double, frame_id bigint, filename string, data string"
FRAME_QUARANTINE_SCHEMA = "seq bigint, value string"
STATUS_SCHEMA = "seq bigint, frame_id bigint, status string, error string, output_name string"
RESULT_SCHEMA = STATUS_SCHEMA + ", filename string, image binary"
BATCH_LOG_SCHEMA = "status string, n bigint"
CAMERA_SCHEMA = (
    "frame_id bigint, filename string, status string, error string, output_name string, kept_pixels bigint, pixel_sum bigint"
)


def frame_parse_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Typed frames to ``out_dir/frames``; lines that are not one complete JSON
    object to ``out_dir/quarantine`` with their raw value."""
    frames_table, quarantine = f"{out_dir}/frames", f"{out_dir}/quarantine"
    ensure_table(spark, frames_table, FRAME_SCHEMA)
    ensure_table(spark, quarantine, FRAME_QUARANTINE_SCHEMA)
    lines = parquet_stream(spark, source, TABLE_SCHEMAS["frame_lines"], glob, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = with_json_object(batch, "value", "v").persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(parsed.where(F.col("v").isNotNull()).select("seq", *frame_fields(F.col("v"))), frames_table, batch_id)
        write_batch(parsed.where(F.col("v").isNull()).select("seq", "value"), quarantine, batch_id)
        parsed.unpersist()

    query = run_stream(lines, handle, f"{out_dir}/checkpoint", available_now=available_now)
    if available_now:
        query.awaitTermination()
    return read_batches(spark, frames_table, FRAME_SCHEMA).drop("batch_id")


def background_removal_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    segmenter_factory: SegmenterFactory = BrightnessSegmenter,
    codec=PpmCodec,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Frame lines to background-removed images and one status row per line.

    Per micro-batch: the model runs once per line and its results are written
    to ``out_dir/results``; each output name's image is written to
    ``out_dir/images`` from the largest seq, unless an earlier batch already
    wrote a larger one (``out_dir/manifest``); status rows go to
    ``out_dir/status``, which is returned, and lines per status to
    ``out_dir/batch_log``."""
    results_table, status_table, manifest = f"{out_dir}/results", f"{out_dir}/status", f"{out_dir}/manifest"
    batch_log = f"{out_dir}/batch_log"
    tables = ((results_table, RESULT_SCHEMA), (status_table, STATUS_SCHEMA), (manifest, MANIFEST_SCHEMA), (batch_log, BATCH_LOG_SCHEMA))
    for table, schema in tables:
        ensure_table(spark, table, schema)
    lines = parquet_stream(spark, source, TABLE_SCHEMAS["frame_lines"], glob, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        results = remove_background(batch, segmenter_factory, codec)
        write_batch(results, results_table, batch_id)
        written = spark.read.parquet(f"{results_table}/batch_id={batch_id}")
        previous = read_batches(spark, manifest, MANIFEST_SCHEMA, before=batch_id)
        write_batch(write_images(written, f"{out_dir}/images", previous), manifest, batch_id)
        statuses = with_write_errors(written, spark.read.parquet(f"{manifest}/batch_id={batch_id}"))
        write_batch(statuses.select(*STATUS_COLUMNS), status_table, batch_id)
        write_batch(statuses.groupBy("status").agg(F.count("*").alias("n")), batch_log, batch_id)

    query = run_stream(lines, handle, f"{out_dir}/checkpoint", available_now=available_now)
    if available_now:
        query.awaitTermination()
    return read_batches(spark, status_table, STATUS_SCHEMA).drop("batch_id")


def camera_text_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    segmenter_factory: SegmenterFactory = BrightnessSegmenter,
    codec=PpmCodec,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Raw frame lines in the text files of ``source`` to background-removed images.

    Returns the status table ``out_dir/status``, one row per line.  Images go to ``out_dir/images``; one that can't
    be segmented or written gives an 'Error' row, and the others still finish.  Text lines carry no
    number, so of frames with one output name the last micro-batch wins; no batch reads earlier ones."""
    status_table, results_table, manifest = f"{out_dir}/status", f"{out_dir}/results", f"{out_dir}/manifest"
    ensure_table(spark, status_table, CAMERA_SCHEMA)
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(F.monotonically_increasing_id().alias("seq"), "value")
        write_batch(removed_frames(lines, segmenter_factory, codec), results_table, batch_id)
        written = spark.read.parquet(f"{results_table}/batch_id={batch_id}")
        write_batch(write_images(written, f"{out_dir}/images"), manifest, batch_id)
        statuses = with_write_errors(written, spark.read.parquet(f"{manifest}/batch_id={batch_id}"))
        columns = ["frame_id", "filename", "status", "error", "output_name", "kept_pixels", "pixel_sum"]
        write_batch(statuses.select(*columns), status_table, batch_id)

    query = run_stream(reader.text(source), handle, f"{out_dir}/checkpoint", available_now=available_now)
    if available_now:
        query.awaitTermination()
    return read_batches(spark, status_table, CAMERA_SCHEMA).drop("batch_id")
