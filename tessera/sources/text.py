"""Raw delimited text files as ``(path, line_no, value)`` rows.

Line numbers are assigned without funnelling a file through one task: every
input split is numbered locally, split sizes are summed per file (a table with
one row per split), and each line adds its split's offset.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def raw_text(reader, paths) -> DataFrame:
    """Lines with the file, split start and a row id (batch or streaming reader)."""
    return (
        reader.option("lineSep", "\n")
        .format("text")
        .load(paths)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            "value",
        )
    )


def relative_path(file: Column, base: str) -> Column:
    """``file`` below the folder ``base``, whose whole path is stripped."""
    folder = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", base).strip("/")
    return F.regexp_extract(file, f"^.*?/{re.escape(folder)}/(.*)$", 1)


def number_lines(raw: DataFrame, base: str | None = None) -> DataFrame:
    """``path, line_no, value`` from rows of ``file, block, value``.

    Each split is numbered locally with a row id, split sizes are summed per
    file (one row per split), and each line adds its split's offset."""
    raw = raw.withColumn("rid", F.monotonically_increasing_id())
    splits = raw.groupBy("file", "block").agg(F.min("rid").alias("first_rid"), F.count("*").alias("n"))
    by_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(by_file), F.lit(0)))
    lines = raw.join(splits.drop("n"), ["file", "block"]).select(
        "file",
        (F.col("offset") + F.col("rid") - F.col("first_rid") + 1).alias("line_no"),
        "value",
    )
    path = F.col("file") if base is None else relative_path(F.col("file"), base)
    return lines.select(path.alias("path"), "line_no", "value")


def read_text_lines(spark: SparkSession, paths: str | Sequence[str], base: str | None = None) -> DataFrame:
    """Read text files into ``path string, line_no bigint, value string``.

    ``value`` is the line without its LF; a CR before it is kept, as in the
    files.  ``path`` is made relative to the folder ``base`` when given, so a
    folder tree ``ratings/…, movies/…`` keeps those prefixes."""
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.option("recursiveFileLookup", "true")
    return number_lines(raw_text(reader, list(paths)), base)


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``file, block, value`` rows for text files arriving in ``folder``.

    Each micro-batch holds whole files, so :func:`number_lines` applied to a
    micro-batch gives exact line numbers."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return raw_text(reader, folder)
