"""Image folders as rows of file bytes (Spark's ``binaryFile`` source)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.text import relative_path

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _empty_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stat listed files on the executors and keep those of length zero."""
    from pyarrow import fs

    for pdf in batches:
        rows = []
        for path in pdf["path"]:
            filesystem, inner = fs.FileSystem.from_uri(path if "://" in path else path.replace("file:", "file://", 1))
            info = filesystem.get_file_info(inner)
            if info.type == fs.FileType.File and info.size == 0:
                rows.append((path, info.mtime, 0, b""))
        yield pd.DataFrame(rows, columns=["path", "modificationTime", "length", "content"])


def read_image_folder(spark: SparkSession, folder: str, base: str | None = None, include_empty: bool = True) -> DataFrame:
    """``path, modification_time, length, content`` for every file under ``folder``.

    Spark's file scan produces no row for a zero-length file; with
    ``include_empty`` those files are found from the scan's own file listing
    (an anti-join on paths, which reads no content) and stat'ed on the
    executors.  Filtering by extension happens in the plans, so unreadable or
    foreign files are still listed and can be reported."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    rows = df.select("path", "modificationTime", "length", "content")
    if include_empty:
        listed = spark.createDataFrame([(p,) for p in df.inputFiles()], "path string")
        unscanned = listed.join(df.select("path"), "path", "left_anti")
        rows = rows.unionByName(unscanned.mapInPandas(_empty_files, _FILE_SCHEMA))
    path = F.col("path")
    if base is not None:
        path = relative_path(path, base)
    return rows.select(
        path.alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )
