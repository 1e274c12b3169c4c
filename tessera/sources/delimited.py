"""Delimited text files whose quoted cells may hold line breaks, read by many tasks.

Files are read line by line, so a large one splits as any text does.  A line belongs to a
cell that an earlier line opened when the number of lines before it with an odd count of
quotes is odd.  That number comes from a count per split and one inside the split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.text import raw_text

QUOTE = '"'


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """file, line_no (of the first line) and record (the whole text) of each record under ``path``."""
    odd = (F.length("value") - F.length(F.replace("value", F.lit(QUOTE)))) % 2
    lines = raw_text(spark.read.option("recursiveFileLookup", "true"), path).select(
        "file", "block", "value", odd.alias("odd"), F.monotonically_increasing_id().alias("rid")
    )
    by_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "block").agg(F.min("rid").alias("first"), F.count("*").alias("n"), F.sum("odd").alias("n_odd")).select(
        "file", "block", "first", F.coalesce(F.sum("n").over(by_file), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum("n_odd").over(by_file), F.lit(0)).alias("odd_before"),
    )
    in_split = Window.partitionBy("file", "block").orderBy("rid").rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.withColumn("odd_here", F.coalesce(F.sum("odd").over(in_split), F.lit(0))).join(splits, ["file", "block"]).select(
        "file", (F.col("lines_before") + F.col("rid") - F.col("first") + 1).alias("line_no"), "value",
        (F.col("odd_before") + F.col("odd_here")).alias("before"), "odd",
    )
    alone = (F.col("before") % 2 == 0) & (F.col("odd") == 0)
    parts = placed.where(~alone).groupBy("file", F.floor(F.col("before") / 2).alias("nth")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("lines")
    )
    joined = parts.select("file", F.get("lines", 0)["line_no"].alias("line_no"), F.array_join("lines.value", "\n").alias("record"))
    records = placed.where(alone).select("file", "line_no", F.col("value").alias("record")).unionByName(joined)
    # A CR before the line feed that ends a record is part of the line end.
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def cells(record: Column, sep: str = ";") -> Column:
    """The cells of a record as texts, without quotes around them and with doubled quotes undone."""
    found = F.regexp_extract_all(F.concat(F.lit(sep), record), F.lit(rf'\Q{sep}\E("(?:[^"]++|"")*+"|[^\Q{sep}\E]*+)'), 1)
    plain = lambda c: F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit(QUOTE))
    return F.transform(found, lambda c: F.when(c.startswith(QUOTE), plain(c)).otherwise(c))


def read_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The files under ``path`` with a column of text for each name in their header.

    All files need the same header; an empty file folder or different headers are an error.
    Missing cells at the end of a record are NULL."""
    records = read_records(spark, path)
    headers = [r[0] for r in records.where("line_no = 1").select(F.replace("record", F.lit("\ufeff"))).distinct().limit(2).collect()]
    if len(headers) != 1:
        raise ValueError(f"{path} has {'no header' if not headers else 'files with different headers'}")
    names = [n.strip() for n in spark.range(1).select(cells(F.lit(headers[0]), sep)).first()[0]]
    if len(set(names)) < len(names):
        raise ValueError(f"{path} names a column twice")
    rows = records.where("line_no > 1 AND record <> ''").select(cells(F.col("record"), sep).alias("cells"))
    return rows.select(*[F.get("cells", i).alias(name) for i, name in enumerate(names)])
