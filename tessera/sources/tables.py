"""Canonical schemas of the input tables and a pruning-friendly Parquet reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "text_lines": "path string, line_no bigint, value string",
    "movies": "movie_id bigint, title string, genres string",
    "users": "user_id bigint, gender string, age int, occupation_id bigint, zip string",
    "occupations": "occupation_id bigint, occupation string",
    "customers": "customer_id string, country string",
    "products": "product_id string, category string, weight_g bigint",
    "purchases": "order_id string, customer_id string, purchase_ts timestamp_ntz, "
    "carrier_ts timestamp_ntz, order_status string",
    "order_lines": "order_id string, line_no int, product_id string, seller_id string, "
    "price decimal(18,2), freight decimal(18,2), shipping_limit_ts timestamp_ntz",
    "reviews": "review_id string, order_id string, score string, review_ts timestamp_ntz, comment string",
    "frame_lines": "seq bigint, value string",
    "image_files": "path string, modification_time timestamp_ntz, length bigint, content binary",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``.

    The declared schema avoids an inference pass; Parquet column pruning and
    filter pushdown still apply to whatever the caller selects.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter with which a file stream reads table ``name``.

    A table stored as a folder of part files is streamed as that folder.  Spark
    streams only from folders, so a single file is picked by name from ``root``.
    A missing table raises an error instead of giving an empty stream."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return (table_path(root, name), None) if status.isDirectory() else (root, f"{name}.parquet")
