"""Load text columns into typed tables, each type inferred from all values of its column.

The inference is one aggregate: every column keeps the flags and lengths that decide its
type, and these merge across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import trim_space
from tessera.sources.delimited import read_delimited
from tessera.sources.shop_csv import canonical_types

WHOLE = r"\A[+-]?([0-9]+)\z"
NUMBER = r"\A[+-]?([0-9]*)(?:[.]([0-9]*))?\z"
TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z"
SHOP_TABLES = ("customers", "products", "purchases", "order_lines", "reviews")


def _facts(name: str) -> Column:
    """What the values of a column have in common; NULL and empty ones count as missing."""
    raw = F.col(f"`{name}`")
    filled, value = raw != "", trim_space(raw)
    every = lambda fits: F.coalesce(F.min(F.when(filled, fits)), F.lit(False))
    return F.struct(
        F.count("*").alias("n_rows"),
        F.count_if(filled).alias("n_filled"),
        every(value.rlike(WHOLE)).alias("whole"),
        every(value.rlike(NUMBER) & value.rlike("[0-9]")).alias("number"),
        every(value.rlike(TIME) & value.try_cast("timestamp_ntz").isNotNull()).alias("time"),
        F.coalesce(F.sum(F.length(raw)), F.lit(0)).alias("n_chars"),
        F.max(F.length(F.regexp_extract(value, NUMBER, 1))).alias("digits"),
        F.max(F.length(F.regexp_extract(value, NUMBER, 2))).alias("decimals"),
    ).alias(name)


def infer_columns(df: DataFrame) -> dict[str, dict]:
    """For each text column of ``df``: inferred_type ('whole', 'number', 'time' or 'text'), the Spark type
    that holds all its values exactly, n_rows, n_filled and n_chars.  White space around a value
    doesn't count for its type."""
    found = df.agg(*[_facts(c) for c in df.columns]).first()  # one row
    out = {}
    for name, facts in found.asDict(recursive=True).items():
        kind = next((k for k in ("whole", "number", "time") if facts[k]), "text")
        digits, decimals = facts["digits"] or 0, facts["decimals"] or 0
        exact = f"decimal({max(digits + decimals, 1)},{decimals})" if digits + decimals <= 38 else "string"
        spark_type = {"whole": "bigint" if digits <= 18 else exact, "number": exact, "time": "timestamp_ntz", "text": "string"}[kind]
        out[name] = facts | {"inferred_type": kind, "spark_type": spark_type}
    return out


def load_shop_exports(spark: SparkSession, folders: dict[str, str], out_dir: str, sep: str = ";") -> DataFrame:
    """Write each shop table's export as a typed table ``out_dir/<table>`` and describe the columns.

    ``folders`` says where the files of each table lie.  A header without a column that the shop jobs
    need fails the load before anything typed is written; columns may come in any order, and more
    may follow.  Returns table_name, column_name, inferred_type, n_rows, n_filled and n_chars (text columns only)."""
    texts = {}
    for table in SHOP_TABLES:
        raw = read_delimited(spark, folders[table], sep)
        if missing := sorted(canonical_types(table).keys() - set(raw.columns)):
            raise ValueError(f"{folders[table]} has no column {', '.join(missing)}")
        texts[table] = raw
    rows = []
    for table, raw in texts.items():
        # The parsed cells are needed twice: for the types, then for the table.
        raw.write.parquet(f"{out_dir}/cells/{table}")
        raw = spark.read.parquet(f"{out_dir}/cells/{table}")
        columns = infer_columns(raw)
        typed = lambda name, kind: F.col(f"`{name}`") if kind == "string" else trim_space(F.col(f"`{name}`")).try_cast(kind)
        raw.select(*[typed(name, c["spark_type"]).alias(name) for name, c in columns.items()]).write.parquet(f"{out_dir}/{table}")
        rows += [
            (table, name, c["inferred_type"], c["n_rows"], c["n_filled"], c["n_chars"] if c["inferred_type"] == "text" else None)
            for name, c in columns.items()
        ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, inferred_type string, n_rows bigint, n_filled bigint, n_chars bigint"
    )
