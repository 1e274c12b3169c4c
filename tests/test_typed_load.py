"""Delimited files with quoted line breaks, and types inferred from all values.  All rows are made up."""

import csv
import io
import os
import random

import pytest

from tessera.plans import typed_load
from tessera.sources.delimited import read_delimited
from tessera.sources.text import raw_text


def write(path, rows, end="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    out = io.StringIO()
    csv.writer(out, delimiter=";", lineterminator=end).writerows(rows)
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(out.getvalue())


def test_quoted_line_breaks_across_many_splits(spark, scratch):
    rng = random.Random(5)
    parts = ["a", "é日", '"', '""', ";", "\n", "\r\n", "\n\n", " ", "x;y"]
    rows = [[str(i), "".join(rng.choices(parts, k=rng.randint(0, 9))), rng.choice(["", "7"])] for i in range(2000)]
    write(f"{scratch}/in/a.csv", [["id", "text", "n"], *rows[:1500]])
    write(f"{scratch}/in/b.csv", [["id", "text", "n"], *rows[1500:]], end="\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert raw_text(spark.read, f"{scratch}/in").rdd.getNumPartitions() > 4
        found = read_delimited(spark, f"{scratch}/in").collect()
        assert sorted([list(r) for r in found], key=lambda r: int(r[0])) == rows
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_types_fit_all_values(spark):
    columns = {
        "whole": [" 1", "-20 ", "+3", ""], "number": ["1", "2.50", ".5", "-7."], "time": ["2024-02-29 00:00:00", None, "2024-01-01 10:00:00.25", ""],
        "no_date": ["2024-02-30 00:00:00"] * 4, "text": ["1", "2", "x;", " "], "none": [None, "", None, ""], "long": ["9" * 30] * 4, "dot": ["."] * 4,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    found = typed_load.infer_columns(df)
    assert {c: f["inferred_type"] for c, f in found.items()} == {
        "whole": "whole", "number": "number", "time": "time", "no_date": "text", "text": "text", "none": "text", "long": "whole", "dot": "text"}
    assert (found["number"]["spark_type"], found["long"]["spark_type"]) == ("decimal(3,2)", "decimal(30,0)")
    assert (found["text"]["n_chars"], found["time"]["n_filled"], found["none"]["n_rows"]) == (5, 2, 4)


def exports(scratch, drop=None):
    folders = {}
    for table in typed_load.SHOP_TABLES:
        names = [n for n in typed_load.canonical_types(table) if n != drop][::-1] + ["extra"]
        write(f"{scratch}/{table}/0.csv", [names, *[[f" {i}" for _ in names] for i in range(3)]])
        folders[table] = f"{scratch}/{table}"
    return folders


def test_typed_tables_are_written(spark, scratch):
    found = typed_load.load_shop_exports(spark, exports(scratch), f"{scratch}/out").collect()
    assert {(r.inferred_type, r.n_rows, r.n_filled, r.n_chars) for r in found} == {("whole", 3, 3, None)}
    assert sorted(r.price for r in spark.read.parquet(f"{scratch}/out/order_lines").collect()) == [0, 1, 2]


def test_a_missing_column_fails(spark, scratch):
    with pytest.raises(ValueError, match="seller_id"):
        typed_load.load_shop_exports(spark, exports(scratch, drop="seller_id"), f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")
