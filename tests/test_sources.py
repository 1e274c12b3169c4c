"""Readers: raw text files with line numbers, shop CSV exports, UTC years."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.numeric import half_up_ratio, local_year, utc_year
from tessera.sources import read_shop_export, read_text_lines


def test_text_lines_are_numbered_across_splits(spark, scratch):
    import os

    os.makedirs(f"{scratch}/ratings")
    # Made-up rating files with CRs and blank lines, read in small splits.
    expected = []
    for f in range(2):
        path = f"{scratch}/ratings/r{f}.txt"
        lines = [f"{i}::{f}::3.5::{i}\r" if i % 7 else "" for i in range(1, 3001)]
        with open(path, "w", newline="") as fh:
            fh.write("\n".join(lines))
        expected += [(f"ratings/r{f}.txt", i + 1, v) for i, v in enumerate(lines)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = read_text_lines(spark, f"{scratch}/ratings", base=scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_shop_export_selects_by_header(spark, scratch):
    path = f"{scratch}/Order_Items.csv"
    # Made-up export with an extra column, an empty freight and a non-numeric price.
    with open(path, "w") as fh:
        fh.write("Extra;Order_ID;Price;Freight_Value;Seller_ID;Product_ID;Shipping_Limit_Date\n")
        fh.write("x;o1;10.50;;s1;p1;2024-01-01 10:00:00\n")
        fh.write("y;o2;abc;1.25;;p2;\n")
    rows = read_shop_export(spark, path, "order_lines").collect()
    assert rows[0].order_id == "o1" and str(rows[0].price) == "10.50" and rows[0].freight is None
    assert rows[0].shipping_limit_ts == dt.datetime(2024, 1, 1, 10)
    assert rows[1].price is None and str(rows[1].freight) == "1.25" and rows[1].line_no is None


def test_utc_year_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(946684799,), (946684800,), (-1,)], "ts bigint")
        assert [r.y for r in df.select(utc_year(F.col("ts")).alias("y")).collect()] == [1999, 2000, 1969]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([("1.00", 3), ("0.05", 2), ("-0.05", 2), ("2.675", 1)], "a string, b bigint")
    out = df.select(half_up_ratio(F.col("a").cast("decimal(10,3)"), F.col("b"), 2, "decimal(20,3)").alias("r")).collect()
    assert [str(r.r) for r in out] == ["0.33", "0.03", "-0.03", "2.68"]


def test_local_year_uses_the_given_zone(spark):
    df = spark.createDataFrame([(946684800,), (946684799,), (978307200 + 3600 * 10,)], "ts bigint")
    ny = [r.y for r in df.select(local_year(F.col("ts"), "America/New_York").alias("y")).collect()]
    tokyo = [r.y for r in df.select(local_year(F.col("ts"), "Asia/Tokyo").alias("y")).collect()]
    assert ny == [1999, 1999, 2001]
    assert tokyo == [2000, 2000, 2001]


def test_half_up_ratio_matches_decimal_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(3)
    rows = []
    for _ in range(2000):
        num = Decimal(rng.randint(-10**9, 10**9)).scaleb(-2)
        den = rng.choice([1, 2, 3, 7, 8, 40, 200, rng.randint(1, 10**6)])
        rows.append((str(num), den))
    df = spark.createDataFrame(rows, "a string, b bigint")
    got = [str(r.r) for r in df.select(half_up_ratio(F.col("a").cast("decimal(20,2)"), F.col("b"), 2).alias("r")).collect()]
    want = [str((Decimal(a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for a, b in rows]
    assert got == want
