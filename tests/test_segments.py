"""Quantile cuts and customer segments checked against brute force."""

import math

from pyspark.sql import functions as F

from tessera.operators.order_stats import approx_cuts, exact_cuts, number_rows
from tessera.plans import segments


def test_exact_cuts_match_sorting(spark):
    values = [5, 1, 1, 1, 3, 9, 2, 2, None, 7, 7, 7, 7, 4]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int").repartition(4)
    row = exact_cuts(df, "v", [0.33, 0.66, 1.0], tiebreak=["id"]).collect()[0]
    s = sorted(v for v in values if v is not None)
    n = len(s)
    assert row.n == n
    assert (row.q0, row.q1, row.q2) == tuple(s[math.ceil(p * n) - 1] for p in (0.33, 0.66, 1.0))


def test_number_rows_is_a_permutation(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(7)
    out = number_rows(df, ["k"]).collect()
    assert sorted(r.row_number for r in out) == list(range(1, 1001))
    assert all(r.row_number == r.k + 1 for r in out)


def test_approx_cuts_within_rank_error(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 37) % 1013).alias("v"))
    row = approx_cuts(df, ["v"], [0.33, 0.66]).collect()[0]
    s = sorted(r.v for r in df.collect())
    n = len(s)
    assert row.v_n == n
    for q, p in ((row.v_q0, 0.33), (row.v_q1, 0.66)):
        target = math.ceil(p * n)
        lo, hi = s.index(q) + 1, n - s[::-1].index(q)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_segment_counts_sum_to_customers(spark, root):
    from tessera.sources import read_table

    p, l = read_table(spark, root, "purchases"), read_table(spark, root, "order_lines")
    counts = segments.customer_segment_counts(p, l).collect()
    assert len(counts) <= 27
    assert sum(r.n_customers for r in counts) == segments.customer_metrics(p, l).count()
    by_country = segments.customer_segments_by_country(p, l, read_table(spark, root, "customers")).collect()
    assert sum(r.n_customers for r in by_country) == sum(r.n_customers for r in counts)


def test_approx_segments_use_admissible_cuts(spark, root):
    from tessera.sources import read_table

    p, l = read_table(spark, root, "purchases"), read_table(spark, root, "order_lines")
    cuts = {r.metric: r for r in segments.customer_value_cuts(p, l).collect()}
    metrics = segments.customer_metrics(p, l).collect()
    for metric in ("avg_order_value", "purchase_frequency"):
        s = sorted(float(getattr(m, metric)) for m in metrics if getattr(m, metric) is not None)
        n = len(s)
        assert cuts[metric].n_values == n
        for q, prob in ((cuts[metric].q33, 0.33), (cuts[metric].q66, 0.66)):
            assert q in s
            lo, hi = s.index(q) + 1, n - s[::-1].index(q)
            target = math.ceil(prob * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_edge_segments(spark):
    import datetime as dt
    from decimal import Decimal

    # Made-up orders: customers with 1, 2, 3 and 4 orders and one order without freight.
    purchases = []
    lines = []
    for c, n_orders in (("a", 1), ("b", 2), ("c", 3), ("d", 4)):
        for i in range(n_orders):
            oid = f"{c}{i}"
            purchases.append((oid, c, dt.datetime(2024, 1, 1 + i, 23, 59), None, "delivered"))
            freight = None if oid == "a0" else Decimal("1.00")
            lines.append((oid, 1, "p", "s", Decimal("10.005").quantize(Decimal("0.01")), freight, None))
    p = spark.createDataFrame(purchases, "order_id string, customer_id string, purchase_ts timestamp_ntz, carrier_ts timestamp_ntz, order_status string")
    l = spark.createDataFrame(lines, "order_id string, line_no int, product_id string, seller_id string, price decimal(18,2), freight decimal(18,2), shipping_limit_ts timestamp_ntz")
    rows = {r.customer_id: r for r in segments.customer_segments(p, l, exact=True).collect()}
    assert rows["a"].avg_order_value is None and rows["a"].value_tier == "High"
    assert [rows[c].orders_tier for c in "abcd"] == ["Low", "Mid", "Mid", "High"]
    assert rows["d"].purchase_frequency == 1.0
