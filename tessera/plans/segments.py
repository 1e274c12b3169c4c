"""Customer metrics and Low/Mid/High segments.

Metrics per customer: distinct orders, mean order value, first and last
purchase, active days and purchase frequency.  Segments cut order count at
fixed bounds (1 order Low, 2-3 Mid, else High) and mean order value and
frequency at their 0.33 and 0.66 quantiles over all customers.  The cuts are a
one-row aggregate joined to every customer (a bounded broadcast), so all rows
share one pair of cuts per metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import half_up_ratio
from tessera.operators.order_stats import approx_cuts, exact_cuts, tier
from tessera.plans.shop import order_values
from tessera.session import work_dir

CUT_PROBS = (0.33, 0.66)
SEGMENT_METRICS = ("avg_order_value", "purchase_frequency")


def customer_metrics(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per customer with at least one order that has lines."""
    values = order_values(lines).select("order_id", "order_value")
    joined = purchases.select("order_id", "customer_id", "purchase_ts").join(values, "order_id")
    per_customer = joined.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("order_value").alias("value_sum"),
        F.count("order_value").alias("value_cnt"),
        F.min("purchase_ts").alias("first_purchase"),
        F.max("purchase_ts").alias("last_purchase"),
    )
    active = (F.datediff(F.to_date("last_purchase"), F.to_date("first_purchase")) + 1).cast("int")
    return per_customer.select(
        "customer_id",
        "total_orders",
        half_up_ratio(F.col("value_sum"), F.col("value_cnt"), 2).alias("avg_order_value"),
        "first_purchase",
        "last_purchase",
        active.alias("active_days"),
        half_up_ratio(F.col("total_orders"), active, 6, "decimal(20,0)").cast("double").alias("purchase_frequency"),
    )


def segment_cuts(metrics: DataFrame, exact: bool, accuracy: int) -> DataFrame:
    """One row with value_q33, value_q66, freq_q33, freq_q66 and the value counts.

    Approximate cuts for both metrics come from one aggregate (one pass over
    the metrics); exact cuts run one distributed order statistic per metric."""
    prefixes = dict(zip(SEGMENT_METRICS, ("value", "freq")))
    if not exact:
        row = approx_cuts(metrics, list(SEGMENT_METRICS), CUT_PROBS, accuracy)
        return row.select(*[
            col for metric, prefix in prefixes.items() for col in (
                F.col(f"{metric}_n").alias(f"{prefix}_n"),
                F.col(f"{metric}_q0").alias(f"{prefix}_q33"),
                F.col(f"{metric}_q1").alias(f"{prefix}_q66"),
            )
        ])
    parts = []
    for metric, prefix in prefixes.items():
        c = exact_cuts(metrics, metric, CUT_PROBS, tiebreak=["customer_id"])
        parts.append(c.select(F.col("n").alias(f"{prefix}_n"), F.col("q0").alias(f"{prefix}_q33"), F.col("q1").alias(f"{prefix}_q66")))
    return parts[0].crossJoin(parts[1])


def stored_metrics(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Customer metrics computed once and checkpointed to the shared checkpoint
    folder, so the cuts and the labels read the same rows without running the
    purchases x order lines plan twice."""
    work_dir(purchases.sparkSession)
    return customer_metrics(purchases, lines).checkpoint(eager=True)


def customer_value_cuts(purchases: DataFrame, lines: DataFrame, exact: bool = False, accuracy: int = 1000) -> DataFrame:
    """Two rows (one per metric): q33, q66 and the number of non-NULL values."""
    cuts = segment_cuts(customer_metrics(purchases, lines), exact, accuracy)  # one aggregate: no second pass
    rows = F.array(
        F.struct(F.lit("avg_order_value").alias("metric"), F.col("value_q33").cast("double").alias("q33"),
                 F.col("value_q66").cast("double").alias("q66"), F.col("value_n").alias("n_values")),
        F.struct(F.lit("purchase_frequency").alias("metric"), F.col("freq_q33").cast("double").alias("q33"),
                 F.col("freq_q66").cast("double").alias("q66"), F.col("freq_n").alias("n_values")),
    )
    return cuts.select(F.explode(rows).alias("r")).select("r.*")


def segment_customers(metrics: DataFrame, cuts: DataFrame) -> DataFrame:
    """Label metrics rows with the three tiers and the combined group."""
    n = F.col("total_orders")
    orders_tier = F.when(n == 1, "Low").when(n.between(2, 3), "Mid").otherwise("High")
    labelled = metrics.crossJoin(F.broadcast(cuts)).select(
        "customer_id",
        "total_orders",
        "avg_order_value",
        "purchase_frequency",
        orders_tier.alias("orders_tier"),
        tier(F.col("avg_order_value"), F.col("value_q33"), F.col("value_q66")).alias("value_tier"),
        tier(F.col("purchase_frequency"), F.col("freq_q33"), F.col("freq_q66")).alias("frequency_tier"),
    )
    return labelled.withColumn("customer_group", F.concat_ws("-", "orders_tier", "value_tier", "frequency_tier"))


def customer_segments(purchases: DataFrame, lines: DataFrame, exact: bool = False, accuracy: int = 1000) -> DataFrame:
    """Segments with approximate cuts (``exact=True``: discrete percentiles)."""
    metrics = stored_metrics(purchases, lines)
    return segment_customers(metrics, segment_cuts(metrics, exact, accuracy))


def customer_segments_exact(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    return customer_segments(purchases, lines, exact=True)


def customer_segment_counts(purchases: DataFrame, lines: DataFrame, exact: bool = False) -> DataFrame:
    """Customers per combined segment label, largest first."""
    return (
        customer_segments(purchases, lines, exact)
        .groupBy("customer_group")
        .agg(F.count("*").alias("n_customers"))
        .orderBy(F.desc("n_customers"), F.asc("customer_group"))
    )


def customer_segments_by_country(purchases: DataFrame, lines: DataFrame, customers: DataFrame, exact: bool = False) -> DataFrame:
    """Customers per (country, segment label); cuts are global, not per country."""
    seg = customer_segments(purchases, lines, exact).select("customer_id", "customer_group")
    per_group = seg.join(customers.select("customer_id", "country"), "customer_id", "left")
    return per_group.groupBy("country", "customer_group").agg(F.count("*").alias("n_customers"))


# Checking SQL (DuckDB) ------------------------------------------------------------
# Half-up rounding is done in integers: round(a / b) = (2a + b) // (2b) for a >= 0.

CUSTOMER_METRICS_SQL = """
WITH ov AS (
  SELECT order_id, sum(price + freight) AS order_value FROM order_lines GROUP BY order_id
), j AS (
  SELECT p.customer_id, p.order_id, p.purchase_ts, ov.order_value
  FROM purchases p JOIN ov ON ov.order_id = p.order_id
), c AS (
  SELECT customer_id, count(DISTINCT order_id) AS total_orders,
         CAST(sum(order_value) * 100 AS HUGEINT) AS s100, count(order_value) AS k,
         min(purchase_ts) AS first_purchase, max(purchase_ts) AS last_purchase,
         CAST(date_diff('day', CAST(min(purchase_ts) AS DATE), CAST(max(purchase_ts) AS DATE)) + 1 AS INTEGER) AS active_days
  FROM j GROUP BY customer_id
)
SELECT customer_id, total_orders,
       CASE WHEN k > 0 THEN CAST(CAST((2 * s100 + k) // (2 * k) AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2)) END AS avg_order_value,
       first_purchase, last_purchase, active_days,
       CAST((2 * CAST(total_orders AS HUGEINT) * 1000000 + active_days) // (2 * active_days) AS DOUBLE) / 1000000 AS purchase_frequency
FROM c
"""

CUSTOMER_SEGMENTS_EXACT_SQL = f"""
WITH m AS ({CUSTOMER_METRICS_SQL}),
v AS (SELECT avg_order_value AS x, row_number() OVER (ORDER BY avg_order_value) AS rn, count(*) OVER () AS n
      FROM m WHERE avg_order_value IS NOT NULL),
f AS (SELECT purchase_frequency AS x, row_number() OVER (ORDER BY purchase_frequency) AS rn, count(*) OVER () AS n
      FROM m WHERE purchase_frequency IS NOT NULL),
cuts AS (SELECT (SELECT x FROM v WHERE rn = ceil(0.33 * n)) AS v33, (SELECT x FROM v WHERE rn = ceil(0.66 * n)) AS v66,
                (SELECT x FROM f WHERE rn = ceil(0.33 * n)) AS f33, (SELECT x FROM f WHERE rn = ceil(0.66 * n)) AS f66),
t AS (
  SELECT m.customer_id, m.total_orders, m.avg_order_value, m.purchase_frequency,
         CASE WHEN m.total_orders = 1 THEN 'Low' WHEN m.total_orders BETWEEN 2 AND 3 THEN 'Mid' ELSE 'High' END AS orders_tier,
         CASE WHEN m.avg_order_value <= cuts.v33 THEN 'Low' WHEN m.avg_order_value <= cuts.v66 THEN 'Mid' ELSE 'High' END AS value_tier,
         CASE WHEN m.purchase_frequency <= cuts.f33 THEN 'Low' WHEN m.purchase_frequency <= cuts.f66 THEN 'Mid' ELSE 'High' END AS frequency_tier
  FROM m CROSS JOIN cuts)
SELECT *, orders_tier || '-' || value_tier || '-' || frequency_tier AS customer_group FROM t
"""
