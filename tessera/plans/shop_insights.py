"""What the shop's orders and reviews say about its customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.shop import score_value

# Products of an order that meet in one group; larger orders are dealt over several.
PRODUCTS_PER_GROUP = 100
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def customer_retention(purchases: DataFrame) -> DataFrame:
    """cohort_month, months_since, n_customers, retention.

    A cohort is the customers whose first purchase fell in one month.  Every cohort has a row
    for each month up to the table's latest one, also where nobody came back."""
    month = 12 * F.year("purchase_ts") + F.month("purchase_ts") - 1
    customers = purchases.groupBy("customer_id").agg(F.min(month).alias("cohort"), F.collect_set(month).alias("months"))
    active = (
        customers.select("cohort", F.explode("months").alias("month"))
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.count("*").alias("n"))
    )
    latest = purchases.agg(F.max(month).alias("latest"))  # one row
    cohorts = active.where("months_since = 0").select("cohort", F.col("n").alias("size"))
    grid = cohorts.crossJoin(F.broadcast(latest)).select(
        "cohort", "size", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("cohort"))).alias("months_since")
    )
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return grid.join(active, ["cohort", "months_since"], "left").select(
        F.make_date((F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_since", n.alias("n_customers"), (n / F.col("size")).alias("retention"),
    )


def order_groups(held: DataFrame) -> DataFrame:
    """low, high, products: groups of an order's products in which each pair meets once.

    The products of a large order are dealt into parts, and each two parts (low and high) have a
    group of their own, so no task forms all pairs of an order."""
    large = held.groupBy("order_id").agg(F.count("*").alias("n")).where(F.col("n") > PRODUCTS_PER_GROUP)
    parts = F.coalesce(F.ceil(F.col("n") / (PRODUCTS_PER_GROUP // 2)), F.lit(1)).cast("int")
    dealt = held.join(large, "order_id", "left").select(
        "order_id", "product_id", parts.alias("parts"), F.pmod(F.xxhash64("product_id"), parts).cast("int").alias("part")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    return dealt.select("order_id", "product_id", "part", other).groupBy(
        "order_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    ).agg(F.collect_list(F.struct("product_id", "part")).alias("products"))


def products_bought_together(order_lines: DataFrame) -> DataFrame:
    """product_a, product_b (the greater id), n_orders and lift for products that share an order.

    lift says how many times more orders hold both than if products were bought independently."""
    held = order_lines.select("order_id", "product_id").distinct()
    pairs = order_groups(held).select("low", "high", "products", F.explode("products").alias("a")).select(
        "low", "high", "a", F.explode("products").alias("b")
    ).where("a.product_id < b.product_id AND (low = high OR a.part <> b.part)")
    counted = pairs.groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b")).agg(
        F.count("*").alias("n_orders")
    )
    orders = held.groupBy("product_id").agg(F.count("*").cast("double").alias("orders"))
    total = held.agg(F.count_distinct("order_id").alias("total"))  # one row
    return (
        counted.join(orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("with_a")), "product_a")
        .join(orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("with_b")), "product_b")
        .crossJoin(F.broadcast(total))
        .select("product_a", "product_b", "n_orders", (F.col("n_orders") * F.col("total") / (F.col("with_a") * F.col("with_b"))).alias("lift"))
    )


def complaint_words(reviews: DataFrame) -> DataFrame:
    """word, low_reviews, high_reviews, lift: what sets bad reviews (score 1 or 2) apart from good ones (4 or 5).

    Words are runs of letters, marks and digits of any script in lower case.  lift is the
    share of bad reviews among those with the word, over their share among all."""
    score = score_value(F.col("score"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("comment", F.lit(WORD), 0), F.lower))
    low = F.when(score.isin(1, 2), True).when(score.isin(4, 5), False)
    said = reviews.select(low.alias("low"), words.alias("words")).where("low IS NOT NULL AND size(words) > 0")
    counts = said.select("low", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("high_reviews")
    )
    share = said.agg(F.nullif(F.avg(F.col("low").cast("int")), F.lit(0.0)).alias("share"))  # one row
    lift = F.col("low_reviews") / (F.col("low_reviews") + F.col("high_reviews")) / F.col("share")
    return counts.crossJoin(F.broadcast(share)).select("word", "low_reviews", "high_reviews", lift.alias("lift"))


# Checking SQL (DuckDB) over the tables as views ---------------------------------

CUSTOMER_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', purchase_ts) AS DATE) AS m FROM purchases),
c AS (SELECT customer_id, min(m) AS cohort FROM p GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort),
g AS (SELECT cohort, size, unnest(range(0, date_diff('month', cohort, (SELECT max(m) FROM p)) + 1)) AS k FROM s)
SELECT g.cohort AS cohort_month, CAST(g.k AS INTEGER) AS months_since, count(p.m) AS n_customers, count(p.m) / any_value(g.size) AS retention
FROM g LEFT JOIN (SELECT cohort, m FROM p JOIN c USING (customer_id)) p
  ON p.cohort = g.cohort AND date_diff('month', g.cohort, p.m) = g.k
GROUP BY g.cohort, g.k
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT product_id, count(*) AS n FROM h GROUP BY product_id),
p AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n FROM h a JOIN h b
      ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT p.a AS product_a, p.b AS product_b, p.n AS n_orders,
       p.n * (SELECT count(DISTINCT order_id) FROM h) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN n x ON x.product_id = p.a JOIN n y ON y.product_id = p.b
"""
