"""Web-shop analyses over customers, products, purchases, order_lines and reviews.

Shared rules:

* an order line joins *every* purchases row with its order_id (an order listed
  twice counts its lines twice) and every reviews row of its order;
* a line's revenue is price + freight, NULL when freight is NULL; money is
  summed exactly as decimals;
* text keys and countries are compared exactly as stored; NULL is one group.

Facts are reduced before they meet another large table: lines are summed per
order (or per order and product) and reviews per order, so a join sees one row
per key and many-to-many fan-out is computed arithmetically, not materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import half_up_ratio, line_revenue, money_sum
from tessera.functions.shop import score_value, shipping_diff, shipping_status, year_range


def with_revenue(lines: DataFrame) -> DataFrame:
    return lines.withColumn("revenue", line_revenue(F.col("price"), F.col("freight")))


def shop_totals(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: distinct customers, order line rows, distinct orders, distinct
    sellers (NULL counted as a value).  Each distinct count is a separate
    grouped aggregate (map-side de-duplication) over one-row results."""
    n_customers = customers.select("customer_id").distinct().agg(F.count("*").alias("n_customers"))
    n_items = lines.agg(F.count("*").alias("n_order_items"))
    n_orders = lines.select("order_id").distinct().agg(F.count("*").alias("n_orders"))
    n_sellers = lines.select("seller_id").distinct().agg(F.count("*").alias("n_sellers"))
    return n_customers.crossJoin(n_items).crossJoin(n_orders).crossJoin(n_sellers)


def orders_by_country(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases rows per customer country, largest first."""
    per_customer = purchases.groupBy("customer_id").agg(F.count("*").alias("n"))
    joined = per_customer.join(customers.select("customer_id", "country"), "customer_id")
    return (
        joined.groupBy("country")
        .agg(F.sum("n").cast("bigint").alias("total_orders"))
        .orderBy(F.desc("total_orders"), F.asc_nulls_last("country"))
    )


def orders_by_year_month(purchases: DataFrame) -> DataFrame:
    """Purchases rows per purchase year and month; year ascending, month descending."""
    return (
        purchases.groupBy(
            F.year("purchase_ts").alias("order_year"), F.month("purchase_ts").alias("order_month")
        )
        .agg(F.count("*").alias("total_orders"))
        .orderBy(F.asc("order_year"), F.desc("order_month"))
    )


def review_score_flags(reviews: DataFrame) -> DataFrame:
    """Each review with its parsed score value and a flag per level 1-5."""
    v = score_value(F.col("score"))
    df = reviews.select("review_id", "order_id", v.alias("score_value"))
    return df.select(
        "*", *[F.when(F.col("score_value").isNotNull(), F.col("score_value") == level).alias(f"level_{level}") for level in range(1, 6)]
    )


def review_score_distribution(reviews: DataFrame) -> DataFrame:
    """One row: mean of all score values and the count at each level 1-5."""
    v = F.col("score_value")
    df = reviews.select(score_value(F.col("score")).alias("score_value"))
    return df.agg(F.avg(v).alias("avg_score"), *[F.count_if(v == level).alias(f"level_{level}") for level in range(1, 6)])


def category_revenue(lines: DataFrame, purchases: DataFrame, products: DataFrame, year: int = 2024) -> DataFrame:
    """Revenue per product category for orders purchased in ``year``, largest first."""
    in_year = purchases.where(year_range(F.col("purchase_ts"), year)).select("order_id")
    per_product = (
        with_revenue(lines)
        .join(in_year, "order_id")
        .groupBy("product_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(money_sum(F.col("revenue")).alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category"))
    )


def monthly_category_revenue(lines: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (purchase year, month, category) over all years."""
    months = purchases.select(
        "order_id", F.year("purchase_ts").alias("order_year"), F.month("purchase_ts").alias("order_month")
    )
    per_product = (
        with_revenue(lines)
        .join(months, "order_id")
        .groupBy("order_year", "order_month", "product_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("order_year", "order_month", "category")
        .agg(money_sum(F.col("revenue")).alias("revenue"))
    )


def _review_totals(reviews: DataFrame) -> DataFrame:
    """Per order: number of reviews rows, sum and count of numeric score values."""
    v = score_value(F.col("score"))
    return reviews.groupBy("order_id").agg(
        F.count("*").alias("n_reviews"), F.sum(v).alias("score_sum"), F.count(v).alias("score_cnt")
    )


def _reviewed_items(lines: DataFrame, reviews: DataFrame, key: str) -> DataFrame:
    """Per ``key`` of the line: joined (line × review) rows and score totals.

    Equivalent to joining every line with every review of its order, without
    materialising the many-to-many rows.  Lines are shuffled by order only once."""
    joined = lines.select("order_id", key).join(_review_totals(reviews), "order_id")
    return joined.groupBy(key).agg(
        F.sum("n_reviews").alias("order_count"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_cnt").alias("score_cnt"),
    )


def _review_summary(df: DataFrame, key: str) -> DataFrame:
    return df.select(
        key,
        F.col("order_count").cast("bigint").alias("order_count"),
        (F.col("score_sum") / F.col("score_cnt")).alias("avg_score"),
    )


def category_review_scores(lines: DataFrame, reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: reviewed order items (line × review rows) and their mean score."""
    per_product = _reviewed_items(lines, reviews, "product_id")
    per_category = per_product.join(products.select("product_id", "category"), "product_id").groupBy("category").agg(
        F.sum("order_count").alias("order_count"), F.sum("score_sum").alias("score_sum"), F.sum("score_cnt").alias("score_cnt")
    )
    return _review_summary(per_category, "category")


def best_selling_category(lines: DataFrame, reviews: DataFrame, products: DataFrame, k: int = 1) -> DataFrame:
    """The k categories with the most reviewed order items, with their mean score."""
    return (
        category_review_scores(lines, reviews, products)
        .orderBy(F.desc("order_count"), F.asc_nulls_last("category"))
        .limit(k)
    )


def best_selling_product(lines: DataFrame, reviews: DataFrame, k: int = 1) -> DataFrame:
    """The k products with the most reviewed order items, with their mean score."""
    return (
        _review_summary(_reviewed_items(lines, reviews, "product_id"), "product_id")
        .orderBy(F.desc("order_count"), F.asc_nulls_last("product_id"))
        .limit(k)
    )


def seller_review_scores(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller (NULL one group): reviewed order items (line × review rows) and
    their mean review score, as the category scores but by seller."""
    return _review_summary(_reviewed_items(lines, reviews, "seller_id"), "seller_id")


def shipping_rows(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each line joined to every purchases row of its order, with shipping_diff and status."""
    joined = lines.join(purchases.select("order_id", "purchase_ts", "carrier_ts"), "order_id")
    diff = shipping_diff(F.col("shipping_limit_ts"), F.col("carrier_ts"))
    return joined.withColumn("shipping_diff", diff).withColumn("status", shipping_status(F.col("shipping_diff")))


def shipping_delay(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per joined order item: days from the shipping deadline to the carrier, and its label."""
    return shipping_rows(lines, purchases).select("order_id", "line_no", "shipping_diff", "status")


def seller_shipping_performance(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per seller: items handed over early, on the deadline day, late or unknown."""
    s = F.col("status")
    return shipping_rows(lines, purchases).groupBy("seller_id").agg(
        F.count("*").alias("n_items"),
        F.count_if(s == "Good").alias("n_good"),
        F.count_if(s == "On time").alias("n_on_time"),
        F.count_if(s == "Late").alias("n_late"),
        F.count_if(s.isNull()).alias("n_unknown"),
        F.avg("shipping_diff").alias("avg_diff"),
    )


def late_shipping_by_month(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per purchase year and month: items, late items and items of unknown status."""
    s = F.col("status")
    return shipping_rows(lines, purchases).groupBy(
        F.year("purchase_ts").alias("order_year"), F.month("purchase_ts").alias("order_month")
    ).agg(F.count("*").alias("n_items"), F.count_if(s == "Late").alias("n_late"), F.count_if(s.isNull()).alias("n_unknown"))


def review_score_by_shipping_status(lines: DataFrame, purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per shipping status: (item × review) rows and their mean score."""
    per_order_status = shipping_rows(lines, purchases).groupBy("order_id", "status").agg(F.count("*").alias("n_lines"))
    joined = per_order_status.join(_review_totals(reviews), "order_id")
    return joined.groupBy("status").agg(
        F.sum(F.col("n_lines") * F.col("n_reviews")).cast("bigint").alias("n_rows"),
        (F.sum(F.col("n_lines") * F.col("score_sum")) / F.sum(F.col("n_lines") * F.col("score_cnt"))).alias("avg_score"),
    )


def seller_ranking(lines: DataFrame) -> DataFrame:
    """Every seller by total revenue, then distinct orders (descending), then id."""
    return (
        with_revenue(lines)
        .groupBy("seller_id")
        .agg(money_sum(F.col("revenue")).alias("total_revenue"), F.count_distinct("order_id").alias("total_orders"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.desc("total_orders"), F.asc_nulls_last("seller_id"))
    )


def top_sellers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows of :func:`seller_ranking`, ranked 1..k."""
    order = [F.desc_nulls_last("total_revenue"), F.desc("total_orders"), F.asc_nulls_last("seller_id")]
    top = seller_ranking(lines).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "seller_id", "total_revenue", "total_orders"
    )


def seller_category_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and item count per (seller, category) over lines of known products."""
    per_seller_product = with_revenue(lines).groupBy("seller_id", "product_id").agg(
        F.sum("revenue").alias("revenue"), F.count("*").alias("n_items")
    )
    joined = per_seller_product.join(products.select("product_id", "category"), "product_id")
    return joined.groupBy("seller_id", "category").agg(
        money_sum(F.col("revenue")).alias("revenue"), F.sum("n_items").cast("bigint").alias("n_items")
    )


def order_values(lines: DataFrame) -> DataFrame:
    """Per order id in order_lines: line count and value (sum of non-NULL line revenues)."""
    per_order = with_revenue(lines).groupBy("order_id").agg(
        F.count("*").alias("n_lines"), F.sum("revenue").alias("value")
    )
    return per_order.select(
        "order_id", "n_lines", half_up_ratio(F.col("value"), F.lit(1), 2).alias("order_value")
    )


def country_revenue(lines: DataFrame, purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and distinct orders per customer country."""
    per_order = with_revenue(lines).groupBy("order_id").agg(F.sum("revenue").alias("revenue"))
    joined = (
        per_order.join(purchases.select("order_id", "customer_id"), "order_id")
        .join(customers.select("customer_id", "country"), "customer_id")
    )
    return joined.groupBy("country").agg(
        money_sum(F.col("revenue")).alias("revenue"), F.count_distinct("order_id").alias("n_orders")
    )


def yearly_revenue(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Revenue and distinct orders per purchase year, ascending."""
    per_order = with_revenue(lines).groupBy("order_id").agg(F.sum("revenue").alias("revenue"))
    joined = per_order.join(purchases.select("order_id", F.year("purchase_ts").alias("order_year")), "order_id")
    return (
        joined.groupBy("order_year")
        .agg(money_sum(F.col("revenue")).alias("revenue"), F.count_distinct("order_id").alias("n_orders"))
        .orderBy("order_year")
    )


def customers_by_country(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per country in customers: distinct customers and how many of them ordered."""
    buyers = purchases.select("customer_id").distinct().withColumn("bought", F.lit(True))
    distinct_customers = customers.select("customer_id", "country").distinct()
    joined = distinct_customers.join(buyers, "customer_id", "left")
    return joined.groupBy("country").agg(
        F.count("*").alias("n_customers"), F.count_if(F.col("bought").isNotNull()).alias("n_buyers")
    )


def orders_without_items(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Order ids found in only one of purchases ('no_items') and order_lines ('no_order')."""
    p = purchases.groupBy("order_id").agg(F.count("*").alias("n_p"))
    l = lines.groupBy("order_id").agg(F.count("*").alias("n_l"))
    both = p.join(l, "order_id", "full_outer")
    return both.where(F.col("n_p").isNull() | F.col("n_l").isNull()).select(
        "order_id",
        F.when(F.col("n_l").isNull(), "no_items").otherwise("no_order").alias("side"),
        F.coalesce(F.col("n_p"), F.col("n_l")).alias("n_rows"),
    )


# Checking SQL (DuckDB) for checking the analyses above --------------------------
# Views: customers, products, purchases, order_lines, reviews, as the tables.

SCORE_VALUE_SQL = r"""CASE WHEN regexp_full_match(regexp_replace(score, '^\s+|\s+$', '', 'g'),
    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  THEN TRY_CAST(regexp_replace(score, '^\s+|\s+$', '', 'g') AS DOUBLE) END"""

_DIFF_SQL = "date_diff('day', CAST(l.shipping_limit_ts AS DATE), CAST(p.carrier_ts AS DATE))"
_STATUS_SQL = f"""CASE WHEN {_DIFF_SQL} < 0 THEN 'Good' WHEN {_DIFF_SQL} = 0 THEN 'On time'
                       WHEN {_DIFF_SQL} > 0 THEN 'Late' END"""

SHOP_TOTALS_SQL = """
SELECT (SELECT count(DISTINCT customer_id) FROM customers) AS n_customers,
       (SELECT count(*) FROM order_lines) AS n_order_items,
       (SELECT count(DISTINCT order_id) FROM order_lines) AS n_orders,
       (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM order_lines)) AS n_sellers
"""

ORDERS_BY_COUNTRY_SQL = """
SELECT c.country, count(*) AS total_orders
FROM purchases p JOIN customers c ON c.customer_id = p.customer_id
GROUP BY c.country ORDER BY total_orders DESC, c.country NULLS LAST
"""

ORDERS_BY_YEAR_MONTH_SQL = """
SELECT CAST(year(purchase_ts) AS INTEGER) AS order_year, CAST(month(purchase_ts) AS INTEGER) AS order_month,
       count(*) AS total_orders
FROM purchases GROUP BY 1, 2 ORDER BY 1, 2 DESC
"""

REVIEW_SCORE_FLAGS_SQL = f"""
SELECT review_id, order_id, v AS score_value,
       v = 1 AS level_1, v = 2 AS level_2, v = 3 AS level_3, v = 4 AS level_4, v = 5 AS level_5
FROM (SELECT review_id, order_id, {SCORE_VALUE_SQL} AS v FROM reviews)
"""

REVIEW_SCORE_DISTRIBUTION_SQL = f"""
SELECT avg(v) AS avg_score,
       count(*) FILTER (WHERE v = 1) AS level_1, count(*) FILTER (WHERE v = 2) AS level_2,
       count(*) FILTER (WHERE v = 3) AS level_3, count(*) FILTER (WHERE v = 4) AS level_4,
       count(*) FILTER (WHERE v = 5) AS level_5
FROM (SELECT {SCORE_VALUE_SQL} AS v FROM reviews)
"""

CATEGORY_REVENUE_SQL = """
SELECT pr.category, CAST(sum(l.price + l.freight) AS DECIMAL(38, 2)) AS revenue
FROM order_lines l JOIN purchases p ON p.order_id = l.order_id
JOIN products pr ON pr.product_id = l.product_id
WHERE p.purchase_ts >= TIMESTAMP '2024-01-01' AND p.purchase_ts < TIMESTAMP '2025-01-01'
GROUP BY pr.category ORDER BY revenue DESC NULLS LAST, pr.category NULLS LAST
"""

MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT CAST(year(p.purchase_ts) AS INTEGER) AS order_year, CAST(month(p.purchase_ts) AS INTEGER) AS order_month,
       pr.category, CAST(sum(l.price + l.freight) AS DECIMAL(38, 2)) AS revenue
FROM order_lines l JOIN purchases p ON p.order_id = l.order_id
JOIN products pr ON pr.product_id = l.product_id
GROUP BY 1, 2, 3
"""

CATEGORY_REVIEW_SCORES_SQL = f"""
SELECT pr.category, count(*) AS order_count, avg({SCORE_VALUE_SQL}) AS avg_score
FROM order_lines l JOIN reviews r ON r.order_id = l.order_id
JOIN products pr ON pr.product_id = l.product_id
GROUP BY pr.category
"""

BEST_SELLING_CATEGORY_SQL = f"""
SELECT * FROM ({CATEGORY_REVIEW_SCORES_SQL}) ORDER BY order_count DESC, category NULLS LAST LIMIT 1
"""

BEST_SELLING_PRODUCT_SQL = f"""
SELECT l.product_id, count(*) AS order_count, avg({SCORE_VALUE_SQL}) AS avg_score
FROM order_lines l JOIN reviews r ON r.order_id = l.order_id
GROUP BY l.product_id ORDER BY order_count DESC, l.product_id NULLS LAST LIMIT 1
"""

SHIPPING_DELAY_SQL = f"""
SELECT l.order_id, l.line_no, CAST({_DIFF_SQL} AS INTEGER) AS shipping_diff, {_STATUS_SQL} AS status
FROM order_lines l JOIN purchases p ON p.order_id = l.order_id
"""

SELLER_SHIPPING_PERFORMANCE_SQL = f"""
SELECT l.seller_id, count(*) AS n_items,
       count(*) FILTER (WHERE {_DIFF_SQL} < 0) AS n_good,
       count(*) FILTER (WHERE {_DIFF_SQL} = 0) AS n_on_time,
       count(*) FILTER (WHERE {_DIFF_SQL} > 0) AS n_late,
       count(*) FILTER (WHERE {_DIFF_SQL} IS NULL) AS n_unknown,
       avg({_DIFF_SQL}) AS avg_diff
FROM order_lines l JOIN purchases p ON p.order_id = l.order_id
GROUP BY l.seller_id
"""

LATE_SHIPPING_BY_MONTH_SQL = f"""
SELECT CAST(year(p.purchase_ts) AS INTEGER) AS order_year, CAST(month(p.purchase_ts) AS INTEGER) AS order_month,
       count(*) AS n_items, count(*) FILTER (WHERE {_DIFF_SQL} > 0) AS n_late,
       count(*) FILTER (WHERE {_DIFF_SQL} IS NULL) AS n_unknown
FROM order_lines l JOIN purchases p ON p.order_id = l.order_id
GROUP BY 1, 2
"""

REVIEW_SCORE_BY_SHIPPING_STATUS_SQL = f"""
SELECT {_STATUS_SQL} AS status, count(*) AS n_rows, avg({SCORE_VALUE_SQL}) AS avg_score
FROM order_lines l JOIN purchases p ON p.order_id = l.order_id JOIN reviews r ON r.order_id = l.order_id
GROUP BY 1
"""

SELLER_RANKING_SQL = """
SELECT seller_id, CAST(sum(price + freight) AS DECIMAL(38, 2)) AS total_revenue, count(DISTINCT order_id) AS total_orders
FROM order_lines GROUP BY seller_id
ORDER BY total_revenue DESC NULLS LAST, total_orders DESC, seller_id NULLS LAST
"""

TOP_SELLERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, total_orders DESC, seller_id NULLS LAST) AS INTEGER) AS rank,
       seller_id, total_revenue, total_orders
FROM ({SELLER_RANKING_SQL}) ORDER BY rank LIMIT 10
"""

SELLER_CATEGORY_REVENUE_SQL = """
SELECT l.seller_id, pr.category, CAST(sum(l.price + l.freight) AS DECIMAL(38, 2)) AS revenue, count(*) AS n_items
FROM order_lines l JOIN products pr ON pr.product_id = l.product_id
GROUP BY l.seller_id, pr.category
"""

ORDER_VALUES_SQL = """
SELECT order_id, count(*) AS n_lines, CAST(sum(price + freight) AS DECIMAL(38, 2)) AS order_value
FROM order_lines GROUP BY order_id
"""

COUNTRY_REVENUE_SQL = """
SELECT c.country, CAST(sum(l.price + l.freight) AS DECIMAL(38, 2)) AS revenue, count(DISTINCT l.order_id) AS n_orders
FROM order_lines l JOIN purchases p ON p.order_id = l.order_id JOIN customers c ON c.customer_id = p.customer_id
GROUP BY c.country
"""

YEARLY_REVENUE_SQL = """
SELECT CAST(year(p.purchase_ts) AS INTEGER) AS order_year, CAST(sum(l.price + l.freight) AS DECIMAL(38, 2)) AS revenue,
       count(DISTINCT l.order_id) AS n_orders
FROM order_lines l JOIN purchases p ON p.order_id = l.order_id
GROUP BY 1 ORDER BY 1
"""

CUSTOMERS_BY_COUNTRY_SQL = """
SELECT c.country, count(DISTINCT c.customer_id) AS n_customers,
       count(DISTINCT c.customer_id) FILTER (WHERE c.customer_id IN (SELECT customer_id FROM purchases)) AS n_buyers
FROM customers c GROUP BY c.country
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, 'no_items' AS side, count(*) AS n_rows FROM purchases
WHERE order_id NOT IN (SELECT order_id FROM order_lines) GROUP BY order_id
UNION ALL
SELECT order_id, 'no_order' AS side, count(*) AS n_rows FROM order_lines
WHERE order_id NOT IN (SELECT order_id FROM purchases) GROUP BY order_id
"""

SELLER_REVIEW_SCORES_SQL = f"""
SELECT l.seller_id, count(*) AS order_count, avg({SCORE_VALUE_SQL}) AS avg_score
FROM order_lines l JOIN reviews r ON r.order_id = l.order_id
GROUP BY l.seller_id
"""
