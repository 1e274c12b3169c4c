"""Loading the five shop exports: typed tables, a quarantine and an audit.

The audit has one row per (table, check), zeros included.  Checks against
another table (unknown customer, order or product) count rows per key first,
so the anti-join sees one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.shop import valid_score

AUDIT_CHECKS = [
    ("customers", "null_country"),
    ("products", "null_category"),
    ("purchases", "null_carrier_ts"),
    ("purchases", "carrier_before_purchase"),
    ("purchases", "duplicate_order_id"),
    ("purchases", "unknown_customer"),
    ("order_lines", "null_seller"),
    ("order_lines", "null_freight"),
    ("order_lines", "unknown_order"),
    ("order_lines", "unknown_product"),
    ("order_lines", "duplicate_line"),
    ("reviews", "bad_score"),
    ("reviews", "unknown_order"),
    ("reviews", "duplicate_review_id"),
]


def _beyond_first(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    per_key = df.groupBy(*keys).agg(F.count("*").alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias(name))


def _unknown(child: DataFrame, parent: DataFrame, key: str, name: str) -> DataFrame:
    per_key = child.groupBy(key).agg(F.count("*").alias("n"))
    missing = per_key.join(parent.select(key).distinct(), key, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias(name))


def shop_load_audit(customers: DataFrame, products: DataFrame, purchases: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """``table_name, check_name, n`` for every check."""
    parts = [
        customers.agg(F.count_if(F.col("country").isNull()).alias("customers.null_country")),
        products.agg(F.count_if(F.col("category").isNull()).alias("products.null_category")),
        purchases.agg(
            F.count_if(F.col("carrier_ts").isNull()).alias("purchases.null_carrier_ts"),
            F.count_if(F.col("carrier_ts") < F.col("purchase_ts")).alias("purchases.carrier_before_purchase"),
        ),
        _beyond_first(purchases, ["order_id"], "purchases.duplicate_order_id"),
        _unknown(purchases, customers, "customer_id", "purchases.unknown_customer"),
        lines.agg(
            F.count_if(F.col("seller_id").isNull()).alias("order_lines.null_seller"),
            F.count_if(F.col("freight").isNull()).alias("order_lines.null_freight"),
        ),
        _unknown(lines, purchases, "order_id", "order_lines.unknown_order"),
        _unknown(lines, products, "product_id", "order_lines.unknown_product"),
        _beyond_first(lines, ["order_id", "line_no"], "order_lines.duplicate_line"),
        reviews.agg(F.count_if(valid_score(F.col("score")).isNull()).alias("reviews.bad_score")),
        _unknown(reviews, purchases, "order_id", "reviews.unknown_order"),
        _beyond_first(reviews, ["review_id"], "reviews.duplicate_review_id"),
    ]
    wide = parts[0]
    for p in parts[1:]:
        wide = wide.crossJoin(p)  # one-row aggregates
    rows = F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("check_name"), F.col(f"`{t}.{c}`").cast("bigint").alias("n"))
        for t, c in AUDIT_CHECKS
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def load_shop_tables(customers: DataFrame, products: DataFrame, purchases: DataFrame, lines: DataFrame,
                     reviews: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed tables (reviews with an integer score, bad scores
    quarantined) and the audit under ``out_dir``; returns the written audit."""
    customers.write.parquet(f"{out_dir}/customers")
    products.write.parquet(f"{out_dir}/products")
    purchases.write.parquet(f"{out_dir}/purchases")
    lines.write.parquet(f"{out_dir}/order_lines")
    scored = reviews.withColumn("score_int", valid_score(F.col("score")))
    scored.where(F.col("score_int").isNotNull()).drop("score").withColumnRenamed("score_int", "score").write.parquet(f"{out_dir}/reviews")
    scored.where(F.col("score_int").isNull()).drop("score_int").write.parquet(f"{out_dir}/reviews_quarantine")
    shop_load_audit(customers, products, purchases, lines, reviews).write.parquet(f"{out_dir}/audit")
    return customers.sparkSession.read.parquet(f"{out_dir}/audit")
