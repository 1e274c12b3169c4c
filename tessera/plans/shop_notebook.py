"""The ten shop questions answered in one run.

1 load and schema, 2 headline totals, 3 orders by country, 4 orders by year
and month, 5 review score distribution, 6 category revenue for one year,
7 best-selling category, 8 shipping delay, 9 customer segments, 10 seller
ranking.  Each answer is written once under ``out_dir/<answer>``; customer
metrics are written first and segments are computed from the written table,
so the metrics plan runs once instead of once per consumer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans import segments, shop


def shop_analysis_notebook(customers: DataFrame, products: DataFrame, purchases: DataFrame, lines: DataFrame,
                           reviews: DataFrame, out_dir: str, year: int = 2024) -> DataFrame:
    """Run every question; return ``question, answer, n_rows`` read from the outputs."""
    spark = customers.sparkSession
    schemas = []
    for name, df in (("customers", customers), ("products", products), ("purchases", purchases),
                     ("order_lines", lines), ("reviews", reviews)):
        for f in df.schema.fields:
            schemas.append((name, f.name, f.dataType.simpleString()))
    answers: list[tuple[int, str, DataFrame]] = [
        (1, "schemas", spark.createDataFrame(schemas, "table_name string, column_name string, data_type string")),
        (2, "shop_totals", shop.shop_totals(customers, lines)),
        (3, "orders_by_country", shop.orders_by_country(purchases, customers)),
        (4, "orders_by_year_month", shop.orders_by_year_month(purchases)),
        (5, "review_score_distribution", shop.review_score_distribution(reviews)),
        (6, "category_revenue", shop.category_revenue(lines, purchases, products, year)),
        (7, "best_selling_category", shop.best_selling_category(lines, reviews, products)),
        (8, "shipping_delay", shop.shipping_delay(lines, purchases)),
        (10, "seller_ranking", shop.seller_ranking(lines)),
    ]
    for _, name, df in answers:
        df.write.parquet(f"{out_dir}/{name}")
    segments.customer_metrics(purchases, lines).write.parquet(f"{out_dir}/customer_metrics")
    metrics = spark.read.parquet(f"{out_dir}/customer_metrics")
    seg = segments.segment_customers(metrics, segments.segment_cuts(metrics, exact=False, accuracy=1000))
    seg.write.parquet(f"{out_dir}/customer_segments")
    seg_counts = spark.read.parquet(f"{out_dir}/customer_segments").groupBy("customer_group").agg(
        F.count("*").alias("n_customers")
    )
    seg_counts.write.parquet(f"{out_dir}/customer_segment_counts")
    answers += [(9, "customer_metrics", None), (9, "customer_segments", None), (9, "customer_segment_counts", None)]
    summary = None
    for q, name, _ in answers:
        n = spark.read.parquet(f"{out_dir}/{name}").agg(F.count("*").alias("n_rows"))
        part = n.select(F.lit(q).alias("question"), F.lit(name).alias("answer"), "n_rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary
