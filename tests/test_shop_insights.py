"""Retention, product pairs and complaint words on small made-up rows."""

from collections import Counter
from itertools import combinations

import pytest

from tessera.plans import shop_insights


def test_product_pairs_of_small_and_large_orders(spark):
    orders = {"a": ["p1", "p2", "p2"], "b": ["p1", "p2", "p3"], "c": ["p9"], "big": [f"p{i}" for i in range(700)]}
    rows = [(o, p) for o, products in orders.items() for p in products]
    found = shop_insights.products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string")).collect()
    pairs, held = Counter(), Counter()
    for products in orders.values():
        held.update(set(products))
        pairs.update(combinations(sorted(set(products)), 2))
    assert len(found) == len(pairs)
    for r in found:
        pair = r.product_a, r.product_b
        assert r.n_orders == pairs[pair] and r.lift == pytest.approx(pairs[pair] * 4 / held[pair[0]] / held[pair[1]])


def test_no_group_holds_a_large_order(spark):
    held = spark.range(5000).selectExpr("'o' AS order_id", "cast(id AS string) AS product_id")
    groups = shop_insights.order_groups(held)
    assert groups.selectExpr("max(size(products))").first()[0] < 3 * shop_insights.PRODUCTS_PER_GROUP
    own = "size(filter(products, p -> p.part = low))"
    pairs = f"sum(CASE WHEN low = high THEN {own} * ({own} - 1) / 2 ELSE {own} * (size(products) - {own}) END)"
    assert groups.selectExpr(pairs).first()[0] == 5000 * 4999 / 2


def test_complaint_words(spark):
    rows = [
        ("1", "Zu SPÄT, zu spät!\nnie"), ("2", "spät 日本語"), ("5", "gut, nicht spät"), (" 4.0", "gut"), ("3", "spät"), ("4", " ... "),
        (None, "spät"), ("x", "spät"), ("1", None), ("1", ""), ("5", "été ٣x_y"),
    ]
    found = {r.word: (r.low_reviews, r.high_reviews, r.lift) for r in
             shop_insights.complaint_words(spark.createDataFrame(rows, "score string, comment string")).collect()}
    share = 2 / 5  # two bad and three good reviews have words
    assert found["spät"] == (2, 1, pytest.approx(2 / 3 / share)) and found["zu"] == (1, 0, pytest.approx(1 / share))
    assert {"日本語", "été", "٣x", "y", "nie", "nicht"} <= set(found)
    only_good = shop_insights.complaint_words(spark.createDataFrame([("5", "fine")], "score string, comment string"))
    assert [tuple(r) for r in only_good.collect()] == [("fine", 0, 1, None)]


def test_empty_tables(spark):
    none = lambda schema: spark.createDataFrame([], schema)
    assert shop_insights.customer_retention(none("customer_id string, purchase_ts timestamp_ntz")).count() == 0
    assert shop_insights.products_bought_together(none("order_id string, product_id string")).count() == 0
    assert shop_insights.complaint_words(none("score string, comment string")).count() == 0
