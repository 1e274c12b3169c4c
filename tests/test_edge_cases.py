"""Shop and ratings analyses on small hand-made tables with the awkward cases."""

import datetime as dt
from decimal import Decimal

import pytest

from tessera.plans import ratings, shop, shop_load

D = Decimal
T = dt.datetime


@pytest.fixture()
def tables(spark):
    # Made-up shop rows: an order listed twice, lines without seller, freight or
    # known product, reviews with dirty scores, and purchases around New Year.
    customers = spark.createDataFrame(
        [("c1", "Brazil"), ("c2", " brazil "), ("c3", None)], "customer_id string, country string")
    products = spark.createDataFrame(
        [("p1", "toys", 100), ("p2", None, None)], "product_id string, category string, weight_g bigint")
    purchases = spark.createDataFrame([
        ("o1", "c1", T(2024, 1, 1, 0, 0, 0), T(2024, 1, 3, 0, 1), "delivered"),
        ("o1", "c1", T(2024, 1, 1, 0, 0, 0), T(2024, 1, 3, 0, 1), "delivered"),
        ("o2", "c2", T(2023, 12, 31, 23, 59, 59), T(2024, 1, 1, 8), "delivered"),
        ("o3", "c3", T(2024, 6, 1), None, "shipped"),
        ("o4", "c9", T(2024, 6, 2), T(2024, 6, 1), "canceled"),
    ], "order_id string, customer_id string, purchase_ts timestamp_ntz, carrier_ts timestamp_ntz, order_status string")
    lines = spark.createDataFrame([
        ("o1", 1, "p1", "s1", D("10.00"), D("1.50"), T(2024, 1, 2, 23, 59)),
        ("o1", 2, "p2", None, D("5.00"), None, T(2024, 1, 3, 0, 0)),
        ("o1", 2, "p2", None, D("5.00"), None, T(2024, 1, 3, 0, 0)),
        ("o2", 1, "p1", "s1", D("20.00"), D("0.00"), T(2024, 1, 5)),
        ("o3", 1, "p9", "s2", D("7.00"), D("1.00"), None),
        ("o8", 1, "p1", "s2", D("1.00"), D("1.00"), T(2024, 1, 1)),
    ], "order_id string, line_no int, product_id string, seller_id string, price decimal(18,2), freight decimal(18,2), shipping_limit_ts timestamp_ntz")
    reviews = spark.createDataFrame([
        ("r1", "o1", " 4", T(2024, 1, 4), None),
        ("r2", "o1", "five", T(2024, 1, 4), None),
        ("r3", "o2", "4.0", T(2024, 1, 6), None),
        ("r3", "o2", "4.0", T(2024, 1, 6), None),
        ("r4", "o9", "0", T(2024, 1, 6), None),
        ("r5", "o3", None, T(2024, 1, 6), None),
    ], "review_id string, order_id string, score string, review_ts timestamp_ntz, comment string")
    return customers, products, purchases, lines, reviews


def test_category_revenue_year_edges(tables):
    customers, products, purchases, lines, reviews = tables
    rows = {r.category: r.revenue for r in shop.category_revenue(lines, purchases, products, 2024).collect()}
    # o1 is listed twice: its lines count twice; p2 lines have no freight
    assert rows == {"toys": D("23.00"), None: None}
    rows = {r.category: r.revenue for r in shop.category_revenue(lines, purchases, products, 2023).collect()}
    assert rows == {"toys": D("20.00")}


def test_shipping_labels(tables):
    _, _, purchases, lines, _ = tables
    got = sorted((r.order_id, r.line_no, r.shipping_diff, r.status) for r in shop.shipping_delay(lines, purchases).collect())
    assert got == [
        ("o1", 1, 1, "Late"), ("o1", 1, 1, "Late"),
        ("o1", 2, 0, "On time"), ("o1", 2, 0, "On time"), ("o1", 2, 0, "On time"), ("o1", 2, 0, "On time"),
        ("o2", 1, -4, "Good"), ("o3", 1, None, None),
    ]


def test_review_scores_and_distribution(tables):
    _, products, _, lines, reviews = tables
    dist = shop.review_score_distribution(reviews).collect()[0]
    assert dist.avg_score == pytest.approx((4 + 4 + 4 + 0) / 4)
    assert (dist.level_1, dist.level_4, dist.level_5) == (0, 3, 0)
    cats = {r.category: (r.order_count, r.avg_score) for r in shop.category_review_scores(lines, reviews, products).collect()}
    # o1 lines x 2 reviews (one numeric): toys 1 line -> 2 rows; p2 2 lines -> 4 rows; o2 toys x 2 review rows
    assert cats["toys"] == (4, pytest.approx(4.0))
    assert cats[None] == (4, pytest.approx(4.0))


def test_totals_and_sellers(tables):
    customers, _, _, lines, _ = tables
    t = shop.shop_totals(customers, lines).collect()[0]
    assert tuple(t) == (3, 6, 4, 3)
    ranking = [(r.seller_id, r.total_revenue, r.total_orders) for r in shop.seller_ranking(lines).collect()]
    assert ranking == [("s1", D("31.50"), 2), ("s2", D("10.00"), 2), (None, None, 1)]


def test_orders_by_country_keeps_case_and_spaces(tables):
    customers, _, purchases, _, _ = tables
    rows = [tuple(r) for r in shop.orders_by_country(purchases, customers).collect()]
    assert rows == [("Brazil", 2), (" brazil ", 1), (None, 1)]


def test_load_audit(tables):
    audit = {(r.table_name, r.check_name): r.n for r in shop_load.shop_load_audit(*tables).collect()}
    assert len(audit) == 14
    assert audit[("purchases", "duplicate_order_id")] == 1
    assert audit[("purchases", "unknown_customer")] == 1
    assert audit[("purchases", "carrier_before_purchase")] == 1
    assert audit[("order_lines", "unknown_order")] == 1
    assert audit[("order_lines", "unknown_product")] == 1
    assert audit[("order_lines", "duplicate_line")] == 1
    assert audit[("order_lines", "null_seller")] == 2
    assert audit[("reviews", "bad_score")] == 5
    assert audit[("reviews", "duplicate_review_id")] == 1


def test_age_group_bounds(spark):
    users = spark.createDataFrame(
        [(i, g, a, None, None) for i, (g, a) in enumerate([("m", 17), ("Female", 18), (" M", 34), ("X", 35), ("", 49), (None, 50), ("f", None)])],
        "user_id bigint, gender string, age int, occupation_id bigint, zip string")
    got = [(r.gender, r.age_group) for r in ratings.user_cohorts(users).orderBy("user_id").collect()]
    assert got == [("M", "0-18"), ("F", "18-35"), ("M", "18-35"), (None, "35-50"), (None, "35-50"), (None, "50+"), ("F", None)]


def test_best_movie_ties_and_minimum(spark):
    # Made-up ratings: movie 3 has only 4 ratings, movies 2 and 5 tie on the mean,
    # movie 9 is not in the movie table, and NaN/inf ratings are ignored.
    rows = [(u, 3, 5.0, None) for u in range(4)]
    rows += [(u, 2, 4.0, None) for u in range(5)] + [(u, 5, 4.0, None) for u in range(5)]
    rows += [(u, 9, 3.0, None) for u in range(6)] + [(1, 2, float("nan"), None), (1, 5, float("inf"), None)]
    r = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint")
    m = spark.createDataFrame([(2, "B", "Drama"), (3, "C", "Drama"), (5, "E", "Drama|Comedy")], "movie_id bigint, title string, genres string")
    assert [tuple(x) for x in ratings.top_rated_movie(r, m).collect()] == [(2, "B", 4.0, 5)]
    top = [(x.rank, x.movie_id, x.title) for x in ratings.top_rated_movies(r, m).collect()]
    assert top == [(1, 2, "B"), (2, 5, "E"), (3, 9, "MovieID 9")]
    assert ratings.top_rated_movie(r.where("movie_id = 3"), m).count() == 0
    per_genre = {x.genre: x.movie_id for x in ratings.top_rated_movie_per_genre(r, m).collect()}
    assert per_genre == {"Drama": 2, "Comedy": 5}
