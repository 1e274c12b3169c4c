"""Exact top-k search with repeated rows and repeated ids, against sorting."""

import random
from collections import Counter

from tessera.llm.top_products import top_products

SCHEMA = "id long, vector array<double>"


def expected(queries, vectors, k):
    """Every query row's answers: all rows but one copy of its own, sorted."""
    found = Counter()
    for query, x in queries:
        others = list(vectors)
        others.remove((query, x))
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in others)[:k]
        found.update((query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores))
    return found


def test_repeated_rows_and_ids(spark):
    rng = random.Random(5)
    vectors = [(i, [float(rng.randint(-9, 9)) for _ in range(4)]) for i in range(60)]
    vectors += [vectors[0], vectors[0], vectors[20], (20, [9.0, 9.0, 9.0, 9.0]), vectors[7]]
    queries = [row for row in vectors if row[0] % 20 == 0]
    found = top_products(spark.createDataFrame(queries, SCHEMA), spark.createDataFrame(vectors, SCHEMA), 10)
    assert Counter(map(tuple, found.collect())) == expected(queries, vectors, 10)


def test_fewer_candidates_than_wanted(spark):
    vectors = [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (3, None), (4, [float("nan"), 1.0]), (None, [1.0, 1.0]), (5, [])]
    table = spark.createDataFrame(vectors, SCHEMA)
    assert sorted(map(tuple, top_products(table, table).collect())) == [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]
    assert top_products(table.limit(0), table).count() == 0
    assert top_products(table, table.limit(0)).count() == 0
