"""Results do not depend on how the input is partitioned."""

import pytest

from tessera.plans import ingest, ratings, segments
from tessera.sources import read_table


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 7])
def test_ratings_results_ignore_partitioning(spark, root, parts):
    r, m = read_table(spark, root, "ratings"), read_table(spark, root, "movies")
    reshaped = r.repartition(parts)
    for fn in (ratings.movie_rating_stats, ratings.top_rated_movies, ratings.top_rated_movie_per_genre):
        got, want = as_set(fn(reshaped, m)), as_set(fn(r, m))
        assert len(got) == len(want)
        for a, b in zip(got, want):
            assert a[:1] == b[:1]
            assert all(x == pytest.approx(y) if isinstance(x, float) else x == y for x, y in zip(a, b))


@pytest.mark.parametrize("parts", [1, 5])
def test_last_line_wins_ignores_partitioning(spark, root, parts):
    lines = read_table(spark, root, "text_lines")
    shuffled = lines.repartition(parts, "value")
    assert as_set(ingest.parse_movie_lines(shuffled)) == as_set(ingest.parse_movie_lines(lines))
    assert as_set(ingest.parse_user_lines(shuffled)) == as_set(ingest.parse_user_lines(lines))


def test_exact_segments_ignore_partitioning(spark, root):
    p, l = read_table(spark, root, "purchases"), read_table(spark, root, "order_lines")
    a = as_set(segments.customer_segments_exact(p, l))
    b = as_set(segments.customer_segments_exact(p.repartition(3), l.repartition(11)))
    assert a == b
