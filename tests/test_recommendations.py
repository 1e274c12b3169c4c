"""Recommendations on made-up tastes."""

import random

from tessera.plans import recommendations


def test_users_get_unseen_movies_they_like(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "USERS_PER_BLOCK", 30)
    monkeypatch.setattr(recommendations, "MOVIES_PER_BLOCK", 16)
    rng, far = random.Random(2), 2**40  # ids beyond 32 bits
    rows = [(far + u, m, 5.0 if u % 3 == m % 3 else 1.0) for u in range(80) for m in rng.sample(range(60), 25)]
    rows += [(None, 1, 5.0), (far, 1, float("nan")), (far + 1, 99, 5.0), rows[0]]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    movies = spark.createDataFrame([(m, f"film {m}") for m in range(50)], "movie_id long, title string")
    found = recommendations.recommend_movies(ratings, movies, k=6).collect()
    seen = {(u, m) for u, m, r in rows if r == r}
    lists = {}
    for r in sorted(found, key=lambda r: (r.user_id, r.rank)):
        lists.setdefault(r.user_id, []).append(r)
        assert (r.user_id, r.movie_id) not in seen and r.movie_id != 99
        assert r.title == (f"film {r.movie_id}" if r.movie_id < 50 else f"MovieID {r.movie_id}")
    assert len(lists) == 80
    for user, mine in lists.items():
        assert [r.rank for r in mine] == list(range(1, 7)) and len({r.movie_id for r in mine}) == 6
        assert all(a.predicted >= b.predicted for a, b in zip(mine, mine[1:]))
    liked = [(r.user_id - far) % 3 == r.movie_id % 3 for r in found]
    assert sum(liked) > 0.9 * len(liked)


def test_no_ratings_give_no_rows(spark):
    none = spark.createDataFrame([], "user_id long, movie_id long, rating double")
    assert recommendations.recommend_movies(none, spark.createDataFrame([], "movie_id long, title string")).count() == 0
