"""Tolerant and strict ingest of raw text lines, on small hand-made files."""

import pytest
from pyspark.errors import PySparkException

from tessera.plans import ingest, ratings

# Made-up lines covering every delimiter, BOMs, CRs, headers, comments, short
# lines, bad numbers and a trailing empty field.
RATING_LINES = [
    ("ratings/a.txt", 1, "user_id::movie_id::rating::timestamp"),
    ("ratings/a.txt", 2, "1::10::4.5::978300760\r"),
    ("ratings/a.txt", 3, "﻿2,10,3.0,978300761"),
    ("ratings/a.txt", 4, "3, 11, 5.0, 978300762"),
    ("ratings/a.txt", 5, "4;11;2.5"),
    ("ratings/a.txt", 6, "5\t12\t1.0\t"),
    ("ratings/a.txt", 7, "   "),
    ("ratings/a.txt", 8, "# comment"),
    ("ratings/a.txt", 9, "6::12"),
    ("ratings/a.txt", 10, "7::m12::3.0::1"),
    ("ratings/a.txt", 11, "8::12::NaN::1"),
    ("ratings/a.txt", 12, "u9::12::3.0::1"),
    ("ratings/a.txt", 13, "-1::13::4.0d::1"),
    ("ratings/b.txt", 1, "x::13::4.0::1"),
    ("ratings/b.txt", 2, "10; 13;  3.5 ;﻿"),
    ("movies/m.txt", 1, "10::Heat, The (1995)::Action|Crime\r"),
    ("movies/m.txt", 2, "11,Up, Up and Away (2000),Comedy| |(no genres listed)|comedy|Comedy"),
    ("movies/m.txt", 3, "10::Heat (1995)::Drama"),
    ("movies/m.txt", 4, "12::Short"),
    ("users/u.txt", 1, "1,male,17,3,12345"),
    ("users/u.txt", 2, "2, F ,18,,"),
    ("users/u.txt", 3, "3,X,50,4"),
    ("users/u.txt", 4, "1,Female,35"),
    ("occupation.txt", 1, "3,pilot\r"),
    ("occupation.txt", 2, ""),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(RATING_LINES, "path string, line_no bigint, value string")


def test_outcomes_account_for_every_line(lines):
    o = {(r.path, r.line_no): r.outcome for r in ingest.rating_line_outcomes(lines).collect()}
    assert len(o) == 15
    assert o[("ratings/a.txt", 1)] == "ignored"
    assert o[("ratings/a.txt", 7)] == "ignored"
    assert o[("ratings/a.txt", 8)] == "ignored"
    assert o[("ratings/a.txt", 12)] == "ignored"
    assert o[("ratings/b.txt", 1)] == "ignored"
    assert o[("ratings/a.txt", 9)] == "too_few_fields"
    assert o[("ratings/a.txt", 10)] == "bad_number"
    assert o[("ratings/a.txt", 11)] == "bad_number"
    assert o[("ratings/a.txt", 13)] == "bad_number"
    assert sum(v == "ok" for v in o.values()) == 6


def test_parsed_values(lines):
    rows = {(r.path, r.line_no): r for r in ingest.parse_rating_lines(lines).collect()}
    assert tuple(rows[("ratings/a.txt", 2)])[2:] == (1, 10, 4.5, 978300760)
    assert tuple(rows[("ratings/a.txt", 3)])[2:] == (2, 10, 3.0, 978300761)
    assert tuple(rows[("ratings/a.txt", 4)])[2:] == (3, 11, 5.0, 978300762)
    assert tuple(rows[("ratings/a.txt", 5)])[2:] == (4, 11, 2.5, None)
    assert tuple(rows[("ratings/a.txt", 6)])[2:] == (5, 12, 1.0, None)
    assert tuple(rows[("ratings/b.txt", 2)])[2:] == (10, 13, 3.5, None)


def test_rejected_and_audit(lines):
    rejected = {(r.line_no, r.reason) for r in ingest.rejected_rating_lines(lines).collect()}
    assert rejected == {(9, "too_few_fields"), (10, "bad_number"), (11, "bad_number"), (13, "bad_number")}
    audit = {r.path: tuple(r)[1:] for r in ingest.rating_file_audit(lines).collect()}
    assert audit["ratings/a.txt"] == (13, 4, 1, 3, 5)
    assert audit["ratings/b.txt"] == (2, 1, 0, 0, 1)


def test_strict_parse_fails_and_names_the_line(lines, spark):
    with pytest.raises(PySparkException, match=r"ratings/a\.txt:(9|10|11|13)"):
        ingest.strict_rating_parse(lines).collect()
    clean = lines.where("path = 'ratings/a.txt' and line_no in (1, 2, 3)")
    assert ingest.strict_rating_parse(clean).count() == 2


def test_movies_last_line_wins_and_titles_keep_commas(lines):
    movies = {r.movie_id: r for r in ingest.parse_movie_lines(lines).collect()}
    assert set(movies) == {10, 11}
    assert movies[10].title == "Heat (1995)" and movies[10].genres == ["Drama"]
    assert movies[11].title == "Up, Up and Away (2000)"
    assert movies[11].genres == ["Comedy", "comedy", "Comedy"]


def test_users_and_occupations(lines):
    users = {r.user_id: r for r in ingest.parse_user_lines(lines).collect()}
    assert tuple(users[1]) == (1, "F", 35, None, None)
    assert tuple(users[2]) == (2, "F", 18, None, None)
    assert tuple(users[3]) == (3, None, 50, 4, None)
    occ = [tuple(r) for r in ingest.parse_occupation_lines(lines).collect()]
    assert occ == [(3, "pilot")]


def test_ingest_audit_has_seven_rows(lines):
    audit = dict((r.outcome, r.n) for r in ingest.rating_ingest_audit(lines).collect())
    assert list(audit) == ["ignored", "too_few_fields", "bad_number", "ok", "no_genre", "no_gender", "no_age"]
    assert audit["ignored"] + audit["too_few_fields"] + audit["bad_number"] + audit["ok"] == 15
    # ok movies: 10, 10, 11, 11, 12, 13 -> 12 and 13 have no parsed genre
    assert audit["no_genre"] == 2
    # ok users: 1 (F, 35), 2 (F, 18), 3 (no gender), 4, 5, 10 unknown
    assert audit["no_gender"] == 4 and audit["no_age"] == 3


def test_parsed_lines_feed_the_analyses(lines):
    r = ingest.parse_rating_lines(lines)
    m = ingest.parse_movie_lines(lines)
    stats = {row.movie_id: row for row in ratings.movie_rating_stats(r, m).collect()}
    assert stats[10].avg_rating == 3.75 and stats[10].n_ratings == 2
    assert stats[13].title == "MovieID 13"


def test_strict_write_leaves_nothing_on_failure(lines, scratch):
    import os

    target = f"{scratch}/strict"
    with pytest.raises(ValueError, match=r"rejected rating line: ratings/a\.txt:\d+"):
        ingest.write_strict_ratings(lines, target)
    assert not os.path.exists(target)
    clean = lines.where("path = 'ratings/a.txt' and line_no in (1, 2, 3)")
    assert ingest.write_strict_ratings(clean, f"{scratch}/clean").count() == 2
