"""Random rating lines: the Spark parser against a plain Python reading of the rules."""

import math
import random
import re

from tessera.plans import ingest

WS = " \t\n\x0b\f\r"
DELIM = re.compile(r"::|[,;][ \t\n\x0b\f\r]*|\t")
WHOLE = re.compile(r"[+-]?[0-9]+")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def whole(text):
    if text is None or not WHOLE.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def finite(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def python_parse(value):
    cleaned = value.replace("﻿", "").replace("\r", "").strip(" \t")
    if cleaned == "" or cleaned[0] not in "0123456789-":
        return ("ignored", None, None, None, None)
    fields = [f.strip(WS) for f in DELIM.split(cleaned)]
    get = lambda i: fields[i] if i < len(fields) else None
    if len(fields) < 3:
        return ("too_few_fields", None, None, None, None)
    movie, rating = whole(get(1)), finite(get(2))
    if movie is None or rating is None:
        return ("bad_number", None, None, None, None)
    return ("ok", whole(get(0)), movie, rating, whole(get(3)))


def random_line(rng):
    # Made-up lines: numbers, signs, letters, BOMs and CRs joined by random delimiters.
    pieces = ["1", "42", "-7", "+3", "007", "4.5", ".5", "5.", "3e1", "NaN", "Infinity", "1e400",
              "99999999999999999999", "", " ", "u1", "m2", "4.0d", "﻿", "x"]
    delims = ["::", ",", ", ", ";", "; ", "\t", ",\t", ":", " "]
    n = rng.randint(0, 5)
    parts = [rng.choice(pieces) for _ in range(n)]
    line = ""
    for i, p in enumerate(parts):
        line += p + (rng.choice(delims) if i < n - 1 else "")
    if rng.random() < 0.2:
        line = rng.choice(["﻿", " ", "\t", "-"]) + line
    if rng.random() < 0.3:
        line += rng.choice(["\r", " ", "\t", ",", "﻿"])
    return line


def test_parser_matches_the_rules(spark):
    rng = random.Random(7)
    values = [random_line(rng) for _ in range(3000)]
    lines = spark.createDataFrame([("ratings/f.txt", i, v) for i, v in enumerate(values)], "path string, line_no bigint, value string")
    got = {r.line_no: (r.outcome, r.user_id, r.movie_id, r.rating, r.ts) for r in ingest.rating_line_outcomes(lines).collect()}
    mismatches = []
    for i, v in enumerate(values):
        want = python_parse(v)
        have = got[i] if got[i][0] == "ok" else (got[i][0], None, None, None, None)
        if have != want:
            mismatches.append((v, have, want))
    assert mismatches == []
    assert {o for o, *_ in got.values()} == {"ignored", "too_few_fields", "bad_number", "ok"}
