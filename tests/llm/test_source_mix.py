"""Mixing sources, against the rules in plain Python.  All texts are made up."""

import re
from collections import Counter, defaultdict

import pytest

from tessera.llm.source_mix import mix_shares, mixed_texts

SCHEMA = "doc_id long, text string, source string, size string, key int, part int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", 1, 2) for i, t, s in rows], SCHEMA)


def n_words(text):
    return len(re.findall("[^ \t-\r]+", text or ""))


def targets(sizes, weights, share, epochs):
    """Fill all sources alike by weight; those at their limit stop."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    found, left = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in found]
        part = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        full = [s for s in rest if part[s] >= epochs * sizes[s]]
        if not full:
            return found | part
        for s in full:
            found[s] = epochs * sizes[s]
            left -= found[s]


ROWS = [(i, " ".join(["w"] * (i % 17)), "aZé"[i % 3] if i % 5 else "big") for i in range(900)]
ODD = [(1000, None, None), (1001, "", "empty"), (1002, " a\tb\n c\x0bd e ", None), (None, "one two", "big"),
       (1003, "twice " * 9, "a"), (1003, "twice " * 9, "a"), (1004, "long " * 50_000, "z")]


def test_shares_follow_the_rules(spark):
    rows = ROWS + ODD
    found = mix_shares(frame(spark, rows)).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _, _ in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += n_words(text)
    wanted = targets(sizes, (3, 1, 2), 1.5, 2)
    for r in found:
        assert (r.source_size, r.target) == (sizes[r.source], pytest.approx(wanted[r.source]))
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - wanted[s]) <= 1.5 for s in sizes)
    again = mix_shares(frame(spark, rows[::-1]).repartition(7)).collect()
    assert Counter(again) == Counter(found)


def test_the_mix_holds_the_words_taken(spark):
    docs = frame(spark, ROWS + ODD)
    mixed, taken = Counter(), Counter()
    texts = mixed_texts(docs)
    assert texts.columns == docs.columns
    for r in texts.collect():
        mixed[r.doc_id] += n_words(r.text)
    for r in mix_shares(docs).where("taken > 0").collect():
        taken[r.doc_id] += r.taken
    assert mixed == taken


def test_no_documents_give_no_rows(spark):
    assert mix_shares(frame(spark, [])).count() == 0 and mixed_texts(frame(spark, [])).count() == 0
    assert [r.taken for r in mix_shares(frame(spark, [(1, None, None)])).collect()] == [0]
