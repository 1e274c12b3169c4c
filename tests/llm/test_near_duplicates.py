"""Near-duplicate groups of a large family of copies, against all pairs."""

import random

from tessera.llm import near_duplicates as module
from tessera.llm.near_duplicates import near_duplicates, shingles


def test_copies_of_copies_match_all_pairs(spark):
    # Invented texts: each copy changes some words of the first text or of an earlier copy,
    # so some are linked through others only and some with nothing.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("aeiounrst", k=4))
    texts = [[word() for _ in range(120)]]
    for _ in range(150):
        copy = list(rng.choice(texts[:1] * 3 + texts[-5:]))
        for _ in range(rng.randint(1, 9)):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = rng.choice([[], [word()], [copy[at], word()]])
        texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    sets = [set(shingles(t, 3).tolist()) for _, t in rows]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert 3 < len(set(group)) < 150
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_compared_pairs_grow_with_the_copies_and_not_their_square(spark, monkeypatch):
    # Invented texts: copies of one text with few or many words replaced, by words that other copies have there as well.
    rng = random.Random(5)
    first = ["".join(rng.choices("aeiounrst", k=6)) for _ in range(150)]
    texts = [first]
    for i in range(400):
        copy = list(first)
        for at in rng.sample(range(150), 1 + i % 10):
            copy[at] = rng.choice(["the", "of", "and", "in"])
        texts.append(copy)
    compared, close = [], module._close

    def counted(pairs, *rest):
        compared.append(pairs.distinct().count())
        return close(pairs, *rest)

    monkeypatch.setattr(module, "_close", counted)
    found = near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), 3, 85)
    assert found.where("component_id = 0").count() > 100
    assert sum(compared) < 10 * len(texts)
