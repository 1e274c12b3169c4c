"""Text operators on small invented rows, against plain Python."""

import hashlib
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import context_trees, decontamination, line_runs, near_duplicates, repeated_bytes, top_products, toxicity
from tessera.session import work_dir

SCHEMA = "doc_id long, text string, source string, score double"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiounrst", k=rng.randint(2, 8))) for _ in range(words))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "a", 0.5) for i, t in rows], SCHEMA)


# Odd rows: NULL id, NULL and empty texts, a repeated row, a very long text.
ODD = [(None, "one two three"), (1, None), (2, ""), (3, prose(3, 60)), (3, prose(3, 60)), (4, prose(4, 20_000))]


def test_near_duplicates_match_all_pairs(spark):
    base = prose(1, 150).split()
    rows = [(10 + i, " ".join(base[: 100 - i] + [f"new{i}"] + base[101 - i :])) for i in range(20)]
    rows += [(40, " ".join(base[:60] + prose(9, 60).split()))] + ODD
    known = [(i, set(near_duplicates.shingles(t, 3).tolist())) for i, t in rows if i is not None]
    group = {i: i for i, _ in known}
    for _ in known:
        for i, a in known:
            for j, b in known:
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.near_duplicates(frame(spark, rows), 3, 85).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    kept = near_duplicates.drop_near_duplicates(frame(spark, rows), 3, 85)
    assert kept.columns == ["doc_id", "text", "source", "score"]
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*set(group.values()), None])


def test_signatures_rule_out_no_pair_at_the_wanted_similarity(spark):
    # 400 pairs of sets, each pair with a similarity just at the limit
    for percent in (85, 80, 50, 30):
        length, different = near_duplicates.signature_limits(percent)
        rng = np.random.default_rng(percent)
        for _ in range(400):
            values = rng.integers(0, 2**63, 1000, dtype="u8")
            own = (1000 - 10 * percent) // 2
            a, b = (np.frombuffer(near_duplicates.signature(v), "u1") for v in (values[: 1000 - own], values[own:]))
            assert (a != b).sum() <= different
            assert ((a != b).reshape(-1, length).sum(1) <= (length > 1)).any()


def test_later_line_runs_go(spark):
    run = "\n".join(prose(i, 20) for i in range(3))
    rows = [(10, f"start\n{run}\nend"), (11, f"other\n\n{run}\nlast"), (12, prose(0, 20)), (13, run), *ODD]
    found = {r.doc_id: r.text for r in line_runs.drop_repeated_runs(frame(spark, rows)).collect()}
    assert found[10] == rows[0][1] and found[11] == "other\n\nlast" and found[12] == rows[2][1] and found[13] == ""
    assert found[1] is None and found[3] == ODD[3][1] and found[4] == ODD[5][1]
    assert 13 not in [r.doc_id for r in line_runs.drop_repeated_runs(frame(spark, rows), keep_emptied=False).collect()]


def test_questions_with_other_numbers_are_found(spark):
    question = "a train leaves with {} people and stops after {} km where {} of them get off, how many stay"
    benchmark = spark.createDataFrame([(1, question.format(30, 12, 5)), (2, None), (3, "too short")], "item_id long, text string")
    rows = [(10, "Well. " + question.format(41, 7, 6) + " " + prose(5, 30)), (11, question.format(9, 9, 9)), (12, prose(6, 80)), *ODD]
    found = decontamination.benchmark_matches(frame(spark, rows), benchmark).collect()
    # In 11 one value stands for three different ones.
    assert [(r.doc_id, r.item_id) for r in found] == [(10, 1)]
    assert decontamination.drop_contaminated(frame(spark, rows), benchmark).count() == len(rows) - 1


def test_short_questions_are_found_at_any_place(spark):
    questions = ["how many legs do eight grey spiders have", "add 3 km to the way", "who was it"]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    rows = [(10 * i + k, f"{prose(i, 20 + k)} {q} {prose(k, 20)}") for i, q in enumerate(questions) for k in range(4)]
    rows += [(50, "Then add 7 miles to the way."), (51, "who was"), *ODD]
    found = decontamination.benchmark_matches(frame(spark, rows), benchmark).collect()
    expected = {(10 * i + k, i, len(q.split())) for i, q in enumerate(questions) for k in range(4)} | {(50, 1, 6)}
    assert {(r.doc_id, r.item_id, r.matched_words) for r in found} == expected


def test_names_at_sentence_starts_may_differ(spark):
    question = "{0} has 3 apples. {1} has 5 pears. {0} gives {1} 2 apples."
    benchmark = spark.createDataFrame([(1, question.format("Tom", "Ann"))], "item_id long, text string")
    rows = [(10, "So. " + question.format("Eve", "Jim")), (11, question.format("Eve", "Eve")), (12, question.format("Tom", "Ann")), *ODD]
    found = decontamination.benchmark_matches(frame(spark, rows), benchmark).collect()
    # In 11 one name stands for two different ones.
    assert {(r.doc_id, r.item_id) for r in found} == {(10, 1), (12, 1)}


def test_rows_of_other_numbers_are_no_question(spark):
    benchmark = spark.createDataFrame([(1, "1 2 4 8 16 32 64 128 what comes next")], "item_id long, text string")
    rows = [(10, "17 23 99 4 61 5 72 38"), (11, "So 1 2 4 8 16 32 64 128 what comes next"), *ODD]
    assert [r.doc_id for r in decontamination.benchmark_matches(frame(spark, rows), benchmark).collect()] == [11]


def test_repeated_bytes_match_a_plain_count(spark):
    shared = prose(7, 200)
    rows = [(10, "é" + shared + prose(8, 90)), (11, prose(9, 77) + shared[13:900] + "x"), (12, "ab" * 400), *ODD]
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    expected = Counter()
    for (doc_id, _), t in zip(rows, texts):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if seen[t[i : i + 400]] > 1:
                gone[i : i + 400] = True
        expected[doc_id, int(gone.sum()), hashlib.sha256(bytes(np.frombuffer(t, "u1")[~gone])).hexdigest()] += 1
    found = repeated_bytes.remove_repeated_bytes(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_removed, r.kept_sha256) for r in found) == expected


def test_strings_shared_at_any_offset_are_removed(spark):
    rng = random.Random(2)
    base = prose(20, 500)
    cuts = [sorted(rng.sample(range(len(base)), 2)) for _ in range(40)]
    rows = [(i, prose(100 + i, rng.randint(0, 90)) + base[a:b] + prose(200 + i, rng.randint(0, 90))) for i, (a, b) in enumerate(cuts)]
    rows += [(50, "a" * 401), (51, "b" * 400), (52, prose(21, 70) + "c" * 700), (53, base[:399])]
    seen = Counter(t[i : i + 400] for _, t in rows for i in range(len(t) - 399))
    expected = {
        doc_id: len({i + k for i in range(len(t) - 399) if seen[t[i : i + 400]] > 1 for k in range(400)}) for doc_id, t in rows
    }
    assert {r.doc_id: r.n_removed for r in repeated_bytes.remove_repeated_bytes(frame(spark, rows)).collect()} == expected


def test_finding_repeated_bytes_writes_less_than_the_texts(spark):
    rows = [(i, prose(300 + i, 4000)) for i in range(40)]
    folder = Path(work_dir(spark))
    before = set(folder.glob("byte-*/*"))
    assert repeated_bytes.remove_repeated_bytes(frame(spark, rows)).agg(F.sum("n_removed")).first()[0] == 0
    written = [p for run in set(folder.glob("byte-*/*")) - before for p in run.glob("*.parquet")]
    assert written and sum(p.stat().st_size for p in written) < sum(len(t) for _, t in rows) / 2


def test_top_products_match_sorting(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.integers(-9, 9, 8).astype(float).tolist()) for i in range(700)]
    odd = [(800, None), (801, [1.0, None]), (802, [float("nan")] * 8), (None, [1.0] * 8), (803, [])]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = top_products.top_products(vectors.where("id % 100 = 0"), vectors, 10).collect()
    expected = set()
    for i in range(0, 700, 100):
        order = sorted((-float(np.dot(rows[i][1], v)), j) for j, v in rows if j != i)[:10]
        expected |= {(i, n + 1, j, -s) for n, (s, j) in enumerate(order)}
    assert {tuple(r) for r in found} == expected and len(found) == 70


def test_toxic_pairs_of_terms_are_learned():
    # Made-up terms: only the pair "glorp" with "zib" is labelled toxic.
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(1200):
        extra = [w for w in ("glorp", "zib") if rng.random() < 0.5]
        texts.append(prose(i % 50, 15) + " " + " ".join(extra))
        labels.append(len(extra) == 2)
    ids = [toxicity.terms(t) for t in texts]
    model = toxicity.fit(ids[:1000], np.array(labels[:1000], "f8"))
    right = [(model.score(i) >= 0.5) == y for i, y in zip(ids[1000:], labels[1000:])]
    assert sum(right) >= 190
    assert 0 <= model.score(toxicity.terms(None)) <= 1


def test_context_trees_give_probabilities_and_prefer_known_text(spark):
    docs = frame(spark, [(10, prose(1, 300)), (11, prose(2, 300)), *ODD])
    after = int.from_bytes(prose(1, 300).encode()[:5]) * 256
    every_byte = spark.range(after, after + 256).toDF("gram")
    scores = context_trees.gram_scores(context_trees.count_grams(docs), every_byte).collect()
    assert len(scores) == 256 and sum(10**r.score for r in scores) == pytest.approx(1, abs=1e-6)
    found = {r.doc_id: r for r in context_trees.score_texts(frame(spark, [(1, prose(1, 300)), (2, prose(99, 300)), (3, None)]), docs).collect()}
    assert found[1].bits_per_byte < found[2].bits_per_byte and found[3].n_tokens == 1


def plain_context_score(training: list[str], text: str) -> float:
    """log10 probability of ``text`` by context trees in a dictionary."""
    def paths(text: str):
        data = bytes(5) + text.encode() + b"\xff"
        for i in range(5, len(data)):
            for bit in range(8):
                yield data[i] >> bit & 1, [(data[i - d : i], data[i] >> (bit + 1), bit) for d in range(6)]

    counts, below, weight, score = {}, Counter(), {}, 0.0
    for one, path in (p for t in training for p in paths(t)):
        for node in path:
            counts.setdefault(node, [0, 0])[one] += 1
    for node in sorted(counts, key=lambda n: -len(n[0])):
        zeros, ones = counts[node]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        both = own if len(node[0]) == 5 else np.logaddexp(own, below[node]) - math.log(2)
        weight[node] = 1 if len(node[0]) == 5 else math.exp(own - math.log(2) - both)
        below[node[0][1:], node[1], node[2]] += both if node[0] else 0
    for one, path in paths(text):
        centre, mixed, rest = 0.5, 0.0, 1.0
        for node in path:
            zeros, ones = counts.get(node, (0, 0))
            centre = (ones + centre) / (zeros + ones + 1)
            mixed += rest * weight.get(node, 0) * centre
            rest *= 1 - weight.get(node, 0)
        mixed += rest * centre
        score += math.log10(mixed if one else 1 - mixed)
    return score


def test_contexts_keep_their_own_counts(spark):
    training = [prose(i, 400) for i in range(20)]
    texts = [prose(1, 400), prose(77, 200), "zz 99 unseen", "", prose(77, 200)]
    found = context_trees.score_texts(frame(spark, list(enumerate(texts))), frame(spark, list(enumerate(training)))).collect()
    assert {r.doc_id: r.score for r in found} == pytest.approx({i: plain_context_score(training, t) for i, t in enumerate(texts)}, rel=1e-8)


def test_hashed_words_are_those_of_plain_splitting():
    texts = ["", "one", "", "one two one", "ünï 🙂 \u00a0", prose(5, 500), ""]
    hashes, sizes = context_trees._words([t.encode() + context_trees.END for t in texts])
    plain = [[*t.encode().split(), b""] for t in texts]
    assert sizes.tolist() == [len(ws) for ws in plain]
    assert hashes.tolist() == [xxhash.xxh64_intdigest(w) for ws in plain for w in ws]


def test_scoring_writes_less_than_four_times_the_texts(spark):
    texts = [prose(i, 4000) for i in range(40)]
    files = lambda: {f: f.stat().st_size for f in Path(work_dir(spark).removeprefix("file:")).rglob("*.parquet")}
    before = files()
    docs = frame(spark, list(enumerate(texts)))
    assert context_trees.score_texts(docs, docs).count() == len(texts)
    assert sum(size for f, size in files().items() if f not in before) < 4 * sum(map(len, texts))


def test_columns_with_names_used_inside_do_no_harm(spark):
    names = ["doc", "_doc", "digest", "spans", "_spans", "kept_id", "_kept_id", "text_hash", "_text_hash", "KEPT", "n", "at"]
    run = "\n".join(prose(i, 20) for i in range(3))
    benchmark = spark.createDataFrame([(1, prose(50, 20))], "item_id long, text string")
    rows = [(10, f"start\n{run}\nend"), (11, f"other\n{run}"), (12, prose(1, 200)), (13, prose(1, 200)), (14, prose(50, 20)), *ODD]
    plain = frame(spark, rows)
    docs = plain.select("*", *(F.lit(name).alias(name) for name in names))
    for operator in (line_runs.drop_repeated_runs, near_duplicates.drop_near_duplicates, lambda d: decontamination.drop_contaminated(d, benchmark)):
        found = operator(docs)
        assert found.columns == docs.columns
        assert Counter(map(tuple, found.collect())) == Counter((*r, *names) for r in operator(plain).collect())


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicates, near_duplicates.drop_near_duplicates, line_runs.drop_repeated_runs, repeated_bytes.remove_repeated_bytes,
])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(frame(spark, [])).count() == 0
