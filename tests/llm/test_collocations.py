"""Phrases and their scores, against plain counting.  All texts are made up."""

import random
import re
from collections import Counter

from tessera.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n long, block string, phrase string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, 7, "x", "y") for i, (t, lang) in enumerate(rows)], SCHEMA)


def expected(rows, longest, least, top):
    """Contract of the operator, counted phrase by phrase."""
    f, n = Counter(), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                f.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found = {p: a for p, a in f.items() if a >= least and len(p[1]) > 1}
    rows = []
    for (lang, phrase), a in found.items():
        inside = [b for (other, longer), b in found.items() if other == lang and len(longer) > len(phrase)
                  and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer)))]
        if not any(100 * b >= 80 * a for b in inside):
            cuts = [(f[lang, phrase[:k]], f[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((2_000_000 * a // (x + y), k) for k, (x, y) in enumerate(cuts))
            rows.append((lang, " ".join(phrase), a, *cuts[k], n[lang], score))
    out = []
    for lang in n:
        mine = sorted((r for r in rows if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        out += [(r[0], i + 1, *r[1:]) for i, r in enumerate(mine[:top])]
    return sorted(out)


def made_up(n):
    rng = random.Random(4)
    vocabulary = ["Ab", "cé", "d e", "日本", "f-g", "h", "I", "j'k", "l\x00m"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "! ", "\x0b"]
    def text():
        return "".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(rng.randint(0, 60))) + rng.choice(["", "New York City hall"])
    return [(text(), rng.choice(["en", "en", "fr", None, "und"])) for _ in range(n)]


ODD = [(None, "en"), ("", None), (" \t.\n", "xx"), ("same words here. " * 40, "fr"), ("same words here. " * 40, "fr"), ("a b " * 30_000, "en")]


def test_collocations_match_plain_counting(spark):
    rows = made_up(500) + ODD
    for top in (2000, 5):
        found = collocations.collocations(frame(spark, rows).repartition(3), least=10, top=top).collect()
        assert sorted(tuple(r) for r in found) == expected(rows, 4, 10, top)


def test_small_blocks_and_shared_fingerprints_change_nothing(spark, monkeypatch):
    rows = made_up(200) + ODD[:5]
    docs = frame(spark, rows)
    plain = {tuple(r) for r in collocations.frequent_phrases(docs, 3, 5).collect()}
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 2000)
    assert {tuple(r) for r in collocations.frequent_phrases(docs, 3, 5).collect()} == plain
    words = collocations.Words(b"a b a b c\na b", "en")
    # Places that share one fingerprint by chance are still told apart by their words.
    phrases, counts = words.counted(words.phrases(2), 2)
    assert dict(zip(phrases, counts.tolist())) == {"a b": 3, "b a": 1, "b c": 1}


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(frame(spark, [])).count() == 0
    assert collocations.collocations(frame(spark, [(None, "en")])).count() == 0
