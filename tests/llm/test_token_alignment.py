"""Token alignment, against both tokenizers on whole texts.  All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from tessera.llm import token_alignment

SCHEMA = "doc_id long, text string, block long, pair string, n int"
FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def token_bytes():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    byte = {chr(i) if i in shown else chr(next(hidden)): i for i in range(256)}

    def both(text):
        x = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        y = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text))]
        return x, y

    return both


def spans(tokens):
    end, out = 0, []
    for i, data in tokens:
        out.append((i, end, end := end + len(data)))
    return out


def expected(texts):
    """Every rule spelled out: links are token pairs whose byte ranges overlap."""
    both, docs, counts = token_bytes(), [], Counter()
    for text in texts:
        x, y = both(text) if text else ([], [])
        if any(b"".join(d for _, d in side) != (" " + (text or "")).encode() for side in (x, y)):
            x, y = [], []
        x, y = spans(x), spans(y)
        links = [(i, j) for i, s, e in x for j, t, f in y if s < f and t < e]
        counts.update(links)
        groups, start = [], 0
        for cut in sorted({e for _, _, e in x} & {e for _, _, e in y}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in (x, y)))
            start = cut
        docs.append((len(x), len(y), links, groups))
    most = Counter()
    for (i, j), n in counts.items():
        most[j] = max(most[j], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, links, groups in docs
    ]


def made_up(n):
    rng = random.Random(8)
    parts = ["the", "Zürich", "naïve", "日本語", "don't", "x=1;", "<s>", "<|endoftext|>", "12345", "\U0001f642", "é", "Mehrwertsteuer", "a\x00b", "ﬁn"]
    gaps = [" "] * 12 + ["  ", "\n", " \n", "\n ", "\t", "", "　 ", "   ", "\r\n", "\xa0"]
    return ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randint(1, 25))) for _ in range(n)]


ODD = [None, "", " ", "   ", "\n", "a▁b", "same text", "same text", " leading", "trailing  ", "word " * 400]


@pytest.mark.parametrize("words_per_block", [250_000, 20])
def test_statistics_match_both_tokenizers(spark, monkeypatch, words_per_block):
    monkeypatch.setattr(token_alignment, "WORDS_PER_BLOCK", words_per_block)
    texts = made_up(150) + ODD
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = sorted(tuple(r) for r in token_alignment.alignment_statistics(docs, *FILES).collect())
    assert found == [(i, *e) for i, e in enumerate(expected(texts))]
    groups = {r.doc_id: r.groups for r in token_alignment.token_groups(docs, *FILES).collect()}
    assert all(r[-1] == (hashlib.sha256(groups[r[0]].encode()).hexdigest() if groups[r[0]] else "") for r in found)


def test_repeated_missing_and_no_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    found = token_alignment.alignment_statistics(docs, *FILES).collect()
    assert Counter(r.doc_id for r in found) == {None: 1, 1: 2} and {r.count_sum for r in found} == {6}
    assert token_alignment.alignment_statistics(docs.limit(0), *FILES).count() == 0


def test_blocks_of_repetitive_texts_stay_small(spark):
    docs = spark.range(3000).coalesce(1).selectExpr("id AS doc_id", "repeat('some word ', 500) AS text")
    sizes = [r.n for r in token_alignment._blocks(docs, *FILES).selectExpr("octet_length(words) / 4 AS n").collect()]
    assert sum(sizes) >= 3_000_000 and max(sizes) <= 1_100_000
    found = token_alignment.alignment_statistics(docs, *FILES).drop("doc_id").distinct().collect()
    assert len(found) == 1 and found[0].count_sum >= 3000 * found[0].n_best > 0


def test_blocks_take_few_bytes_a_word_once_compressed(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("aeiounrst", k=rng.randint(2, 8))) for _ in range(2000)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(vocabulary, k=4000))) for i in range(50)], "doc_id long, text string").coalesce(1)
    blocks = token_alignment._blocks(docs, *FILES).collect()
    numbers = [bytes(value) for block in blocks for value in block if isinstance(value, (bytes, bytearray))]
    assert sum(len(pa.compress(x, "snappy", asbytes=True)) for x in numbers) < 2.4 * 50 * 4000
