"""Packing, against plain tokenisation of whole texts.  All texts are made up."""

import os
import random
import weakref
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing, toxicity

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, length long, part int, offset string"
PARTS = ["The", "zürich", "don't", "a|b", "|", "||", "İx", "x=1;", "<|endoftext|>", "日本語", "12,5", "🙂!", "\u0301e", "naïve", "end."]


def made_up(n, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) + rng.choice([" ", "\n", "  ", "\t"]) for _ in range(rng.randint(0, 400))) for _ in range(n)]


def test_word_ids_equal_whole_texts(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 10)
    monkeypatch.setattr(packing, "WORDS_PER_TEXT", 4)
    plain, ids, texts = Tokenizer.from_file(PATH), packing.WordIds(PATH), [t.replace("<|endoftext|>", "") for t in made_up(40)]
    for some in (texts[:20], texts[20:]):
        expected = [plain.encode(t, add_special_tokens=False).ids for t in some]
        assert [np.frombuffer(x, "<u4").tolist() for x in ids.encode(some)] == expected


def test_words_of_packing_are_forgotten_when_other_work_begins():
    ids = weakref.ref(packing.word_ids(PATH))
    assert packing.word_ids(PATH) is ids()
    toxicity.terms("other work")
    assert ids() is None


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (1, ""), (None, "x"), (2, "word " * 9000), *enumerate(made_up(200), 10)]])
def test_every_token_has_one_place(spark, rows):
    docs = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in rows], SCHEMA)
    found = packing.pack_documents(docs, PATH).collect()
    plain = Tokenizer.from_file(PATH)
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in rows}
    assert Counter(r.doc_id for r in found if r.start == 0) == Counter(i for i, _ in rows)
    sequences = defaultdict(list)
    for r in found:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *[o + n for o, n in sorted(pieces)]]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
    total = sum(r.length for r in found)
    assert total == sum(len(ids[i]) for i, _ in rows) and len(sequences) <= total / 2048 * 1.02 + 1
