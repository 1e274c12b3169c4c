"""Phrases whose words occur together more often than apart, per language.

Texts are gathered into blocks of a few megabytes.  In a block, prefix polynomials over
word hashes give the fingerprint of every phrase at once (Rabin-Karp), and equal ones are
counted there.  A shuffle adds up the counts of each fingerprint; it moves sorted
fingerprints as packed differences, and tells each block which of its fingerprints are
frequent.  Only those phrases are then read from the text and counted again as texts, so
that two phrases with one fingerprint can't be taken for each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import bounded_batches, written

BLOCK_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# Upper case becomes lower case, a tab a blank, and whatever ends a piece a line feed.
NORMAL = bytes(10 if b in PIECE_ENDS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def text_blocks(docs: DataFrame) -> DataFrame:
    """Normalised texts of one language per row: block, lang, text (compressed), n_words, n_bytes."""

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}

        def block(lang: str) -> pd.DataFrame:
            text = b"\n".join(held.pop(lang))
            del size[lang]
            return pd.DataFrame({"lang": [lang], "text": [zstandard.compress(text)], "n_words": len(word_bounds(text)[0]), "n_bytes": len(text)})

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                held.setdefault(lang, []).append(text.encode().translate(NORMAL))
                size[lang] = size.get(lang, 0) + len(held[lang][-1]) + 1
                if size[lang] >= BLOCK_BYTES or sum(size.values()) >= 4 * BLOCK_BYTES:
                    yield block(max(size, key=size.get))
        for lang in list(held):
            yield block(lang)

    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    blocks = texts.mapInPandas(gathered, "lang string, text binary, n_words long, n_bytes long")
    return written(blocks.withColumn("block", F.monotonically_increasing_id()), "phrase-blocks")


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in a normalised text."""
    data = np.frombuffer(text, "u1")
    inside = np.concatenate([[False], (data != 32) & (data != 10), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


class Words:
    """The words of a block as numbers, and the fingerprints of its phrases."""

    def __init__(self, text: bytes, lang: str):
        starts, ends = word_bounds(text)
        data = np.frombuffer(text, "u1")
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype("i8")
        letters = data[(data != 32) & (data != 10)]
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
        ).dictionary_encode()
        self.codes = coded.indices.to_numpy().astype("i8")
        self.known = coded.dictionary.to_pylist()
        self.piece = np.searchsorted(np.flatnonzero(data == 10), starts)
        seed = xxhash.xxh3_64_intdigest(lang.encode())
        hashes = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in self.known], "u8")
        self.unshift = np.cumprod(np.full(len(starts) + 1, pow(BASE, -1, 2**64), "u8"))
        shift = np.cumprod(np.full(len(starts), BASE, "u8"))
        self.prefix = np.concatenate([np.zeros(1, "u8"), np.cumsum(hashes[self.codes] * shift, dtype="u8")])

    def phrases(self, n: int) -> np.ndarray:
        """Places at which ``n`` words of one piece start."""
        last = max(len(self.codes) - n + 1, 0)
        return np.flatnonzero(self.piece[:last] == self.piece[n - 1 :][:last])

    def fingerprints(self, at: np.ndarray, n: int) -> np.ndarray:
        return (self.prefix[at + n] - self.prefix[at]) * self.unshift[at]

    def counted(self, at: np.ndarray, n: int) -> tuple[list[str], np.ndarray]:
        """The different phrases of ``n`` words at the given places, and how often each is there."""
        ids = self.codes[at]
        for k in range(1, n):
            ids = np.unique(ids * len(self.known) + self.codes[at + k], return_inverse=True)[1]
        _, first, counts = np.unique(ids, return_index=True, return_counts=True)
        words = self.codes[at[first][:, None] + np.arange(n)]
        return [b" ".join([self.known[c] for c in row]).decode() for row in words.tolist()], counts


def packed(sorted_keys: np.ndarray) -> bytes:
    """Differences of ascending keys, their first bytes together, then their second ones, and so on:
    the high bytes are mostly zero and vanish in the shuffle's compression."""
    return np.diff(sorted_keys, prepend=np.uint64(0)).view("u1").reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, "u1").reshape(8, -1).T.copy().view("u8").ravel(), dtype="u8")


def frequent_fingerprints(blocks: DataFrame, longest: int, least: int) -> DataFrame:
    """block, keys: the packed fingerprints in each block that occur ``least`` times in all."""
    n_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    n_slots = np.uint64(n_bytes // BLOCK_BYTES + 1)  # as many fingerprints in a slot as in a block

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, lang, text in zip(batch["block"], batch["lang"], batch["text"]):
                words = Words(zstandard.decompress(text), lang)
                for n in range(1, longest + 1):
                    keys, counts = np.unique(words.fingerprints(words.phrases(n), n), return_counts=True)
                    slots, first = np.unique(((keys >> np.uint64(32)) * n_slots) >> np.uint64(32), return_index=True)
                    ends = np.append(first[1:], len(keys))
                    yield pd.DataFrame({
                        "slot": slots.astype("i8"), "block": block, "keys": [packed(keys[a:b]) for a, b in zip(first, ends)],
                        "counts": [counts[a:b].astype("u4").tobytes() for a, b in zip(first, ends)],
                    })
                del words, keys, counts
                pa.default_memory_pool().release_unused()

    def frequent(slot: pd.DataFrame) -> pd.DataFrame:
        parts = [unpacked(k) for k in slot["keys"]]
        keys = np.concatenate(parts)
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        counts = np.concatenate([np.frombuffer(c, "u4") for c in slot["counts"]])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        totals = np.add.reduceat(counts[order], first, dtype="i8")
        often = np.repeat(totals >= least, np.diff(np.append(first, len(keys))))
        keys, owner = keys[often], owner[order][often]
        mine = [keys[owner == i] for i in np.unique(owner)]
        return pd.DataFrame({"block": slot["block"].to_numpy()[np.unique(owner)], "keys": [packed(k) for k in mine]})

    rows = blocks.select("block", "lang", "text").mapInPandas(counted, "slot long, block long, keys binary, counts binary")
    return rows.groupBy("slot").applyInPandas(frequent, "block long, keys binary")


def _phrase_counts(blocks: DataFrame, longest: int, least: int) -> DataFrame:
    wanted = frequent_fingerprints(blocks, longest, least).groupBy("block").agg(F.collect_list("keys").alias("wanted"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text, parts in zip(batch["lang"], batch["text"], batch["wanted"]):
                words, keys = Words(zstandard.decompress(text), lang), np.sort(np.concatenate([unpacked(p) for p in parts]))
                hit = np.ones(len(words.codes) + 1, bool)
                for n in range(1, longest + 1):
                    # A frequent phrase starts and ends with frequent shorter ones.
                    at = words.phrases(n)
                    at = at[hit[at] & hit[at + (n > 1)]]
                    found = words.fingerprints(at, n)
                    at = at[keys[np.minimum(np.searchsorted(keys, found), len(keys) - 1)] == found]
                    hit = np.zeros_like(hit)
                    hit[at] = True
                    phrases, counts = words.counted(at, n)
                    yield pd.DataFrame({
                        "lang": np.full(len(phrases), lang, object), "phrase": np.array(phrases, object), "n_words": n, "n": counts,
                    })

    rows = blocks.join(wanted, "block").select("lang", "text", "wanted").mapInPandas(read, "lang string, phrase string, n_words int, n long")
    return rows.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """lang, phrase, n_words and n of every phrase of up to ``longest`` words with ``least`` occurrences.

    Words are separated by blanks and tabs and lower-cased in A-Z; punctuation (.,;:!?) and line
    ends separate phrases.  Overlapping occurrences count.  A NULL lang is ``und``; NULL and empty
    texts hold nothing; repeated rows count each; other columns are ignored."""
    bounded_batches(docs.sparkSession)
    return _phrase_counts(text_blocks(docs), longest, least)


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two words or more in each language.

    A phrase is cut in two where its parts are least bound to each other: score is
    floor(2,000,000 a / (l + r)) at the cut where this is lowest, with a, l and r the occurrences of the
    phrase and both parts.  A phrase goes if a longer frequent one holds it and has 80 % of
    its occurrences.  Returns lang, rank, phrase, a, l, r, n (all words of the language), score.
    Texts and odd rows are read as in :func:`frequent_phrases`; ties go to the more frequent phrase,
    then to the first in byte order."""
    bounded_batches(docs.sparkSession)
    blocks = text_blocks(docs)
    found = written(_phrase_counts(blocks, longest, least), "phrases")
    words, size = F.split("phrase", " "), F.col("n_words")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")

    k = F.col("k")
    cuts = found.where(size > 1).select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), k).alias("left"), part(k + 1, size - k).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)").cast("long")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = [(i, n) for n in range(2, longest) for i in range(1, longest - n + 2)]
    inner = F.array(*[F.when((size > n) & (size >= i + n - 1), part(F.lit(i), F.lit(n))) for i, n in spans])
    holders = found.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "n").where("phrase IS NOT NULL")
    holders = holders.groupBy("lang", "phrase").agg(F.max("n").alias("held"))
    kept = weakest.join(holders, ["lang", "phrase"], "left").where("held IS NULL OR 5 * held < 4 * a")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
