"""Align the tokens of a byte-level BPE tokenizer (A) with those of a piece tokenizer (B).

Both tokenizers always end a token where a blank follows another character, so a text is a
sequence of words that can be aligned one by one, and a word is aligned once however
often it occurs.  All new words of a batch move in lockstep: one vector holds each word's
pointers into its A and B tokens; every step emits a link for each word, moves on the side
that ends first (both at a cut), and drops the words that are finished.

How often two ids are linked in the whole corpus is counted per block of documents and
summed up by a shuffle, which also returns to each block the sums for the pairs in it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import bounded_batches, release_memory, written

WORDS_PER_BLOCK = 150_000  # different words that a task holds before it starts a new block
USES_PER_BLOCK = 1_000_000  # words of all texts in a block, however few different ones they are
WORDS_PER_TEXT = 500  # words encoded at a time
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space but the blank.  A blank after any other character starts a word.
SPACE = "\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_START = re.compile(f"(?<=[^ {SPACE}])(?= )")
SPACE_AND_BLANK = re.compile(f"[{SPACE}] ")
ENDS_IN_SPACE = re.compile(f"(?:^|[ {SPACE}])\\Z")


class ByteTokens:
    """A byte-level BPE from a ``tokenizers`` JSON file whose ids follow its merges."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        ranks = [model["vocab"][m] for m in merges]
        if ranks != sorted(ranks):
            raise ValueError(f"{path}: token ids don't follow the merges")
        wanted = set(merges)
        tokens = {t: i for t, i in model["vocab"].items() if len(t) == 1 or t in wanted}
        known = {bytes(map(byte.__getitem__, t)): i for t, i in tokens.items()}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
        self.bytes = {i: token for token, i in known.items()}

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(" " + text)


class PieceTokens:
    """A sentencepiece model with byte fallback; it puts a blank before each text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        self.bytes = {
            i: bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        }

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text) if text else [self.model.piece_to_id("▁")]


def split_words(text: str) -> list[str]:
    """The words of a blank and ``text``, each without the blank it starts with."""
    if text[:1] == " " or text[-1:] == " " or "  " in text or SPACE_AND_BLANK.search(text):
        return [w[1:] for w in WORD_START.split(" " + text)]
    return text.split(" ")


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of many texts at once, as A and B token numbers, and which of them end a group.

    ``a_first`` and ``b_first`` hold each text's first token and the end of the last text; token ends are
    bytes within the text.  A and B tokens of a text cover the same bytes."""
    a, b, stop = a_first[:-1].copy(), b_first[:-1].copy(), a_first[1:]
    links_a, links_b, cuts = [], [], []
    active = a < stop
    while True:
        if not active.all():
            a, b, stop = a[active], b[active], stop[active]
        if not len(a):
            break
        a_end, b_end = a_ends[a], b_ends[b]
        links_a.append(a)
        links_b.append(b)
        cuts.append(a_end == b_end)
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        active = a < stop
    none = np.zeros(0, "i8")
    return np.concatenate([none, *links_a]), np.concatenate([none, *links_b]), np.concatenate([none.astype(bool), *cuts])


class Alignment:
    """Aligned words, numbered in the order in which they were first seen."""

    def __init__(self, a: ByteTokens, b: PieceTokens):
        self.a, self.b = a, b
        self.a_text = np.array([[b"%d," % i, b"%d|" % i] for i in range(max(a.bytes) + 1)], object)
        self.b_text = np.array([[b"%d," % i, b"%d;" % i] for i in range(max(b.bytes) + 1)], object)
        self.lengths = [np.array([len(side.bytes.get(i, b"")) for i in range(max(side.bytes) + 1)]) for side in (a, b)]
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[bytes | None] = []  # None: the tokens don't give back the word
        self.sizes = [np.zeros((4, 0), "i8")]  # A tokens, B tokens, groups, links
        self.links = [np.zeros(0, "u4")]  # A id and B id in one number, word by word

    def learn(self, texts: list[str | None]) -> None:
        """Align all words of ``texts`` that are not known yet."""
        words = {w for text in texts if text for w in split_words(text)} - self.number.keys()
        # A blank after a word starts the next one, so many words can be encoded as one text.
        alone = [[w] for w in words if ENDS_IN_SPACE.search(w)]
        plain = list(words.difference(w for w, in alone))
        todo = alone + [plain[i : i + WORDS_PER_TEXT] for i in range(0, len(plain), WORDS_PER_TEXT)]
        right: list[str] = []
        ids: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
        while todo:
            some = todo.pop()
            text = " ".join(some)
            a, b = self.a.encode(text), self.b.encode(text)
            sides = [b"".join(map(side.bytes.__getitem__, found)) for side, found in ((self.a, a), (self.b, b))]
            if sides[0] == sides[1] == (" " + text).encode():
                right += some
                ids[0].append(np.array(a, "i4"))
                ids[1].append(np.array(b, "i4"))
            elif len(some) > 1:
                todo += [[w] for w in some]
            else:
                self.number[some[0]] = len(self.groups)
                self.groups.append(None)
                self.sizes.append(np.zeros((4, 1), "i8"))
        if right:
            self._align(right, [np.concatenate(x) for x in ids])

    def _align(self, words: list[str], flat: list[np.ndarray]) -> None:
        starts = np.concatenate([[0], np.cumsum([len(w.encode()) + 1 for w in words])])
        ends = [np.cumsum(length[ids]) for length, ids in zip(self.lengths, flat)]
        first = [np.searchsorted(e, starts, "right") for e in ends]
        # Both sides cover the same bytes, so ends counted over all words are as good as ends in a word.
        a, b, cut = lockstep(*ends, *first)
        word = np.searchsorted(first[0], a, "right") - 1
        order = np.lexsort((b, a))
        links = (flat[0][a].astype("i8") << 15 | flat[1][b]).astype("u4")[order]

        a_last, b_last = np.zeros(len(flat[0]), bool), np.zeros(len(flat[1]), bool)
        a_last[a[cut]] = b_last[b[cut]] = True
        a_stop, b_stop = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        texts = np.empty(len(a_last) + len(b_last), object)
        # A group's A tokens follow all B tokens of earlier groups; its B tokens follow its A tokens.
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        texts[np.arange(len(a_last)) + np.append(0, b_stop)[a_group]] = self.a_text[flat[0], a_last.astype("i8")]
        texts[np.arange(len(b_last)) + np.append(a_stop, 0)[b_group]] = self.b_text[flat[1], b_last.astype("i8")]
        texts, at = texts.tolist(), (first[0] + first[1]).tolist()

        self.number |= {w: len(self.groups) + i for i, w in enumerate(words)}
        self.groups += [b"".join(texts[s:e])[:-1] for s, e in zip(at, at[1:])]
        n_groups, n_links = (np.bincount(x, minlength=len(words)) for x in (word[cut], word))
        self.sizes.append(np.stack([np.diff(first[0]), np.diff(first[1]), n_groups, n_links]))
        self.links.append(links)

    def text_groups(self, text: str | None) -> tuple[np.ndarray, bytes]:
        """Word numbers and groups of a learned text; nothing if the tokens don't give it back."""
        if text:
            words = list(map(self.number.__getitem__, split_words(text)))
            groups = list(map(self.groups.__getitem__, words))
            if None not in groups:
                return np.array(words, "u4"), b";".join(groups)
        return np.zeros(0, "u4"), b""


def token_groups(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """doc_id and groups of every document: ``a1,a2|b1;a3|b2,b3`` lists the ids between two cuts.

    See :func:`alignment_statistics` for odd texts."""
    bounded_batches(docs.sparkSession)

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Alignment(ByteTokens(byte_tokenizer), PieceTokens(piece_tokenizer))
        for batch in batches:
            known.learn(batch["text"].tolist())
            batch["groups"] = np.array([known.text_groups(t)[1].decode() for t in batch.pop("text")], object)
            yield batch
            if len(known.groups) > WORDS_PER_BLOCK:
                known.clear()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(aligned, "doc_id long, groups string")


def planes(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then their second ones, and so on: small numbers hardly count once files and
    shuffles are compressed."""
    return values.ravel().view("u1").reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(data, "u1").reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


BLOCK = (
    "doc_ids array<long>, digests array<string>, sizes binary, n_words binary, words binary, "
    "n_links binary, links binary, pairs binary, counts binary"
)


def _blocks(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Blocks of documents as word numbers, with the links of their different words."""

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Alignment(ByteTokens(byte_tokenizer), PieceTokens(piece_tokenizer))
        doc_ids, digests, numbers, uses = [], [], [], 0

        def block() -> pd.DataFrame:
            words, sizes = np.concatenate(numbers), np.concatenate(known.sizes, axis=1)
            n_words = np.array([len(n) for n in numbers], "i8")
            per_doc = np.concatenate([np.zeros((4, 1), "i8"), np.cumsum(sizes[:, words], axis=1)], axis=1)
            ends = np.concatenate([[0], np.cumsum(n_words)])
            pairs, links = np.unique(np.concatenate(known.links), return_inverse=True)
            uses = np.repeat(np.bincount(words, minlength=sizes.shape[1]), sizes[3])
            counts = np.bincount(links, uses, len(pairs)).astype("i8")
            columns = {
                "sizes": np.diff(per_doc[:, ends]), "n_words": n_words, "words": words, "n_links": sizes[3],
                "links": links.astype("u4"), "pairs": pairs, "counts": counts,
            }
            lists = {"doc_ids": [doc_ids], "digests": [digests]}
            return pd.DataFrame(lists | {name: [planes(values)] for name, values in columns.items()})

        for batch in batches:
            known.learn(batch["text"].tolist())
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                words, groups = known.text_groups(text)
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                digests.append(hashlib.sha256(groups).hexdigest() if groups else "")
                numbers.append(words)
                uses += len(words)
                if uses >= USES_PER_BLOCK:  # the next block goes on with the words aligned so far
                    yield block()
                    doc_ids, digests, numbers, uses = [], [], [], 0
                    release_memory()
            if len(known.groups) > WORDS_PER_BLOCK:
                if doc_ids:
                    yield block()
                known.clear()
                doc_ids, digests, numbers, uses = [], [], [], 0
                release_memory()
        if doc_ids:
            yield block()
        del known, doc_ids, digests, numbers
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(aligned, BLOCK)


def alignment_statistics(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """How well the two tokenizers agree on each document.

    doc_id; n_a and n_b tokens; n_groups between places where both end a token; n_links, pairs of
    overlapping tokens; n_best, links whose id pair is the most frequent one of its B id in the corpus;
    count_sum, the corpus counts of all links together; groups_sha256 of the text that
    :func:`token_groups` gives.

    A NULL or empty text, or one that the tokens of a side don't give back byte by byte, has no tokens:
    zeros and an empty digest.  Repeated rows count each; other columns are ignored."""
    bounded_batches(docs.sparkSession)
    blocks = written(
        _blocks(docs, byte_tokenizer, piece_tokenizer).withColumn("block", F.monotonically_increasing_id()), "token-alignment"
    )

    def pair_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, pairs, counts in zip(batch["block"], batch["pairs"], batch["counts"]):
                yield pd.DataFrame({"block": block, "pair": from_planes(pairs, "u4").astype("i4"), "n": from_planes(counts, "i8")})

    rows = blocks.select("block", "pairs", "counts").mapInPandas(pair_rows, "block long, pair int, n long")
    totals = rows.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair").bitwiseAND(0x7FFF))
    best = totals.groupBy("b").agg(F.max("n").alias("most"))
    totals = written(totals.join(best, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "token-pairs")
    known = rows.select("block", "pair").join(totals, "pair")

    def per_document(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        known = known.sort_values("pair")
        values = np.stack([known["best"].to_numpy("i8"), known["n"].to_numpy("i8")])
        read = lambda name, kind: from_planes(row[name], kind)
        total = lambda x, n: np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], np.cumsum(n)])])
        links, n_links, words, n_words = read("links", "u4"), read("n_links", "i8"), read("words", "u4"), read("n_words", "i8")
        sums = [total(total(v[links], n_links)[words], n_words) for v in values]
        columns = dict(zip(["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"], [*read("sizes", "i8").reshape(4, -1), *sums]))
        return pd.DataFrame({
            "doc_id": pd.array(list(row["doc_ids"]), "Int64"), **columns, "groups_sha256": np.array(list(row["digests"]), object),
        })

    return blocks.drop("pairs", "counts").groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        per_document, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
