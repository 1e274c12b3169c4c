"""Language-model scores of texts by context-tree weighting over bytes.

A byte is eight binary decisions, each with a tree of the bytes before it.  Every node
holds a Krichevsky-Trofimov estimate; its weighted probability is the mean of that
estimate and the product of its children's.

A gram is a byte with the bytes before it, the nearest first, so all longer contexts of a
short one are neighbours.  Texts are gathered into blocks of a few megabytes; a shuffle
moves each block's different grams and words, packed, to the slots they are dealt to and
brings their scores back.  A slot holds the exact counts of its contexts from all training
texts, so the model grows with the corpus and no single process holds it.  Only the nodes
of the shortest contexts, whose number has a limit, are known to all slots.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.collocations import packed, unpacked
from tessera.llm.common import bounded_batches, release_memory, written
from tessera.llm.near_duplicates import LOWER
from tessera.llm.token_alignment import from_planes, planes

DEPTH = 5
TOP = 2  # the longest contexts that all slots know
END = b"\xff"  # never part of UTF-8 text
BLOCK_BYTES, PART_BYTES = 8 << 20, 1 << 19
UNIT = 2.0**-35  # scores of single bytes are passed on as multiples of it, which take less space
SLOTS, BYTES_PER_SLOT = 128, 64 << 20  # the fewest slots, and the training text for which there is one more
NODE = ["node", "ones", "total", "below"]
LOG_GAMMA = np.array([math.inf, *(math.lgamma(i / 2) for i in range(1, 4096))])  # of halves


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for multiples of one half, by Stirling's series where they are large."""
    found = LOG_GAMMA[np.minimum(2 * x, len(LOG_GAMMA) - 1).astype("i8")]
    large = 2 * x >= len(LOG_GAMMA)
    y = x[large]
    found[large] = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return found


def _shorter(node: np.ndarray, fewer: int = 1) -> np.ndarray:
    """The same decisions without the farthest bytes of their contexts."""
    return node >> 8 * (fewer + 1) << 8 | node & 255


def _climb(nodes: list[np.ndarray], lengths: int) -> tuple[list[tuple[np.ndarray, ...]], list[np.ndarray]]:
    """Node, ones, total, weight and parent's place for so many context lengths, the longest first.

    ``nodes`` are node, ones, total and the sum of the children's weighted probabilities, if they have any.
    Also gives the same for the next shorter contexts."""
    levels = []
    for _ in range(lengths):
        node, ones, total, *below = nodes
        own = _log_gamma(total - ones + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(total + 1) - math.log(math.pi)
        weighted = np.logaddexp(own, below[0]) - math.log(2) if below else own
        weight = np.exp(own - math.log(2) - weighted) if below else np.ones(len(node))
        parents, place = np.unique(_shorter(node), return_inverse=True)
        levels.append((node, ones, total, weight, place))
        nodes = [parents, *(np.bincount(place, x, len(parents)) for x in (ones, total, weighted))]
    return levels, nodes


def _descend(levels: list[tuple[np.ndarray, ...]], centre: np.ndarray, mixed: np.ndarray, rest: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Node, estimate, mix so far and share left to longer contexts, the shortest context first.

    The Krichevsky-Trofimov estimate adds half a zero and half a one to the counts.  For
    predictions the added one is split as the next shorter context predicts, so a context
    seen once or never doesn't forget what shorter ones know."""
    found = []
    for node, ones, total, weight, parent in reversed(levels):
        centre = (ones + centre[parent]) / (total + 1)
        mixed, rest = mixed[parent] + rest[parent] * weight * centre, rest[parent] * (1 - weight)
        found.append((node, centre, mixed, rest))
    return found


def _nodes(grams: np.ndarray, n: np.ndarray, bit: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Node, ones and total of one bit of ascending ``grams``, and each gram's node.

    A node's number is the gram down to the decided bit, which is set, and zeros."""
    node = (grams >> bit | 1) << bit
    first = np.append(True, node[1:] != node[:-1])[: len(node)]
    place = np.cumsum(first) - 1
    return [node[first], *(np.bincount(place, x, first.sum()) for x in (n * (grams >> bit & 1), n))], place


def _top(nodes: list[np.ndarray]) -> list[tuple[np.ndarray, ...]]:
    levels, (node, *_) = _climb(nodes, TOP + 1)
    return _descend(levels, *(np.full(len(node), x) for x in (0.5, 0.0, 1.0)))


def _scores(grams: np.ndarray, n: np.ndarray, top: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """The log10 probability of each gram's last byte; ``grams`` ascend, with all that continue their ``TOP`` + 1 nearest bytes.

    Grams without counts get nodes too; these change no other and predict as the next shorter context."""
    scores = np.zeros(len(grams))
    for bit in range(8):
        nodes, place = _nodes(grams, n, bit)
        levels, (node, *_) = _climb(nodes, DEPTH - TOP)
        values = [np.full(len(node), x) for x in (0.5, 0.0, 1.0)]
        for length, (known, *known_values) in enumerate(top):
            if len(known):
                wanted = _shorter(node, TOP - length)
                at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                values = [np.where(known[at] == wanted, x[at], value) for x, value in zip(known_values, values)]
        chance = _descend(levels, *values)[-1][2][place]
        scores += np.log10(np.where(grams >> bit & 1, chance, 1 - chance))
    return scores


def _blocks(docs: DataFrame) -> DataFrame:
    """doc_ids and text: the lower-cased words of many documents with single blanks, an end after each (compressed)."""

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                texts.append(b" ".join((text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()) + END)
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield pd.DataFrame({"doc_ids": [doc_ids], "text": [zstandard.compress(b"".join(texts))]})
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield pd.DataFrame({"doc_ids": [doc_ids], "text": [zstandard.compress(b"".join(texts))]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(gathered, "doc_ids array<long>, text binary")


def _grams(texts: list[bytes]) -> np.ndarray:
    """Each byte, as the last of a number, after the ``DEPTH`` before it, the nearest first."""
    data = np.frombuffer(b"".join(bytes(DEPTH) + t for t in texts), "u1")
    grams = np.zeros(len(data) - DEPTH, "i8")
    for back in [*range(1, DEPTH + 1), 0]:
        grams <<= 8
        grams |= data[DEPTH - back : len(data) - back]
    inside = np.ones(len(data), bool)
    starts = np.cumsum([0, *(len(t) + DEPTH for t in texts[:-1])])
    inside[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return grams[inside[DEPTH:]]


def _slots(grams: np.ndarray, n_slots: int) -> np.ndarray:
    """Contexts that agree in more than ``TOP`` bytes share a slot."""
    nearest = (grams >> 8 * (DEPTH - TOP)).astype("u8")
    return ((nearest * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(n_slots)).astype("i8")


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of the texts, an empty one for each end, and their number in each text."""
    # With a blank after the last word too, there is one word before every blank and every end.
    data = np.frombuffer(b"".join(t if t == END else t[:-1] + b" " + END for t in texts), "u1")
    ends = data == END[0]
    breaks = ends | (data == 32)
    stops = np.flatnonzero(breaks)
    offsets = np.append(0, stops - np.arange(len(stops)))
    coded = pa.Array.from_buffers(
        pa.large_binary(), len(stops), [None, pa.py_buffer(offsets), pa.py_buffer(data[~breaks])]
    ).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_numpy(zero_copy_only=False)], "u8")
    return hashes[coded.indices.to_numpy()], np.diff(np.flatnonzero(ends[stops]), prepend=-1)


def _occurrences(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The grams of the texts one after another, with their number in each text; and the same for hashed words."""
    return [(_grams(texts).view("u8"), np.array([len(t) for t in texts], "i8")), _words(texts)]


class Block:
    """The different grams and words of a block, ordered by slot; the slots of words follow those of grams."""

    def __init__(self, text: bytes, n_slots: int):
        self.parts, size = [[]], 0  # a block's texts are read a part at a time
        for doc in zstandard.decompress(text).split(END)[:-1]:
            if size >= PART_BYTES:
                self.parts.append([])
                size = 0
            self.parts[-1].append(doc + END)
            size += len(doc)
        found = [[np.unique(values, return_counts=True) for values, _ in _occurrences(texts)] for texts in self.parts]
        self.sorted, self.orders, slots, counts = [], [], [], []
        for kind, parts in enumerate(zip(*found)):
            keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            mine = (keys % np.uint64(n_slots)).astype("i8") + n_slots if kind else _slots(keys.view("i8"), n_slots)
            order = np.argsort(mine, kind="stable")
            self.sorted.append(keys)
            self.orders.append(order)
            slots.append(mine[order])
            counts.append(np.bincount(place, np.concatenate([n for _, n in parts])).astype("i8")[order])
        self.slots, self.counts = np.concatenate(slots), np.concatenate(counts)

    def text_answers(self, answers: np.ndarray) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
        """The answers for each gram and each word of some texts, with their numbers in each text."""
        by_key, places = [], [pd.Index(keys) for keys in self.sorted]
        for order, mine in zip(self.orders, np.split(answers, [len(self.orders[0])])):
            by_key.append(np.empty_like(mine))
            by_key[-1][order] = mine
        for texts in self.parts:
            yield [
                (values[place.get_indexer(occurrences)], sizes)
                for place, values, (occurrences, sizes) in zip(places, by_key, _occurrences(texts))
            ]

    def rows(self) -> pd.DataFrame:
        """slot, keys and counts."""
        keys = np.concatenate([keys[order] for keys, order in zip(self.sorted, self.orders)])
        found, first = np.unique(self.slots, return_index=True)
        spans = list(zip(first, [*first[1:], len(keys)]))
        return pd.DataFrame({"slot": found, "keys": [packed(keys[a:b]) for a, b in spans], "counts": [planes(self.counts[a:b]) for a, b in spans]})


def count_grams(training: DataFrame) -> DataFrame:
    """How often each gram and word occurs in the whole texts, packed: one row per slot.

    slot, keys, counts, their sum ``total`` and number ``different``, and ``n_slots``, from which on slots hold words."""
    bounded_batches(training.sparkSession)
    n_slots = SLOTS + (training.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_SLOT

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                yield Block(text, n_slots).rows()
                release_memory()

    def merged(slot: pd.DataFrame) -> pd.DataFrame:
        keys, place = np.unique(np.concatenate([unpacked(k) for k in slot["keys"]]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([from_planes(c, "i8") for c in slot["counts"]])).astype("i8")
        return pd.DataFrame({"slot": slot["slot"][:1], "keys": [packed(keys)], "counts": [planes(counts)], "total": counts.sum(), "different": len(keys)})

    blocks = _blocks(training.select(F.lit(None).alias("doc_id"), "text"))
    rows = blocks.select("text").mapInPandas(counted, "slot long, keys binary, counts binary")
    counts = rows.groupBy("slot").applyInPandas(merged, "slot long, keys binary, counts binary, total long, different long")
    return written(counts.withColumn("n_slots", F.lit(n_slots)), "context-counts")


def _learned_top(counts: DataFrame) -> list[tuple[np.ndarray, ...]]:
    """The estimates of contexts of up to ``TOP`` bytes; their number is limited, however long the texts."""

    def top_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = []
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"]):
                grams, n = unpacked(keys).view("i8"), from_planes(counts, "i8")
                parts += [pd.DataFrame(dict(zip(NODE, _climb(_nodes(grams, n, bit)[0], DEPTH - TOP)[1]))) for bit in range(8)]
            if parts:
                parts = [pd.concat(parts).groupby("node", as_index=False).sum()]
        yield from parts

    rows = counts.where("slot < n_slots").select("keys", "counts").mapInPandas(top_nodes, "node long, ones double, total double, below double")
    nodes = rows.groupBy("node").agg(*(F.sum(x).alias(x) for x in NODE[1:])).toPandas().sort_values("node")
    return _top([nodes[x].to_numpy() for x in NODE])


def _answers(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (slot, block, keys) with answers: the scores of grams in ``UNIT``, or how often words occur."""
    top = _learned_top(counts)

    def answered(known: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = [unpacked(k) for k in [*known["keys"], *asked["keys"]]]
        keys, place = np.unique(np.concatenate(parts), return_inverse=True)
        places = np.split(place, np.cumsum([len(p) for p in parts])[:-1])
        n = np.zeros(len(keys), "i8")
        for mine, some in zip(places, known["counts"]):
            n[mine] = from_planes(some, "i8")
        values = n if asked["words"].any() else np.rint(_scores(keys.view("i8"), n, top) / UNIT).astype("i8")
        return asked[["slot", "block", "keys"]].assign(answers=[planes(values[p]) for p in places[len(known) :]])

    known = counts.select("slot", "keys", "counts").groupBy("slot")
    return known.cogroup(asked.groupBy("slot")).applyInPandas(answered, "slot long, block long, keys binary, answers binary")


def gram_scores(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """gram and score, the log10 probability of its last byte after the others, for each ``wanted`` gram.

    Here a gram is a number of ``DEPTH`` + 1 bytes in the order of the text."""
    n_slots = (counts.select("n_slots").first() or [SLOTS])[0]

    def turned(grams: np.ndarray) -> np.ndarray:
        return grams & 255 | sum((grams >> 8 * (i + 1) & 255) << 8 * (DEPTH - i) for i in range(DEPTH))

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = np.unique(turned(batch["gram"].to_numpy("i8")))
            slots = _slots(grams, n_slots)
            found = np.unique(slots)
            yield pd.DataFrame({"slot": found, "block": 0, "keys": [packed(grams[slots == s].view("u8")) for s in found], "words": False})

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, answers in zip(batch["keys"], batch["answers"]):
                yield pd.DataFrame({"gram": turned(unpacked(keys).view("i8")), "score": UNIT * from_planes(answers, "i8")})

    asked = wanted.select("gram").distinct().mapInPandas(dealt, "slot long, block long, keys binary, words boolean")
    return _answers(counts, asked).select("keys", "answers").mapInPandas(single, "gram long, score double")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte.

    Texts are lower-cased (A-Z) words with single spaces and an end.  ``score`` is the
    log10 probability by context trees learned from ``training``; ``base_score`` that of
    smoothed single words, where the end is a word too.  NULL counts as empty.  Repeated
    rows each get their row; other columns are ignored; no documents give no rows."""
    counts = count_grams(training)
    n_slots = (counts.select("n_slots").first() or [SLOTS])[0]
    n_words, n_different = counts.where("slot >= n_slots").agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("total", "different"))).first()
    blocks = written(_blocks(docs).withColumn("block", F.monotonically_increasing_id()), "text-blocks")

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, text in zip(batch["block"], batch["text"]):
                rows = Block(text, n_slots).rows()
                release_memory()
                yield pd.DataFrame({"slot": rows["slot"], "block": block, "keys": rows["keys"], "words": rows["slot"] >= n_slots})

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_ids, text, answers in zip(batch["doc_ids"], batch["text"], batch["answers"]):
                doc_ids = pd.array(list(doc_ids), "Int64")
                values = np.concatenate([from_planes(a["answers"], "i8") for a in answers])
                total = lambda x, sizes: np.add.reduceat(x, np.cumsum(sizes) - sizes)
                for (scores, n_bytes), (c, n_tokens) in Block(text, n_slots).text_answers(values):
                    score = total(UNIT * scores, n_bytes)
                    yield pd.DataFrame({
                        "doc_id": doc_ids[: len(score)], "n_tokens": n_tokens, "n_known": total((c > 0).astype("i8"), n_tokens), "train_tokens": n_words,
                        "base_score": total(np.log10((c + 0.5) / (n_words + 0.5 * (n_different + 1))), n_tokens),
                        "score": score, "bits_per_byte": -score / math.log10(2) / n_bytes,
                    })
                    doc_ids = doc_ids[len(score) :]
                release_memory()

    asked = blocks.select("block", "text").mapInPandas(dealt, "slot long, block long, keys binary, words boolean")
    # Slots in ascending order bring the answers in the order of the block's keys.
    answers = _answers(counts, asked).groupBy("block").agg(F.sort_array(F.collect_list(F.struct("slot", "answers"))).alias("answers"))
    return blocks.join(answers, "block").select("doc_ids", "text", "answers").mapInPandas(
        summed, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    )
