"""Pack tokenised documents into fixed windows with next to no padding.

Documents are cut at multiples of a unit: whole windows, one piece that is a
multiple of the unit, and a tail shorter than the unit.  So there are only a few
hundred different piece lengths, and packing is a question about their histogram:
combinations of a few lengths that fill a window are enumerated, non-negative
least squares says how often to repeat each, and a greedy pass over the histogram
packs what rounding leaves and the tails.  The resulting plan is a small table;
each piece finds its place in it from its number among pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import bounded_batches, worker_memory, written

# Words whose ids a worker remembers, besides those of the current batch.
CACHED_WORDS = 1_000_000
WORDS_PER_TEXT = 1000
MARK = "|"


class WordIds:
    """Token ids of texts as little-endian 32-bit bytes.

    The tokenizer never joins characters across ASCII white space, so the ids of a
    text are those of its words in turn.  Words are remembered in two halves; when the
    newer one is full it replaces the older one, so words in use are never forgotten."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [text.encode().split() for text in texts]
        missing = set().union(*words).difference(self.known)
        if len(self.known) + len(missing) > CACHED_WORDS // 2:
            self.older, self.known = self.known, {}
            missing = set().union(*words)
        again = missing & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        new = list(missing - again)
        # Many words are encoded as one text, with a mark between them that none of them holds.
        mark = MARK.encode()
        texts = [[w] for w in new if mark in w]
        plain = [w for w in new if mark not in w]
        texts += [plain[i : i + WORDS_PER_TEXT] for i in range(0, len(plain), WORDS_PER_TEXT)]
        for some in texts:
            (encoded,) = self.tokenizer.encode_batch_fast([f" {MARK} ".join([w.decode() for w in some])], add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4")
            data = ids.tobytes()
            ends = np.flatnonzero(ids == self.mark).tolist() if len(some) > 1 else []
            for word, start, end in zip(some, [0, *[e + 1 for e in ends]], [*ends, len(ids)], strict=True):
                self.known[word] = data[4 * start : 4 * end]
        return [b"".join(map(self.known.__getitem__, ws)) for ws in words]


def word_ids(path: str) -> WordIds:
    """One tokenizer and word cache for all tasks of a worker."""
    return worker_memory(WordIds, path)


def cut(n: int, window: int, unit: int) -> list[int]:
    """Lengths of the pieces of a document of ``n`` tokens, in order."""
    whole, rest = divmod(n, window)
    return [x for x in (*[window] * whole, rest // unit * unit, rest % unit) if x]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int, unit: int) -> DataFrame:
    """A row for each piece, with its number ``nth`` among pieces of its length in task ``part``."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, part, seen = word_ids(tokenizer), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, data in zip(batch["doc_id"].array, ids.encode(batch["text"].tolist())):
                data, start = data + end, 0
                for length in cut(len(data) // 4, window, unit):
                    crc = zlib.crc32(data[4 * start : 4 * (start + length)])
                    rows.append((doc_id, start, length, crc, len(data) // 4, part, seen[length]))
                    seen[length] += 1
                    start += length
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, nth long"
    )


def nnls(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |ax - b| (active sets)."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(10 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[free] = -np.inf
        if free.all() or gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        free[gain.argmax()] = True
        while free.any():
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (best <= 0)
            if not low.any():
                x = best
                break
            step = (x[low] / np.maximum(x[low] - best[low], 1e-300)).min()
            x += min(step, 1.0) * (best - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


def fillings(total: int, parts: int, largest: int) -> list[tuple[int, ...]]:
    """Descending combinations of at most ``parts`` whole numbers that add up to ``total``."""
    if total == 0:
        return [()]
    if parts == 0:
        return []
    return [(k, *rest) for k in range(min(total, largest), 0, -1) for rest in fillings(total - k, parts - 1, k)]


def plan_windows(histogram: dict[int, int], window: int, unit: int, depth: int = 4) -> list[tuple[dict[int, int], int]]:
    """Patterns ({length: pieces}, repeats) that use up the histogram exactly."""
    left, plan = Counter({k: n for k, n in histogram.items() if n}), []

    def take(pattern: dict[int, int], repeats: int) -> None:
        if repeats:
            plan.append((pattern, repeats))
            for k, n in pattern.items():
                left[k] -= n * repeats

    units = window // unit
    combos = fillings(units, depth, units)
    a = np.array([[c.count(k) for c in combos] for k in range(1, units + 1)], float)
    counts = np.array([left[k * unit] for k in range(1, units + 1)], float)
    for combo, x in zip(combos, nnls(a, counts / max(counts.max(), 1)) * max(counts.max(), 1)):
        pattern = {k * unit: n for k, n in Counter(combo).items()}
        take(pattern, min([int(x), *(left[k] // n for k, n in pattern.items())]))
    while lengths := sorted((k for k, n in left.items() if n), reverse=True):
        space, pattern = window, {}
        for k in lengths:
            if n := min(left[k], space // k):
                pattern[k] = n
                space -= n * k
        take(pattern, min(left[k] // n for k, n in pattern.items()))
    return plan


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048, unit: int = 128) -> DataFrame:
    """Cut and pack every document; one row per piece.

    doc_id, start and length of the piece in its document's ids, ids_crc32 (of the
    ids as little-endian 32-bit numbers), doc_tokens, sequence_id, and the piece's
    offset there.  Every document ends with ``end_id``; a NULL or empty text is that
    id alone.  Repeated rows are packed each; columns other than doc_id and text are
    ignored; no documents give no rows.  ``unit`` divides ``window``."""
    if window % unit:
        raise ValueError("unit must divide window")
    bounded_batches(docs.sparkSession)
    pieces = written(token_pieces(docs, tokenizer, end_id, window, unit), "packing")
    per_task = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_task.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # At most window / unit + unit different lengths: a bounded histogram.
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    used, sequence = Counter(), 0
    for pattern, repeats in plan_windows(histogram, window, unit):
        offset = 0
        for length, n in pattern.items():
            slots.setdefault(length, []).append((used[length], n, sequence, offset))
            used[length] += n * repeats
            offset += n * length
        sequence += repeats
    table = {length: np.array(rows, "i8").T for length, rows in slots.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number = (batch.pop("first") + batch.pop("nth")).to_numpy()
            length = batch["length"].to_numpy()
            where = np.zeros((2, len(batch)), "i8")
            for k in np.unique(length).tolist():
                mine = length == k
                first, n, base, offset = table[k]
                at = np.searchsorted(first, number[mine], "right") - 1
                repeat, slot = np.divmod(number[mine] - first[at], n[at])
                where[:, mine] = base[at] + repeat, offset[at] + slot * k
            batch["sequence_id"], batch["offset"] = where
            yield batch

    return pieces.join(firsts, ["part", "length"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "first", "nth"
    ).mapInPandas(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
