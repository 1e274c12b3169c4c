"""Delete repeated runs of lines, keeping the first copy of each.

The lines of a document are a sequence of line ids.  Prefix doubling names every run
of 1, 2, 4, ... lines: a run's name follows from the names of its halves, so equal
runs have equal names.  Two overlapping named runs name a run of any length.  The
runs that matter are the shortest ones of enough words that start or end at each
line; those with one name are an interval of the suffix array whose common prefix is
long enough, and together they cover each maximal repeated run.  Names are 128-bit
hashes rather than ranks, so doubling needs no shuffle; one grouping finds the copies.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import bounded_batches, unused_name, written

MULTIPLIERS = np.array([[0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], [0xD6E8FEB86659FD93, 0xA0761D6478BD642F]], "u8")


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of runs from the names of two parts; both have a row of two words per run."""
    x = (left * MULTIPLIERS[0]) ^ ((right + np.uint64(1)) * MULTIPLIERS[1])
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIERS[1]
    return x ^ (x >> np.uint64(29))


def runs(texts: list[str], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first line, end line and name of each shortest run of ``min_words`` words.

    Lines are counted without blank ones and compared without surrounding white space."""
    owner, ids, words = [], [], []
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            if line := line.strip():
                owner.append(i)
                ids.append(xxhash.xxh128_digest(line.encode("utf-8", "surrogatepass")))
                words.append(len(line.split()))
    if not ids:
        none = np.zeros(0, "i8")
        return none, none, none, np.zeros((0, 2), "u8")
    owner, total = np.array(owner), np.concatenate([[0], np.cumsum(words)])
    at = np.arange(len(ids))
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, "right") - 1
    spans = np.concatenate([np.stack([at, ends], 1)[ends <= len(ids)], np.stack([starts, at + 1], 1)[starts >= 0]])
    spans = np.unique(spans[owner[spans[:, 0]] == owner[spans[:, 1] - 1]], axis=0)
    length = spans[:, 1] - spans[:, 0]
    names, level = np.zeros((len(spans), 2), "u8"), np.frombuffer(b"".join(ids), "u8").reshape(-1, 2)
    size = 1
    while size <= length.max(initial=0):
        mine = (length >= size) & (length < 2 * size)
        names[mine] = _joined(level[spans[mine, 0]], level[spans[mine, 1] - size]) + length[mine, None].astype("u8")
        level = _joined(level[:-size], level[size:])
        size *= 2
    first = np.searchsorted(owner, np.arange(len(texts)))
    text = owner[spans[:, 0]]
    return text, spans[:, 0] - first[text], spans[:, 1] - first[text], names


def without_lines(text: str, spans: np.ndarray) -> str:
    """``text`` without the non-blank lines in ``spans`` (start, end)."""
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line.strip()]
    change = np.zeros(len(filled) + 1, "i8")
    np.add.at(change, spans[:, 0], 1)
    np.add.at(change, spans[:, 1], -1)
    gone = {filled[i] for i in np.flatnonzero(np.cumsum(change)[:-1])}
    return "\n".join(line for i, line in enumerate(lines) if i not in gone)


def drop_repeated_runs(docs: DataFrame, min_words: int = 50, keep_emptied: bool = True) -> DataFrame:
    """``docs``, all columns, with later copies of repeated line runs cut from ``text``.

    A run counts from ``min_words`` words.  The first copy, by doc_id and place, stays;
    rows with a NULL doc_id come last.  Rows with the same doc_id and text are one
    document and are treated alike.  A repeat inside a document counts as well.  NULL,
    empty and unrepeated texts stay as they are.  A document that loses all its words
    stays with what is left, or goes if ``keep_emptied`` is false.  No documents give
    no rows."""
    bounded_batches(docs.sparkSession)
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text, start, end, names = runs(batch["text"].tolist(), min_words)
            signed = names.view("i8")
            yield pd.DataFrame({
                "doc": batch["doc"].to_numpy()[text], "digest": batch["digest"].to_numpy()[text],
                "start": start, "end": end, "a": signed[:, 0], "b": signed[:, 1],
            })

    found = written(
        docs.where("text IS NOT NULL").select(order.alias("doc"), F.xxhash64("text").alias("digest"), "text")
        .mapInPandas(named, "doc long, digest long, start int, end int, a long, b long"),
        "line-runs",
    )
    place = F.struct("doc", "digest", "start")
    doc, digest, spans = (unused_name(docs, name) for name in ("doc", "digest", "spans"))
    copied = found.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    later = (
        found.join(copied.select("a", "b", "first"), ["a", "b"]).where(place > F.col("first"))
        .groupBy("doc", "digest").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .select(F.col("doc").alias(doc), F.col("digest").alias(digest), F.to_json("spans").alias(spans))
    )

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text: str | None, json_spans: str | None) -> str | None:
            if json_spans is None:
                return text
            return without_lines(text, np.array([[s["start"], s["end"]] for s in json.loads(json_spans)]))

        return pd.Series([one(t, s) for t, s in zip(texts, spans)], dtype=object)

    joined = docs.join(later, (order == F.col(doc)) & (F.xxhash64("text") == F.col(digest)), "left")
    kept = joined.select(*[(cut("text", spans) if c == "text" else F.col(f"`{c}`")).alias(c) for c in docs.columns], spans)
    if not keep_emptied:
        kept = kept.where(F.col(spans).isNull() | F.col("text").rlike(r"\S"))
    return kept.drop(spans)
