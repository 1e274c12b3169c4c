"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words and word beginnings, hashed into a fixed table.
Each term has a weight and a short vector; the products of the vectors let pairs
of terms count, which single weights miss.  The model has a fixed size, so it can
go to every task however large the corpus is.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import bounded_batches, release_memory, worker_memory

TABLE_SIZE = 2**18
# Word beginnings of these lengths are terms too, as inflected words share them.
STEMS = (4, 5, 6)
WORD = re.compile(r"\w+")
CACHED_WORDS = 50_000


def terms(text: str | None) -> np.ndarray:
    """Hashed distinct terms of the whole text, ascending; none for NULL."""
    known: dict[str, tuple[int, ...]] = worker_memory(dict)
    if len(known) > CACHED_WORDS:
        known.clear()
    found: set[int] = set()
    for word in set(WORD.findall((text or "").lower())):
        ids = known.get(word)
        if ids is None:
            parts = [word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)]
            ids = known[word] = tuple(zlib.crc32(p.encode("utf-8", "surrogatepass")) % TABLE_SIZE for p in parts)
        found.update(ids)
    return np.array(sorted(found), "<i4")


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of vector products)."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, ids: np.ndarray) -> float:
        v = self.vectors[ids]
        pairs = 0.5 * (v.sum(0) ** 2 - (v**2).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[ids].sum() + pairs, -30, 30))))


def fit(samples: list[np.ndarray], labels: np.ndarray, rank: int = 4, epochs: int = 20, rate: float = 0.2, decay: float = 1e-5, clear: float = 4.0) -> FactorizationMachine:
    """Fit by AdaGrad on mini-batches.

    Terms in fewer than three samples, or about as frequent with either label (within
    ``clear`` standard deviations), stay at zero: in long texts their sum would drown
    the few terms that matter."""
    weights, vectors = np.zeros(TABLE_SIZE), np.zeros((TABLE_SIZE, rank))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    ids = np.concatenate([*samples, np.zeros(0, "i4")])
    n = np.bincount(ids, minlength=TABLE_SIZE)
    toxic = np.bincount(ids, np.repeat(labels, [len(s) for s in samples]), TABLE_SIZE)
    used = np.flatnonzero((n >= 3) & (np.abs(toxic - n * share) > clear * np.sqrt(n * share * (1 - share))))
    place = np.full(TABLE_SIZE, -1)
    place[used] = np.arange(len(used))
    rows = [p[p >= 0] for p in (place[s] for s in samples)]
    rng = np.random.default_rng(0)
    # Column 0 is the weight, the others the vector.
    model = np.hstack([np.zeros((len(used), 1)), rng.normal(0, 0.01, (len(used), rank))])
    seen = np.full(model.shape, 1e-2)
    for _ in range(epochs if len(used) else 0):
        order = rng.permutation(len(rows))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            ids = np.concatenate([rows[i] for i in batch])
            owner = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            here, at = np.unique(ids, return_inverse=True)
            now = model[here][at]
            total = np.stack([np.bincount(owner, now[:, f], len(batch)) for f in range(rank + 1)], 1)
            squares = np.bincount(owner, (now[:, 1:] ** 2).sum(1), len(batch))
            margin = bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(1) - squares)
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]
            slope = np.hstack([np.ones((len(ids), 1)), total[owner, 1:] - now[:, 1:]]) * error[owner, None]
            grad = np.stack([np.bincount(at, slope[:, f], len(here)) for f in range(rank + 1)], 1) / len(batch)
            grad += decay * model[here]
            seen[here] += grad**2
            model[here] -= rate * grad / np.sqrt(seen[here])
            bias -= rate * error.mean()
    weights[used], vectors[used] = model[:, 0], model[:, 1:]
    return FactorizationMachine(bias, weights.astype("f4"), vectors.astype("f4"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> FactorizationMachine:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of doc_id.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1).  Rows with a
    NULL id or label teach nothing; a document labelled twice counts as toxic if any
    label says so; repeated documents count once.  Without labelled documents every
    score is one half."""
    bounded_batches(docs.sparkSession)
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: terms(t).tobytes())

    # The chosen rows are at most ``sample``, whatever the corpus holds.
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "toxic", hashed("text").alias("ids"))
        .groupBy("doc_id", "toxic").agg(F.min("ids").alias("ids")).toPandas().sort_values("doc_id")
    )
    return fit([np.frombuffer(x, "<i4") for x in rows["ids"]], rows["toxic"].to_numpy("f8"))


def toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> Column:
    """A column with the score (0 to 1) of each row's whole text; NULL counts as empty."""
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: shared.value.score(terms(t))).astype("f8")
        worker_memory.cache_clear()  # the worker goes on to other tasks
        release_memory()

    return scored(F.coalesce(docs[text_col], F.lit("")))
