"""Remove long byte strings that occur more than once, found through samples.

Each string of 400 bytes is filed under the smallest hash of the 200-byte strings in it.
Neighbours mostly share that smallest hash, so a text falls into runs of about a hundred
strings, and equal strings always lie in runs filed under the same hash.  Runs whose hash
occurs once are done, as are runs that are equal as a whole; only the bytes of the others
are looked at again with longer samples, at last with samples as long as the strings.  As
only equality of strings of that length matters, no suffixes are sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import bounded_batches, written

BYTE_VALUES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def string_hashes(data: bytes, length: int) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes at each position where one fits."""
    if len(data) < length:
        return np.zeros(0, "i8")
    powers = np.full(len(data), BASE, "u8")
    back = np.full(len(data), BASE_INVERSE, "u8")
    powers[0] = back[0] = 1
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(BYTE_VALUES[np.frombuffer(data, "u1")] * np.cumprod(powers, dtype="u8"), dtype="u8")])
    mixed = (sums[length:] - sums[:-length]) * np.cumprod(back, dtype="u8")[: len(sums) - length]
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(BASE)).view("i8")


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    blocks = np.full((-(-len(values) // width), width), np.iinfo("i8").max)
    blocks.ravel()[: len(values)] = values
    # A window is the end of one block and the start of the next.
    starts = np.minimum.accumulate(blocks, axis=1).ravel()
    ends = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(ends[:n], starts[width - 1 : width - 1 + n])


def _runs(texts: DataFrame, length: int, sample: int) -> DataFrame:
    """The runs of strings filed under one name: id, first string, number of strings, name,
    hash of all their bytes, and whether the sample behind the name occurs again in the text."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text_id, data in zip(batch["id"], batch["data"]):
                samples = string_hashes(data, sample)
                smallest = smallest_in_windows(samples, length - sample + 1)
                change = np.ones(len(smallest), bool)
                if sample < length:
                    change[1:] = smallest[1:] != smallest[:-1]
                at = np.flatnonzero(change)
                size, name = np.diff(np.append(at, len(smallest))), smallest[at]
                if sample < length:
                    whole = [xxhash.xxh64_intdigest(data[a : a + s + length - 1]) for a, s in zip(at.tolist(), size.tolist())]
                    samples.sort()
                    again = np.isin(name, samples[1:][samples[1:] == samples[:-1]])
                else:
                    whole, again = name.view("u8"), np.zeros(len(name), bool)
                found.append((np.full(len(at), text_id), at.astype("i4"), size.astype("i4"), name, np.array(whole, "u8").view("i8"), again))
            if found:
                yield pd.DataFrame(dict(zip(["id", "at", "size", "name", "run", "again"], map(np.concatenate, zip(*found)))))

    return texts.mapInPandas(runs, "id long, at int, size int, name long, run long, again boolean")


def _parts(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes of each of ``runs`` (run and its place: id, at, size) as a text of its own."""

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {
                run: data[at : at + size + length - 1]
                for data, wanted in zip(batch["data"], batch["wanted"]) for run, at, size in wanted
            }
            yield pd.DataFrame({"id": np.array(list(found), "i8"), "data": list(found.values())})

    places = runs.groupBy("place.id").agg(F.collect_list(F.array("run", F.col("place.at").cast("long"), F.col("place.size").cast("long"))).alias("wanted"))
    # A text that is repeated gives its parts again.
    return texts.join(places, "id").select("data", "wanted").mapInPandas(parts, "id long, data binary").dropDuplicates(["id"])


def _repeated(texts: DataFrame, length: int, samples: list[int]) -> DataFrame:
    """id and ``marks``, pairs of a position and how many strings from there on occur at another place too."""
    runs = written(_runs(texts, length, samples[0]), "byte-runs")
    names = runs.groupBy("name").agg(F.count("*").alias("n"), F.min("run").alias("lo"), F.max("run").alias("hi"), F.max("again").alias("again"))
    names = names.where("n > 1 or again").select("name", F.expr("lo != hi or again").alias("differ"))
    shared = runs.drop("again").join(names, "name").drop("name")
    marks = F.array(F.array("at", "size"))
    if len(samples) > 1:
        shared = written(shared, "byte-runs-shared")
        differing = shared.where("differ").groupBy("run").agg(F.count("*").alias("n"), F.min(F.struct("id", "at", "size")).alias("place"))
        inner = _repeated(written(_parts(texts, differing, length), "byte-strings"), length, samples[1:])
        inner = differing.select("run", "n").join(inner.select(F.col("id").alias("run"), F.col("marks").alias("inner")), "run", "left")
        shared = shared.join(inner, "run", "left")
        marks = F.when(F.expr("n = 1"), F.transform("inner", lambda m: F.array(m[0] + F.col("at"), m[1]))).otherwise(marks)
    return shared.select("id", marks.alias("marks")).groupBy("id").agg(F.flatten(F.collect_set("marks")).alias("marks"))


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept (binary) and kept_sha256 of every row.

    Every byte of a UTF-8 text that lies in a string of ``length`` bytes which also
    starts elsewhere, in any document or the same, is removed; the input decides, not
    what is left.  ``n_spans`` counts the maximal removed runs.  A repeated row is
    another place.  NULL counts as empty; texts under ``length`` bytes stay whole; other
    columns are ignored; no documents give no rows."""
    if length < 2:
        raise ValueError("length is at least 2")
    bounded_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("id"), text.cast("binary").alias("data"))
    samples = sorted({length // 2, length - length // 20, length})
    marks = _repeated(rows.where(F.octet_length("data") >= length).select("id", "data"), length, samples)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, marks in zip(batch["doc_id"].array, batch["data"], batch["marks"]):
                data = np.frombuffer(text, "u1")
                gone = np.zeros(len(data), bool)
                if marks is not None and len(marks):
                    at, size = np.stack(marks).T
                    change = np.zeros(len(data) + 1, "i4")
                    np.add.at(change, at, 1)
                    np.add.at(change, at + size + length - 1, -1)
                    gone = np.cumsum(change)[:-1] > 0
                kept = data[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype("i1")])) == 1))
                out.append((doc_id, len(data), int(gone.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
            frame = pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            yield frame

    return (
        rows.join(marks, "id", "left").select("doc_id", "data", "marks")
        .mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    )
