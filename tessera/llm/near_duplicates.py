"""Near-duplicate groups by a multi-index Hamming join of MinHash signatures.

Each document is the set of its word shingles.  A signature holds 66 MinHash values
of 8 bits.  It is split into chunks; if some chunk of two signatures differs in at most
one value, leaving out each value of each chunk in turn gives the two a common key.
The wanted similarity decides how long the chunks are and in how many values a pair
may differ before it is ruled out, so that pairs at just that similarity are missed
less than once in ten thousand times.

Documents with equal sets are one node.  Nodes with a common key form a family and are
first compared with its centre only, at a cost in proportion to their number.  Two nodes
that this leaves apart can only be similar if they differ from the centre in the same
shingles.  Those are few and mostly rare, so pairs are looked for among nodes with such a
difference in common, and confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tessera.llm.common import bounded_batches, unused_name, written

VALUES = 66
CHUNK_LENGTHS = (6, 3, 2, 1)
# The 26 ASCII capitals to lower case, as bytes
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEEDS = np.random.default_rng(7).integers(0, 2**63, (2, VALUES), dtype=np.uint64)
BLOCK = 4096


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of the whole text.

    Words are runs without ASCII white space.  Fewer than ``size`` words make one
    shingle; no words make none."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.zeros(0, "u8")
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))
    size = min(size, len(words))
    joined = np.full(len(words) - size + 1, size, "u8")
    for i in range(size):
        joined = _mix(joined * np.uint64(0xD6E8FEB86659FD93) + hashes[i : len(joined) + i])
    return np.unique(joined)


def signature(found: np.ndarray) -> bytes:
    """8 bits of each of the 66 MinHash values of a set."""
    least = np.full(VALUES, 2**64 - 1, "u8")
    for i in range(0, len(found), BLOCK):
        some = (found[i : i + BLOCK, None] ^ SEEDS[0]) * (SEEDS[1] | np.uint64(1))
        least = np.minimum(least, some.min(0))
    return (_mix(least) & np.uint64(255)).astype("u1").tobytes()


def _described(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, digest of the set, signature."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text, size)
                rows.append((len(found), xxhash.xxh128_digest(found.tobytes()), signature(found)))
            out = pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        describe, "doc_id long, n_shingles long, digest binary, signature binary"
    )


def signature_limits(percent: int) -> tuple[int, int]:
    """Values per chunk, and the most values in which signatures of a wanted pair differ.

    At a similarity of ``percent`` / 100, no chunk gives a common key in less than 5 of
    100,000 cases, and more values differ in less than one of a million."""
    same = min(max(percent, 0), 100) / 100
    for length in CHUNK_LENGTHS:
        close = same**length + (length * (1 - same) * same ** (length - 1) if length > 1 else 0)
        if (1 - close) ** (VALUES // length) < 5e-5:
            break
    else:
        raise ValueError(f"signatures of {VALUES} values can't find pairs at {percent} percent")
    more, different = 1.0, -1
    while more >= 1e-6 and different < VALUES:
        different += 1
        more -= math.comb(VALUES, different) * (1 - same) ** different * same ** (VALUES - different)
    return length, different


def _keys(nodes: DataFrame, length: int) -> DataFrame:
    """node and the 66 keys of its signature: a chunk of ``length`` values without one of them.

    A chunk of a single value is a key as it is."""
    chunk_count = VALUES // length

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            chunks = np.frombuffer(b"".join(batch["signature"]), "u1").reshape(-1, chunk_count, length).astype("i8")
            keys = np.empty((len(batch), chunk_count, length), "i8")
            for left_out in range(length):
                key = np.arange(chunk_count) * length + left_out
                for i in range(length):
                    if i != left_out or length == 1:
                        key = key * 256 + chunks[:, :, i]
                keys[:, :, left_out] = key
            yield pd.DataFrame({"key": keys.ravel(), "node": np.repeat(batch["node"].to_numpy(), VALUES)})

    return nodes.select("node", "signature").mapInPandas(keyed, "key long, node long")


def _close(pairs: DataFrame, nodes: DataFrame, different: int) -> DataFrame:
    """Distinct pairs (a, b) whose signatures differ in at most ``different`` values."""

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), "u1").reshape(-1, VALUES) for s in (a, b))
        return pd.Series((x != y).sum(1) <= different)

    left, right = (nodes.select(F.col("node").alias(c), F.col("signature").alias(f"signature_{c}")) for c in "ab")
    return pairs.distinct().join(left, "a").join(right, "b").where(near("signature_a", "signature_b")).select("a", "b")


def _full_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """node and its shingles (binary, 64-bit hashes); only the texts of ``nodes`` are read again."""

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(text, size).tobytes() for text in batch["text"]]
            # Texts that share a doc_id may have different sets.
            same = [xxhash.xxh128_digest(f) == d for f, d in zip(found, batch["digest"])]
            yield pd.DataFrame({"node": batch["node"], "found": found})[same]

    texts = docs.join(nodes.select("doc_id", "node", "digest"), "doc_id").select("node", "digest", "text")
    return texts.mapInPandas(full_sets, "node long, found binary").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        def test(x: bytes, y: bytes) -> bool:
            common = len(np.intersect1d(np.frombuffer(x, "u8"), np.frombuffer(y, "u8"), assume_unique=True))
            return 100 * common >= percent * (len(x) // 8 + len(y) // 8 - common)

        return pd.Series([test(x, y) for x, y in zip(a, b)], dtype=bool)

    left, right = (sets.select(F.col("node").alias(c), F.col("found").alias(f"found_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").where(similar("found_a", "found_b")).select("a", "b")


@F.pandas_udf(BinaryType())
def _difference(a: pd.Series, b: pd.Series) -> pd.Series:
    """The shingles that only one of two sets has; a missing set is empty."""
    sets = ([np.frombuffer(x or b"", "i8") for x in s] for s in (a, b))
    return pd.Series([np.setxor1d(x, y, assume_unique=True).tobytes() for x, y in zip(*sets)], dtype=object)


def _exploded(differences: DataFrame) -> DataFrame:
    """``differences`` with a row for each shingle in place of ``diff``."""
    names = [c for c in differences.columns if c != "diff"]

    def exploded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = batch[names].loc[batch.index.repeat(batch["diff"].str.len() // 8)]
                yield rows.assign(shingle=np.frombuffer(b"".join(batch["diff"]), "i8"))

    schema = ", ".join(f"{c} {differences.schema[c].dataType.simpleString()}" for c in names)
    return differences.mapInPandas(exploded, f"{schema}, shingle long")


def _central(members: DataFrame) -> DataFrame:
    """key, node and ``busy``, the number of members of all the node's keys.

    The copy that differs least from the others shares the most keys with them."""
    sizes = members.groupBy("key").agg(F.count("*").alias("size"))
    busy = members.join(sizes, "key").groupBy("node").agg(F.sum("size").alias("busy"))
    return members.join(busy, "node").select("key", "node", "busy")


def _families(members: DataFrame) -> DataFrame:
    """family and node: nodes with a common key have a common family, named by a central node.

    That is the busiest node of any key of the key's own busiest node."""
    hubs = members.groupBy("key").agg(F.max(F.struct("busy", "node")).alias("hub"))
    leaders = members.join(hubs, "key").groupBy("node").agg(F.max("hub").alias("leader"))
    named = hubs.select("key", F.col("hub.node").alias("node")).join(leaders, "node").select("key", F.col("leader.node").alias("family"))
    found = members.join(named, "key").select("family", "node")
    return found.union(named.select("family", "family")).distinct()


def _compared(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every node of a family but its centre, compared with the centre.

    family, node, n (size of the set), centre, n_centre, diff (the shingles that only one of the
    two has) and linked.  The centre is the node nearest to what most of the family has."""
    one, other = sets.select("node", "found"), sets.select(F.col("node").alias("family"), F.col("found").alias("family_found"))
    first = families.join(one, "node").join(other, "family").select(
        "family", "node", (F.octet_length("found") / 8).cast("long").alias("n"), _difference("found", "family_found").alias("diff")
    )
    first = written(first, "near-duplicate-families")
    most = _exploded(first.select("family", "diff")).groupBy("family", "shingle").agg(F.count("*").alias("having"))
    most = most.join(first.groupBy("family").agg(F.count("*").alias("size")), "family").where("2 * having > size")
    most = most.groupBy("family").agg(F.collect_list("shingle").alias("most"))

    @F.pandas_udf("long")
    def distance(diff: pd.Series, most: pd.Series) -> pd.Series:
        sets = ((np.frombuffer(d, "i8"), np.array([] if m is None else m, "i8")) for d, m in zip(diff, most))
        return pd.Series([len(np.setxor1d(d, m, assume_unique=True)) for d, m in sets], dtype="i8")

    near = first.join(most, "family", "left").select("family", "node", distance("diff", "most").alias("distance"))
    centres = near.groupBy("family").agg(F.min(F.struct("distance", "node")).alias("nearest")).select("family", F.col("nearest.node").alias("node"))
    centres = first.join(centres, ["family", "node"]).select(
        "family", F.col("node").alias("centre"), F.col("n").alias("n_centre"), F.col("diff").alias("centre_diff")
    )
    found = first.join(centres, "family").where("node <> centre").withColumn("diff", _difference("diff", "centre_diff")).drop("centre_diff")
    linked = (100 + percent) * F.octet_length("diff") / 8 <= (100 - percent) * (F.col("n") + F.col("n_centre"))
    return written(found.withColumn("linked", linked), "near-duplicate-compared")


def _across(compared: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a family that may be similar enough though ``links`` don't join them yet.

    Sets of n and m shingles are similar enough if they differ in at most
    (n + m) (100 - percent) / (100 + percent).  Of two such sets at least one is not linked with
    the centre, so it differs more from that, and the two must have many of their differences
    from the centre in common.  These are taken from the rarest on: a pair is found by the
    first one in common, if enough are left in both from there on."""
    known = components(links).withColumnRenamed("component", "known")
    grouped = compared.join(known, "node", "left").withColumn("component", F.coalesce("known", "node"))
    several = grouped.groupBy("family").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    grouped = grouped.join(several.select("family"), "family", "left_semi").withColumn("size", (F.octet_length("diff") / 8).cast("long"))
    rows = written(_exploded(grouped.select("family", "node", "component", "n", "n_centre", "size", "linked", "diff")), "near-duplicate-differences")
    common = rows.groupBy("family", "shingle").agg(F.count("*").alias("having"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    rarest_last = Window.partitionBy("family", "node").orderBy(F.desc("having"), "shingle")
    rows = rows.join(common.where("lo < hi").drop("lo", "hi"), ["family", "shingle"]).withColumn("left", F.row_number().over(rarest_last))
    # Enough for a partner that is not linked with the centre, whatever its size.
    enough = 2 * (100 + percent) * F.col("left") > (100 + percent) * F.col("size") + (100 - percent) * (F.col("n_centre") - F.col("n"))
    rows = written(rows.withColumn("enough", enough).where("enough OR NOT linked"), "near-duplicate-rest")
    x, y = rows.where("enough").alias("x"), rows.where("NOT linked").alias("y")
    wanted = (100 + percent) * (F.col("x.size") + F.col("y.size")) - (100 - percent) * (F.col("x.n") + F.col("y.n"))
    may_link = 2 * (100 + percent) * F.least("x.left", "y.left") >= wanted
    once = F.expr("x.component <> y.component AND (x.linked OR y.enough AND x.node < y.node)")
    same = (F.col("x.family") == F.col("y.family")) & (F.col("x.shingle") == F.col("y.shingle"))
    return x.join(y, same & once & may_link).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of undirected ``links`` (a, b).

    Alternates two steps that re-link every node to the smallest of its larger, then
    of its smaller neighbours, until nothing changes.  Each round is a written table."""
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "components")
    state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    before = state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        down = edges.join(least, "a")
        edges = written(
            down.select("b", "m").union(least.select("a", "m")).toDF("a", "b").where("a <> b").distinct(), "components"
        )
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Two documents are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest doc_id
    that links reach, and ``kept`` marks it.  A document without words is linked with
    nothing.  Repeated rows each get their row.  A row with a NULL doc_id is a group
    of its own: its component_id is NULL and it is kept.  Other columns are ignored;
    no documents give no rows."""
    length, different = signature_limits(percent)
    bounded_batches(docs.sparkSession)
    described = written(_described(docs, size), "near-duplicates")
    known = described.where("doc_id IS NOT NULL AND n_shingles > 0")
    nodes = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature"))
    nodes = written(nodes.withColumn("node", F.monotonically_increasing_id()), "near-duplicate-nodes")
    keys = _keys(nodes, length)
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    members = written(keys.join(shared.select("key"), "key", "left_semi"), "near-duplicate-keys")
    families = written(_families(written(_central(members), "near-duplicate-keys")), "near-duplicate-families")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = written(_full_sets(texts, nodes.join(families, "node", "left_semi"), size), "near-duplicate-sets")

    compared = _compared(families, sets, percent)
    links = compared.where("linked").select(F.col("centre").alias("a"), F.col("node").alias("b"))
    more = written(_close(_across(compared, links, percent), nodes, different), "near-duplicate-pairs")
    links = links.union(_confirmed(more, sets, percent))
    # A repeated doc_id with different texts stands for several sets under one id.
    a, b = (nodes.select(F.col("node").alias(c), F.col("doc_id").alias(f"doc_{c}")) for c in "ab")
    found = components(links.join(a, "a").join(b, "b").select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")))

    by_set = nodes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("digest", F.coalesce("component", "doc_id").alias("component_id"))
    wordless = F.col("n_shingles") == 0
    return (
        described.join(by_set, "digest", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNull(), F.lit(None)).when(wordless, F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs``, all columns, with one document of each near-duplicate group.

    Of repeated rows with the same doc_id and text one stays.  Rows with a NULL doc_id
    have no group and all stay."""
    kept_id, text_hash = unused_name(docs, "kept_id"), unused_name(docs, "text_hash")
    kept = near_duplicates(docs, size, percent).where("kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias(kept_id)).distinct()
    known = docs.join(kept, F.col("doc_id").cast("long") == F.col(kept_id), "left_semi")
    single = known.withColumn(text_hash, F.xxhash64("text")).dropDuplicates(["doc_id", text_hash]).drop(text_hash)
    return single.unionByName(docs.where("doc_id IS NULL"))
