"""Collapse cumulative conversation logs and render what remains.

A chat service that logs the whole conversation after every turn leaves many
records that are prefixes of a longer one.  Each turn gets a hash of all turns up
to it; a conversation whose last hash is the hash of an inner turn elsewhere is
such a prefix and goes.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Text before the role, between role and text, and after each turn.
TEMPLATE = ("<|", "|>\n", "\n")


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Turns numbered within their conversation, with a 128-bit hash of the prefix.

    The hash is the exclusive or of hashes of (position, role, text), so a running
    window keeps it in one pass over the turns of a conversation."""
    keyed = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.xxhash64(F.lit(1), F.col("role").isNull(), "role", F.col("text").isNull(), "text").alias("a"),
        F.xxhash64(F.lit(2), F.col("text").isNull(), "text", F.col("role").isNull(), "role").alias("b"),
    )
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        keyed.repartition("conv_id")
        .dropDuplicates(["conv_id", "turn", "a", "b"])
        .withColumn("pos", F.row_number().over(by_turn))
        .withColumn("last", F.lead(F.lit(False), 1, True).over(by_turn))
        .select(
            "conv_id", "turn", "a", "b", "pos", "last",
            F.bit_xor(F.xxhash64("pos", "a")).over(so_far).alias("hash_a"),
            F.bit_xor(F.xxhash64("b", "pos")).over(so_far).alias("hash_b"),
        )
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and n_copies of the conversations that no longer one continues.

    Of equal conversations the smallest conv_id stays and ``n_copies`` counts all.
    Equal ones are merged, by partial aggregation, before anything is joined, so a
    conversation or first turn that is very common is one row of the join."""
    prefixes = _prefix_hashes(turns)
    whole = prefixes.where("last").groupBy("hash_a", "hash_b", F.col("pos").alias("n_turns")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    inner = prefixes.where("NOT last").select("hash_a", "hash_b", F.col("pos").alias("n_turns")).distinct()
    return whole.join(inner, ["hash_a", "hash_b", "n_turns"], "left_anti").select("conv_id", "n_turns", "n_copies")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, n_copies, rendered.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns
    without a conv_id belong to no conversation and are left out.  A turn logged
    twice counts once.  Turns with the same number stand in the order of their
    hashes, NULL numbers first.  A NULL role renders as ``unknown``, a NULL text as
    an empty one.  ``<|`` inside a role or text becomes ``< |``, so no text can pose
    as the start of a turn.  No turns give no rows."""
    safe = lambda c, default: F.replace(F.coalesce(F.col(c), F.lit(default)), F.lit("<|"), F.lit("< |"))
    kept = maximal_conversations(turns)
    start, middle, end = map(F.lit, TEMPLATE)
    rendered = (
        turns.join(kept.select("conv_id"), "conv_id", "left_semi")
        .select(
            "conv_id",
            "turn",
            F.xxhash64(F.lit(1), F.col("role").isNull(), "role", F.col("text").isNull(), "text").alias("a"),
            F.xxhash64(F.lit(2), F.col("text").isNull(), "text", F.col("role").isNull(), "role").alias("b"),
            F.concat(start, safe("role", "unknown"), middle, safe("text", ""), end).alias("line"),
        )
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_set(F.struct(F.col("turn").isNotNull().alias("known"), "turn", "a", "b", "line"))).alias("lines"))
        .select("conv_id", F.array_join("lines.line", "").alias("rendered"))
    )
    return kept.join(rendered, "conv_id")
