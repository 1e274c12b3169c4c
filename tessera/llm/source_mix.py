"""Mix sources to target weights, counted in words.

Each source gets a target: its weight's part of the mix, but at most a number of
epochs of its own words; what it can't supply goes to the others by weight.  The
documents of a source are put in a random order by a hash, range-sorted over many
tasks, and their sizes summed up along that order: per sorted part first, then only
inside the part where the target ends.  So a source of any size is cut at its exact
budget, and the plan of a mix is one small row per source.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import written
from tessera.operators.order_stats import number_rows

WORD = r"[^\x20\x09-\x0D]+"
GAP_AFTER_WORD = r"(?<=[^\x20\x09-\x0D])[\x20\x09-\x0D]+"


def sized(docs: DataFrame, seed: int, *more: Column) -> DataFrame:
    """source, words of the text and the random key that orders each document, plus ``more``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    return docs.select(F.col("source"), size.alias("size"), key.alias("key"), *more)


def source_targets(rows: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """source, source_size and target of every source in ``rows``."""
    found = rows.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("unnamed", F.isnull("source"))
    nth = (F.col("row_number") - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth + 1).cast("int"))
    sources = written(
        number_rows(found, ["unnamed", "source"])
        .select("source", "source_size", weight.alias("weight"), (epochs * F.col("source_size")).alias("most")),
        "mix-sources",
    )
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # Words per unit of weight.  It rises as long as more sources reach their limit.
    level, known = -1.0, -1
    while True:
        full = F.col("most") <= F.lit(level) * F.col("weight")
        given, open_weight, n = sources.agg(
            F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)
        ).first()
        if n == known:
            break
        known, level = n, (wanted - (given or 0)) / open_weight if open_weight else inf
    return sources.select("source", "source_size", F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def mix_plan(rows: DataFrame, weights: Sequence[float], share: float, epochs: float) -> tuple[DataFrame, DataFrame]:
    """The sorted ``rows`` and, per source, where the mix ends in them.

    The plan has source, source_size, target, rounds (whole epochs), cut_key (documents
    with smaller keys are in one epoch more) and cut_words (taken once more from the
    document at the cut)."""
    placed = written(
        written(rows, "mix-sizes").repartitionByRange("source", "key").sortWithinPartitions("source", "key")
        .withColumn("part", F.spark_partition_id()),
        "mix-order",
    )
    budget = F.round("target").cast("long")
    rounds = F.coalesce(F.floor(budget / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    targets = source_targets(placed, weights, share, epochs).withColumn("rounds", rounds)
    targets = targets.withColumn("rest", budget - F.col("rounds") * F.col("source_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("words")).withColumn(
        "before", F.coalesce(F.sum("words").over(earlier), F.lit(0))
    )
    p, t = parts.alias("p"), targets.alias("t")
    last = p.join(t, F.col("p.source").eqNullSafe(F.col("t.source"))).where("before < rest AND rest <= before + words")
    last = last.select(F.col("p.source").alias("its_source"), F.col("part").alias("its_part"), "before", "rest")
    # Only the part of each source that holds the cut: no window is larger than a sorted part.
    inside = placed.join(last, F.col("source").eqNullSafe(F.col("its_source")) & (F.col("part") == F.col("its_part")))
    copies = Window.partitionBy("source", "key")
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, 0))
    at_cut = (
        inside.select("source", "key", "rest", upto.alias("upto"), F.sum("size").over(copies).alias("own"), F.count("*").over(copies).alias("n"))
        .where("upto >= rest AND upto - own < rest").groupBy(F.col("source").alias("cut_source"))
        .agg(F.min("key").alias("cut_key"), F.min(F.floor((F.col("rest") - F.col("upto") + F.col("own")) / F.col("n"))).alias("cut_words"))
    )
    plan = targets.join(at_cut, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    return placed, plan.select(F.col("source").alias("plan_source"), "source_size", "target", "rounds", "cut_key", "cut_words")


def _extra_words() -> Column:
    """Words of a document in the epoch that the mix doesn't finish."""
    return F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(F.col("key") == F.col("cut_key"), F.col("cut_words")).otherwise(0)


def mix_shares(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, epochs: float = 2, seed: int = 0
) -> DataFrame:
    """How much of each document the mix takes.

    Returns doc_id, source, size (words), source_size, target (words wanted of the source)
    and taken (words, repeats counted).  The ``weights`` go to the sources in code-point order,
    a NULL source last, and repeat.  The mix has ``share`` times all words, and no source gives
    more than ``epochs`` times its own.

    NULL and empty texts have no words and give none.  Rows with the same doc_id and text are
    taken alike, so at a cut a source may miss its target by up to one word for each copy.  Other
    columns are ignored; no documents give no rows.  The same rows and ``seed`` give the same mix."""
    placed, plan = mix_plan(sized(docs, seed, F.col("doc_id")), weights, share, epochs)
    taken = F.col("rounds") * F.col("size") + _extra_words()
    return placed.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to its ``n``-th word, with the white space after it."""
    parts = F.split(text, GAP_AFTER_WORD, (n + 1).cast("int"))
    return F.when(F.size(parts) > n, F.substring(text, F.lit(1), F.length(text) - F.length(F.get(parts, n.cast("int"))))).otherwise(text)


def mixed_texts(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, epochs: float = 2, seed: int = 0
) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time that it is taken, all columns kept.

    The document at a source's cut has its ``text`` cut after the words still wanted.
    See :func:`mix_shares` for the rules; documents without words are left out."""
    _, plan = mix_plan(sized(docs, seed), weights, share, epochs)
    rows = sized(docs, seed, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text"))
    drawn = rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn("extra", _extra_words())
    whole = F.array_repeat(F.col("size"), F.col("rounds").cast("int"))
    takes = F.filter(F.concat(whole, F.array(F.col("extra").cast("long"))), lambda n: n > 0)
    repeated = drawn.select("row", "text", "size", F.explode(takes).alias("words"))
    text = F.when(F.col("words") < F.col("size"), first_words(F.col("text"), F.col("words"))).otherwise(F.col("text"))
    return repeated.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
