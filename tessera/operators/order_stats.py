"""Quantile cuts: an approximate sketch and an exact distributed order statistic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_dir


def approx_cuts(df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = 1000) -> DataFrame:
    """One row: for each column ``c``, ``c_n`` non-NULL values and ``c_q0, c_q1, …``
    approximate quantiles, all from one aggregate (one pass over ``df``).

    ``percentile_approx`` merges fixed-size sketches built on each executor; each
    cut is one of the values and its rank error is at most ``n / accuracy``."""
    aggs, cols = [], []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}_n"), F.percentile_approx(c, list(probs), accuracy).alias(f"{c}_qs")]
        cols += [F.col(f"{c}_n")] + [F.get(F.col(f"{c}_qs"), i).alias(f"{c}_q{i}") for i in range(len(probs))]
    return df.agg(*aggs).select(*cols)


def number_rows(df: DataFrame, order: Sequence[str], spread: Sequence[str] = ()) -> DataFrame:
    """``df`` plus ``row_number`` (1-based) in ascending ``order``, without a
    global window.

    Rows are range-partitioned and sorted (``spread`` columns are a tie-break
    that lets a value repeated many times span several partitions), then
    checkpointed to the shared checkpoint folder so the row ids are fixed.
    Per-partition counts (one row per partition) give each partition's offset.
    No step gathers the rows into one task."""
    keys = list(order) + list(spread)
    work_dir(df.sparkSession)
    ranked = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = ranked.groupBy("_pid").agg(F.count("*").alias("_cnt"), F.min("_rid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, so the window and broadcast are safe.
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    numbered = ranked.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    return numbered.withColumn("row_number", F.col("_offset") + F.col("_rid") - F.col("_first") + 1).drop(
        "_pid", "_rid", "_offset", "_first"
    )


def exact_cuts(df: DataFrame, column: str, probs: Sequence[float], tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row: ``n`` and ``q0, q1, …`` where ``q_i`` is the value at 1-based
    position ceil(p_i * n) of the non-NULL values sorted ascending (discrete
    percentiles), found with :func:`number_rows`."""
    spread = [F.xxhash64(*[F.col(c) for c in tiebreak]).alias("spread")] if tiebreak else []
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("v"), *spread)
    positioned = number_rows(values, ["v"], ["spread"] if tiebreak else [])
    total = positioned.agg(F.count("*").alias("n"))
    targets = total.select(
        "n", *[F.ceil(F.lit(p) * F.col("n")).cast("bigint").alias(f"k{i}") for i, p in enumerate(probs)]
    )
    hits = positioned.crossJoin(F.broadcast(targets))
    picks = hits.agg(
        *[F.max(F.when(F.col("row_number") == F.col(f"k{i}"), F.col("v"))).alias(f"q{i}") for i in range(len(probs))]
    )
    return total.crossJoin(picks)


def tier(value: Column, low_cut: Column, mid_cut: Column) -> Column:
    """'Low' up to the first cut, 'Mid' up to the second, otherwise 'High'
    (a NULL value or cut falls through to 'High')."""
    return F.when(value <= low_cut, "Low").when(value <= mid_cut, "Mid").otherwise("High")
