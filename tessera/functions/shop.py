"""Column helpers for the shop tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.parsing import decimal_number, trim_space, whole_number


def score_value(score: Column) -> Column:
    """Review score text trimmed and read as a decimal number ('4', ' 4', '4.0' give 4.0);
    NULL for text that is not a number."""
    return decimal_number(trim_space(score))


def valid_score(score: Column) -> Column:
    """Whole-number score 1-5 after trimming, as int; NULL otherwise."""
    n = whole_number(trim_space(score), "int")
    return F.when(n.between(1, 5), n)


def shipping_diff(limit_ts: Column, carrier_ts: Column) -> Column:
    """Calendar days from the shipping deadline's date to the carrier hand-over's date."""
    return F.datediff(F.to_date(carrier_ts), F.to_date(limit_ts))


def shipping_status(diff: Column) -> Column:
    """'Good' before the deadline day, 'On time' on it, 'Late' after; NULL when unknown."""
    return F.when(diff < 0, "Good").when(diff == 0, "On time").when(diff > 0, "Late")


def year_range(ts: Column, year: int) -> Column:
    """``ts`` inside calendar year ``year``, written as a half-open range so the
    predicate reaches the Parquet scan (``year(ts) = y`` would not)."""
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (ts >= start) & (ts < end)
