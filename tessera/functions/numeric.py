"""Exact rounding, money and time helpers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
DAYS_PER_400_YEARS = 146097


def _floor_div(x: Column, n: int) -> Column:
    """Whole-number quotient, rounded down, for any bigint."""
    return F.call_function("div", x, F.lit(n)) - F.when((x < 0) & (x % F.lit(n) != 0), 1).otherwise(0)


def utc_year(epoch_seconds: Column) -> Column:
    """Calendar year of epoch seconds in UTC, independent of the session time zone.

    The calendar repeats every 400 years, so the year is found within one such cycle
    and any number of seconds has a year; NULL only where that doesn't fit an int."""
    days = _floor_div(epoch_seconds.cast("bigint"), SECONDS_PER_DAY)
    in_cycle = F.date_from_unix_date(F.pmod(days, F.lit(DAYS_PER_400_YEARS)).cast("int"))
    return (F.year(in_cycle) + F.lit(400) * _floor_div(days, DAYS_PER_400_YEARS)).try_cast("int")


def local_year(epoch_seconds: Column, time_zone: str = "UTC") -> Column:
    """Calendar year of epoch seconds on the wall clock of ``time_zone``.

    The UTC wall-clock time is built from the seconds (no session zone
    involved) and then converted to the given zone."""
    if time_zone.upper() == "UTC":
        return utc_year(epoch_seconds)
    seconds_of_day = F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY))
    day = F.date_from_unix_date(((epoch_seconds - seconds_of_day) / F.lit(SECONDS_PER_DAY)).cast("int"))
    utc_wall = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        (seconds_of_day / 3600).cast("int"), (F.pmod(seconds_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(seconds_of_day, F.lit(60)).cast("decimal(8,6)"),
    )
    return F.year(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_wall))


def half_up_ratio(num: Column, den: Column, scale: int, num_type: str = "decimal(30,2)") -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as decimal(38, scale).

    ``num`` is an exact number (integer or decimal, cast to ``num_type``) and
    ``den`` a positive count.
    The quotient is found in exact decimal arithmetic, so there is no double
    rounding as with ``round(avg(x), 2)`` on an already-rounded decimal mean."""
    num = num.cast(num_type)
    den = den.cast("decimal(20,0)")
    m = F.abs(num) * F.lit(2 * 10**scale) + den
    d2 = den * F.lit(2)
    whole = ((m - F.pmod(m, d2)) / d2).cast("decimal(38,0)")
    unsigned = whole * F.lit(Decimal(1).scaleb(-scale))
    signed = F.when(num < 0, -unsigned).otherwise(unsigned)
    return F.when(num.isNotNull() & (den > 0), signed.cast(f"decimal(38,{scale})"))


def fixed(x: Column, decimals: int) -> Column:
    """Render a double with ``decimals`` places, rounding half up on its decimal
    form (Java formatting: 3.625 gives 3.63); NULL stays NULL."""
    return F.when(x.isNotNull(), F.format_string(f"%.{decimals}f", x))


def line_revenue(price: Column, freight: Column) -> Column:
    """Item revenue: price + freight, NULL when either is NULL."""
    return price + freight


def money_sum(x: Column) -> Column:
    """Exact decimal sum, widened to decimal(38,2)."""
    return F.sum(x).cast("decimal(38,2)")
