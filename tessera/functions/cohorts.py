"""User cohorts: normalised gender and age group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.parsing import trim_space

# Age groups in report order: label, output column and lower bound (inclusive).
AGE_GROUPS = [("0-18", "age_0_18"), ("18-35", "age_18_35"), ("35-50", "age_35_50"), ("50+", "age_50_plus")]
DEFAULT_AGE_BOUNDS = (18, 35, 50)


def normalise_gender(g: Column) -> Column:
    """First character of the trimmed text, upper-cased, when it is M or F; else NULL."""
    first = F.upper(F.substring(trim_space(g), 1, 1))
    return F.when(first.isin("M", "F"), first)


def age_group(age: Column, bounds: tuple[int, int, int] = DEFAULT_AGE_BOUNDS) -> Column:
    """'0-18', '18-35', '35-50' or '50+'; a bound belongs to the upper group."""
    b1, b2, b3 = bounds
    labels = [label for label, _ in AGE_GROUPS]
    return (
        F.when(age.isNull(), F.lit(None).cast("string"))
        .when(age < b1, labels[0])
        .when(age < b2, labels[1])
        .when(age < b3, labels[2])
        .otherwise(labels[3])
    )
