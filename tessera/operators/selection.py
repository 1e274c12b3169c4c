"""Row selection on derived columns, evaluated once.

``df.where(derived == x)`` on a column computed by an expensive expression is
pushed below the projection that computes it, and the whole expression is then
repeated inside the filter, once per reference.  :func:`rows_where` evaluates the
condition and the kept columns in one projection and drops rows by expanding
an empty-or-one-element array, which the optimizer does not push down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """The ``columns`` of the rows of ``df`` where ``condition`` is true."""
    packed = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(packed))
