"""Genre lists: pipe-separated text to cleaned pieces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.parsing import trim_space

NO_GENRES = "(no genres listed)"


def genre_pieces(genres: Column) -> Column:
    """Split on '|', trim pieces, drop empty ones and '(no genres listed)' in any case.

    Order and repeats are kept; NULL text gives an empty list."""
    pieces = F.transform(F.split(F.coalesce(genres, F.lit("")), r"\|", -1), trim_space)
    return F.filter(pieces, lambda p: (p != "") & (F.lower(p) != NO_GENRES))
