"""Tolerant parsing of delimited text lines.

A line is cleaned (every U+FEFF and CR deleted, spaces and tabs trimmed), split
at ``::``, at ``,`` or ``;`` with the white space after it, and at tabs, and
each field is trimmed.  Trailing empty fields are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separators of the ratings, movies, users and occupation files:
# "::", "," or ";" with the white space after it, or a tab.
DELIMITER = r"::|[,;]\s*|\t"

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def clean_line(value: Column | str) -> Column:
    """Delete U+FEFF and CR everywhere, then trim spaces and tabs at both ends."""
    stripped = F.regexp_replace(F.col(value) if isinstance(value, str) else value, "[﻿\r]", "")
    return F.regexp_replace(stripped, r"^[ \t]+|[ \t]+$", "")


def trim_space(c: Column) -> Column:
    """Trim any white space (Spark's ``trim`` only removes blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def split_fields(cleaned: Column) -> Column:
    """Split a cleaned line into trimmed fields, keeping empty ones."""
    return F.transform(F.split(cleaned, DELIMITER, -1), trim_space)


def field(fields: Column, i: int) -> Column:
    """1-based field, NULL when the line is shorter."""
    return F.get(fields, i - 1)


def whole_number(text: Column, typ: str = "bigint") -> Column:
    """Optionally signed digits that fit ``typ``; NULL otherwise."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(typ))


def decimal_number(text: Column) -> Column:
    """A plain decimal number (optional sign, fraction, exponent) as double.

    Texts like ``NaN``, ``Infinity``, ``4.0d`` or ``five`` give NULL."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def is_finite(x: Column) -> Column:
    """True for a non-NULL, non-NaN, non-infinite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_number(text: Column) -> Column:
    """A decimal number that is finite; NULL otherwise."""
    x = decimal_number(text)
    return F.when(is_finite(x), x)


def middle_text(cleaned: Column) -> Column:
    """The text between the first and the last delimiter, trimmed.

    Used for movie titles, which may themselves contain commas.  Delimiters are found
    from left to right, as :func:`split_fields` finds them: ``:::`` is ``::`` and a colon."""
    plain = r"[^:,;\t]++|:(?!:)"
    pattern = rf"\A(?>{plain})*+(?>{DELIMITER})((?>{DELIMITER}|{plain})*)(?>{DELIMITER})(?>{plain})*+\z"
    return trim_space(F.regexp_extract(cleaned, pattern, 1))
