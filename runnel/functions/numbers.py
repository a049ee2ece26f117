"""Number rules for text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runnel.functions.text import strip_ws

# Optionally signed run of decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Optionally signed decimal with digits before or after an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def int64_text(c: Column, trim: bool = True) -> Column:
    """The signed 64-bit integer a cell spells, else NULL ('12.0', '12a', overflow)."""
    text = strip_ws(c) if trim else c
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def finite_number(c: Column) -> Column:
    """The finite double a trimmed cell spells as a plain decimal, else NULL.

    Rejects nan, inf, hex, '1_000', '--' and Java's '1d'/'1f' suffixes, which a bare
    cast would accept, and exponents that overflow to infinity.
    """
    text = strip_ws(c)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def truncated_long(c: Column) -> Column:
    """A finite decimal cell truncated toward zero ('-3.9' -> -3); NULL beyond 64 bits."""
    return finite_number(c).try_cast("bigint")
