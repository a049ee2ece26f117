"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the input formats define it: space, tab, CR, LF, form feed, vertical tab.
WHITESPACE = "[ \\t\\r\\n\\f\\x0B]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (``trim`` only removes spaces)."""
    return F.regexp_replace(c, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def lower_trimmed(c: Column) -> Column:
    return F.lower(strip_ws(c))


def split_ws(c: Column) -> Column:
    """Split at every run of white space; a leading separator gives an empty first piece."""
    return F.split(c, f"{WHITESPACE}+")
