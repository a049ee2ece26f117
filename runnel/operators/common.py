"""Plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` once per row, even under later filters.

    Catalyst pushes a filter below the projection that defines the columns it
    tests and inlines their definitions into the condition; for expensive
    expressions (JSON parsing, date parsing) that evaluates them again, once per
    reference. Passing the row through a one-element ``inline`` keeps filters on
    these columns above it, so each expression runs once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
