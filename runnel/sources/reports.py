"""Small headed CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv_report(report: DataFrame, path: str) -> None:
    """Write a report as one headed CSV file, replacing an earlier report at ``path``.

    Only for results whose size is bounded by a parameter (a top-k, a distribution of
    degree values, a subset of n rows): ``coalesce(1)`` funnels them through one task.
    """
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
