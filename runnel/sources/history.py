"""Every value that points ever had, and when each was valid.

The history is a folder of the writes that gave a point a new value, partitioned by the
month of the point's time. A version ends where the next one of its point starts, so a later
batch closes the versions it replaces by being appended, and nothing is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from runnel.sources.store import POINT_KEY, WRITE_COLUMNS, latest_points, month_of, ts_literal

STARTS = (", ".join(f"{c} string" for c in POINT_KEY if c != "time")
          + ", time timestamp, value double, write_id bigint, written_at timestamp, month string")


def _starts(spark: SparkSession, history_path: str) -> DataFrame:
    try:
        return spark.read.schema(STARTS).parquet(history_path)
    except AnalysisException:  # before the first batch
        return spark.createDataFrame([], STARTS)


def merge_writes(spark: SparkSession, history_path: str, writes: DataFrame) -> None:
    """Add a batch of writes to the history; batches must follow each other by ``written_at``.

    Of writes to one point at the same time only the one with the largest ``write_id`` counts,
    and a write that repeats the current value starts no version. Writes not later than a
    point's last version are known already, so a batch can safely be merged again.
    """
    batch = writes.select(*POINT_KEY, *WRITE_COLUMNS, month_of(F.col("time")).alias("month"))
    months = [r.month for r in batch.select("month").distinct().collect()]  # bounded by the batch's span of time
    held = latest_points(_starts(spark, history_path).where(F.col("month").isin(months)))
    both = (batch.withColumn("held", F.lit(False))
            .unionByName(held.select(*POINT_KEY, *WRITE_COLUMNS, month_of(F.col("time")).alias("month"), F.lit(True).alias("held"))))
    point = Window.partitionBy("month", *POINT_KEY)
    in_turn = point.orderBy("written_at", "write_id")
    known = F.max(F.when(F.col("held"), F.col("written_at"))).over(point)
    counted = (both.select("*", known.alias("known"), F.lead("written_at").over(in_turn).alias("next"))
               .where(F.col("held") | ((F.col("known").isNull() | (F.col("written_at") > F.col("known")))
                                       & ~F.col("next").eqNullSafe(F.col("written_at")))))
    is_new = F.lag(F.lit(True)).over(in_turn).isNull() | ~F.lag("value").over(in_turn).eqNullSafe(F.col("value"))
    (counted.withColumn("is_new", is_new).where("is_new and not held").select(*POINT_KEY, *WRITE_COLUMNS, "month")
     .write.mode("append").partitionBy("month").parquet(history_path))


def versions(spark: SparkSession, history_path: str) -> DataFrame:
    """One row per point and version: ``value``, ``valid_from`` and ``valid_to``, which is null for the current one."""
    in_turn = Window.partitionBy("month", *POINT_KEY).orderBy("written_at")
    return _starts(spark, history_path).select(
        *POINT_KEY, F.row_number().over(in_turn).cast("int").alias("version"), "value",
        F.col("written_at").alias("valid_from"), F.lead("written_at").over(in_turn).alias("valid_to"))


def as_of(history: DataFrame, moment) -> DataFrame:
    """The points as the store held them at ``moment``: key and value."""
    at = ts_literal(moment)
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .select(*POINT_KEY, "value"))
