"""Sensors that have stopped sending, watched on a stream of their events.

State is each sensor's runs: stretches of time in which events follow each other without
a silence. New events only widen or join runs, whatever order they come in and however often, so a late
event corrects what was reported, and a batch that comes again after a stop changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from runnel.operators.traffic import decode_messages, window_start_ms

RUNS = "sensor_id string, from_ms bigint, to_ms bigint"
RECORDS = "batch bigint, attempt string"


def _longer(later: Column, earlier: Column, silence_ms: int) -> Column:
    """Whether more than ``silence_ms`` lies between two times, also if their distance exceeds 64 bits."""
    return later.cast("decimal(38,0)") - earlier.cast("decimal(38,0)") > F.lit(silence_ms)


def runs(stretches: DataFrame, silence_ms: int) -> DataFrame:
    """Join stretches ``(sensor_id, from_ms, to_ms)`` that no silence parts; an event is a stretch of no length.

    Stretches that begin within one ``silence_ms`` are joined first, in part before the shuffle,
    so a busy sensor brings few rows to its window.
    """
    joined = (stretches.groupBy("sensor_id", window_start_ms(F.col("from_ms"), silence_ms).alias("start"))
              .agg(F.min("from_ms").alias("from_ms"), F.max("to_ms").alias("to_ms")))
    in_turn = Window.partitionBy("sensor_id").orderBy("from_ms")
    before = F.max("to_ms").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    parted = joined.withColumn("parted", F.coalesce(_longer(F.col("from_ms"), before, silence_ms), F.lit(True)).cast("int"))
    return (parted.withColumn("run", F.sum("parted").over(in_turn)).groupBy("sensor_id", "run")
            .agg(F.min("from_ms").alias("from_ms"), F.max("to_ms").alias("to_ms")).select("sensor_id", "from_ms", "to_ms"))


def silences_between(known: DataFrame, silence_ms: int) -> DataFrame:
    """``(sensor_id, silent_from_ms, silent_to_ms)`` between runs; null ends where a sensor is silent still."""
    latest = known.agg(F.max("to_ms").alias("latest"))
    ends = F.lead("from_ms").over(Window.partitionBy("sensor_id").orderBy("from_ms"))
    return (known.select("sensor_id", F.col("to_ms").alias("silent_from_ms"), ends.alias("silent_to_ms"))
            .crossJoin(F.broadcast(latest))
            .where(F.col("silent_to_ms").isNotNull() | _longer(F.col("latest"), F.col("silent_from_ms"), silence_ms)).drop("latest"))


def _known(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        last = spark.read.schema(RECORDS).parquet(f"{out_dir}/records").orderBy(F.desc("batch")).first()
    except AnalysisException:  # nothing recorded yet
        last = None
    if last is None:
        return spark.createDataFrame([], RUNS)
    return spark.read.schema(RUNS).parquet(f"{out_dir}/runs/{last.attempt}")


def start(records: DataFrame, out_dir: str, silence_ms: int, trigger: dict | None = None) -> StreamingQuery:
    """Start or resume the watch on a stream of topic records; its whole state is in ``out_dir``.

    Use the same ``silence_ms`` whenever it is resumed.
    """
    def advance(batch: DataFrame, batch_id: int) -> None:
        spark, attempt = batch.sparkSession, f"batch-{batch_id}-{uuid.uuid4().hex}"
        at = F.col("event_ts_ms")
        new = decode_messages(batch).select("sensor_id", at.alias("from_ms"), at.alias("to_ms"))
        runs(new.unionByName(_known(spark, out_dir)), silence_ms).write.parquet(f"{out_dir}/runs/{attempt}")
        spark.createDataFrame([(batch_id, attempt)], RECORDS).coalesce(1).write.mode("append").parquet(f"{out_dir}/records")

    return (records.writeStream.foreachBatch(advance).option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def silences(spark: SparkSession, out_dir: str, silence_ms: int) -> DataFrame:
    """Every silence as known after the last batch, those that last included; may be read while the watch runs."""
    return silences_between(_known(spark, out_dir), silence_ms)
