"""Streaming vehicle totals in which every event is judged by what arrived before it.

Spark moves a stream's watermark between micro-batches, so its totals depend on how the
topic is cut into batches. Here batches come in order of arrival, and open windows and the
largest event time go on to the next, so any cut gives the same totals.

Each batch writes its windows and their report lines to folders of its own, then one
record that names them. Readers see recorded batches only, and a batch that is delivered
again after a stop is skipped if it was recorded, so no event is lost or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from runnel.operators import arrival, traffic

WINDOWS = ("sensor_id string, window_start_ms bigint, window_end_ms bigint, volume decimal(38,0), "
           "batch bigint, attempt string, closed boolean")
RECORDS = "batch bigint, attempt string, latest_ms bigint"


def _recorded(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        return spark.read.schema(RECORDS).parquet(f"{out_dir}/records")
    except AnalysisException:  # nothing recorded yet
        return spark.createDataFrame([], RECORDS)


def _windows(spark: SparkSession, out_dir: str, batches: list) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], WINDOWS)
    paths = [f"{out_dir}/windows/batch={b.batch}/attempt={b.attempt}" for b in batches]
    return spark.read.schema(WINDOWS).option("basePath", f"{out_dir}/windows").parquet(*paths)


def start(records: DataFrame, out_dir: str, place: Column | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start or resume the job on a stream of topic records; its whole state is in ``out_dir``.

    ``place`` orders records by arrival (by default timestamp, partition, offset).
    Batches must follow each other in that order, as those of
    ``ordered_files.read_in_order`` and of a broker's single partition do. Report lines go to text files
    under ``out_dir/lines`` as windows close.
    """
    place = arrival.arrival_place() if place is None else place
    last = _recorded(records.sparkSession, out_dir).orderBy(F.desc("batch")).first()

    def advance(batch: DataFrame, batch_id: int) -> None:
        nonlocal last
        if last is not None and batch_id <= last.batch:
            return
        spark = batch.sparkSession
        attempt = f"t{uuid.uuid4().hex}"
        still_open = None if last is None else _windows(spark, out_dir, [last]).where("not closed")
        totals, latest = arrival.totals_on_arrival(
            traffic.decode_messages(batch), place, earlier=still_open,
            earlier_ms=None if last is None else last.latest_ms)
        totals.write.partitionBy("closed").parquet(f"{out_dir}/windows/batch={batch_id}/attempt={attempt}")
        record = spark.createDataFrame([(batch_id, attempt, latest)], RECORDS).coalesce(1)
        closed = arrival.closed_totals(_windows(spark, out_dir, [record.first()]))
        traffic.report_lines(closed).select("line").write.text(f"{out_dir}/lines/batch={batch_id}/attempt={attempt}")
        record.write.mode("append").parquet(f"{out_dir}/records")
        last = record.first()

    return (records.writeStream.foreachBatch(advance).option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def run_until_caught_up(records: DataFrame, out_dir: str, place: Column | None = None) -> DataFrame:
    """Process everything available now, then stop; returns all final totals so far."""
    query = start(records, out_dir, place, trigger={"processingTime": "0 seconds"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return final_totals(records.sparkSession, out_dir)


def final_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(sensor_id, window_start_ms, window_end_ms, vehicle_total)`` of every closed window."""
    return arrival.closed_totals(_windows(spark, out_dir, _recorded(spark, out_dir).collect()))
