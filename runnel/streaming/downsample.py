"""The hourly downsampling task as a Structured Streaming job over the write log.

The write log arrives in ``written_at`` order. Once a write made at or after a
whole hour h has arrived, every write the run at h may see (those made before h)
is in, so the run at h is due. Each micro-batch:

1. merges the writes a run can still see into a year-partitioned log store
   (skipping ids already held);
2. runs every hour that became due since the last recorded one, over that store;
3. upserts the rows into the downsampled store (month-partitioned, keyed by
   series, rollup and time);
4. records the last hour done in a progress table.

Every step is idempotent (writes and rows are keyed), so a micro-batch replayed
after a failure neither repeats nor skips an hour, and a restarted query resumes
from its checkpoint and the progress table. ``flush`` runs the remaining hours up
to a given hour, for the end of a stream or a clock tick. It does not record them as
done: if more writes to such an hour arrive, its next run replaces the rows.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from runnel.operators import timeseries as ts
from runnel.sources import store
from runnel.sources.store import ROLLUP_KEY

log = logging.getLogger("runnel.downsample")

# The task's own write log spans projections decades ahead, so it is kept by year;
# the downsampled store is partitioned by month.
LOG_GRAIN = "year"


def _paths(out_dir: str) -> dict[str, str]:
    return {"log": f"{out_dir}/writes", "rollups": f"{out_dir}/downsampled", "progress": f"{out_dir}/progress",
            "seen": f"{out_dir}/seen", "checkpoint": f"{out_dir}/_checkpoint"}


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _from_micros(micros: int | None) -> datetime | None:
    return None if micros is None else _EPOCH + timedelta(microseconds=int(micros))


def _latest_write(df: DataFrame) -> datetime | None:
    return _from_micros(df.agg(F.max(F.unix_micros("written_at"))).first()[0])


def _record_latest(spark: SparkSession, out_dir: str, latest: datetime) -> None:
    """Remember the latest write time seen (all writes count, stored or not)."""
    spark.createDataFrame([(store.epoch_micros(latest),)], "written_us bigint").write.mode("append").parquet(
        _paths(out_dir)["seen"])


def _seen_latest(spark: SparkSession, out_dir: str) -> datetime | None:
    try:
        return _from_micros(spark.read.parquet(_paths(out_dir)["seen"]).agg(F.max("written_us")).first()[0])
    except AnalysisException:
        return None


def _last_done(spark: SparkSession, out_dir: str) -> datetime | None:
    try:
        return _from_micros(spark.read.parquet(_paths(out_dir)["progress"]).agg(F.max("hour_us")).first()[0])
    except AnalysisException:
        return None


def _floor_hour(moment: datetime) -> datetime:
    return moment.replace(minute=0, second=0, microsecond=0)


def run_hours(spark: SparkSession, out_dir: str, upto: datetime, complete: bool = True) -> int:
    """Run every hour after the last recorded one up to ``upto``; returns rows stored.

    Only ``complete`` hours, whose writes are all in, are recorded as done.
    """
    paths = _paths(out_dir)
    done = _last_done(spark, out_dir)
    if done is not None and upto <= done:
        return 0
    try:
        writes = spark.read.parquet(paths["log"])
    except AnalysisException:
        return 0
    lo = None if done is None else done
    if lo is not None:
        writes = store.month_range(writes, lo - timedelta(hours=1), upto, LOG_GRAIN)
    runs = ts.hourly_runs(writes, after=None if lo is None else lo, upto=upto)
    added = store.upsert_rows(runs, paths["rollups"], upto, ROLLUP_KEY)
    if complete:
        spark.createDataFrame([(store.epoch_micros(upto),)], "hour_us bigint").write.mode("append").parquet(paths["progress"])
    log.info("downsampled hours up to %s: %d rows", upto.isoformat(), added)
    return added


def usable_writes(writes: DataFrame, measurement: str = "climate") -> DataFrame:
    """The writes some run can see: of the measurement, and made before the end of
    their point's hour (a later write misses that hour's run for good). Bulk loads
    of old records and projections are dropped here, before anything is stored."""
    hour_end = F.date_trunc("hour", "time") + F.expr("INTERVAL 1 HOUR")
    return writes.where((F.col("measurement") == measurement) & (F.col("written_at") < hour_end))


def _process(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        paths = _paths(out_dir)
        store.append_writes(spark, paths["log"], usable_writes(batch), grain=LOG_GRAIN)
        latest = _latest_write(batch)
        if latest is None:
            return
        _record_latest(spark, out_dir, latest)
        run_hours(spark, out_dir, _floor_hour(_seen_latest(spark, out_dir)))

    return handle


def start(writes: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the task over a stream of point writes."""
    trigger = trigger or {"processingTime": "1 minute"}
    return (writes.writeStream.foreachBatch(_process(out_dir))
            .option("checkpointLocation", _paths(out_dir)["checkpoint"]).trigger(**trigger).start())


def flush(spark: SparkSession, out_dir: str, upto: datetime | None = None) -> int:
    """Run the hours still due; by default up to the first whole hour at or after the
    latest write, the last run of a finished log."""
    if upto is None:
        latest = _seen_latest(spark, out_dir)
        if latest is None:
            return 0
        upto = latest if _floor_hour(latest) == latest else _floor_hour(latest) + timedelta(hours=1)
    return run_hours(spark, out_dir, upto, complete=False)


def rollups(spark: SparkSession, out_dir: str) -> DataFrame:
    """The downsampled store's current rows."""
    try:
        return store.read_store(spark, _paths(out_dir)["rollups"], key=ROLLUP_KEY).select(*ROLLUP_KEY, "value")
    except AnalysisException:
        empty = ", ".join(f"{c} string" for c in ROLLUP_KEY if c != "time")
        return spark.createDataFrame([], f"{empty}, time timestamp, value double").select(*ROLLUP_KEY, "value")


def run_until_caught_up(writes: DataFrame, out_dir: str) -> DataFrame:
    """Consume everything available, run the final hour, and return the stored rows."""
    start(writes, out_dir, trigger={"availableNow": True}).awaitTermination()
    flush(writes.sparkSession, out_dir)
    return rollups(writes.sparkSession, out_dir)
