"""The time-series point store on plain Parquet.

A store is a folder holding its write log, partitioned by ``month`` (``yyyy-MM`` of
the point time). Every write is kept once (by ``write_id``); readers resolve each
point key to its latest write, by ``written_at`` and then ``write_id``. So:

* merging a later batch of writes is an append of the writes not yet present;
* re-applying the same writes appends nothing and changes nothing;
* the result never depends on row order or on how the log was split into batches;
* a read of a time range lists only the month folders that overlap it.

Nothing is ever deleted from a store folder; retention and compaction write a new
folder.
"""

from __future__ import annotations

import logging
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

log = logging.getLogger("runnel.store")

SERIES = ["measurement", "community", "scenario", "resolution", "daterange", "field"]
POINT_KEY = SERIES + ["time"]
ROLLUP_KEY = SERIES + ["rollup", "time"]
WRITE_COLUMNS = ["value", "write_id", "written_at"]


# Partition grains: column name -> (Spark date pattern, Python strftime pattern).
GRAINS = {"month": ("yyyy-MM", "%Y-%m"), "year": ("yyyy", "%Y")}


def month_of(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def partition_of(ts: Column, grain: str = "month") -> Column:
    return F.date_format(ts, GRAINS[grain][0])


def latest_points(writes: DataFrame, key: list[str] = POINT_KEY) -> DataFrame:
    """One row per key: the value and write_id of its latest write; ``writes`` counts them.

    Key parts compare exactly and NULL tags equal NULL (grouping semantics). The
    aggregate is partial, so a key written many times is combined before the shuffle.
    Time and id of a write form one number, so that Spark can hash the keys; ordering
    by a struct would make it sort them.
    """
    at = F.coalesce(F.unix_micros("written_at"), F.lit(-10 ** 17)).cast("decimal(18,0)")
    place = at * F.lit(Decimal(2 ** 64)) + F.coalesce("write_id", F.lit(-2 ** 63)).cast("decimal(19,0)")
    return (writes.select(*key, *WRITE_COLUMNS, place.alias("_place")).groupBy(*key)
            .agg(*[F.max_by(c, "_place").alias(c) for c in WRITE_COLUMNS], F.count(F.lit(1)).alias("writes")))


# ---------------------------------------------------------------------------
# Time arguments


_RELATIVE = re.compile(r"^([+-]?)(\d+)(ms|s|m|h|d|w|mo|y)$")


def to_utc(value) -> datetime:
    """A timezone-aware UTC datetime from a datetime or an ISO 8601 string."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _add_months(moment: datetime, months: int) -> datetime:
    total = moment.year * 12 + (moment.month - 1) + months
    year, month = divmod(total, 12)
    return moment.replace(year=year, month=month + 1)


def resolve_bound(bound, now=None) -> datetime:
    """An absolute bound, or a signed duration (``-30d``, ``-1h``, ``-1mo``) added to ``now``."""
    if isinstance(bound, str) and _RELATIVE.match(bound.strip()):
        if now is None:
            raise ValueError(f"relative bound {bound!r} needs a now")
        sign, amount, unit = _RELATIVE.match(bound.strip()).groups()
        n = -int(amount) if sign == "-" else int(amount)
        base = to_utc(now)
        if unit == "mo":
            return _add_months(base, n)
        if unit == "y":
            return _add_months(base, 12 * n)
        scale = {"ms": timedelta(milliseconds=1), "s": timedelta(seconds=1), "m": timedelta(minutes=1),
                 "h": timedelta(hours=1), "d": timedelta(days=1), "w": timedelta(weeks=1)}[unit]
        return base + n * scale
    return to_utc(bound)


def parse_duration(duration) -> timedelta:
    """A fixed duration: a timedelta, seconds, or text such as '30d', '1h', '10s'; 0 is zero."""
    if isinstance(duration, timedelta):
        return duration
    if isinstance(duration, (int, float)):
        return timedelta(seconds=duration)
    text = str(duration).strip()
    if text in ("0", ""):
        return timedelta(0)
    moment = datetime(2000, 1, 1, tzinfo=timezone.utc)
    return resolve_bound("+" + text.lstrip("+"), moment) - moment


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_micros(moment) -> int:
    delta = to_utc(moment) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(moment) -> Column:
    """An exact timestamp literal, independent of the Python process's time zone."""
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def _partition_text(moment: datetime, grain: str = "month") -> str:
    return moment.astimezone(timezone.utc).strftime(GRAINS[grain][1])


def time_range(points: DataFrame, start=None, stop=None) -> DataFrame:
    """Rows with ``start <= time < stop``; either bound may be None."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("time") >= ts_literal(start))
    if stop is not None:
        cond = cond & (F.col("time") < ts_literal(stop))
    return points.where(cond)


def month_range(df: DataFrame, start=None, stop=None, grain: str = "month") -> DataFrame:
    """Partition filter on the ``month`` (or ``year``) column covering [start, stop)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(grain) >= _partition_text(start, grain))
    if stop is not None:
        cond = cond & (F.col(grain) <= _partition_text(stop - timedelta(microseconds=1), grain))
    return df.where(cond)


# ---------------------------------------------------------------------------
# The store folder


def _read_log(spark: SparkSession, store_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(store_path)
    except AnalysisException:
        return None


def append_writes(spark: SparkSession, store_path: str, writes: DataFrame,
                  key: list[str] = POINT_KEY, grain: str = "month") -> int:
    """Merge a batch of writes into the store; returns the number of writes added.

    Writes whose ``write_id`` the store already holds (in the same month) are
    skipped, so a rerun adds nothing. Only the months the batch touches are read.
    ``grain`` "year" partitions by year instead, for logs spread over centuries.
    """
    batch = (writes.select(*key, *WRITE_COLUMNS)
             .withColumn(grain, partition_of(F.col("time"), grain))
             .dropDuplicates([grain, "write_id"]))
    existing = _read_log(spark, store_path)
    if existing is not None:
        # The partitions a batch touches are bounded by its time span, not its size.
        parts = [r[grain] for r in batch.select(grain).distinct().collect()]
        held = existing.where(F.col(grain).isin(parts)).select(grain, "write_id")
        batch = batch.join(held, [grain, "write_id"], "left_anti")
    return _append(batch, store_path, grain)


def _append(batch: DataFrame, store_path: str, grain: str) -> int:
    """Append writes that carry their partition column; returns how many."""
    batch = batch.persist()
    try:
        added = batch.count()
        if added:
            # Contiguous (month, time) ranges per task: each task writes few month
            # folders, and a month holding many writes is split over several tasks.
            n = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            (batch.repartitionByRange(n, grain, "time", "write_id")
             .write.mode("append").partitionBy(grain).parquet(store_path))
    finally:
        batch.unpersist()
    log.info("store %s: %d writes added", store_path, added)
    return added


def upsert_rows(rows: DataFrame, store_path: str, written_at: datetime, key: list[str] = POINT_KEY,
                grain: str = "month") -> int:
    """Give computed rows (rollups, sheet points) to the store; returns the number written.

    ``rows`` holds one ``value`` per key. A row replaces the current value of its key, and
    one whose value the store holds already is skipped, so a rerun adds nothing. Every
    load's writes rank after all earlier ones, whatever ``written_at`` says.
    """
    batch = rows.select(*key, "value").withColumn(grain, partition_of(F.col("time"), grain))
    held, load, at = _read_log(rows.sparkSession, store_path), 1, epoch_micros(written_at)
    if held is not None:
        last_id, last_at = held.agg(F.max("write_id"), F.max(F.unix_micros("written_at"))).first()
        load, at = max(last_id or 0, 0) + 1, max(last_at or at, at)
        parts = [r[grain] for r in batch.select(grain).distinct().collect()]
        current = latest_points(held.where(F.col(grain).isin(parts)), key)
        current = current.select(*[F.col(c).alias(f"held_{c}") for c in (*key, "value")])
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in (*key, "value")])
        batch = batch.join(current, same, "left_anti")
    return _append(batch.withColumns({"write_id": F.lit(load).cast("bigint"), "written_at": F.timestamp_micros(F.lit(at))}),
                   store_path, grain)


def read_store(spark: SparkSession, store_path: str, start=None, stop=None,
               key: list[str] = POINT_KEY, now=None, grain: str = "month") -> DataFrame:
    """Current points of a store in [start, stop), reading only the overlapping months.

    ``start`` and ``stop`` may be absolute or relative to ``now`` (see ``resolve_bound``).
    """
    lo = resolve_bound(start, now) if start is not None else None
    hi = resolve_bound(stop, now) if stop is not None else None
    log_df = month_range(spark.read.parquet(store_path), lo, hi, grain)
    return latest_points(time_range(log_df, lo, hi), key)
