"""Per-event watermarks in arrival order.

A stream's watermark when an event arrives is the largest event time among the
events that arrived before it, minus the allowed delay. That is an exclusive
running maximum over the arrival order, computed here without a single-partition
window:

1. range-partition the events by arrival order (balanced by sampling) and sort
   within partitions, then checkpoint so the partitioning is fixed;
2. take each partition's maximum (one number per partition) and form the
   exclusive prefix maximum across partitions on the driver;
3. in each partition, continue the running maximum from that prefix, over Arrow
   batches in arrival order.

Totals need only know whether an event is late, not its watermark: an event is late if
it arrives after the first event that closes its window. That first event is found per
window with a plain aggregate, so totals need neither a sort nor Python.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from runnel.operators.traffic import LATENESS_MS, WINDOW_MS, window_start_ms
from runnel.session import cut_lineage, cut_lineage_counted

ARRIVAL_ORDER = ("timestamp", "partition", "offset")
_NONE = np.iinfo(np.int64).min
# Rows of 24 bytes; sixteen years of ten-minute windows.
MAX_BROADCAST_WINDOWS = 1_000_000


def arrival_watermarks(events: DataFrame, delay_ms: int = LATENESS_MS, order=ARRIVAL_ORDER,
                       partitions: int | None = None) -> DataFrame:
    """Add ``watermark_ms`` (NULL for the first arrival) to events with ``event_ts_ms``."""
    spark = events.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Decoding is paid once: the range sampler and the shuffle both read this cache.
    cached = events.persist()
    try:
        ranged = cut_lineage(cached.repartitionByRange(n, *order).sortWithinPartitions(*order)
                             .withColumn("_part", F.spark_partition_id()))
    finally:
        cached.unpersist()
    maxima = dict(ranged.groupBy(F.col("_part").alias("pid"))
                  .agg(F.max("event_ts_ms").alias("m")).collect())
    count = ranged.rdd.getNumPartitions()
    prefix, running = [], _NONE
    for pid in range(count):
        prefix.append(running)
        if maxima.get(pid) is not None:
            running = max(running, int(maxima[pid]))

    schema = StructType(ranged.drop("_part").schema.fields + [StructField("watermark_ms", LongType(), True)])

    def continue_max(batches):
        carry = None
        for pdf in batches:
            part = pdf.pop("_part")
            if carry is None and len(part):
                carry = prefix[part.iat[0]]
            ts = pdf["event_ts_ms"].to_numpy(dtype=np.int64)
            before = np.maximum.accumulate(np.concatenate(([_NONE if carry is None else carry], ts)))[:-1]
            if len(ts):
                carry = max(carry, int(ts.max()))
            wm = pd.array(np.where(before == _NONE, 0, before - delay_ms), dtype="Int64")
            wm[before == _NONE] = pd.NA
            pdf["watermark_ms"] = wm
            yield pdf

    return ranged.mapInPandas(continue_max, schema)


def classify_lateness(events: DataFrame, delay_ms: int = LATENESS_MS, size_ms: int = WINDOW_MS) -> DataFrame:
    """Events with ``watermark_ms``, ``window_start_ms`` and ``late``.

    An event is late when its window's end is at or below its watermark on arrival;
    an event far behind still counts while its window is open.
    """
    start = window_start_ms(F.col("event_ts_ms"), size_ms)
    late = F.coalesce(F.try_add(start, F.lit(size_ms)) <= F.col("watermark_ms"), F.lit(False))
    return arrival_watermarks(events, delay_ms).select("*", start.alias("window_start_ms"), late.alias("late"))


def arrival_place() -> Column:
    """Where a record stands in the order (timestamp, partition, offset), as one number.

    A number is aggregated by hashing, where a struct would be sorted. Holds for offsets
    below 10^16 and partitions below 10^6.
    """
    at = F.unix_micros("timestamp").cast("decimal(16,0)") * F.lit(10 ** 6).cast("decimal(7,0)") + F.col("partition")
    return (at.cast("decimal(22,0)") * F.lit(10 ** 15).cast("decimal(16,0)") * F.lit(10).cast("decimal(2,0)")
            ).cast("decimal(38,0)") + F.col("offset").cast("decimal(16,0)")


def window_closings(events: DataFrame, place: Column, delay_ms: int = LATENESS_MS,
                    size_ms: int = WINDOW_MS) -> DataFrame:
    """``(end_ms, closed_at, latest_ms)``: the place of the first event that closes each window end.

    ``latest_ms`` is the largest event time behind a row. The table has about one row per
    window of time that holds events, however many sensors and events there are, so its
    running minimum fits one task.
    """
    ts = F.col("event_ts_ms")
    stretches = (events.groupBy(window_start_ms(ts, size_ms).alias("start"),
                                window_start_ms(F.try_subtract(ts, F.lit(delay_ms)), size_ms).alias("closes"))
                 .agg(F.min(place.cast("decimal(38,0)")).alias("place"), F.max(ts).alias("latest_ms")))
    ends = stretches.select("latest_ms", F.inline(F.array(
        F.struct(F.col("closes").alias("end_ms"), F.col("place")),
        F.struct(F.try_add("start", F.lit(size_ms)).alias("end_ms"), F.lit(None).cast("decimal(38,0)").alias("place")))))
    from_last = Window.orderBy(F.desc("end_ms"))
    return (ends.where(F.col("end_ms").isNotNull()).groupBy("end_ms")
            .agg(F.min("place").alias("place"), F.max("latest_ms").alias("latest_ms"))
            .select("end_ms", F.min("place").over(from_last).alias("closed_at"), "latest_ms"))


def totals_on_arrival(events: DataFrame, place: Column, judged_at: Column | None = None,
                      earlier: DataFrame | None = None, earlier_ms: int | None = None,
                      delay_ms: int = LATENESS_MS, size_ms: int = WINDOW_MS) -> tuple[DataFrame, int | None]:
    """Window totals of the events that find their window open, and the largest event time.

    Returns ``(sensor_id, window_start_ms, window_end_ms, volume, closed)``. An event moves
    the watermark at its ``place`` and is judged at ``judged_at`` (by default the same). A
    window is closed once an event lies ``delay_ms`` past its end. To go on from earlier
    events, give their open windows and their largest event time.
    """
    closings, n = cut_lineage_counted(window_closings(events, place, delay_ms, size_ms))
    latest = closings.agg(F.max("latest_ms")).first()[0]
    if earlier_ms is not None:
        latest = earlier_ms if latest is None else max(latest, earlier_ms)
    closings = closings.select("end_ms", "closed_at")
    if n <= MAX_BROADCAST_WINDOWS:
        closings = F.broadcast(closings)

    def is_past(end: Column, seen_ms: int | None) -> Column:
        return F.lit(False) if seen_ms is None else F.coalesce(F.try_add(end, F.lit(delay_ms)) <= F.lit(seen_ms), F.lit(False))

    start = window_start_ms(F.col("event_ts_ms"), size_ms)
    timed = events.select("sensor_id", "volume", start.alias("window_start_ms"),
                          F.try_add(start, F.lit(size_ms)).alias("end_ms"),
                          (place if judged_at is None else judged_at).cast("decimal(38,0)").alias("judged_at"))
    late = F.coalesce(F.col("judged_at") > F.col("closed_at"), F.lit(False)) | is_past(F.col("end_ms"), earlier_ms)
    counted = (timed.join(closings, "end_ms", "left").where(~late)
               .select("sensor_id", "window_start_ms", F.col("volume").cast("decimal(38,0)").alias("volume")))
    if earlier is not None:
        counted = counted.unionByName(earlier.select("sensor_id", "window_start_ms", "volume"))
    end = F.try_add("window_start_ms", F.lit(size_ms))
    totals = (counted.groupBy("sensor_id", "window_start_ms").agg(F.sum("volume").alias("volume"))
              .select("sensor_id", "window_start_ms", end.alias("window_end_ms"), "volume",
                      is_past(end, latest).alias("closed")))
    return totals, latest


def closed_totals(totals: DataFrame) -> DataFrame:
    """The final totals among ``totals_on_arrival``; NULL where one exceeds 64 bits."""
    return totals.where("closed").select("sensor_id", "window_start_ms", "window_end_ms",
                                         F.col("volume").try_cast("bigint").alias("vehicle_total"))


def final_window_totals(events: DataFrame, delay_ms: int = LATENESS_MS, size_ms: int = WINDOW_MS) -> DataFrame:
    """Totals of the windows a watermarked stream emits: counted events, closed windows only."""
    return closed_totals(totals_on_arrival(events, arrival_place(), delay_ms=delay_ms, size_ms=size_ms)[0])


def numbered(records: DataFrame, order=ARRIVAL_ORDER) -> DataFrame:
    """Records with ``number``, their position from 0 in ``order``, counted over all tasks."""
    n = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(records.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    sizes = dict(placed.groupBy(part.alias("part")).count().collect())  # one number per task
    first, before = {}, 0
    for p in sorted(sizes):
        first[p], before = before, before + sizes[p]
    if not first:
        return placed.withColumn("number", F.lit(0).cast("bigint")).drop("_id")
    starts = F.create_map(*[F.lit(x).cast("bigint") for pair in first.items() for x in pair])
    return placed.withColumn("number", starts[part] + F.col("_id").bitwiseAND(F.lit(2 ** 33 - 1))).drop("_id")


def batch_window_totals(records: DataFrame, decode, batch_size: int) -> DataFrame:
    """Final totals when lateness is judged per batch of ``batch_size`` records.

    A batch meets the watermark that the batches before its predecessor left, as Spark's
    own streams do. ``decode`` turns records into events and keeps their ``number``.
    """
    events = decode(numbered(records))
    batch = F.floor(F.col("number") / F.lit(batch_size))
    return closed_totals(totals_on_arrival(events, batch, judged_at=batch - 1)[0])
