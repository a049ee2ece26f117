"""Streaming vehicle totals per sensor and ten-minute event-time window.

The stream decodes topic records, takes event time from the payload, allows ten
seconds of disorder (``withWatermark``) and emits each window once, in append
mode, when the watermark passes its end. State is one running sum per sensor and
open window; the checkpoint holds offsets and state, so a restarted query resumes
without losing or double-counting events.

Spark advances the watermark between micro-batches, so an event is judged by the
watermark of the batch before its own; with one record per trigger this is the
per-event rule of ``runnel.operators.arrival``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runnel.operators import traffic
from runnel.sources.store import parse_duration

# Stream timestamps reach about 285,000 years either way.
MAX_EVENT_MS = 9_000_000_000_000_000
WINDOW = "10m"
DELAY = "10 seconds"


def totals_stream(records: DataFrame, window: str = WINDOW, delay: str = DELAY) -> DataFrame:
    """``(sensor_id, window_start_ms, window_end_ms, vehicle_total)`` of a record stream."""
    # An event time beyond the timestamp range moves the watermark to the range's end,
    # and is totalled under its own window start.
    size_ms = int(parse_duration(window).total_seconds() * 1000)
    at = F.greatest(F.least("event_ts_ms", F.lit(MAX_EVENT_MS)), F.lit(-MAX_EVENT_MS))
    timed = traffic.decode_messages(records).select(
        "sensor_id", "volume", traffic.window_start_ms(F.col("event_ts_ms"), size_ms).alias("window_start_ms"),
        F.timestamp_millis(at).alias("event_time"))
    totals = (timed.withWatermark("event_time", delay)
              .groupBy("sensor_id", "window_start_ms", F.window("event_time", f"{size_ms} milliseconds"))
              .agg(traffic.vehicle_total()))
    return totals.select("sensor_id", "window_start_ms",
                         F.try_add("window_start_ms", F.lit(size_ms)).alias("window_end_ms"), "vehicle_total")


def start(records: DataFrame, out_dir: str, trigger: dict | None = None, console: bool = False) -> list[StreamingQuery]:
    """Start the job: totals to ``out_dir/totals`` (Parquet) and report lines to
    ``out_dir/lines`` (text), each with its own checkpoint under ``out_dir``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: every 10 seconds).
    """
    trigger = trigger or {"processingTime": "10 seconds"}
    totals = totals_stream(records)
    q_totals = (totals.writeStream.outputMode("append").format("parquet")
                .option("path", f"{out_dir}/totals").option("checkpointLocation", f"{out_dir}/_checkpoint_totals")
                .trigger(**trigger).start())
    lines = traffic.report_lines(totals_stream(records)).select("line")
    sink = lines.writeStream.outputMode("append")
    if console:
        sink = sink.format("console").option("truncate", False)
    else:
        sink = sink.format("text").option("path", f"{out_dir}/lines")
    q_lines = sink.option("checkpointLocation", f"{out_dir}/_checkpoint_lines").trigger(**trigger).start()
    return [q_totals, q_lines]


def run_until_caught_up(records: DataFrame, out_dir: str) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    for query in start(records, out_dir, trigger={"availableNow": True}):
        query.awaitTermination()
