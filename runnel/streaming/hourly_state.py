"""The hourly downsampling task with keyed state: each write is read once, whatever the run time.

Series are dealt out over a fixed number of groups, so a batch takes as many calls at most, however
many series and hours it has. A group's state holds the last value of every point whose hour goes
on, and a timer set to the end of the first such hour. Once a write made after that has arrived,
all writes that the hour's run may see are in; its means are emitted and its points go.
Spark keeps state, timers and the place in the log in one checkpoint, and its file sink
takes every batch once, so a stop at any moment neither skips nor repeats an hour.

A clock table ends quiet hours: a row in it stands for "no earlier write will follow".
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.utils import AnalysisException

from runnel.sources.store import ROLLUP_KEY, SERIES, epoch_micros, month_of

CLOCK = "written_at timestamp"
HOUR_MS = 3_600_000
# Writes of the batch before may share the last moment that it saw.
SLACK = "1 second"
_AFTER_HOUR = timedelta(seconds=2)

# Part of the checkpoint: another number needs a new one.
GROUPS = 512

# A series goes to Python as one text, which costs less than six columns.
_TAGS = ", ".join(f"{c} string" for c in SERIES)
_ROWS = "series string, hour_ms bigint, value double"
_POINT = pa.schema([("series", pa.string()), ("hour_ms", pa.int64()), ("time", pa.int64()),
                    ("written", pa.int64()), ("id", pa.int64()), ("value", pa.float64())])


def _packed(points: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(points, _POINT, preserve_index=False)
    table = table.set_column(0, "series", table["series"].combine_chunks().dictionary_encode())
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(packed: bytes) -> pd.DataFrame:
    table = pa.ipc.open_stream(packed).read_all()
    return table.set_column(0, "series", table["series"].cast(pa.string())).to_pandas()


def _means(points: pd.DataFrame) -> pd.DataFrame:
    """The mean of every series' hour; one value that is not a number makes the mean none."""
    points = points.sort_values(["series", "hour_ms", "time"])
    starts = np.flatnonzero(~points.duplicated(["series", "hour_ms"]).to_numpy())
    means = points.iloc[starts][["series", "hour_ms"]]
    return means.assign(value=np.add.reduceat(points["value"].to_numpy(), starts) / np.diff(np.append(starts, len(points))))


def _average(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds writes to a group's points and emits the means of the hours that are over."""
    held = [_unpacked(state.get[0])] if state.exists else []
    if not state.hasTimedOut:
        held += [batch[_POINT.names] for batch in batches]
    points = pd.concat(held, ignore_index=True).sort_values(["written", "id"]).drop_duplicates(["series", "time"], keep="last")
    over = points["hour_ms"] <= state.getCurrentWatermarkMs()
    ended, open_still = points[over], points[~over]
    if len(open_still):
        state.update((_packed(open_still),))
        state.setTimeoutTimestamp(int(open_still["hour_ms"].min()))
    elif state.exists:
        state.remove()
    if len(ended):
        yield _means(ended)


def hourly_means(writes: DataFrame, clock: DataFrame, measurement: str = "climate") -> DataFrame:
    """``(series..., rollup, time, value)``: the mean of every series' hour, as a stream.

    ``writes`` come in order of ``written_at``. The run at hour h sees writes made before h, of
    points in the hour before h; every point counts with its last write. A null tag is a tag.
    """
    hour_ms = F.floor(F.unix_millis("time") / HOUR_MS) * HOUR_MS + HOUR_MS
    seen = writes.select(F.to_json(F.struct(*SERIES)).alias("series"), "written_at", F.unix_micros("time").alias("time"), F.unix_micros("written_at").alias("written"),
                         F.col("write_id").alias("id"), "value", hour_ms.alias("hour_ms"), (F.col("measurement") == measurement).alias("measured"))
    timed = seen.unionByName(clock.select("written_at"), allowMissingColumns=True).withWatermark("written_at", SLACK)
    # The watermark must see every row, also those that no run can use. One condition that
    # reads written_at stays behind it; parts that don't would be moved ahead.
    counts = F.coalesce(F.col("measured") & (F.unix_micros("written_at") < F.col("hour_ms") * 1000), F.lit(False))
    timed = timed.where(counts).drop("measured")
    dealt = timed.withColumn("group", F.pmod(F.xxhash64("series"), F.lit(GROUPS)))
    means = dealt.groupBy("group").applyInPandasWithState(
        _average, _ROWS, "points binary", "append", GroupStateTimeout.EventTimeTimeout)
    return means.withColumn("tags", F.from_json("series", _TAGS)).select("tags.*", F.lit("hourly_mean").alias("rollup"), F.timestamp_millis("hour_ms").alias("time"), "value")


def _clock(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        spark.read.schema(CLOCK).parquet(f"{out_dir}/clock").isEmpty()
    except AnalysisException:  # the folder must exist before it can be streamed
        spark.createDataFrame([], CLOCK).write.parquet(f"{out_dir}/clock")
    return spark.readStream.schema(CLOCK).parquet(f"{out_dir}/clock")


def start(writes: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start or resume the task; the means go to the store ``out_dir/downsampled``, by month."""
    means = hourly_means(writes, _clock(writes.sparkSession, out_dir))
    return (means.withColumn("month", month_of(F.col("time"))).writeStream.format("parquet").partitionBy("month")
            .option("path", f"{out_dir}/downsampled").option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def run_until_caught_up(writes: DataFrame, out_dir: str) -> None:
    """Process what is there, then stop amid whatever hour was reached."""
    query = start(writes, out_dir, {"processingTime": "0 seconds"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def end_hour(spark: SparkSession, out_dir: str, moment: datetime) -> None:
    """Tell the task that the hour which holds ``moment``, or ends at it, gets no more writes."""
    end = moment.replace(minute=0, second=0, microsecond=0)
    end += timedelta(hours=end < moment)
    tick = F.timestamp_micros(F.lit(epoch_micros(end + _AFTER_HOUR)))
    spark.range(1).select(tick.alias("written_at")).write.mode("append").parquet(f"{out_dir}/clock")


def rollups(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows emitted so far."""
    return spark.read.schema(_stored_schema()).parquet(f"{out_dir}/downsampled").select(*ROLLUP_KEY, "value")


def _stored_schema() -> str:
    return ", ".join(f"{c} {'timestamp' if c == 'time' else 'string'}" for c in ROLLUP_KEY) + ", value double, month string"
