"""The downsampling stream with keyed state gives every hour once, wherever it is stopped and however it is cut."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from runnel.operators import timeseries as ts
from runnel.plans import climate
from runnel.streaming import hourly_state


@pytest.mark.parametrize("stop_at, records", [("2024-06-10T07:30:00Z", 5_000_000), (None, 2_000)])
def test_rows_do_not_depend_on_stops_or_batches(spark, sf001, stop_at, records):
    got = climate.series_downsample_stream(spark, sf001, stop_at=stop_at, records_per_batch=records)
    want = rows_of(ts.all_hourly_runs(climate.point_writes(spark, sf001)).collect())
    found = rows_of(got.collect())
    assert [r[:-1] for r in found] == [r[:-1] for r in want]
    assert [r[-1] for r in found] == pytest.approx([r[-1] for r in want])


def test_state_does_not_grow_a_row_for_every_series_and_hour(spark, tmp_path):
    hour = F.expr("timestamp'2024-01-01 05:00:00Z' + make_interval(0, 0, 0, 0, cast(id % 2 as int))")
    text = F.lit(None).cast("string")
    spark.range(3000).select(
        F.col("id").alias("write_id"), F.lit("climate").alias("measurement"), *(text.alias(c) for c in ("community", "scenario", "resolution", "daterange")),
        F.floor(F.col("id") / 2).cast("string").alias("field"), hour.alias("time"), F.col("id").cast("double").alias("value"),
        F.expr("timestamp'2024-01-01 04:00:00Z'").alias("written_at")).write.parquet(f"{tmp_path}/log")
    writes = spark.readStream.schema(spark.read.parquet(f"{tmp_path}/log").schema).parquet(f"{tmp_path}/log")
    query = hourly_state.start(writes, f"{tmp_path}/task", {"processingTime": "0 seconds"})
    try:
        query.processAllAvailable()
        assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= 512
    finally:
        query.stop()
    for end in (6, 7):
        hourly_state.end_hour(spark, f"{tmp_path}/task", datetime(2024, 1, 1, end, tzinfo=timezone.utc))
        hourly_state.run_until_caught_up(writes, f"{tmp_path}/task")
        rows = hourly_state.rollups(spark, f"{tmp_path}/task").collect()
        assert sorted(r.value for r in rows) == [v for v in range(3000) if v % 2 <= end - 6]
