import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from runnel.operators import timeseries as ts
from runnel.plans import climate
from runnel.session import shared_dir
from runnel.sources import store

from helpers import assert_matches_sql

SCHEMA = ("measurement string, community string, scenario string, resolution string, daterange string, "
          "field string, time timestamp, value double")


def _points(spark, rows, field="f"):
    return spark.createDataFrame([("climate", "c", None, None, None, field, t, v) for t, v in rows], SCHEMA)


def test_hourly_windows_clip_to_stop(spark):
    day = dt.datetime(2020, 1, 1)
    pts = _points(spark, [(day, 1.0), (day.replace(minute=59), 3.0), (day.replace(hour=1), 10.0),
                          (day.replace(hour=3, minute=30), 4.0)])
    got = [(r.time, r.value) for r in ts.window_mean(pts, "1 hour", stop="2020-01-01T03:45:00Z").orderBy("time").collect()]
    assert got == [(day.replace(hour=1), 2.0), (day.replace(hour=2), 10.0), (day.replace(hour=3, minute=45), 4.0)]


def test_moving_average_example(spark):
    pts = _points(spark, [(dt.datetime(2020, 1, 5), 1.0), (dt.datetime(2020, 1, 20), 3.0), (dt.datetime(2020, 2, 3), 8.0)])
    got = {r.window_stop: r.value for r in ts.moving_average(pts, 12).collect()}
    assert got[dt.datetime(2020, 2, 1)] == 2.0
    assert all(got[dt.datetime(2020, m, 1)] == 4.0 for m in range(3, 13))
    assert got[dt.datetime(2021, 1, 1)] == 4.0 and got[dt.datetime(2021, 2, 1)] == 8.0
    assert len(got) == 13


def test_anomalies_per_field_and_baseline(spark):
    t0 = dt.datetime(2020, 1, 1)
    a = [(t0 + dt.timedelta(hours=i), 0.0) for i in range(9)] + [(t0 + dt.timedelta(hours=9), 10.0)]
    b = [(t0 + dt.timedelta(hours=i), 100.0 + i) for i in range(3)]
    pts = _points(spark, a, "a").unionByName(_points(spark, b, "b"))
    per_field = ts.anomalies_by(pts, ["field"]).collect()
    assert [(r.field, r.value) for r in per_field] == [("a", 10.0)]
    assert per_field[0].field_stddev == pytest.approx(3.1622776601683795)
    baseline = sorted((r.field, r.value) for r in ts.anomalies_vs_baseline(pts).collect())
    assert baseline == [("a", 10.0), ("b", 100.0), ("b", 101.0), ("b", 102.0)]


def test_retention(spark):
    now = dt.datetime(2024, 7, 1)
    pts = _points(spark, [(now - dt.timedelta(days=31), 1.0), (now - dt.timedelta(days=29), 2.0),
                          (now + dt.timedelta(days=365), 3.0)])
    assert sorted(r.value for r in ts.retain(pts, "2024-07-01T00:00:00Z", "30d").collect()) == [2.0, 3.0]
    assert ts.retain(pts, "2024-07-01T00:00:00Z", 0).count() == 3


def test_store_laws(spark, sf01):
    writes = spark.read.parquet(f"{sf01}/point_writes.parquet")
    once = shared_dir(spark, "test_store_once")
    store.append_writes(spark, once, writes)
    assert store.append_writes(spark, once, writes) == 0
    halves = shared_dir(spark, "test_store_halves")
    median = writes.agg(F.percentile_approx("written_at", 0.5)).first()[0]
    store.append_writes(spark, halves, writes.where(F.col("written_at") < median))
    store.append_writes(spark, halves, writes.where(F.col("written_at") >= median))
    cols = store.POINT_KEY + ["value", "write_id", "writes"]
    a = sorted(map(tuple, store.read_store(spark, once).select(*cols).collect()), key=str)
    b = sorted(map(tuple, store.read_store(spark, halves).select(*cols).collect()), key=str)
    assert a == b
    assert len(a) == store.latest_points(writes).count()


def test_range_reads_prune_months(spark, sf01):
    path = shared_dir(spark, "test_store_range")
    store.append_writes(spark, path, spark.read.parquet(f"{sf01}/point_writes.parquet"))
    df = store.read_store(spark, path, "-1h", "2024-04-01T00:00:00Z", now="2024-04-01T00:00:00Z")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
    marks = ["2024-01-01T00:00:00Z", "2024-03-01T00:00:00Z", "2024-05-01T00:00:00Z"]
    parts = [store.read_store(spark, path, marks[i], marks[i + 1]).count() for i in range(2)]
    assert sum(parts) == store.read_store(spark, path, marks[0], marks[2]).count()


def test_task_runs_match_single_runs(spark, sf01):
    writes = spark.read.parquet(f"{sf01}/point_writes.parquet")
    every = ts.all_hourly_runs(writes)
    hour = dt.datetime(2024, 6, 1, 12)
    one = ts.hourly_run(writes, hour)
    want = sorted(tuple(r) for r in every.where(F.col("time") == F.lit(hour)).collect())
    assert sorted(tuple(r) for r in one.collect()) == want


@pytest.mark.parametrize("name", [
    "climate_store_upsert", "time_range_scan", "apply_retention", "series_stats", "climate_hourly_mean_job",
    "climate_moving_average_job", "climate_anomaly_job", "anomalies_vs_baseline", "series_linear_trend",
    "climate_backfill_job", "downsampled_check", "downsample_task_run", "climate_downsample_task",
    "downsampled_store_state"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_store_queries_match_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    sql_name = {"climate_hourly_mean_job": "CLIMATE_HOURLY_MEAN_SQL",
                "climate_moving_average_job": "CLIMATE_MOVING_AVERAGE_SQL",
                "climate_anomaly_job": "CLIMATE_ANOMALY_SQL",
                "climate_backfill_job": "CLIMATE_BACKFILL_SQL"}.get(name, name.upper() + "_SQL")
    assert_matches_sql(getattr(climate, name)(spark, tables), getattr(climate, sql_name), tables)
