"""Versions of points, past states of the store, repaired hourly means and turning movements."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from helpers import assert_matches_sql, rows_of
from runnel.operators import traffic
from runnel.plans import climate
from runnel.plans import traffic as traffic_plans
from runnel.sources import history, store

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _write(number, point, value, hour, tag=None):
    return ("climate", tag, None, None, None, "t", START + timedelta(days=40 * point), value, number, START + timedelta(hours=hour))


def _writes(spark, rows):
    return spark.createDataFrame(rows, "measurement string, community string, scenario string, resolution string, daterange string, "
                                       "field string, time timestamp, value double, write_id bigint, written_at timestamp")


def test_batches_give_the_versions_of_the_whole_log(spark, tmp_path):
    rows = [_write(1, 0, 5.0, 0), _write(2, 0, 5.0, 1), _write(3, 0, 6.0, 2), _write(4, 0, 5.0, 2), _write(5, 0, 7.0, 3),
            _write(6, 1, 1.0, 2), _write(7, 1, 2.0, 5), _write(8, 1, 1.0, 6), _write(9, 0, 7.0, 6), _write(10, 0, 8.0, 7, "x")]
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    history.merge_writes(spark, whole, _writes(spark, rows))
    cut = START + timedelta(hours=3)
    early, late = [r for r in rows if r[-1] < cut], [r for r in rows if r[-1] >= cut]
    for batch in (early, late, early, late):  # the last two are merged again
        history.merge_writes(spark, parts, _writes(spark, batch))
    found = history.versions(spark, parts)
    assert rows_of(found.collect()) == rows_of(history.versions(spark, whole).collect())
    first = found.where((F.col("time") == store.ts_literal(START)) & F.col("community").isNull()).orderBy("version").collect()
    assert [(r.version, r.value) for r in first] == [(1, 5.0), (2, 7.0)] and first[0].valid_to == first[1].valid_from
    for hour in (-1, 0, 2, 4, 6, 9):
        moment = START + timedelta(hours=hour)
        known = store.latest_points(_writes(spark, rows).where(F.col("written_at") <= store.ts_literal(moment)))
        assert rows_of(history.as_of(found, moment).collect()) == rows_of(known.select(*store.POINT_KEY, "value").collect())


def test_history_of_the_write_log(spark, sf01):
    assert_matches_sql(climate.climate_store_history_job(spark, sf01), climate.CLIMATE_STORE_HISTORY_SQL, sf01)


def test_repair_puts_every_hourly_mean_right_and_a_rerun_changes_nothing(spark, sf01, tmp_path):
    path = str(tmp_path / "downsampled")
    climate.write_rollups(spark, climate.hourly_task_rows(spark, sf01), path, "2024-07-01T00:00:00Z")
    assert_matches_sql(climate.climate_rollup_repair_job(spark, sf01, path), climate.CLIMATE_ROLLUP_REPAIR_SQL, sf01)
    writes = spark.read.parquet(path).count()
    again = climate.climate_rollup_repair_job(spark, sf01, path)
    assert again.where("stored_value is null or abs(stored_value - value) > 1e-9").isEmpty()
    assert spark.read.parquet(path).count() == writes


def test_turning_movements(spark, sf01):
    assert_matches_sql(traffic_plans.traffic_turning_movement_job(spark, sf01), traffic_plans.TRAFFIC_TURNING_MOVEMENT_SQL, sf01)


def test_turning_movements_of_blank_names_and_no_traffic(spark):
    schema = "intersection_name string, direction string, movement string, volume bigint"
    events = spark.createDataFrame([(" A ", "n", None, 3), ("a", "N", " ", -3), ("b", "S", "left", 4)], schema)
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in traffic.turning_movements(events).collect()}
    assert rows[("movement", "a", "n", "")] == (2, 0, None)
    assert rows[("intersection", "b", None, None)] == (1, 4, 1.0) and rows[("all", None, None, None)] == (3, 4, None)
    assert len(rows) == 7 and traffic.turning_movements(events.limit(0)).isEmpty()
