"""Jobs over the time-series point store and the climate sheets.

The store is the point write log (``point_writes``) resolved to one row per point
key: the write with the latest ``written_at``, then the largest ``write_id``. Filters
on the measurement and on time are applied to writes before resolving, which is
exact because both are parts of the point key.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators import climate, timeseries as ts
from runnel.session import configure, cut_lineage, shared_dir
from runnel.sources import history, ordered_files, store
from runnel.sources.store import POINT_KEY, ROLLUP_KEY, SERIES
from runnel.sources.tables import read_table, stream_table, table_path
from runnel.streaming import downsample, hourly_state

log = logging.getLogger("runnel.climate")

EARLIEST = "1900-01-01T00:00:00Z"
BACKFILL_STOP = "2100-01-01T00:00:00Z"
RETENTION = "30d"
SHEETS = ["climate_monthly_stats", "climate_monthly_bare", "climate_daily"]

POINT_COLUMNS = POINT_KEY + ["value"]


def point_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "point_writes")


def store_points(spark: SparkSession, tables_dir: str, measurement: str | None = None,
                 start=None, stop=None) -> DataFrame:
    """Current store points, optionally of one measurement and within [start, stop)."""
    writes = point_writes(spark, tables_dir)
    if measurement is not None:
        writes = writes.where(F.col("measurement") == measurement)
    writes = store.time_range(writes, store.resolve_bound(start) if start else None,
                              store.resolve_bound(stop) if stop else None)
    return store.latest_points(writes)


def climate_points(spark: SparkSession, tables_dir: str, now) -> DataFrame:
    """Climate points with 1900-01-01 <= time < now."""
    return store_points(spark, tables_dir, "climate", EARLIEST, now)


# --- store maintenance -------------------------------------------------------


def climate_store_upsert(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Apply the write log to a month-partitioned store and return its current points
    with ``value, write_id, writes``. Re-running on the same writes adds nothing."""
    store_path = store_path or shared_dir(spark, "point_store")
    store.append_writes(spark, store_path, point_writes(spark, tables_dir))
    return (store.read_store(spark, store_path)
            .select(*POINT_KEY, "value", "write_id", "writes"))


def time_range_scan(spark: SparkSession, tables_dir: str, start="2024-03-01T00:00:00Z",
                    stop="2024-04-01T00:00:00Z", now="2024-04-01T00:00:00Z",
                    store_path: str | None = None) -> DataFrame:
    """Store points with start <= time < stop; bounds absolute or relative to ``now``.

    With ``store_path``, a store kept by ``climate_store_upsert`` is read as it stands.
    Without it, the write log is first put into a new one. Either way only the months
    that overlap the range are read from the store.
    """
    if store_path is None:
        store_path = shared_dir(spark, "point_store")
        store.append_writes(spark, store_path, point_writes(spark, tables_dir))
    return store.read_store(configure(spark), store_path, start, stop, now=now).select(*POINT_COLUMNS)


def expire_store(spark: SparkSession, store_path: str, out_path: str, now, retention=RETENTION) -> None:
    """Rewrite a store into ``out_path`` without points older than the retention.

    Retention goes by point time (part of the key), so whole writes are dropped and
    months entirely before the cut-off are never read.
    """
    cutoff = store.resolve_bound(now) - store.parse_duration(retention)
    log_df = spark.read.parquet(store_path)
    if store.parse_duration(retention).total_seconds() > 0:
        log_df = store.month_range(log_df, cutoff, None).where(F.col("time") >= store.ts_literal(cutoff))
    log_df.write.mode("errorifexists").partitionBy("month").parquet(out_path)


def apply_retention(spark: SparkSession, tables_dir: str, now="2024-07-01T00:00:00Z",
                    retention=RETENTION) -> DataFrame:
    """Store points with time >= now - retention (later points kept); 0 keeps all."""
    store_path = shared_dir(spark, "point_store")
    kept_path = shared_dir(spark, "point_store_retained")
    store.append_writes(spark, store_path, point_writes(spark, tables_dir))
    expire_store(spark, store_path, kept_path, now, retention)
    return store.read_store(spark, kept_path).select(*POINT_COLUMNS)


# --- queries -------------------------------------------------------------------


def climate_hourly_mean_job(spark: SparkSession, tables_dir: str, now="2025-01-01T00:00:00Z") -> DataFrame:
    return ts.window_mean(climate_points(spark, tables_dir, now), ts.HOUR, stop=now)


def climate_moving_average_job(spark: SparkSession, tables_dir: str, now="2100-01-01T00:00:00Z",
                               period_months: int = 12) -> DataFrame:
    return ts.moving_average(climate_points(spark, tables_dir, now), period_months, stop=now)


def climate_anomaly_job(spark: SparkSession, tables_dir: str, now="2100-01-01T00:00:00Z", k: float = 2.0) -> DataFrame:
    flagged = ts.anomalies_by(climate_points(spark, tables_dir, now), ["field"], k)
    return flagged.select(*POINT_KEY, "value", "field_mean", "field_stddev")


def anomalies_vs_baseline(spark: SparkSession, tables_dir: str, now="2100-01-01T00:00:00Z", k: float = 2.0) -> DataFrame:
    flagged = ts.anomalies_vs_baseline(climate_points(spark, tables_dir, now), k)
    return flagged.select(*POINT_KEY, "value", "baseline_mean", "baseline_stddev")


def series_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.series_stats(store_points(spark, tables_dir))


def series_linear_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.linear_trend(store_points(spark, tables_dir, "climate"))


# --- downsampling --------------------------------------------------------------


def backfill_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means of every climate series over [1900, 2100); no rollup tag."""
    points = store_points(spark, tables_dir, "climate", EARLIEST, BACKFILL_STOP)
    return ts.monthly_mean(points, stop=BACKFILL_STOP)


def write_rollups(spark: SparkSession, rows: DataFrame, store_path: str, written_at) -> int:
    """Upsert computed rows into the downsampled store (key includes ``rollup``)."""
    if "rollup" not in rows.columns:
        rows = rows.withColumn("rollup", F.lit(None).cast("string"))
    return store.upsert_rows(rows, store_path, store.resolve_bound(written_at), ROLLUP_KEY)


def climate_backfill_job(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Backfill the downsampled store with monthly means; a rerun changes nothing."""
    store_path = store_path or shared_dir(spark, "downsampled_store")
    write_rollups(spark, backfill_rows(spark, tables_dir), store_path, BACKFILL_STOP)
    return backfill_rows(spark, tables_dir).select(*SERIES, "time", "value")


def downsampled_check(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first n backfilled points of each series in [1900, 2100)."""
    rows = store.time_range(backfill_rows(spark, tables_dir), store.resolve_bound(EARLIEST),
                            store.resolve_bound(BACKFILL_STOP))
    return ts.series_head(rows, n).select(*SERIES, "time", "value")


def downsample_task_run(spark: SparkSession, tables_dir: str, now="2024-06-01T12:00:00Z",
                        store_path: str | None = None) -> DataFrame:
    """One hourly task run at ``now``; its rows are upserted into the downsampled store
    (by default a new one in the shared folder)."""
    store_path = store_path or shared_dir(spark, "downsampled_store")
    rows = ts.hourly_run(point_writes(spark, tables_dir), now)
    write_rollups(spark, rows, store_path, now)
    return rows


def hourly_task_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of every hourly task run over the whole write log (batch form)."""
    return ts.all_hourly_runs(point_writes(spark, tables_dir))


def climate_downsample_task(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The hourly task as a stream over the write log: consumes it until caught up,
    runs the final hour, and returns the downsampled store's rows."""
    configure(spark)
    out_dir = out_dir or shared_dir(spark, "downsample_task")
    return downsample.run_until_caught_up(stream_table(spark, tables_dir, "point_writes"), out_dir)


def series_downsample_stream(spark: SparkSession, tables_dir: str, stop_at="2024-06-10T07:30:00Z", out_dir: str | None = None,
                             records_per_batch: int = ordered_files.RECORDS_PER_BATCH) -> DataFrame:
    """The hourly task with keyed state, stopped at ``stop_at`` and resumed: every row that it emitted.

    The first session reads the writes made before ``stop_at``, amid an hour; the second goes
    on from there. Then the clock ends the hour of the last write.
    """
    configure(spark)
    out_dir = out_dir or shared_dir(spark, "downsample_state")
    last = point_writes(spark, tables_dir).agg(F.max(F.unix_micros("written_at"))).first()[0]
    for before in (None,) if stop_at is None else (store.to_utc(stop_at), None):
        writes = ordered_files.read_in_order(spark, table_path(tables_dir, "point_writes"), f"{out_dir}/_read", "written_at",
                                             records_per_batch, before)
        if before is None and last is not None:
            hourly_state.run_until_caught_up(writes, out_dir)
            hourly_state.end_hour(spark, out_dir, datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=last))
        hourly_state.run_until_caught_up(writes, out_dir)
    return hourly_state.rollups(spark, out_dir)


def downsampled_store_state(spark: SparkSession, tables_dir: str, now="2024-07-01T00:00:00Z",
                            retention=RETENTION) -> DataFrame:
    """The downsampled store after the backfill and all task runs, under its retention.

    Both row sets are upserted into a store, which is then expired into a new folder.
    """
    store_path = shared_dir(spark, "downsampled_store")
    kept_path = shared_dir(spark, "downsampled_store_retained")
    backfill = backfill_rows(spark, tables_dir).withColumn("rollup", F.lit(None).cast("string"))
    write_rollups(spark, backfill, store_path, BACKFILL_STOP)
    write_rollups(spark, hourly_task_rows(spark, tables_dir), store_path, now)
    expire_store(spark, store_path, kept_path, now, retention)
    return store.read_store(spark, kept_path, key=ROLLUP_KEY).select(*ROLLUP_KEY, "value")


def repair_rollups(spark: SparkSession, writes: DataFrame, store_path: str, written_at) -> DataFrame:
    """Put the hourly means of a downsampled store right where writes came after their hour's run.

    Means that differ by rounding alone stay, so a rerun changes nothing. Returns every such hour
    with its mean before and after the repair.
    """
    stored = store.read_store(spark, store_path, key=ROLLUP_KEY).where(F.col("rollup") == "hourly_mean")
    late = cut_lineage(ts.late_hours(writes, stored))
    right = F.abs(F.col("stored_value") - F.col("value")) <= 1e-12 * F.abs("value")
    wrong = late.where(~F.coalesce(right, F.lit(False)))
    write_rollups(spark, wrong.select(*SERIES, F.lit("hourly_mean").alias("rollup"), "time", "value"), store_path, written_at)
    return late


def climate_rollup_repair_job(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                              now="2024-07-01T00:00:00Z") -> DataFrame:
    """Repair the hourly means that late and corrected writes made wrong, since the hourly task never looks back.

    Without ``store_path``, the task's own rows are first put into a new store.
    """
    writes = point_writes(spark, tables_dir)
    if store_path is None:
        store_path = shared_dir(spark, "downsampled_store")
        write_rollups(spark, hourly_task_rows(spark, tables_dir), store_path, now)
    return repair_rollups(spark, writes, store_path, now).select(*SERIES, "time", "stored_value", "value", "late_writes")


def climate_store_history_job(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Every value a point ever had with the time it was valid; ``history.as_of`` reads any past state from it."""
    history_path = history_path or shared_dir(spark, "point_history")
    history.merge_writes(spark, history_path, point_writes(spark, tables_dir))
    return history.versions(spark, history_path)


# --- climate sheets ------------------------------------------------------------


def read_sheet(spark: SparkSession, tables_dir: str, name: str, sheet_no: int | None = None) -> DataFrame:
    """A sheet table; with ``sheet_no``, rows carry their ingest order (sheet, file, row)."""
    configure(spark)
    df = read_table(spark, tables_dir, name)
    if sheet_no is None:
        return df
    order = F.struct(F.lit(sheet_no).alias("sheet"), F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    return df.select("*", order.alias(climate.ORDER_COL))


def date_rows_by_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.date_rows_by_span(read_sheet(spark, tables_dir, "climate_monthly_bare"))


def label_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.label_series(read_sheet(spark, tables_dir, "climate_monthly_stats"))


def climate_projection_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each projected monthly mean departs from the historical one of the same place."""
    return climate.projection_changes(read_sheet(spark, tables_dir, "climate_monthly_stats"))


def unpivot_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    sheet = read_sheet(spark, tables_dir, "climate_monthly_stats")
    return climate.unpivot_wide(sheet, use_decade=False)


def unpivot_monthly_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.unpivot_wide(read_sheet(spark, tables_dir, "climate_monthly_bare"), use_decade=True)


def unpivot_dated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.unpivot_long(read_sheet(spark, tables_dir, "climate_daily"))


def climate_undatable_rows(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows ingest drops for want of a year or date, summarised by raw text.

    The dropped rows themselves are written aside (as JSON text per row) to
    ``quarantine_path``.
    """
    quarantine_path = quarantine_path or shared_dir(spark, "climate_quarantine")
    dropped = None
    for name in SHEETS:
        rows = climate.undatable_rows(read_sheet(spark, tables_dir, name), name)
        rows = rows.select("sheet", "raw_text",
                           F.to_json(F.struct(*[c for c in rows.columns if c not in ("sheet", "raw_text")])).alias("row"))
        dropped = rows if dropped is None else dropped.unionByName(rows)
    dropped.write.mode("errorifexists").parquet(quarantine_path)
    return climate.undatable_summary(spark.read.parquet(quarantine_path))


def _ordered_sheet_points(spark: SparkSession, tables_dir: str, sheets) -> DataFrame:
    points = None
    for sheet_no, name in enumerate(sheets):
        sheet = climate.sheet_points(read_sheet(spark, tables_dir, name, sheet_no))
        points = sheet if points is None else points.unionByName(sheet)
    return points


def sheet_ingest_points(spark: SparkSession, tables_dir: str, sheets=SHEETS) -> DataFrame:
    """Points of all sheets, one per point key, the last in ingest order winning."""
    return climate.last_by_order(_ordered_sheet_points(spark, tables_dir, sheets))


def climate_sheet_ingest(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                         loaded_at=datetime(1970, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Ingest the climate sheets into a point store and return its points.

    Each sheet's layout is detected from its header (unknown layouts raise); the
    points replace those of equal keys, and re-ingesting the same sheets adds nothing. Logs the points each sheet contributes.
    """
    store_path = store_path or shared_dir(spark, "climate_store")
    points = _ordered_sheet_points(spark, tables_dir, SHEETS).persist()
    try:
        per_sheet = dict(points.groupBy(F.col("_order.sheet").alias("sheet")).count().collect())
        for sheet_no, name in enumerate(SHEETS):
            log.info("sheet %s: %d points", name, per_sheet.get(sheet_no, 0))
        resolved = climate.last_by_order(points)
        store.upsert_rows(resolved, store_path, loaded_at)
    finally:
        points.unpersist()
    return store.read_store(spark, store_path).select(*POINT_COLUMNS)


# DuckDB reference SQL over the input tables (session time zone UTC).

_S = "measurement, community, scenario, resolution, daterange, field"
_KEY = _S + ", time"
_STORE_SQL = f"""
WITH store AS (
  SELECT {_KEY}, value, write_id, written_at, writes FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY written_at DESC, write_id DESC) AS rn,
           count(*) OVER (PARTITION BY {_KEY}) AS writes
    FROM point_writes) WHERE rn = 1
)"""


def _climate_until(now: str) -> str:
    return (f"measurement = 'climate' AND time >= TIMESTAMPTZ '1900-01-01 00:00:00+00' "
            f"AND time < TIMESTAMPTZ '{now}'")


CLIMATE_STORE_UPSERT_SQL = _STORE_SQL + f"\nSELECT {_KEY}, value, write_id, writes FROM store"
TIME_RANGE_SCAN_SQL = _STORE_SQL + f"""
SELECT {_KEY}, value FROM store
WHERE time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND time < TIMESTAMPTZ '2024-04-01 00:00:00+00'"""
APPLY_RETENTION_SQL = _STORE_SQL + f"""
SELECT {_KEY}, value FROM store
WHERE time >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 30 DAY"""
SERIES_STATS_SQL = _STORE_SQL + f"""
SELECT {_S}, count(*) AS points, avg(value) AS mean, stddev_samp(value) AS stddev FROM store GROUP BY {_S}"""
CLIMATE_HOURLY_MEAN_SQL = _STORE_SQL + f"""
SELECT {_S}, date_trunc('hour', time) AS window_start, date_trunc('hour', time) + INTERVAL 1 HOUR AS window_stop,
       least(date_trunc('hour', time) + INTERVAL 1 HOUR, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS time,
       avg(value) AS value
FROM store WHERE {_climate_until('2025-01-01 00:00:00+00')}
GROUP BY {_S}, date_trunc('hour', time)"""
CLIMATE_MOVING_AVERAGE_SQL = _STORE_SQL + f"""
, pts AS (SELECT * FROM store WHERE {_climate_until('2100-01-01 00:00:00+00')})
, stops AS (SELECT DISTINCT {_S}, date_trunc('month', time) + to_months(k) AS m
            FROM pts, range(1, 13) t(k))
SELECT s.measurement, s.community, s.scenario, s.resolution, s.daterange, s.field,
       s.m - INTERVAL 12 MONTH AS window_start, s.m AS window_stop,
       least(s.m, TIMESTAMPTZ '2100-01-01 00:00:00+00') AS time, avg(p.value) AS value
FROM stops s JOIN pts p
  ON p.measurement IS NOT DISTINCT FROM s.measurement AND p.community IS NOT DISTINCT FROM s.community
 AND p.scenario IS NOT DISTINCT FROM s.scenario AND p.resolution IS NOT DISTINCT FROM s.resolution
 AND p.daterange IS NOT DISTINCT FROM s.daterange AND p.field IS NOT DISTINCT FROM s.field
 AND p.time >= s.m - INTERVAL 12 MONTH AND p.time < s.m
GROUP BY ALL"""
CLIMATE_ANOMALY_SQL = _STORE_SQL + f"""
, pts AS (SELECT * FROM store WHERE {_climate_until('2100-01-01 00:00:00+00')})
, st AS (SELECT field, avg(value) AS field_mean, stddev_samp(value) AS field_stddev FROM pts GROUP BY field)
SELECT {_KEY.replace('field', 'pts.field')}, value, field_mean, field_stddev
FROM pts JOIN st ON pts.field = st.field
WHERE abs(value - field_mean) > 2.0 * field_stddev"""
ANOMALIES_VS_BASELINE_SQL = _STORE_SQL + f"""
, pts AS (SELECT * FROM store WHERE {_climate_until('2100-01-01 00:00:00+00')})
, base AS (SELECT avg(value) AS baseline_mean, stddev_samp(value) AS baseline_stddev FROM pts
           GROUP BY {_S}
           ORDER BY measurement NULLS FIRST, community NULLS FIRST, scenario NULLS FIRST,
                    resolution NULLS FIRST, daterange NULLS FIRST, field NULLS FIRST LIMIT 1)
SELECT {_KEY}, value, baseline_mean, baseline_stddev FROM pts, base
WHERE abs(value - baseline_mean) > 2.0 * baseline_stddev"""
SERIES_LINEAR_TREND_SQL = _STORE_SQL + f"""
, pts AS (SELECT *, epoch(time) / (365.25 * 86400) AS x FROM store WHERE measurement = 'climate')
SELECT {_S}, count(*) AS points, 10 * regr_slope(value, x) AS slope_per_decade,
       regr_intercept(value, x) AS intercept,
       CASE WHEN var_pop(value) > 0 THEN regr_r2(value, x) END AS r2
FROM pts GROUP BY {_S} HAVING min(time) < max(time)"""
_BACKFILL_SQL = _STORE_SQL + f"""
, backfill AS (
  SELECT {_S}, least(date_trunc('month', time) + INTERVAL 1 MONTH, TIMESTAMPTZ '2100-01-01 00:00:00+00') AS time,
         avg(value) AS value
  FROM store WHERE {_climate_until('2100-01-01 00:00:00+00')}
  GROUP BY {_S}, date_trunc('month', time))"""
CLIMATE_BACKFILL_SQL = _BACKFILL_SQL + f"\nSELECT {_KEY}, value FROM backfill"
DOWNSAMPLED_CHECK_SQL = _BACKFILL_SQL + f"""
SELECT {_KEY}, value FROM (
  SELECT *, row_number() OVER (PARTITION BY {_S} ORDER BY time) AS rn FROM backfill
  WHERE time >= TIMESTAMPTZ '1900-01-01 00:00:00+00' AND time < TIMESTAMPTZ '2100-01-01 00:00:00+00')
WHERE rn <= 10"""
DOWNSAMPLE_TASK_RUN_SQL = f"""
WITH seen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY written_at DESC, write_id DESC) AS rn
    FROM point_writes WHERE written_at < TIMESTAMPTZ '2024-06-01 12:00:00+00') WHERE rn = 1)
SELECT {_S}, 'hourly_mean' AS rollup,
       least(date_trunc('hour', time) + INTERVAL 1 HOUR, TIMESTAMPTZ '2024-06-01 12:00:00+00') AS time,
       avg(value) AS value
FROM seen WHERE measurement = 'climate'
  AND time >= TIMESTAMPTZ '2024-06-01 11:00:00+00' AND time < TIMESTAMPTZ '2024-06-01 12:00:00+00'
GROUP BY {_S}, date_trunc('hour', time)"""
_TASK_SQL = f"""
, last_run AS (
  SELECT CASE WHEN date_trunc('hour', max(written_at)) = max(written_at) THEN max(written_at)
              ELSE date_trunc('hour', max(written_at)) + INTERVAL 1 HOUR END AS h FROM point_writes)
, visible AS (
  SELECT w.*, date_trunc('hour', w.time) + INTERVAL 1 HOUR AS h FROM point_writes w, last_run
  WHERE w.measurement = 'climate' AND w.written_at < date_trunc('hour', w.time) + INTERVAL 1 HOUR
    AND date_trunc('hour', w.time) + INTERVAL 1 HOUR <= last_run.h)
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY written_at DESC, write_id DESC) AS rn
    FROM visible) WHERE rn = 1)
, task AS (SELECT {_S}, 'hourly_mean' AS rollup, h AS time, avg(value) AS value FROM latest GROUP BY {_S}, h)"""
CLIMATE_DOWNSAMPLE_TASK_SQL = "WITH _x AS (SELECT 1)" + _TASK_SQL + f"\nSELECT {_S}, rollup, time, value FROM task"
DOWNSAMPLED_STORE_STATE_SQL = _BACKFILL_SQL + _TASK_SQL + f"""
SELECT * FROM (
  SELECT {_S}, CAST(NULL AS VARCHAR) AS rollup, time, value FROM backfill
  UNION ALL SELECT {_S}, rollup, time, value FROM task)
WHERE time >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 30 DAY"""
CLIMATE_ROLLUP_REPAIR_SQL = _STORE_SQL + _TASK_SQL + f"""
, means AS (SELECT {_S}, date_trunc('hour', time) + INTERVAL 1 HOUR AS time, avg(value) AS value
            FROM store WHERE measurement = 'climate' GROUP BY ALL)
, late AS (SELECT {_S}, date_trunc('hour', time) + INTERVAL 1 HOUR AS time, count(*) AS late_writes FROM point_writes
           WHERE measurement = 'climate' AND written_at >= date_trunc('hour', time) + INTERVAL 1 HOUR GROUP BY ALL)
SELECT {_KEY}, max(stored_value) AS stored_value, max(value) AS value, CAST(max(late_writes) AS BIGINT) AS late_writes FROM (
  SELECT {_KEY}, NULL AS stored_value, NULL AS value, late_writes FROM late
  UNION ALL SELECT {_KEY}, NULL, value, NULL FROM means UNION ALL SELECT {_KEY}, value, NULL, NULL FROM task)
GROUP BY {_KEY} HAVING max(late_writes) > 0"""
CLIMATE_STORE_HISTORY_SQL = f"""
WITH counted AS (
  SELECT * FROM point_writes QUALIFY row_number() OVER (PARTITION BY {_KEY}, written_at ORDER BY write_id DESC) = 1)
, starts AS (
  SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY written_at) = 1
    OR lag(value) OVER (PARTITION BY {_KEY} ORDER BY written_at) IS DISTINCT FROM value)
SELECT {_KEY}, CAST(row_number() OVER w AS INTEGER) AS version, value, written_at AS valid_from, lead(written_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY {_KEY} ORDER BY written_at)"""

# Sheets. White space is trimmed with the same character set as the Spark rules.
_WS = r"[ \t\r\n\f\v]"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _span_year(c: str) -> str:
    years = (f"list_transform(list_filter(list_transform(regexp_split_to_array({c}, '[-_]'), lambda x: {_strip('x')}), "
             f"lambda x: regexp_full_match(x, '[0-9]+')), lambda x: TRY_CAST(x AS BIGINT))")
    return f"CAST(floor((list_min({years}) + list_max({years})) / 2) AS INTEGER)"


def _number(c: str) -> str:
    t = _strip(c)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END")


def _tag(c: str, default: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN '{default}' ELSE {c} END"


_STEM = f"coalesce(nullif(replace(lower({_strip('type')}), ' ', '_'), ''), 'value')"
_LABELS = (f"'climate' AS measurement, {_tag('community', 'Fairbanks')} AS community, "
           f"{_tag('scenario', 'historical')} AS scenario, {_tag('resolution', 'n/a')} AS resolution, "
           f"{_tag('daterange', 'n/a')} AS daterange")
_BARE_SPAN = "CASE WHEN daterange IS NULL OR daterange = '' THEN decade ELSE daterange END"
_MONTHS = climate.MONTHS

DATE_ROWS_BY_SPAN_SQL = f"""
SELECT * FROM (SELECT *, {_span_year(_BARE_SPAN)} AS year FROM climate_monthly_bare) WHERE year IS NOT NULL"""
LABEL_SERIES_SQL = f"SELECT id, {_LABELS}, {_STEM} AS field_stem FROM climate_monthly_stats"
_STATS_CELLS = ", ".join(f"{{'m': {i + 1}, 's': '_{s}', 'v': \"{m}{s.title()}\"}}"
                         for i, m in enumerate(_MONTHS) for s in climate.STATISTICS)
UNPIVOT_MONTHLY_STATS_SQL = f"""
WITH rows AS (SELECT *, {_span_year('daterange')} AS year FROM climate_monthly_stats)
, cells AS (SELECT {_LABELS}, {_STEM} AS stem, year, unnest([{_STATS_CELLS}]) AS c FROM rows WHERE year IS NOT NULL)
SELECT measurement, community, scenario, resolution, daterange, stem || c.s AS field,
       CAST(make_timestamp(year, c.m, 1, 0, 0, 0) AS TIMESTAMPTZ) AS time, {_number('c.v')} AS value
FROM cells WHERE {_number('c.v')} IS NOT NULL"""
_BARE_CELLS = ", ".join(f"{{'m': {i + 1}, 'v': \"{m}\"}}" for i, m in enumerate(_MONTHS))
UNPIVOT_MONTHLY_VALUES_SQL = f"""
WITH rows AS (SELECT *, {_span_year(_BARE_SPAN)} AS year FROM climate_monthly_bare)
, cells AS (SELECT {_LABELS}, {_STEM} AS field, year, unnest([{_BARE_CELLS}]) AS c FROM rows WHERE year IS NOT NULL)
SELECT measurement, community, scenario, resolution, daterange, field,
       CAST(make_timestamp(year, c.m, 1, 0, 0, 0) AS TIMESTAMPTZ) AS time, {_number('c.v')} AS value
FROM cells WHERE {_number('c.v')} IS NOT NULL"""
_D = _strip('date')
_SHEET_DATE = f"""CASE
  WHEN regexp_full_match({_D}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({_D}, '%Y-%m-%d')
  WHEN regexp_full_match({_D}, '[0-9]{{4}}-[0-9]{{1,2}}') THEN try_strptime({_D}, '%Y-%m')
  WHEN regexp_full_match({_D}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({_D}, '%m/%d/%Y')
  WHEN regexp_full_match({_D}, '[0-9]{{4}}') THEN try_strptime({_D}, '%Y')
END"""
UNPIVOT_DATED_ROWS_SQL = f"""
WITH rows AS (SELECT *, {_SHEET_DATE} AS t FROM climate_daily)
, cells AS (
  SELECT t, unnest([{{'f': 'temperature', 'v': temperature}}, {{'f': 'precipitation', 'v': precipitation}},
                    {{'f': 'snow_depth', 'v': snow_depth}}, {{'f': 'wind_speed', 'v': wind_speed}},
                    {{'f': 'remarks', 'v': remarks}}]) AS c
  FROM rows WHERE t IS NOT NULL)
SELECT 'climate' AS measurement, 'Fairbanks' AS community, CAST(NULL AS VARCHAR) AS scenario,
       CAST(NULL AS VARCHAR) AS resolution, CAST(NULL AS VARCHAR) AS daterange, c.f AS field,
       CAST(t AS TIMESTAMPTZ) AS time, {_number('c.v')} AS value
FROM cells WHERE {_number('c.v')} IS NOT NULL"""
CLIMATE_UNDATABLE_ROWS_SQL = f"""
SELECT 'climate_monthly_stats' AS sheet, daterange AS raw_text, count(*) AS dropped_rows
FROM climate_monthly_stats WHERE {_span_year('daterange')} IS NULL GROUP BY daterange
UNION ALL
SELECT 'climate_monthly_bare', {_BARE_SPAN}, count(*) FROM climate_monthly_bare
WHERE {_span_year(_BARE_SPAN)} IS NULL GROUP BY {_BARE_SPAN}
UNION ALL
SELECT 'climate_daily', date, count(*) FROM climate_daily WHERE ({_SHEET_DATE}) IS NULL GROUP BY date"""
