"""Window means, moving averages, statistics, anomalies and downsampling of points.

Points carry the series key (measurement, four tags, field), ``time`` and ``value``.
Every aggregate groups by the series key, so Spark partial-aggregates per task and
a series holding a large share of the points is combined before the shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runnel.sources.store import SERIES, latest_points, resolve_bound, time_range, ts_literal, parse_duration

HOUR = "1 hour"


def select_measurement(points: DataFrame, measurement: str = "climate", start=None, stop=None) -> DataFrame:
    """Points of one measurement with ``start <= time < stop``."""
    lo = resolve_bound(start) if start is not None else None
    hi = resolve_bound(stop) if stop is not None else None
    return time_range(points.where(F.col("measurement") == measurement), lo, hi)


def window_mean(points: DataFrame, every: str = HOUR, stop=None) -> DataFrame:
    """Mean per series and tumbling epoch-aligned window; empty windows give no row.

    ``time`` is the window end, clipped to ``stop`` when given.
    """
    w = F.window("time", every)
    out = (points.groupBy(*SERIES, w.alias("w")).agg(F.avg("value").alias("value"))
           .select(*SERIES, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_stop"), "value"))
    end = F.col("window_stop") if stop is None else F.least(F.col("window_stop"), ts_literal(resolve_bound(stop)))
    return out.select(*SERIES, "window_start", "window_stop", end.alias("time"), "value")


def _month_start(ts: Column) -> Column:
    return F.date_trunc("month", ts)


def monthly_mean(points: DataFrame, stop=None) -> DataFrame:
    """Mean per series and calendar month (UTC); ``time`` is the next month's first instant."""
    month = _month_start(F.col("time"))
    out = points.groupBy(*SERIES, month.alias("m")).agg(F.avg("value").alias("value"))
    end = F.add_months(F.col("m"), 1).cast("timestamp")
    if stop is not None:
        end = F.least(end, ts_literal(resolve_bound(stop)))
    return out.select(*SERIES, end.alias("time"), "value")


def moving_average(points: DataFrame, period_months: int = 12, stop=None) -> DataFrame:
    """Mean of raw points over [m - period, m) for every first-of-month boundary m.

    Months are summed once (partial aggregate), each month's sum and count is
    fanned out to the ``period_months`` windows that contain it, and re-aggregated;
    partly filled windows at either edge count.
    """
    month = _month_start(F.col("time"))
    monthly = (points.groupBy(*SERIES, month.alias("m"))
               .agg(F.sum("value").alias("s"), F.count("value").alias("n")))
    fanned = monthly.select(*SERIES, "s", "n",
                            F.explode(F.sequence(F.lit(1), F.lit(period_months))).alias("k"),
                            "m")
    stops = fanned.select(*SERIES, "s", "n", F.add_months("m", F.col("k")).cast("timestamp").alias("window_stop"))
    out = stops.groupBy(*SERIES, "window_stop").agg((F.sum("s") / F.sum("n")).alias("value"))
    end = F.col("window_stop")
    if stop is not None:
        end = F.least(end, ts_literal(resolve_bound(stop)))
    return out.select(*SERIES, F.add_months("window_stop", -period_months).cast("timestamp").alias("window_start"),
                      "window_stop", end.alias("time"), "value")


def series_stats(points: DataFrame) -> DataFrame:
    """``points``, ``mean`` and sample ``stddev`` per series (NULL for one point)."""
    return points.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("points"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"))


def _spread(name: str) -> list[Column]:
    """Mean and sample deviation of ``value``, free of rounding where all values are equal."""
    constant = F.min("value") == F.max("value")
    return [F.when(constant, F.min("value")).otherwise(F.avg("value")).alias(f"{name}_mean"),
            F.when(constant & (F.count("value") > 1), F.lit(0.0)).otherwise(F.stddev_samp("value")).alias(f"{name}_stddev")]


def anomalies_by(points: DataFrame, by=("field",), k: float = 2.0) -> DataFrame:
    """Points more than k sample standard deviations from the mean of their group.

    The statistics are one aggregate per group, joined back on the group key (AQE
    broadcasts them when small); a one-point group has a NULL deviation and flags
    nothing.
    """
    by = list(by)
    stats = points.groupBy(*by).agg(*_spread("field"))
    joined = points.join(stats, by)
    return joined.where(F.abs(F.col("value") - F.col("field_mean")) > F.lit(k) * F.col("field_stddev"))


def baseline_series_stats(points: DataFrame) -> DataFrame:
    """Mean and sample deviation of the smallest series key (NULLs first, code-point order)."""
    order = [F.col(c).asc_nulls_first() for c in SERIES]
    first = points.groupBy(*SERIES).agg(*_spread("baseline"))
    return first.orderBy(*order).limit(1).select("baseline_mean", "baseline_stddev")


def anomalies_vs_baseline(points: DataFrame, k: float = 2.0) -> DataFrame:
    """Every point more than k deviations from one baseline series' mean (one-row broadcast)."""
    base = F.broadcast(baseline_series_stats(points))
    return (points.crossJoin(base)
            .where(F.abs(F.col("value") - F.col("baseline_mean")) > F.lit(k) * F.col("baseline_stddev")))


def series_head(points: DataFrame, n: int = 10) -> DataFrame:
    """The first n points of each series by time (planned as a per-group top-k limit)."""
    w = Window.partitionBy(*SERIES).orderBy("time")
    return points.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def retain(points: DataFrame, now, retention="30d") -> DataFrame:
    """Points with ``time >= now - retention``, later points included; 0 keeps all."""
    period = parse_duration(retention)
    if period <= timedelta(0):
        return points
    cutoff = resolve_bound(now) - period
    return points.where(F.col("time") >= ts_literal(cutoff))


SECONDS_PER_YEAR = 365.25 * 86_400


def linear_trend(points: DataFrame) -> DataFrame:
    """Least-squares line of value against years since 1970 for each series.

    Uses Spark's streaming-stable covariance and variance aggregates (no sums of
    squares), so it is a single partial aggregate per series.
    """
    x = F.unix_micros("time") / F.lit(SECONDS_PER_YEAR * 1_000_000)
    stats = points.select(*SERIES, x.alias("x"), F.col("value").alias("y"), "time").groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("points"),
        F.min("time").alias("t0"), F.max("time").alias("t1"),
        F.covar_samp("x", "y").alias("cxy"), F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"))
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("vy") > 0, (F.col("cxy") * F.col("cxy")) / (F.col("vx") * F.col("vy")))
    return (stats.where(F.col("t0") < F.col("t1"))
            .select(*SERIES, "points", (slope * 10).alias("slope_per_decade"),
                    (F.col("my") - slope * F.col("mx")).alias("intercept"), r2.alias("r2")))


# ---------------------------------------------------------------------------
# Downsampling


def hourly_run(writes: DataFrame, now, measurement: str = "climate") -> DataFrame:
    """One run of the hourly task at ``now``: the store as of now, last hour, per series and hour.

    Only writes made before ``now`` are visible; the range and visibility filters
    are applied before resolving keys (both are properties of single writes).
    """
    now_dt = resolve_bound(now)
    visible = writes.where((F.col("written_at") < ts_literal(now_dt)) & (F.col("measurement") == measurement))
    recent = time_range(visible, now_dt - timedelta(hours=1), now_dt)
    points = latest_points(recent)
    means = window_mean(points, HOUR, stop=now_dt)
    return means.select(*SERIES, F.lit("hourly_mean").alias("rollup"), "time", "value")


def last_run_hour(writes: DataFrame) -> DataFrame:
    """One row ``last_run``: the first whole hour at or after the latest write."""
    last = writes.agg(F.max("written_at").alias("last"))
    return last.select(
        F.when(F.date_trunc("hour", "last") == F.col("last"), F.col("last"))
        .otherwise(F.date_trunc("hour", "last") + F.expr("INTERVAL 1 HOUR")).alias("last_run"))


def hourly_runs(writes: DataFrame, after=None, upto=None, measurement: str = "climate") -> DataFrame:
    """The rows of the hourly task runs at whole hours h with after < h <= upto.

    The run at h sees writes made before h and averages points with time in
    [h - 1h, h). A point belongs to exactly one run, h = its hour's end, so each
    write is kept when ``written_at < h`` and resolved per key among the kept
    writes. ``upto`` is a timestamp, or a one-row DataFrame ``last_run``.
    """
    hour_end = (F.date_trunc("hour", "time") + F.expr("INTERVAL 1 HOUR")).alias("h")
    kept = (writes.where(F.col("measurement") == measurement)
            .select("*", hour_end)
            .where(F.col("written_at") < F.col("h")))
    if after is not None:
        lo = resolve_bound(after)
        kept = kept.where(F.col("time") >= ts_literal(lo))
    if isinstance(upto, DataFrame):
        kept = kept.crossJoin(F.broadcast(upto)).where(F.col("h") <= F.col("last_run")).drop("last_run")
    elif upto is not None:
        kept = kept.where(F.col("time") < ts_literal(resolve_bound(upto)))
    points = latest_points(kept.drop("h"))
    hour = F.date_trunc("hour", "time") + F.expr("INTERVAL 1 HOUR")
    return (points.groupBy(*SERIES, hour.alias("time")).agg(F.avg("value").alias("value"))
            .select(*SERIES, F.lit("hourly_mean").alias("rollup"), "time", "value"))


def all_hourly_runs(writes: DataFrame, measurement: str = "climate") -> DataFrame:
    """Every run of the hourly task over a write log, computed at once: runs happen
    up to the first whole hour at or after the last write."""
    return hourly_runs(writes, upto=last_run_hour(writes), measurement=measurement)


def late_hours(writes: DataFrame, stored: DataFrame, measurement: str = "climate") -> DataFrame:
    """Hours of each series that got writes after their run, ``(series, time, stored_value, value, late_writes)``.

    ``stored`` holds the hourly means as they stand. ``value`` is the mean over the points'
    latest writes, late ones included. The three sides meet in one aggregate, in which missing tags are equal.
    """
    hour = F.date_trunc("hour", "time") + F.expr("INTERVAL 1 HOUR")
    own = writes.where(F.col("measurement") == measurement)
    none, no_count = F.lit(None).cast("double"), F.lit(0).cast("bigint")
    late = (own.select(*SERIES, hour.alias("time"), "written_at").where(F.col("written_at") >= F.col("time"))
            .groupBy(*SERIES, "time").agg(F.count(F.lit(1)).alias("late_writes")))
    means = latest_points(own).groupBy(*SERIES, hour.alias("time")).agg(F.avg("value").alias("value"))
    sides = (late.select(*SERIES, "time", none.alias("stored_value"), none.alias("value"), "late_writes")
             .unionByName(means.select(*SERIES, "time", none.alias("stored_value"), "value", no_count.alias("late_writes")))
             .unionByName(stored.select(*SERIES, "time", F.col("value").alias("stored_value"), none.alias("value"), no_count.alias("late_writes"))))
    return (sides.groupBy(*SERIES, "time").agg(F.max("stored_value").alias("stored_value"), F.max("value").alias("value"),
                                               F.sum("late_writes").alias("late_writes"))
            .where("late_writes > 0"))
