"""Road-sensor counts: column picking, cleaning, message decoding and window totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.operators.common import evaluate_once
from runnel.functions import (
    epoch_millis,
    iso_utc_text,
    json_member_kind,
    json_member_long,
    parse_reading_time,
    strip_ws,
    truncated_long,
)

# Header aliases by priority (compared trimmed and lower-cased).
SENSOR_ALIASES = ["atd device id", "atd_device_id", "detector id", "device id", "kits id", "camera id", "sensor id"]
TIME_ALIASES = ["read date", "read_date", "reading datetime", "curdatetime", "published date", "timestamp", "datetime"]
VOLUME_ALIASES = ["volume", "vehicle count", "count", "total volume"]
# Descriptive columns carried along when present; output names use '_' for spaces.
EXTRAS = ["intersection name", "direction", "movement", "speed average", "day of week", "time bin"]
EXTRA_NAMES = [e.replace(" ", "_") for e in EXTRAS]

WINDOW_MS = 600_000
LATENESS_MS = 10_000


def _headers(df: DataFrame) -> dict[str, str]:
    out: dict[str, str] = {}
    for name in df.columns:
        out.setdefault(name.strip().lower(), name)
    return out


def _first(headers: dict[str, str], aliases: list[str]) -> str | None:
    return next((headers[a] for a in aliases if a in headers), None)


def pick_columns(df: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """``(sensor_raw, time_raw, volume_raw, <extras>)`` chosen by header aliases.

    Raises ValueError when no time or no volume column is found; a missing sensor
    column gives a NULL ``sensor_raw``, a missing extra a NULL column.
    """
    headers = _headers(df)
    sensor, time, volume = (_first(headers, SENSOR_ALIASES), _first(headers, TIME_ALIASES),
                            _first(headers, VOLUME_ALIASES))
    if time is None or volume is None:
        raise ValueError(f"no {'time' if time is None else 'volume'} column among headers {df.columns}; "
                         f"time aliases: {TIME_ALIASES}; volume aliases: {VOLUME_ALIASES}")
    null = F.lit(None).cast("string")

    def ref(name: str | None) -> Column:
        return F.col(f"`{name}`") if name is not None else null

    extras = []
    for extra, out_name in zip(EXTRAS, EXTRA_NAMES):
        found = _first(headers, [extra, extra.replace(" ", "_")])
        extras.append(ref(found).alias(out_name))
    return df.select(*[F.col(f"`{c}`") for c in passthrough],
                     ref(sensor).alias("sensor_raw"), ref(time).alias("time_raw"),
                     ref(volume).alias("volume_raw"), *extras)


def present_extras(df: DataFrame) -> list[str]:
    """Output names of the extras a raw table actually holds."""
    headers = _headers(df)
    return [out for extra, out in zip(EXTRAS, EXTRA_NAMES)
            if _first(headers, [extra, extra.replace(" ", "_")]) is not None]


def _cleaned(picked: DataFrame) -> DataFrame:
    return evaluate_once(picked.select("*", parse_reading_time(F.col("time_raw")).alias("_ts"),
                                       truncated_long(F.col("volume_raw")).alias("_volume")))


def normalize(picked: DataFrame) -> DataFrame:
    """Typed events from picked columns; rows with an unreadable time or volume are dropped.

    Extras that ``picked`` lacks are left out.
    """
    sensor = strip_ws(F.col("sensor_raw"))
    sensor = F.when(sensor.isNull() | (sensor == ""), F.lit("unknown")).otherwise(sensor)
    return (_cleaned(picked).where(F.col("_ts").isNotNull() & F.col("_volume").isNotNull())
            .select(sensor.alias("sensor_id"), iso_utc_text(F.col("_ts")).alias("event_time"),
                    epoch_millis(F.col("_ts")).alias("event_ts_ms"), F.col("_volume").alias("volume"),
                    *[F.coalesce(F.col(n), F.lit("")).alias(n) for n in EXTRA_NAMES if n in picked.columns]))


def rejects(picked: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Rows cleaning drops, with ``reason`` 'bad_time' or else 'bad_volume'."""
    reason = F.when(F.col("_ts").isNull(), F.lit("bad_time")).otherwise(F.lit("bad_volume"))
    return (_cleaned(picked).where(F.col("_ts").isNull() | F.col("_volume").isNull())
            .select(id_col, "sensor_raw", "time_raw", "volume_raw", reason.alias("reason")))


def to_messages(events: DataFrame, extras: list[str]) -> DataFrame:
    """``(key, value)``: each event as a JSON object keyed by sensor."""
    members = [F.col("sensor_id"), F.col("event_time"), F.col("event_ts_ms"), F.col("volume")]
    members += [F.coalesce(F.col(e), F.lit("")).alias(e) for e in extras]
    return events.select(F.col("sensor_id").alias("key"), F.to_json(F.struct(*members)).alias("value"))


# ---------------------------------------------------------------------------
# Messages


def _decoded(messages: DataFrame) -> DataFrame:
    """Messages with ``_sensor, _volume, _ts`` and ``_reason`` (NULL when decodable).

    Stacked projections: the JSON text is parsed once per message and each member's
    type is read once, rather than once per expression that uses them.
    """
    parsed = messages.select("*", F.try_parse_json(F.col("value")).alias("_obj"))
    obj = F.col("_obj")
    kinds = parsed.select(
        "*",
        F.coalesce(F.schema_of_variant(obj).startswith("OBJECT"), F.lit(False)).alias("_is_object"),
        json_member_kind(obj, "event_ts_ms").alias("_ts_kind"),
        json_member_kind(obj, "volume").alias("_vol_kind"),
        json_member_kind(obj, "sensor_id").alias("_sensor_kind"))
    sensor = F.when(F.col("_sensor_kind").isin("missing", "null"), F.lit("unknown")).otherwise(
        F.try_variant_get(F.call_function("variant_get", obj, F.lit("$.sensor_id")), "$", "string"))
    volume = F.when(F.col("_vol_kind").isin("missing", "null"), F.lit(0).cast("bigint")).otherwise(
        json_member_long(obj, "volume", F.col("_vol_kind")))
    values = kinds.select("*", sensor.alias("_sensor"), volume.alias("_volume"),
                          json_member_long(obj, "event_ts_ms", F.col("_ts_kind")).alias("_ts"))
    reason = (F.when(~F.col("_is_object"), F.lit("not_object"))
              .when(F.col("_ts_kind").isin("missing", "null"), F.lit("no_event_time"))
              .when(F.col("_volume").isNull() | F.col("_ts").isNull(), F.lit("bad_value")))
    out = [c for c in messages.columns] + ["_sensor", "_volume", "_ts"]
    return evaluate_once(values.select(*[F.col(f"`{c}`") for c in out], reason.alias("_reason")))


def decode_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """``(partition, offset, sensor_id, volume, event_ts_ms)`` of decodable messages.

    Place columns (partition, offset, timestamp, number) are kept where the input has them.

    Defaults: a missing or null sensor is 'unknown' and a missing or null volume 0.
    With ``strict`` an undecodable message fails the job instead of being dropped.
    """
    keys = [c for c in ("partition", "offset", "timestamp", "number") if c in messages.columns]
    decoded = _decoded(messages.select(*keys, "value"))
    if strict:
        failure = F.raise_error(F.concat(F.lit("undecodable message: "), F.col("_reason"))).cast("boolean")
        decoded = decoded.where(F.when(F.col("_reason").isNull(), True).otherwise(failure))
    else:
        decoded = decoded.where(F.col("_reason").isNull())
    return (decoded
            .select(*keys, F.col("_sensor").alias("sensor_id"),
                    F.col("_volume").alias("volume"), F.col("_ts").alias("event_ts_ms")))


def message_rejects(messages: DataFrame) -> DataFrame:
    """``(partition, offset, key, value, reason)`` for messages that cannot be decoded."""
    return (_decoded(messages).where(F.col("_reason").isNotNull())
            .select("partition", "offset", "key", "value", F.col("_reason").alias("reason")))


# ---------------------------------------------------------------------------
# Window totals


def window_start_ms(ts_ms: Column, size_ms: int = WINDOW_MS) -> Column:
    """Start of the window an event time falls in; NULL if that start lies below 64 bits."""
    return F.try_subtract(ts_ms, F.pmod(ts_ms, F.lit(size_ms)).cast("bigint"))


def vehicle_total() -> Column:
    """Sum of the volumes, exact in any order; NULL only if the sum itself exceeds 64 bits."""
    return F.sum(F.col("volume").cast("decimal(19,0)")).try_cast("bigint").alias("vehicle_total")


def window_totals(events: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """``(sensor_id, window_start_ms, window_end_ms, vehicle_total)`` over tumbling windows.

    Every event counts; a busy sensor is combined map-side before the shuffle.
    """
    start = window_start_ms(F.col("event_ts_ms"), size_ms)
    return (events.groupBy("sensor_id", start.alias("window_start_ms"))
            .agg(vehicle_total())
            .select("sensor_id", "window_start_ms",
                    F.try_add(F.col("window_start_ms"), F.lit(size_ms)).alias("window_end_ms"), "vehicle_total"))


QUARTER_MS = 900_000
DAY_QUARTERS = 96


def peak_hours(events: DataFrame) -> DataFrame:
    """``(sensor_id, day, peak_start, peak_total, day_total, peak_hour_factor)``.

    The busiest hour of each sensor's UTC day, starting at any quarter-hour; ties go to
    the earliest. The factor compares it with four times its busiest quarter-hour and is
    NULL where that is zero. Events are summed per quarter-hour before anything else.
    """
    ts = F.col("event_ts_ms")
    quarters = (events.groupBy("sensor_id", F.floor(ts / F.lit(QUARTER_MS)).alias("quarter"))
                .agg(F.sum(F.col("volume").cast("decimal(38,0)")).alias("total")))
    slot = F.pmod("quarter", F.lit(DAY_QUARTERS)).cast("int")
    last_start = F.least(slot, F.lit(DAY_QUARTERS - 4))
    hours = (quarters.select("sensor_id", F.floor(F.col("quarter") / F.lit(DAY_QUARTERS)).cast("int").alias("day"), "total",
                             last_start.alias("last_start"),
                             F.explode(F.sequence(F.greatest(slot - 3, F.lit(0)), last_start)).alias("start"))
             .groupBy("sensor_id", "day", "start")
             .agg(F.sum("total").alias("total"), F.max("total").alias("top"), F.count(F.lit(1)).alias("held"),
                  # Each quarter-hour adds to the day's total once.
                  F.sum(F.when(F.col("start") == F.col("last_start"), F.col("total"))).alias("own")))
    top = F.when(F.col("held") < 4, F.greatest("top", F.lit(0).cast("decimal(38,0)"))).otherwise(F.col("top"))
    best = F.max(F.struct("total", (-F.col("start")).alias("early"), top.alias("top")))
    days = hours.groupBy("sensor_id", "day").agg(best.alias("best"), F.sum("own").alias("day_total"))
    day = F.date_from_unix_date("day")
    minutes = F.col("day").cast("bigint") * 1440 - F.col("best.early") * 15
    return days.select("sensor_id", day.alias("day"), F.timestamp_seconds(minutes * 60).alias("peak_start"),
                       F.col("best.total").try_cast("bigint").alias("peak_total"),
                       F.col("day_total").try_cast("bigint").alias("day_total"),
                       F.when(F.col("best.top") != 0, F.col("best.total").cast("double")
                              / (4 * F.col("best.top").cast("double"))).alias("peak_hour_factor"))


def hourly_forecast(events: DataFrame, cutoff: str, days: int = 7, weight: float = 8.0) -> DataFrame:
    """``(sensor_id, hour, actual, baseline, forecast)`` for the days that follow ``cutoff``.

    A sensor's forecast is its mean hourly total, moved towards its mean at that hour of
    the week as far as the number of such hours seen outweighs ``weight``. Only events
    before the cutoff are learned from; hours without events have no total.
    """
    hours = (events.groupBy("sensor_id", F.floor(F.col("event_ts_ms") / F.lit(3_600_000)).alias("hour"))
             .agg(F.sum(F.col("volume").cast("decimal(38,0)")).alias("total")))
    first = F.unix_seconds(F.lit(cutoff).cast("timestamp")) / F.lit(3600)
    past, due = hours.where(F.col("hour") < first), hours.where(
        (F.col("hour") >= first) & (F.col("hour") < first + F.lit(24 * days)))
    of_week = F.pmod("hour", F.lit(168)).alias("of_week")
    slots = past.groupBy("sensor_id", of_week).agg(F.sum("total").cast("double").alias("sum"), F.count(F.lit(1)).alias("n"))
    baselines = slots.groupBy("sensor_id").agg((F.sum("sum") / F.sum("n")).alias("baseline"))
    learned = (F.coalesce("sum", F.lit(0.0)) + F.lit(weight) * F.col("baseline")) / (F.coalesce("n", F.lit(0)) + F.lit(weight))
    return (due.select("sensor_id", "hour", of_week, "total").join(baselines, "sensor_id")
            .join(slots, ["sensor_id", "of_week"], "left")
            .select("sensor_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"),
                    F.col("total").try_cast("bigint").alias("actual"), "baseline", learned.alias("forecast")))


MOVEMENT = ["intersection", "direction", "movement"]


def turning_movements(events: DataFrame) -> DataFrame:
    """``(level, intersection, direction, movement, events, volume, share)``: traffic by approach and movement, with subtotals.

    Names are compared trimmed and in lower case. Events are added up once, by movement; the
    subtotals and every row's ``share`` of the row that contains it come from that small table.
    """
    names = [F.coalesce(F.lower(strip_ws(F.col(c))), F.lit("")).alias(name)
             for c, name in zip(("intersection_name", "direction", "movement"), MOVEMENT)]
    movements = (events.select(*names, F.col("volume").cast("decimal(38,0)").alias("volume")).groupBy(*MOVEMENT)
                 .agg(F.count(F.lit(1)).alias("events"), F.sum("volume").alias("volume")))
    rows = (movements.rollup(*MOVEMENT)
            .agg(F.sum("events").alias("events"), F.sum("volume").alias("volume"), F.grouping_id().cast("int").alias("summed")))
    # ``summed`` has one bit for every name that is summed over: 0, 1, 3 and 7.
    whole = rows.select(F.col("summed").alias("of"), *[F.col(c).alias(f"of_{c}") for c in MOVEMENT[:2]], F.col("volume").alias("of_volume"))
    contains = ((F.col("of") == F.col("summed") * 2 + 1)
                & F.col("of_intersection").eqNullSafe(F.when(F.col("summed") < 3, F.col("intersection")))
                & F.col("of_direction").eqNullSafe(F.when(F.col("summed") < 1, F.col("direction"))))
    level = F.when(F.col("summed") == 0, "movement").when(F.col("summed") == 1, "approach").when(F.col("summed") == 3, "intersection")
    return rows.join(whole, contains, "left").select(
        F.coalesce(level, F.lit("all")).alias("level"), *MOVEMENT, "events", F.col("volume").try_cast("bigint").alias("volume"),
        F.when(F.col("of_volume") != 0, F.col("volume").cast("double") / F.col("of_volume").cast("double")).alias("share"))


def report_lines(totals: DataFrame) -> DataFrame:
    """``(sensor_id, window_start_ms, line)`` in the printed report format."""
    line = F.format_string("sensor=%s  window=[%d .. %d]  vehicle_total=%d",
                           F.col("sensor_id"), F.col("window_start_ms"), F.col("window_end_ms"),
                           F.col("vehicle_total"))
    return totals.select("sensor_id", "window_start_ms", line.alias("line"))
