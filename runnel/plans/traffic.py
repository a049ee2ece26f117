"""Jobs over road-sensor counts (``traffic_counts``) and their broker topic
(``telemetry_messages``).

Counts are cleaned into events and published as JSON messages keyed by sensor;
the topic is decoded and totalled per sensor and ten-minute event-time window,
in batch form and as a watermarked stream.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators import arrival, traffic
from runnel.session import configure, cut_lineage_counted, shared_dir
from runnel.sources import ordered_files, topic
from runnel.sources.store import parse_duration
from runnel.sources.tables import read_table, stream_table, table_path
from runnel.streaming import arrival_totals, silences
from runnel.streaming import window_totals as streaming_totals

log = logging.getLogger("runnel.traffic")


def traffic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "traffic_counts")


def aliased_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.pick_columns(traffic_counts(spark, tables_dir))


def normalize_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.normalize(traffic.pick_columns(traffic_counts(spark, tables_dir)))


def traffic_reject_report(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows cleaning drops, with the reason; written to a quarantine table and read back."""
    quarantine_path = quarantine_path or shared_dir(spark, "traffic_quarantine")
    picked = traffic.pick_columns(traffic_counts(spark, tables_dir), passthrough=("record_id",))
    traffic.rejects(picked).write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def traffic_publish_job(spark: SparkSession, tables_dir: str, topic_path: str | None = None,
                        partitions: int = topic.TOPIC_PARTITIONS) -> DataFrame:
    """Clean the counts into events and publish them keyed by sensor; returns the
    published messages decoded into key and members."""
    topic_path = topic_path or shared_dir(spark, "traffic_topic")
    counts = traffic_counts(spark, tables_dir)
    events = traffic.normalize(traffic.pick_columns(counts))
    messages = traffic.to_messages(events, traffic.present_extras(counts))
    published = topic.publish(messages, topic_path, partitions)
    log.info("published %d events to %s", published, topic_path)
    return topic.decode_published(spark, topic_path, traffic.EXTRA_NAMES)


def traffic_totals_from_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.window_totals(sensor_events(spark, tables_dir))


def sensor_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned counts without their descriptive text, which then is never read."""
    picked = traffic.pick_columns(traffic_counts(spark, tables_dir))
    return traffic.normalize(picked.select("sensor_raw", "time_raw", "volume_raw"))


def traffic_peak_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's busiest hour of every day, for sizing roads and signals."""
    return traffic.peak_hours(sensor_events(spark, tables_dir))


def traffic_forecast_job(spark: SparkSession, tables_dir: str, cutoff="2024-06-24T00:00:00Z") -> DataFrame:
    """Hourly traffic of the week after ``cutoff``, forecast from the counts before it."""
    return traffic.hourly_forecast(sensor_events(spark, tables_dir), cutoff)


def traffic_turning_movement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turning movements at every intersection with subtotals, the usual basis for signal timing."""
    return traffic.turning_movements(normalize_telemetry(spark, tables_dir))


def telemetry_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "telemetry_messages")


def decode_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.decode_messages(telemetry_messages(spark, tables_dir).drop("timestamp"))


def message_reject_report(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    quarantine_path = quarantine_path or shared_dir(spark, "message_quarantine")
    traffic.message_rejects(telemetry_messages(spark, tables_dir)).write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def stream_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals over every decoded event, however late (batch form)."""
    return traffic.window_totals(traffic.decode_messages(telemetry_messages(spark, tables_dir).select("value")))


def traffic_window_totals_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              records_per_batch: int = ordered_files.RECORDS_PER_BATCH) -> DataFrame:
    """Consume the topic as a stream until caught up; returns each closed window's final total.

    Events are judged by the watermark they meet on arrival. Report lines are written
    under ``out_dir`` as windows close, and a later call with the same ``out_dir`` resumes.
    """
    configure(spark)
    out_dir = out_dir or shared_dir(spark, "window_totals")
    records = ordered_files.read_in_order(spark, table_path(tables_dir, topic.TOPIC_TABLE), f"{out_dir}/_read",
                                          "timestamp", records_per_batch)
    return arrival_totals.run_until_caught_up(records, out_dir)


def traffic_window_totals_microbatch(spark: SparkSession, tables_dir: str, batch_size: int = 200) -> DataFrame:
    """Window totals when lateness is judged per batch of records, to compare with the per-event rule."""
    records = telemetry_messages(spark, tables_dir).select("timestamp", "partition", "offset", "value")
    return arrival.batch_window_totals(records, traffic.decode_messages, batch_size)


def traffic_replay_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       records_per_batch: int = ordered_files.RECORDS_PER_BATCH) -> DataFrame:
    """Publish the cleaned counts in order of event time, then consume that topic as a stream.

    Offsets of the published topic rise with event time over all partitions, so they give
    the order of arrival and no event is late.
    """
    out_dir = out_dir or shared_dir(spark, "traffic_replay")
    topic_path = f"{out_dir}/topic"
    traffic_publish_job(spark, tables_dir, topic_path)
    records = ordered_files.read_in_order(spark, topic_path, f"{out_dir}/_read", "offset", records_per_batch)
    return arrival_totals.run_until_caught_up(records, f"{out_dir}/totals", place=F.col("offset"))


def sensor_silence_stream(spark: SparkSession, tables_dir: str, silence="6h", out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch the topic for sensors that stopped sending: every silence longer than ``silence``, with its start and end.

    Reads what is there and stops; a later call with the same ``out_dir`` goes on from there.
    """
    configure(spark)
    out_dir = out_dir or shared_dir(spark, "sensor_silences")
    silence_ms = int(parse_duration(silence).total_seconds() * 1000)
    records = stream_table(spark, tables_dir, topic.TOPIC_TABLE, max_files_per_trigger)
    silences.start(records, out_dir, silence_ms, trigger={"availableNow": True}).awaitTermination()
    return silences.silences(spark, out_dir, silence_ms)


def stream_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events the watermarked stream drops because their window had closed."""
    events = traffic.decode_messages(telemetry_messages(spark, tables_dir))
    marked = arrival.classify_lateness(events)
    late, dropped = cut_lineage_counted(marked.where("late").select(
        "partition", "offset", "sensor_id", "event_ts_ms", "window_start_ms", "watermark_ms"))
    log.info("%d late events dropped", dropped)
    return late


def window_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines the streaming job writes as windows close, with the window each describes."""
    return traffic.report_lines(traffic_window_totals_job(spark, tables_dir))


def sensor_volume_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per sensor: exact event count, approximate median and 95th percentile of volume.

    ``percentile_approx`` keeps a mergeable sketch per sensor, so a busy sensor is
    summarised map-side; rank error is at most 1/accuracy of its events.
    """
    events = decode_telemetry(spark, tables_dir)
    q = F.percentile_approx("volume", [0.5, 0.95], accuracy)
    return (events.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
            .select("sensor_id", "events", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p95")))


def event_stream_source(spark: SparkSession, tables_dir: str, sink_path: str | None = None,
                        checkpoint_path: str | None = None) -> DataFrame:
    """Read the topic as a stream from its earliest offsets into a Parquet sink.

    The stream's read position lives in ``checkpoint_path``, so a restart resumes
    after the last record read; the sink is exactly-once. Returns the sink's rows.
    """
    configure(spark)
    base = shared_dir(spark, "topic_copy")
    sink_path = sink_path or f"{base}/records"
    checkpoint_path = checkpoint_path or f"{base}/checkpoint"
    source = topic.read_topic_stream(spark, tables_dir)
    query = (source.select("partition", "offset", "value").writeStream.format("parquet")
             .option("path", sink_path).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(sink_path)


def traffic_window_totals_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the streaming window job over the topic until caught up; returns what it
    emitted (one final total per closed window, micro-batch watermarks)."""
    configure(spark)
    out_dir = out_dir or shared_dir(spark, "window_totals_stream")
    streaming_totals.run_until_caught_up(topic.read_topic_stream(spark, tables_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/totals")


# DuckDB reference SQL over the input tables.

_PICKED_SQL = """
WITH picked AS (
  SELECT record_id, atd_device_id AS sensor_raw, read_date AS time_raw, volume AS volume_raw,
         intersection_name, direction, movement, speed_average, day_of_week, time_bin
  FROM traffic_counts)"""
ALIASED_CSV_SCAN_SQL = _PICKED_SQL + """
SELECT sensor_raw, time_raw, volume_raw, intersection_name, direction, movement, speed_average,
       day_of_week, time_bin FROM picked"""

_WS = r"[ \t\r\n\f\v]"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_EVENTS_SQL = _PICKED_SQL + f"""
, cells AS (
  SELECT *, regexp_replace({_strip('time_raw')}, '{_WS}+', ' ', 'g') AS tt, {_strip('volume_raw')} AS vv FROM picked)
, parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(tt, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}} [AaPp][Mm]')
        THEN try_strptime(upper(tt), '%m/%d/%Y %I:%M:%S %p')
      WHEN regexp_full_match(tt, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}')
        THEN try_strptime(tt, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(tt, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
        THEN try_strptime(tt, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(tt, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
        THEN try_strptime(tt, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(tt, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}[.][0-9]{{1,6}}')
        THEN try_strptime(split_part(tt, '.', 1), '%Y-%m-%dT%H:%M:%S')
             + to_microseconds(CAST(rpad(split_part(tt, '.', 2), 6, '0') AS BIGINT))
    END AS ts,
    CASE WHEN regexp_full_match(vv, '{_NUMBER}') AND isfinite(TRY_CAST(vv AS DOUBLE))
         THEN TRY_CAST(trunc(TRY_CAST(vv AS DOUBLE)) AS BIGINT) END AS vol
  FROM cells)
, events AS (
  SELECT coalesce(nullif({_strip('sensor_raw')}, ''), 'unknown') AS sensor_id,
         strftime(ts, '%Y-%m-%dT%H:%M:%S')
           || CASE WHEN epoch_us(ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
           || '+00:00' AS event_time,
         epoch_us(ts) // 1000 AS event_ts_ms, vol AS volume,
         coalesce(intersection_name, '') AS intersection_name, coalesce(direction, '') AS direction,
         coalesce(movement, '') AS movement, coalesce(speed_average, '') AS speed_average,
         coalesce(day_of_week, '') AS day_of_week, coalesce(time_bin, '') AS time_bin
  FROM parsed WHERE ts IS NOT NULL AND vol IS NOT NULL)"""
NORMALIZE_TELEMETRY_SQL = _EVENTS_SQL + "\nSELECT * FROM events"
TRAFFIC_TOTALS_FROM_COUNTS_SQL = _EVENTS_SQL + """
SELECT sensor_id, event_ts_ms - event_ts_ms % 600000 AS window_start_ms,
       event_ts_ms - event_ts_ms % 600000 + 600000 AS window_end_ms, CAST(sum(volume) AS BIGINT) AS vehicle_total
FROM events GROUP BY ALL"""
TRAFFIC_TURNING_MOVEMENT_SQL = _EVENTS_SQL + f"""
, named AS (SELECT lower({_strip('intersection_name')}) AS i, lower({_strip('direction')}) AS d,
                   lower({_strip('movement')}) AS m, volume FROM events)
, rows AS (SELECT grouping(i, d, m) AS g, i, d, m, count(*) AS events, CAST(sum(volume) AS BIGINT) AS volume
           FROM named GROUP BY ROLLUP (i, d, m) HAVING count(*) > 0)
SELECT CASE r.g WHEN 0 THEN 'movement' WHEN 1 THEN 'approach' WHEN 3 THEN 'intersection' ELSE 'all' END AS level,
       r.i AS intersection, r.d AS direction, r.m AS movement, r.events, r.volume, r.volume / nullif(w.volume, 0) AS share
FROM rows r LEFT JOIN rows w ON w.g = 2 * r.g + 1 AND (r.g = 3 OR w.i = r.i) AND (r.g > 0 OR w.d = r.d)"""
TRAFFIC_REJECT_REPORT_SQL = _EVENTS_SQL.replace(", events AS (", ", unused AS (") + """
SELECT record_id, sensor_raw, time_raw, volume_raw, CASE WHEN ts IS NULL THEN 'bad_time' ELSE 'bad_volume' END AS reason
FROM parsed WHERE ts IS NULL OR vol IS NULL"""


def _member_long(path: str) -> str:
    t = f"json_type(value, '{path}')"
    return f"""CASE
      WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '{path}') AS BIGINT)
      WHEN {t} = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(value, '{path}') AS DOUBLE)) AS BIGINT)
      WHEN {t} = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '{path}'), '{_WS}*[+-]?[0-9]+{_WS}*')
        THEN TRY_CAST({_strip(f"json_extract_string(value, '{path}')")} AS BIGINT)
    END"""


_DECODED_SQL = f"""
WITH valid AS (
  SELECT partition, "offset", value FROM telemetry_messages WHERE coalesce(json_valid(value), false))
, objects AS (SELECT * FROM valid WHERE json_type(value) = 'OBJECT')
, typed AS (
  SELECT *,
    coalesce(json_type(value, '$.sensor_id') <> 'NULL', false) AS has_sensor,
    coalesce(json_type(value, '$.volume') <> 'NULL', false) AS has_volume,
    coalesce(json_type(value, '$.event_ts_ms') <> 'NULL', false) AS has_ts
  FROM objects)
, decoded AS (
  SELECT *,
    CASE WHEN has_sensor THEN json_extract_string(value, '$.sensor_id') ELSE 'unknown' END AS sensor_id,
    CASE WHEN has_volume THEN {_member_long('$.volume')} ELSE 0 END AS volume,
    CASE WHEN has_ts THEN {_member_long('$.event_ts_ms')} END AS event_ts_ms
  FROM typed)
, good AS (SELECT * FROM decoded WHERE has_ts AND volume IS NOT NULL AND event_ts_ms IS NOT NULL)"""
DECODE_TELEMETRY_SQL = _DECODED_SQL + """
SELECT partition, "offset", sensor_id, volume, event_ts_ms FROM good"""
MESSAGE_REJECT_REPORT_SQL = _DECODED_SQL + """
SELECT m.partition, m."offset", m.key, m.value,
       CASE WHEN d.partition IS NULL THEN 'not_object' WHEN NOT d.has_ts THEN 'no_event_time' ELSE 'bad_value' END AS reason
FROM telemetry_messages m LEFT JOIN decoded d ON m.partition = d.partition AND m."offset" = d."offset"
WHERE d.partition IS NULL OR NOT (d.has_ts AND d.volume IS NOT NULL AND d.event_ts_ms IS NOT NULL)"""
STREAM_WINDOW_TOTALS_SQL = _DECODED_SQL + """
SELECT sensor_id, event_ts_ms - event_ts_ms % 600000 AS window_start_ms,
       event_ts_ms - event_ts_ms % 600000 + 600000 AS window_end_ms, CAST(sum(volume) AS BIGINT) AS vehicle_total
FROM good GROUP BY ALL"""
SENSOR_SILENCE_SQL = _DECODED_SQL + """
, gaps AS (SELECT sensor_id, event_ts_ms AS silent_from_ms,
                  lead(event_ts_ms) OVER (PARTITION BY sensor_id ORDER BY event_ts_ms) AS silent_to_ms FROM good)
SELECT * FROM gaps WHERE CAST(coalesce(silent_to_ms, (SELECT max(event_ts_ms) FROM good)) AS HUGEINT) - silent_from_ms > 21600000"""
