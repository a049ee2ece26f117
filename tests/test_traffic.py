import collections
import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from runnel.operators import arrival, traffic
from runnel.plans import traffic as plans
from runnel.streaming import window_totals

from helpers import assert_matches_sql


def _messages(spark, records):
    """records: (partition, offset, arrival second, value text)."""
    rows = [("t", p, o, dt.datetime(2024, 4, 1) + dt.timedelta(seconds=s), "k", v) for p, o, s, v in records]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key string, value string")


def test_pick_columns_by_alias(spark):
    df = spark.createDataFrame([("s1", "t1", "3", "x")], "` Sensor ID ` string, `Published Date` string, `Vehicle Count` string, `Time Bin` string")
    row = traffic.pick_columns(df).first()
    assert (row.sensor_raw, row.time_raw, row.volume_raw, row.time_bin, row.direction) == ("s1", "t1", "3", "x", None)
    with pytest.raises(ValueError):
        traffic.pick_columns(spark.createDataFrame([("a",)], "volume string"))


def test_normalize_rules(spark):
    # Made-up count rows.
    df = spark.createDataFrame([("r1", " ", "1/2/2020 3:04:05 PM", "-3.9"), ("r2", "a", "bad", "1"),
                                ("r3", "b", "2020-01-02 10:00:00", "inf"), ("r4", None, "2020-01-02T10:00:00.123", "1e3")],
                               "record_id string, atd_device_id string, read_date string, volume string")
    picked = traffic.pick_columns(df, passthrough=("record_id",))
    events = [tuple(r) for r in traffic.normalize(picked).select("sensor_id", "event_time", "event_ts_ms", "volume").collect()]
    assert events == [("unknown", "2020-01-02T15:04:05+00:00", 1577977445000, -3),
                      ("unknown", "2020-01-02T10:00:00.123000+00:00", 1577959200123, 1000)]
    reasons = {r.record_id: r.reason for r in traffic.rejects(picked).collect()}
    assert reasons == {"r2": "bad_time", "r3": "bad_volume"}


def test_decode_rules(spark):
    # Made-up broker records.
    values = ['{"event_ts_ms":1}', '{"volume":"7","event_ts_ms":1}', '{"volume":1}', "oops", None,
              '{"volume":7.9,"event_ts_ms":"5","sensor_id":"s"}', '{"volume":true,"event_ts_ms":1}',
              '{"volume":null,"event_ts_ms":2,"sensor_id":null}', '[1]', '{"volume":99999999999999999999,"event_ts_ms":1}']
    msgs = _messages(spark, [(0, i, i, v) for i, v in enumerate(values)])
    got = {r.offset: (r.sensor_id, r.volume, r.event_ts_ms) for r in traffic.decode_messages(msgs).collect()}
    assert got == {0: ("unknown", 0, 1), 1: ("unknown", 7, 1), 5: ("s", 7, 5), 7: ("unknown", 0, 2)}
    reasons = {r.offset: r.reason for r in traffic.message_rejects(msgs).collect()}
    assert reasons == {2: "no_event_time", 3: "not_object", 4: "not_object", 6: "bad_value", 8: "not_object", 9: "bad_value"}


def _brute_force_lateness(events):
    """Per-event watermark rule in plain Python, for comparison."""
    seen_max = None
    late = {}
    for e in sorted(events, key=lambda e: (e["timestamp"], e["partition"], e["offset"])):
        wm = None if seen_max is None else seen_max - 10_000
        start = e["event_ts_ms"] - e["event_ts_ms"] % 600_000
        late[(e["partition"], e["offset"])] = (wm is not None and start + 600_000 <= wm, wm)
        seen_max = e["event_ts_ms"] if seen_max is None else max(seen_max, e["event_ts_ms"])
    return late


def test_arrival_watermarks_match_brute_force(spark, sf01):
    events = traffic.decode_messages(spark.read.parquet(f"{sf01}/telemetry_messages.parquet"))
    marked = arrival.classify_lateness(events)
    got = {(r.partition, r.offset): (r.late, r.watermark_ms) for r in marked.collect()}
    want = _brute_force_lateness([r.asDict() for r in events.collect()])
    assert got == want


def test_fixture_sequence_late_and_totals(spark):
    # Events (sensor, volume, epoch seconds), arriving one per second in this order.
    seq = [("a", 1, 1), ("a", 2, 599), ("a", 4, 605), ("a", 8, 590), ("b", 16, 610), ("b", 32, 611),
           ("a", 64, 595), ("b", 128, 1210)]
    msgs = _messages(spark, [(0, i, i, json.dumps({"sensor_id": s, "volume": v, "event_ts_ms": t * 1000}))
                             for i, (s, v, t) in enumerate(seq)])
    events = traffic.decode_messages(msgs)
    totals = {(r.sensor_id, r.window_start_ms): r.vehicle_total for r in arrival.final_window_totals(events).collect()}
    assert totals == {("a", 0): 11, ("a", 600_000): 4, ("b", 600_000): 48}
    late = [r.offset for r in arrival.classify_lateness(events).where("late").collect()]
    assert late == [6]


def test_streaming_job_one_record_per_trigger(spark):
    seq = [("a", 1, 1), ("a", 2, 599), ("a", 4, 605), ("a", 8, 590), ("b", 16, 610), ("b", 32, 611),
           ("a", 64, 595), ("b", 128, 1210)]
    work = tempfile.mkdtemp(prefix="runnel-stream-")
    src = os.path.join(work, "topic")
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
    for i, (s, v, t) in enumerate(seq):
        part = _messages(spark, [(0, i, i, json.dumps({"sensor_id": s, "volume": v, "event_ts_ms": t * 1000}))])
        part.coalesce(1).write.parquet(os.path.join(src, f"batch={i:03d}"))
        for f in os.listdir(os.path.join(src, f"batch={i:03d}")):
            os.utime(os.path.join(src, f"batch={i:03d}", f), (1_700_000_000 + i, 1_700_000_000 + i))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    out = os.path.join(work, "out")
    window_totals.run_until_caught_up(stream, out)
    got = {(r.sensor_id, r.window_start_ms): r.vehicle_total for r in spark.read.parquet(f"{out}/totals").collect()}
    # Spark judges lateness by the previous batch's watermark; with one record per
    # batch the event at offset 6 is the only late one, as in the per-event rule.
    assert got == {("a", 0): 11, ("a", 600_000): 4, ("b", 600_000): 48}
    lines = sorted(r.value for r in spark.read.text(f"{out}/lines").collect())
    assert lines[0] == "sensor=a  window=[0 .. 600000]  vehicle_total=11"
    # A restart finds nothing new and emits nothing twice.
    window_totals.run_until_caught_up(stream, out)
    again = collections.Counter((r.sensor_id, r.window_start_ms) for r in spark.read.parquet(f"{out}/totals").collect())
    assert max(again.values()) == 1


def test_rejects_plus_kept_equal_input(spark, sf01):
    counts = spark.read.parquet(f"{sf01}/traffic_counts.parquet")
    kept = plans.normalize_telemetry(spark, sf01).count()
    rejected = plans.traffic_reject_report(spark, sf01).count()
    assert kept + rejected == counts.count()


def test_decoded_plus_rejected_equal_all(spark, sf01):
    total = spark.read.parquet(f"{sf01}/telemetry_messages.parquet").count()
    assert plans.decode_telemetry(spark, sf01).count() + plans.message_reject_report(spark, sf01).count() == total


def test_published_keys_share_partition(spark, sf01):
    from runnel.session import shared_dir
    path = shared_dir(spark, "test_topic")
    published = plans.traffic_publish_job(spark, sf01, topic_path=path)
    assert published.where(F.col("key") != F.col("sensor_id")).count() == 0
    per_key = spark.read.parquet(path).groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    assert published.count() == plans.normalize_telemetry(spark, sf01).count()


def test_event_stream_source_delivers_every_record_once(spark, sf01):
    from runnel.session import shared_dir
    base = shared_dir(spark, "test_topic_copy")
    sink, checkpoint = f"{base}/records", f"{base}/checkpoint"
    got = plans.event_stream_source(spark, sf01, sink_path=sink, checkpoint_path=checkpoint)
    total = spark.read.parquet(f"{sf01}/telemetry_messages.parquet").count()
    assert got.count() == total
    assert got.groupBy("partition", "offset").count().where("count > 1").count() == 0
    # A restart from the same checkpoint resumes after the last record: nothing twice.
    again = plans.event_stream_source(spark, sf01, sink_path=sink, checkpoint_path=checkpoint)
    assert again.count() == total


def test_quantiles_within_rank_bounds(spark, sf01):
    events = plans.decode_telemetry(spark, sf01)
    volumes = collections.defaultdict(list)
    for r in events.collect():
        volumes[r.sensor_id].append(r.volume)
    for r in plans.sensor_volume_quantiles_approx(spark, sf01).collect():
        vs = sorted(volumes[r.sensor_id])
        n = len(vs)
        assert r.events == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            exact_rank = next(i for i in range(n) if (i + 1) >= q * n)
            ranks = [i for i, x in enumerate(vs) if x == v]
            slack = max(1, int(0.01 * n))
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= slack


@pytest.mark.parametrize("name", ["aliased_csv_scan", "normalize_telemetry", "traffic_totals_from_counts",
                                  "traffic_reject_report", "decode_telemetry", "message_reject_report",
                                  "stream_window_totals"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_traffic_queries_match_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    assert_matches_sql(getattr(plans, name)(spark, tables), getattr(plans, name.upper() + "_SQL"), tables)
