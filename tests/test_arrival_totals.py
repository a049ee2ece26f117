"""Streaming window totals do not depend on how the topic is cut, stopped or resumed."""

import os
import tempfile

from pyspark.sql import functions as F

from helpers import rows_of
from runnel.operators import arrival, traffic
from runnel.plans import traffic as plans
from runnel.sources import ordered_files
from runnel.streaming import arrival_totals


def _add_file(spark, records, folder, number):
    """One more file of the topic, dated after those before it."""
    part = os.path.join(folder, f"cut={number}")
    records.coalesce(1).write.parquet(part)
    for name in os.listdir(part):
        os.utime(os.path.join(part, name), (1_700_000_000 + number,) * 2)


def test_any_cut_and_restart_gives_the_same_totals(spark, sf001):
    records = plans.telemetry_messages(spark, sf001)
    want = rows_of(arrival.final_window_totals(traffic.decode_messages(records)).collect())
    marked = arrival.classify_lateness(traffic.decode_messages(records))
    assert marked.where("late").count() > 0
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    cuts = records.select("*", F.ntile(4).over(arrival.Window.orderBy(*arrival.ARRIVAL_ORDER)).alias("cut")).persist()
    for number in (1, 2):
        _add_file(spark, cuts.where(F.col("cut") == number).drop("cut"), folder, number)
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    first = rows_of(arrival_totals.run_until_caught_up(stream, out).collect())
    assert 0 < len(first) < len(want) and set(first) < set(want)
    for number in (3, 4):
        _add_file(spark, cuts.where(F.col("cut") == number).drop("cut"), folder, number)
    assert rows_of(arrival_totals.run_until_caught_up(stream, out).collect()) == want
    lines = [r.value for r in spark.read.text(f"{out}/lines").select("value").collect()]
    assert sorted(lines) == sorted(f"sensor={s}  window=[{a} .. {b}]  vehicle_total={v}" for s, a, b, v in want)


def _write_shuffled(spark, records, folder, files):
    """The topic in files that follow no order, neither by name nor by date."""
    place = F.ntile(files).over(arrival.Window.orderBy(*arrival.ARRIVAL_ORDER)) * 7 % (files + 1)
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    try:
        for number in range(1, files + 1):
            records.withColumn("cut", place).where(F.col("cut") == number).drop("cut").coalesce(1).write.mode("append").parquet(folder)
    finally:
        spark.conf.unset("spark.sql.parquet.outputTimestampType")


def test_topic_in_shuffled_files_gives_the_same_totals_in_small_batches(spark, sf001):
    records = plans.telemetry_messages(spark, sf001)
    want = rows_of(arrival.final_window_totals(traffic.decode_messages(records)).collect())
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_shuffled(spark, records, folder, 5)
    batches = []

    def run(upto):
        stream = ordered_files.read_in_order(spark, folder, f"{out}/read", "timestamp", records.count() // 4)
        query = arrival_totals.start(stream, out, trigger={"processingTime": "0 seconds"})
        try:
            while query.isActive and not (upto and query.lastProgress and query.lastProgress["batchId"] >= upto):
                if upto is None:
                    query.processAllAvailable()
                    break
        finally:
            query.stop()
        batches.append([r.batch for r in spark.read.parquet(f"{out}/records").collect()])

    run(1)  # stopped after the second batch or amid the next, then resumed
    first = rows_of(arrival_totals.final_totals(spark, out).collect())
    run(None)
    assert len(batches[0]) < len(batches[1]) and len(set(batches[1])) == len(batches[1]) >= 4
    assert set(first) < set(want) and rows_of(arrival_totals.final_totals(spark, out).collect()) == want


def test_replay_does_not_depend_on_its_batches(spark, sf001):
    whole = rows_of(plans.traffic_replay_job(spark, sf001).collect())
    assert rows_of(plans.traffic_replay_job(spark, sf001, records_per_batch=300).collect()) == whole


def test_totals_match_the_watermark_of_each_event(spark, sf001):
    marked = arrival.classify_lateness(traffic.decode_messages(plans.telemetry_messages(spark, sf001))).toPandas()
    latest = marked.event_ts_ms.max()
    counted = marked[~marked.late].groupby(["sensor_id", "window_start_ms"]).volume.sum()
    want = {key: total for key, total in counted.items() if key[1] + 610_000 <= latest}
    got = plans.traffic_window_totals_job(spark, sf001).collect()
    assert {(r.sensor_id, r.window_start_ms): r.vehicle_total for r in got} == want


def test_batches_meet_the_watermark_of_the_batch_before_the_last(spark):
    minutes = [0, 30, 1, 2, 3, 45, 4]
    records = spark.createDataFrame(
        [(0, i, "a", 1 << i, m * 60_000) for i, m in enumerate(minutes)],
        "partition int, offset bigint, sensor_id string, volume bigint, event_ts_ms bigint",
    ).withColumn("timestamp", F.timestamp_millis("offset"))
    got = arrival.batch_window_totals(records, lambda numbered: numbered, 1).collect()
    # The event at minute 30 closes the first window for the batches after the next one.
    assert {(r.window_start_ms, r.vehicle_total) for r in got} == {(0, 0b101), (1_800_000, 0b10)}


def test_replayed_counts_are_never_late(spark, sf001):
    latest = plans.normalize_telemetry(spark, sf001).agg(F.max("event_ts_ms")).first()[0]
    closed = plans.traffic_totals_from_counts(spark, sf001).where(F.col("window_end_ms") + 10_000 <= latest)
    assert rows_of(plans.traffic_replay_job(spark, sf001).collect()) == rows_of(closed.collect())


def test_an_empty_topic_gives_no_totals(spark, sf001):
    events = traffic.decode_messages(plans.telemetry_messages(spark, sf001).limit(0))
    assert arrival.final_window_totals(events).count() == 0
