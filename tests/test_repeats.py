"""Jobs run again, or on values that earlier versions of a table held, leave the right rows."""

import random

import pytest
from pyspark.sql import functions as F
from runnel.operators import arrival, timeseries as ts, traffic
from runnel.plans import citations
from runnel.sources import store
from runnel.sources.csv_files import read_commented_csv
from runnel.streaming import downsample

POINT = "measurement string, community string, scenario string, resolution string, daterange string, field string"


def points(spark, rows):
    """Points at the given times with the last tags given as they are."""
    filled = [("climate", "x", None, *row) for row in rows]
    df = spark.createDataFrame(filled, f"{POINT}, time string, value double")
    return df.withColumn("time", F.to_timestamp("time"))


def test_store_replaces_values_and_tells_null_tags_apart(spark, tmp_path):
    path, day = str(tmp_path / "store"), "2024-01-01 00:00:00"

    def load(value):
        return store.upsert_rows(points(spark, [(None, "n/a", "t", day, value), ("n/a", None, "t", day, 1.0)]), path,
                                 store.to_utc("1970-01-01"))
    assert [load(v) for v in (1.0, 2.0, 1.0, 1.0)] == [2, 1, 1, 0]
    held = store.read_store(spark, path).collect()
    assert sorted((r["resolution"] or "", r["value"]) for r in held) == [("", 1.0), ("n/a", 1.0)]


def test_current_points_are_hashed_not_sorted(spark, sf001):
    plan = store.latest_points(spark.read.parquet(f"{sf001}/point_writes.parquet"))._jdf.queryExecution().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_constant_values_are_no_anomalies(spark):
    same = [("n/a", "n/a", "t", f"2024-01-{1 + i % 28:02d} {i % 24:02d}:00:00", 0.1) for i in range(1000)]
    assert ts.anomalies_by(points(spark, same)).count() == 0
    other = points(spark, [*same, ("n/a", "n/a", "u", "2024-01-01 00:00:00", 0.2)])
    assert [r["value"] for r in ts.anomalies_vs_baseline(other).collect()] == [0.2]


def test_downsampling_a_growing_log_twice_equals_one_run(spark, tmp_path):
    rows = [("n/a", "n/a", "t", f"2024-01-01 10:{m:02d}:00", float(m)) for m in (5, 10, 20, 50)]
    writes = (points(spark, rows).withColumn("written_at", F.col("time") + F.expr("INTERVAL 1 SECOND"))
              .withColumn("write_id", F.minute("time").cast("bigint")))
    log, out = str(tmp_path / "log"), str(tmp_path / "task")

    def run():
        return downsample.run_until_caught_up(spark.readStream.schema(writes.schema).parquet(log), out).collect()
    writes.where("write_id < 15").write.parquet(log)
    assert [r["value"] for r in run()] == [7.5]
    writes.where("write_id > 15").write.mode("append").parquet(log)
    assert [r["value"] for r in run()] == [21.25]


def test_second_merge_adds_nothing(spark, sf001, tmp_path):
    vertices, edges = str(tmp_path / "vertices"), str(tmp_path / "edges")
    for merge, path in ((citations.merge_vertices, vertices), (citations.merge_edges, edges)):
        assert merge(spark, sf001, path).where("is_new").count() > 0
        size = spark.read.parquet(path).count()
        assert merge(spark, sf001, path).where("is_new").count() == 0
        assert spark.read.parquet(path).count() == size


def test_import_goes_on_after_a_stop_between_its_writes(spark, tmp_path):
    pairs = spark.createDataFrame([(1, 2), (2, 3)], "citing bigint, cited bigint")
    spark.createDataFrame([(1,), (2,), (3,)], "patent_id bigint").write.parquet(str(tmp_path / "patents"))
    for _ in range(2):
        assert tuple(citations.import_citations(spark, pairs, str(tmp_path)).first()) == (3, 2)


def test_odd_messages(spark):
    from runnel.session import configure
    configure(spark)
    # Made-up messages: one names a member twice, one is no object.
    messages = spark.createDataFrame([(0, 0, '{"event_ts_ms": 1, "volume": 1, "volume": 2}'), (0, 1, "[]")],
                                     "partition int, offset bigint, value string")
    assert [r["volume"] for r in traffic.decode_messages(messages).collect()] == [2]
    with pytest.raises(Exception, match="not_object"):
        traffic.decode_messages(messages, strict=True).collect()


def test_totals_that_pass_64_bits_midway(spark):
    volumes = [2 ** 63 - 1, 1, -1]
    random.Random(1).shuffle(volumes)
    events = spark.createDataFrame([("a", 5, v) for v in volumes], "sensor_id string, event_ts_ms bigint, volume bigint")
    assert traffic.window_totals(events).first()["vehicle_total"] == 2 ** 63 - 1


def test_lateness_of_united_events(spark):
    events = spark.createDataFrame([(0, i, f"2024-01-01 00:00:{i:02d}", "a", i * 1000, 1) for i in range(20)],
                                   "partition int, offset bigint, timestamp string, sensor_id string, event_ts_ms bigint, volume bigint")
    marked = arrival.classify_lateness(events)
    assert marked.unionByName(marked).where("watermark_ms IS NULL").count() == 2


def test_csv_quotes_and_header_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text('jan,feb\n"x ""y"" z",2\n')
    (tmp_path / "b.csv").write_text("# note\nFeb, Jan\n4,3\n")
    rows = read_commented_csv(spark, str(tmp_path)).select("jan", "feb").collect()
    assert sorted(map(tuple, rows)) == [("3", "4"), ('x "y" z', "2")]
    (tmp_path / "c.csv").write_text("jan,mar\n1,2\n")
    with pytest.raises(ValueError, match="different columns"):
        read_commented_csv(spark, str(tmp_path))
