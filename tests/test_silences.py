"""Silences of sensors on a stream against reference SQL and a plain version; late events and stops."""

import collections
import json
import random

from helpers import assert_matches_sql
from runnel.plans import traffic


def plain_silences(events, silence):
    times = collections.defaultdict(set)
    for sensor, at in events:
        times[sensor].add(at)
    latest = max(at for _, at in events)
    found = set()
    for sensor, own in times.items():
        own = sorted(own)
        found |= {(sensor, a, b) for a, b in zip(own, own[1:]) if b - a > silence}
        found |= {(sensor, own[-1], None)} if latest - own[-1] > silence else set()
    return found


def test_silences_of_the_topic(spark, sf01):
    assert_matches_sql(traffic.sensor_silence_stream(spark, sf01), traffic.SENSOR_SILENCE_SQL, sf01)


def test_late_events_correct_what_was_reported(spark, tmp_path):
    draw, out, arrived = random.Random(2), str(tmp_path / "out"), []
    far = [("far", -2 ** 63), ("far", 2 ** 62)]
    batches = [[("a", 0), ("a", 50_000), ("b", 10_000)], [("a", 20_000), ("a", 20_000), ("b", -90_000)],
               [(draw.choice("abc"), draw.randint(-200_000, 200_000)) for _ in range(25)], far]
    for batch in batches:
        rows = [(0, i, json.dumps({"sensor_id": s, "volume": 1, "event_ts_ms": t})) for i, (s, t) in enumerate(batch)]
        (spark.createDataFrame(rows, "partition int, offset bigint, value string").coalesce(2)
         .write.mode("append").parquet(str(tmp_path / "telemetry_messages.parquet")))
        arrived += batch
        found = traffic.sensor_silence_stream(spark, str(tmp_path), "10s", out, max_files_per_trigger=1).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_silences(arrived, 10_000)
