"""Components kept up to date batch by batch against a search from scratch."""

import random

from pyspark.sql import functions as F

from helpers import checkpointed_mb
from runnel.operators import growing_components
from runnel.plans import citations
from runnel.sources.edge_lists import integer_pairs


def plain_components(pairs):
    """Smallest id joined to every id, by merging sets."""
    group = {}
    for a, b in pairs:
        joined = group.get(a, {a}) | group.get(b, {b})
        group |= dict.fromkeys(joined, joined)
    return {v: min(g) for v, g in group.items()}


def expected(batches):
    """What each batch adds or moves, from components found anew after every batch."""
    rows, before, seen = set(), {}, []
    for number, pairs in enumerate(batches, 1):
        seen += pairs
        after = plain_components(seen)
        rows |= {(number, v, c, before.get(v)) for v, c in after.items() if before.get(v) != c}
        before = after
    return rows


def _add(spark, store, number, pairs):
    growing_components.add_batch(spark, store, number, spark.createDataFrame(pairs, "citing bigint, cited bigint"))


def _logged(spark, store):
    rows = [tuple(r) for r in growing_components.changes(spark, store).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_batches_log_what_they_change(spark, tmp_path):
    store, draw = str(tmp_path / "components"), random.Random(3)
    batches = [[(9, 9), (5, 6), (7, 6), (5, 6)], [(6, 7), (9, 9)], [],
               [(6, 3), (9, 8), (2, 2)], [(draw.randint(0, 60), draw.randint(0, 60)) for _ in range(30)]]
    for number, pairs in enumerate(batches, 1):
        _add(spark, store, number, pairs)
    assert _logged(spark, store) == expected(batches)


def test_a_batch_stopped_halfway_is_completed(spark, tmp_path):
    whole, broken = str(tmp_path / "whole"), str(tmp_path / "broken")
    batches = [[(5, 6), (7, 8), (6, 9)], [(1, 6), (8, 2), (4, 4)]]
    for number, pairs in enumerate(batches, 1):
        _add(spark, whole, number, pairs)
    _add(spark, broken, 1, batches[0])
    half = spark.read.parquet(f"{whole}/batch=2").where(F.col("patent") % 2 == 0)
    half.write.parquet(f"{broken}/batch=2")
    for _ in range(2):
        _add(spark, broken, 2, batches[1])
        assert _logged(spark, broken) == expected(batches)


def test_job_equals_a_run_from_scratch(spark, sf001):
    batches = [[(r.citing, r.cited) for r in part.collect()] for part in (
        integer_pairs(citations.edge_list_strict_scan(spark, sf001), keep=("line_no",)).orderBy("line_no"),
        citations.edge_csv_scan(spark, sf001))]
    cut, parts = 100, [batches[0][:100]]
    while cut < len(batches[0]):
        parts.append(batches[0][cut:2 * cut])
        cut *= 2
    found = {tuple(r) for r in citations.citation_components_update_job(spark, sf001).collect()}
    assert found == expected([*parts, batches[1]])


def test_edges_within_a_component_are_not_searched(spark):
    draw = random.Random(2)
    edges = spark.createDataFrame([(v, draw.randrange(20_000)) for v in range(20_000) for _ in range(2)], "citing bigint, cited bigint")
    labels = spark.range(20_000).selectExpr("id AS patent", "0L AS component")
    assert checkpointed_mb(spark, lambda: growing_components.changed_by(labels, edges).collect()) < 0.5
