"""Pairs by distance against a plain search from every vertex."""

import collections
import itertools
import random

from helpers import checkpointed_mb, links_into_a_core
from runnel.operators import click_distance
from runnel.plans import web


def plain_pairs(pairs):
    """Number of ordered pairs at most 1, 2, 3 ... steps apart."""
    after = collections.defaultdict(set)
    for a, b in pairs:
        after[a].add(b)
    at = collections.Counter()
    for start in list(after):
        seen, level, steps = {start}, {start}, 0
        while level:
            level = {w for v in level for w in after.get(v, ())} - seen
            seen |= level
            steps += 1
            at[steps] += len(level)
    return [n for n in itertools.accumulate(at[s] for s in range(1, max(at, default=0) + 1))][:-1]


def check(found, pairs):
    rows, exact = [tuple(r) for r in found.collect()], plain_pairs(pairs)
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= len(exact)
    assert all(abs(r[1] - n) <= 0.1 * n for r, n in zip(rows, exact))
    assert not exact or exact[len(rows) - 1] >= 0.99 * exact[-1]
    assert all(a[1] <= b[1] for a, b in zip(rows, rows[1:])) and (not rows or rows[-1][2] == 1.0)


def test_small_graphs(spark):
    draw = random.Random(5)
    chain = [(i, i + 1) for i in range(12)] + [(3, 3), (0, 1)]
    for pairs in (chain, [(draw.randint(0, 80), draw.randint(0, 80)) for _ in range(160)], [(4, 4)], []):
        check(click_distance.connected_pairs(spark.createDataFrame(pairs, "src bigint, dst bigint")), pairs)


def test_link_list(spark, sf01):
    check(web.web_click_distance_job(spark, sf01), [tuple(r) for r in web.web_links(spark, sf01).collect()])


def test_pages_that_nothing_links_to_keep_no_sketch(spark):
    pairs = links_into_a_core(pages=4000, core=400)
    for way in (pairs, [(b, a) for a, b in pairs]):
        edges = spark.createDataFrame(way, "src bigint, dst bigint")
        found = []
        assert checkpointed_mb(spark, lambda: found.append(click_distance.connected_pairs(edges))) < 20
        check(found[0], way)
