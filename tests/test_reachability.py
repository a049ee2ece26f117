"""Searches, strongly connected components and the bow-tie against plain versions; edges that stay in place."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from runnel.operators import cocitation, paths, reachability
from runnel.plans import citations, web
from helpers import assert_matches_sql, checkpointed_mb, links_into_a_core


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def _reach(pairs, start):
    after = collections.defaultdict(set)
    for a, b in pairs:
        after[a].add(b)
    seen, todo = set(start), list(start)
    while todo:
        new = after[todo.pop()] - seen
        seen |= new
        todo += new
    return seen


def plain_components(pairs):
    """Smallest vertex of every vertex's strong component: depth-first search, then again on reversed edges."""
    after, before = collections.defaultdict(list), collections.defaultdict(list)
    for a, b in pairs:
        after[a].append(b)
        before[b].append(a)
    seen, done = set(), []
    for root in {v for p in pairs for v in p}:
        stack = [] if root in seen else [(root, iter(after[root]))]
        seen.add(root)
        while stack:
            new = next((w for w in stack[-1][1] if w not in seen), None)
            if new is None:
                done.append(stack.pop()[0])
            else:
                seen.add(new)
                stack.append((new, iter(after[new])))
    name = {}
    for root in reversed(done):
        if root in name:
            continue
        group, todo = {root}, [root]
        while todo:
            new = {w for w in before[todo.pop()] if w not in name and w not in group}
            group |= new
            todo += new
        name |= dict.fromkeys(group, min(group))
    return name


def plain_bow_tie(pairs):
    name = plain_components(pairs)
    size = collections.Counter(name.values())
    core = min(size, key=lambda c: (-size[c], c))
    ahead, behind = _reach(pairs, [core]), _reach([(b, a) for a, b in pairs], [core])
    region = {v: "core" if name[v] == core else "out" if v in ahead else "in" if v in behind else "other" for v in name}
    return {(v, name[v], size[name[v]], region[v]) for v in name}


def rings(count, size, start):
    """Rings linked one after another."""
    found = []
    for r in range(count):
        ids = list(range(start + r * size, start + (r + 1) * size))
        found += list(zip(ids, ids[1:] + ids[:1])) + [(ids[0], ids[0] + size)]
    return found


GRAPHS = {
    "random": [(random.Random(i).randrange(90), random.Random(-i).randrange(90)) for i in range(1, 130)],
    "rings in a row": rings(9, 3, 100),
    "core not at the best linked vertex": rings(1, 12, 0) + [(50, 51), (51, 50), (50, 52), (52, 50), (51, 52), (52, 51)],
    "no cycle": [(1, 2), (2, 3), (1, 3), (4, 4), (1, 2)],
    "none": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_bow_tie_matches_plain_search(spark, name):
    pairs = GRAPHS[name]
    found = {tuple(r) for r in reachability.bow_tie(_edges(spark, pairs)).collect()}
    assert found == (plain_bow_tie(pairs) if pairs else set())


def test_bow_tie_of_the_link_list(spark, sf001):
    pairs = [(r.src, r.dst) for r in web.web_links(spark, sf001).collect()]
    assert {tuple(r) for r in web.web_bow_tie_job(spark, sf001).collect()} == plain_bow_tie(pairs)


def test_rounds_do_not_grow_with_chains(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(paths.Adjacency, "step", lambda self, v, step=paths.Adjacency.step: rounds.append(1) or step(self, v))
    chain = [(i, i + 1) for i in range(2000)] + [(5000, 5001), (5001, 5000)]
    assert reachability.reached(_edges(spark, chain), _edges(spark, [(7, 0)]).select(F.col("src").alias("v"))).count() == 1994
    assert len(rounds) <= 2


def test_edges_stay_in_place(spark):
    adjacency = paths.Adjacency(_edges(spark, [(i % 50, i) for i in range(500)]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = adjacency.step(spark.range(20).select(F.col("id").alias("v")))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    side = plan[:plan.index("ExistingRDD")]  # from the join down to the stored edges
    assert "SortMergeJoin" in side and "Range" in plan
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1  # those of the frontier


def test_related_patents_match_sql(spark, sf01):
    assert_matches_sql(citations.related_patents_job(spark, sf01), citations.RELATED_PATENTS_SQL, sf01)


def test_long_lists_are_paired_in_blocks(spark):
    rng = random.Random(2)
    pairs = {(rng.choice([1, 1, 2, 3, 4]), rng.randrange(60)) for _ in range(300)} | {(9, 1000)}
    edges = spark.createDataFrame(sorted(pairs), "citing bigint, cited bigint")
    lists = collections.defaultdict(set)
    for a, b in pairs:
        lists[b].add(a)
    want = set()
    for item, own in lists.items():
        shared = sorted((-len(own & other), related) for related, other in lists.items() if related != item and own & other)
        want |= {(item, related, -n, rank) for rank, (n, related) in enumerate(shared[:10], 1)}
    for block in (7, 1000):
        assert {tuple(r) for r in cocitation.cited_together(edges, block=block).collect()} == want


def test_pages_with_links_on_one_side_are_placed_once(spark):
    edges = spark.createDataFrame(links_into_a_core(pages=20_000, core=50), "src bigint, dst bigint")
    found = []
    assert checkpointed_mb(spark, lambda: found.extend(reachability.bow_tie(edges).collect())) < 2
    assert {r.region for r in found if r.vertex >= 50} == {"in"} and len(found) == 20_050
