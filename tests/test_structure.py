"""PageRank, clustering, peak hours, forecasts and projection changes against plain versions."""

import collections
import datetime as dt

import numpy as np
import pytest

from helpers import checkpointed_mb, links_into_a_core
from runnel.operators import climate, structure, traffic
from runnel.plans import traffic as traffic_plans
from runnel.plans import web

SMALL = [(1, 2), (2, 3), (3, 1), (3, 4), (3, 4), (5, 5), (6, 3), (4, 7), (1, 3)]


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def _solved(pairs):
    ids = sorted({v for p in pairs for v in p})
    at, n = {v: i for i, v in enumerate(ids)}, len(ids)
    move = np.zeros((n, n))
    for a, b in set(pairs):
        move[at[b], at[a]] = 1
    out = move.sum(axis=0)
    move = np.where(out > 0, move / np.maximum(out, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))))


def test_pagerank_solves_its_equations(spark):
    want = _solved(SMALL)
    got = {r.vertex: r.score for r in structure.pagerank(_edges(spark, SMALL)).collect()}
    assert got == pytest.approx(want, rel=1e-3)


def test_structure_of_no_edges_is_empty(spark):
    none = _edges(spark, [])
    assert structure.pagerank(none).count() == 0 and structure.clustering(none).count() == 0


def test_pagerank_and_clustering_of_the_link_list(spark, sf001):
    pairs = [(r.src, r.dst) for r in web.web_links(spark, sf001).collect()]
    scores = {r.vertex: r.score for r in web.web_pagerank_job(spark, sf001).collect()}
    assert scores.keys() == {v for p in pairs for v in p}
    assert sum(scores.values()) == pytest.approx(1, rel=1e-3)
    near = collections.defaultdict(set)
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    for r in web.web_clustering_job(spark, sf001).collect():
        mine = near[r.vertex]
        # Count each linked pair of neighbours from both of its ends.
        triangles = sum(len(near[v] & mine) for v in mine) // 2
        assert (r.degree, r.triangles) == (len(mine), triangles)


def test_clustering_of_a_small_graph(spark):
    got = {r.vertex: (r.degree, r.triangles, r.clustering) for r in structure.clustering(
        _edges(spark, [(1, 2), (2, 3), (3, 1), (3, 4), (5, 5)])).collect()}
    assert got == {1: (2, 1, 1.0), 2: (2, 1, 1.0), 3: (3, 1, pytest.approx(1 / 3)), 4: (1, 0, None), 5: (0, 0, None)}


def test_peak_hours_match_a_plain_search(spark, sf001):
    events = traffic_plans.sensor_events(spark, sf001)
    totals = collections.defaultdict(lambda: collections.defaultdict(int))
    for r in events.collect():
        quarter = r.event_ts_ms // 900_000
        totals[r.sensor_id, quarter // 96][quarter % 96] += r.volume
    want = {}
    for (sensor, day), slots in totals.items():
        hours = [(sum(slots.get(s + i, 0) for i in range(4)), -s) for s in range(93) if any(s + i in slots for i in range(4))]
        total, start = max(hours)
        top = max(slots.get(i - start, 0) for i in range(4))
        want[sensor, dt.date(1970, 1, 1) + dt.timedelta(day)] = (-start * 15, total, sum(slots.values()),
                                                                 total / (4 * top) if top else None)
    got = {(r.sensor_id, r.day): (r.peak_start.hour * 60 + r.peak_start.minute, r.peak_total, r.day_total, r.peak_hour_factor)
           for r in traffic.peak_hours(events).collect()}
    assert got == want


def test_forecast_learns_from_the_past_alone(spark, sf01):
    rows = traffic_plans.traffic_forecast_job(spark, sf01).collect()
    assert rows and len({(r.sensor_id, r.hour) for r in rows}) == len(rows)
    assert sum(abs(r.forecast - r.actual) for r in rows) <= 1.1 * sum(abs(r.baseline - r.actual) for r in rows)


def test_projection_changes(spark):
    names = ["community", "type", "scenario", "daterange"] + [f"{m}{s}" for m in climate.MONTHS for s in ("Min", "Mean")]

    def row(span, january, scenario="rcp", kind="Rain Fall"):
        return ["Nome", kind, scenario, span, "99", january] + [None] * 22

    rows = [row(" Historical", "1"), row("1961-1990", "4"), row("1961-1990", "4"), row("2030-2039", "5"),
            row("2030-2039", "6 "), row("baseline", "50"), row("2040", "n/a"), row("2040", "9", kind="Wind")]
    got = climate.projection_changes(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))).collect()
    assert [tuple(r) for r in got] == [("Nome", "rain_fall", "rcp", 2034, 1, 2.5, 5.5, 3.0)]


def test_rounds_of_pagerank_keep_one_score_for_all_pages_that_nothing_links_to(spark):
    pairs = links_into_a_core(pages=20_000, core=50)
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    found = []
    assert checkpointed_mb(spark, lambda: found.extend(structure.pagerank(edges).collect())) < 4
    assert len({r.score for r in found if r.vertex >= 50}) == 1 and abs(sum(r.score for r in found) - 1) < 1e-3
