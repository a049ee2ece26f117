"""The physical plans the jobs rely on at scale."""

import pytest

from runnel.operators import graph, timeseries as ts
from runnel.plans import citations, climate, traffic, web


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_hub_edges_broadcast_the_top_k(spark, sf01):
    plan = _optimized(web.hub_edges(spark, sf01))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "TakeOrderedAndProject" in plan


def test_edge_scan_reads_only_the_line(spark, sf01):
    plan = _plan(web.in_degree(spark, sf01))
    assert "ReadSchema: struct<line_no:bigint,line:string>" in plan or "ReadSchema: struct<line:string>" in plan
    assert "HashAggregate" in plan and "partial_count" in plan


def test_climate_filters_reach_the_scan(spark, sf01):
    plan = _plan(climate.climate_hourly_mean_job(spark, sf01))
    assert "PushedFilters: [IsNotNull(measurement), EqualTo(measurement,climate)" in plan
    assert "GreaterThanOrEqual(time," in plan


def test_series_head_is_a_group_limit(spark, sf01):
    plan = _optimized(climate.downsampled_check(spark, sf01))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [web.in_degree, web.web_graph_counts, citations.top_cited, citations.merge_edges,
                                 climate.series_stats, climate.climate_moving_average_job, climate.series_linear_trend,
                                 traffic.normalize_telemetry, traffic.decode_telemetry, traffic.stream_window_totals,
                                 climate.unpivot_monthly_stats, climate.unpivot_dated_rows])
def test_no_python_in_plans(spark, sf01, job):
    plan = _optimized(job(spark, sf01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_degree_aggregates_are_partial(spark, sf01):
    deg = graph.in_degree(web.web_edges(spark, sf01))
    plan = _optimized(graph.degree_distribution(deg))
    assert plan.count("HashAggregate") >= 4


def test_stats_join_broadcast_at_run_time(spark, sf01):
    points = climate.climate_points(spark, sf01, "2100-01-01T00:00:00Z")
    flagged = ts.anomalies_by(points)
    flagged.collect()
    final = _plan(flagged)
    assert "isFinalPlan=true" in final and "BroadcastHashJoin" in final
