"""Reports on growing hubs against exact counts, however the stream is cut or stopped."""

import collections

import pytest

from runnel.plans import web
from runnel.sources import ordered_files
from runnel.streaming import hub_growth


def plain_reports(dsts, first, fraction):
    """For every report due, what it must list and what it may list: destination to exact in-degree."""
    due = {n for n in (first * 2 ** i for i in range(30)) if n <= len(dsts)} | {len(dsts)}
    found = {}
    for n in due - {0}:
        counts = collections.Counter(dsts[:n])
        found[n] = ({d for d, c in counts.items() if c >= fraction * n}, counts)
    return found


def check(rows, expected, fraction, error):
    by_report = collections.defaultdict(dict)
    for n, dst, estimate in rows:
        assert dst not in by_report[n]
        by_report[n][dst] = estimate
    assert set(by_report) == {n for n, (must, _) in expected.items() if must or n in by_report}
    for n, listed in by_report.items():
        must, counts = expected[n]
        assert must <= set(listed)
        assert all(counts[d] >= fraction * n / 2 and abs(counts[d] - e) <= error * n for d, e in listed.items())


@pytest.mark.parametrize("cut", [700, 1_000_000])
def test_reports_on_the_link_list(spark, sf001, cut):
    dsts = [r.dst for r in web.web_edges(spark, sf001).orderBy("line_no").collect()]
    rows = web.web_hub_growth_stream(spark, sf001, records_per_batch=max(cut, len(dsts) // 4)).collect()
    check(rows, plain_reports(dsts, 10_000, 0.001), 0.001, 0.0001)


def test_a_full_summary_keeps_its_bound_and_a_stop_loses_nothing(spark, tmp_path):
    table, out = str(tmp_path / "lines"), str(tmp_path / "hubs")
    dsts = [i % 7 if i % 3 == 0 else 1000 + i * i % 611 for i in range(3000)]
    lines = [(i, f"{i}\t{d}" if i % 10 else "# a comment") for i, d in enumerate(dsts)]
    spark.createDataFrame(lines, "line_no bigint, line string").repartition(3).write.parquet(table)
    settings = {"fraction": 0.03, "counters": 100, "first": 100}

    def read():
        lines = ordered_files.read_in_order(spark, table, f"{out}/_read", "line_no", 500)
        hub_growth.run_until_caught_up(lines, out, **settings)
    read()
    read()  # resumed with nothing new
    later = [(3000 + i, f"{i}\t{i % 5}") for i in range(900)]
    spark.createDataFrame(later, "line_no bigint, line string").coalesce(1).write.mode("append").parquet(table)
    read()
    arrived = [d for i, d in enumerate(dsts) if i % 10] + [i % 5 for i in range(900)]
    latest = hub_growth.latest_report(spark, out, 0.03, 100)
    rows = hub_growth.reports(spark, out).unionByName(latest).collect()
    check(rows, plain_reports(arrived, 100, 0.03), 0.03, 0.01)


def test_no_edges_give_no_reports(spark, tmp_path):
    spark.createDataFrame([(1, "# nothing")], "line_no bigint, line string").coalesce(1).write.parquet(str(tmp_path / "web_links.parquet"))
    assert web.web_hub_growth_stream(spark, str(tmp_path)).collect() == []
