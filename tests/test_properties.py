import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runnel.functions import finite_number, int64_text
from runnel.operators import graph

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
WS = " \t\r\n\f\x0b"


def _python_span_year(span):
    if span is None:
        return None
    years = [int(p.strip(WS)) for p in re.split("[-_]", span) if re.fullmatch("[0-9]+", p.strip(WS))]
    if not years or max(years) >= 10 ** 38:
        return None
    mid = (min(years) + max(years)) // 2
    return mid if -(2 ** 31) <= mid < 2 ** 31 else None


def _python_number(cell):
    if cell is None:
        return None
    text = cell.strip(WS)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def _python_int(cell):
    if cell is None:
        return None
    text = cell.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


pieces = st.sampled_from(["1961", "1990", "2030", "2039", " 2040 ", "x", "", "1990s", "Historical", "07", "-", "_",
                          "99999999999"])
spans = st.lists(st.one_of(st.none(), st.lists(pieces, max_size=4).map("".join)), min_size=1, max_size=40)
cells = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+-.eE xn_", max_size=8)), min_size=1, max_size=60)


@SETTINGS
@given(cells)
def test_number_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(finite_number(F.col("s")).alias("n"), int64_text(F.col("s")).alias("i")).collect()
    assert [r.n for r in got] == [_python_number(v) for v in values]
    assert [r.i for r in got] == [_python_int(v) for v in values]


edges = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=80)


@SETTINGS
@given(edges, st.integers(1, 7))
def test_degrees_do_not_depend_on_partitioning(spark, pairs, parts):
    df = spark.createDataFrame(pairs, "src bigint, dst bigint")
    one = sorted(map(tuple, graph.in_degree(df.repartition(1)).collect()))
    many = sorted(map(tuple, graph.in_degree(df.repartition(parts, "src")).collect()))
    assert one == many
    assert sum(d for _, d in one) == len(pairs)


@SETTINGS
@given(st.lists(st.integers(0, 30), max_size=30), st.lists(st.integers(0, 30), max_size=30))
def test_merge_ids_is_idempotent(spark, old, new):
    existing = spark.createDataFrame([(i,) for i in old], "patent_id bigint")
    batch = spark.createDataFrame([(i,) for i in new], "patent_id bigint")
    merged = {r.patent_id: r.is_new for r in graph.merge_ids(existing, batch).collect()}
    assert merged == {i: i not in set(old) for i in set(old) | set(new)}
    after = spark.createDataFrame([(i,) for i in merged], "patent_id bigint")
    again = graph.merge_ids(after, batch).collect()
    assert not any(r.is_new for r in again) and len(again) == len(merged)
