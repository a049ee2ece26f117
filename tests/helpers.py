"""Comparing DataFrames with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import duckdb

from runnel.session import ensure_checkpoint_dir

TABLES = ["web_links", "traffic_counts", "telemetry_messages", "point_writes", "climate_monthly_stats",
          "climate_monthly_bare", "climate_daily", "citation_lines", "citation_batch", "patent_nodes"]


def _norm(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def rows_of(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_matches_sql(df, sql: str, tables_dir: str, rel: float = 1e-9):
    """Same rows, in any order; floats equal within a relative tolerance."""
    got = rows_of(df.collect())
    want = rows_of(duck_rows(sql, tables_dir))
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if len(g) != len(w) or not all(_same(x, y, rel) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. Spark {bad[0][0]} vs SQL {bad[0][1]}"


def checkpointed_mb(spark, run) -> float:
    """MB that the checkpoint folder grows by while ``run`` is called."""
    def held():
        top = ensure_checkpoint_dir(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(top) for f in files)
    before = held()
    run()
    return (held() - before) / 1e6


def links_into_a_core(pages: int, core: int, seed: int = 1) -> list[tuple[int, int]]:
    """``core`` pages that link among themselves, and many more ``pages`` that only link to them."""
    draw = random.Random(seed)
    return [(v, draw.randrange(core)) for v in range(core + pages) for _ in range(3)]
