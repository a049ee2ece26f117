import collections
import os
import random

import pytest

from runnel.operators import graph, paths
from runnel.plans import citations, web
from runnel.sources.edge_lists import parse_edge_lines, parse_edge_lines_strict

from helpers import assert_matches_sql, checkpointed_mb

EDGES = [(1, 2), (1, 2), (1, 3), (2, 4), (3, 4), (5, 4), (4, 4), (8, 9)]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(EDGES, "src bigint, dst bigint")


def test_two_line_dialects(spark):
    # Made-up edge-list lines.
    lines = spark.createDataFrame(list(enumerate(["# c", "1 2", "3 4 5", "6", "x y", "  7 8", "1.5 2", "9\t10\r"])),
                                  "line_no bigint, line string")
    assert [(r.src, r.dst) for r in parse_edge_lines(lines).orderBy("line_no").collect()] == [(1, 2), (3, 4), (9, 10)]
    strict = [(r.citing, r.cited) for r in parse_edge_lines_strict(lines).orderBy("line_no").collect()]
    assert strict == [("1", "2"), ("x", "y"), ("7", "8"), ("1.5", "2"), ("9", "10")]


def test_degrees_and_top_k(small):
    deg = graph.in_degree(small)
    assert {r.dst: r.in_degree for r in deg.collect()} == {2: 2, 3: 1, 4: 4, 9: 1}
    assert [tuple(r) for r in graph.degree_distribution(deg).collect()] == [(1, 2), (2, 1), (4, 1)]
    assert [r.dst for r in graph.top_k(deg, 3).collect()] == [4, 2, 3]
    share = graph.hub_edge_share(deg, graph.top_k(deg, 1)).first()
    assert share.share_pct == 50.0
    counts = graph.graph_counts(small).first()
    assert tuple(counts) == (8, 7, 7, 1)


def test_citation_degree_and_neighbours(spark):
    edges = spark.createDataFrame(EDGES, "citing bigint, cited bigint").distinct()
    top = citations.cited_degrees(edges)
    assert [tuple(r) for r in graph.top_k(top, 2, id_col="patent").select("patent", "in_degree").collect()] == [(4, 4), (2, 1)]
    targets = spark.createDataFrame([(1,), (4,), (99,)], "patent bigint")
    got = {r.patent: (r.references_out, r.cited_by) for r in graph.neighbours(edges, targets).collect()}
    assert got == {1: ([2, 3], []), 4: ([4], [2, 3, 4, 5])}


def _bfs_paths(adj, a, b, cap):
    """Lexicographically smallest shortest path by plain BFS over sorted neighbours."""
    best = {a: [a]}
    frontier = [a]
    for _ in range(cap):
        nxt = {}
        for v in frontier:
            for u in adj[v]:
                if u not in best:
                    cand = best[v] + [u]
                    if u not in nxt or cand < nxt[u]:
                        nxt[u] = cand
        best.update(nxt)
        if b in nxt:
            return nxt[b]
        frontier = list(nxt)
        if not frontier:
            break
    return None


def test_shortest_paths_against_bfs(spark):
    edges = EDGES + [(i, i + 1) for i in range(100, 116)]
    df = spark.createDataFrame(edges, "citing bigint, cited bigint")
    adj = paths.undirected(df)
    got = paths.shortest_path(adj, 1, 5).collect()
    assert [(r.linkage_chain, r.hops) for r in got] == [([1, 2, 4, 5], 3)]
    assert paths.shortest_path(adj, 1, 9).count() == 0
    assert paths.shortest_path(adj, 100, 115).first().hops == 15
    assert paths.shortest_path(adj, 100, 116).count() == 0
    with pytest.raises(ValueError):
        paths.shortest_path(adj, 3, 3)


@pytest.mark.parametrize("hot_degree", [None, 3])
def test_batch_paths_and_distances_against_bfs(spark, sf01, hot_degree):
    edges = citations.citation_graph(spark, sf01)
    adj_rows = paths.undirected(edges).collect()
    adj = collections.defaultdict(list)
    for r in adj_rows:
        adj[r.src].append(r.dst)
    for v in adj:
        adj[v].sort()
    vertices = sorted(adj)
    pairs_list = [(vertices[i], vertices[-1 - i]) for i in range(0, 40, 4)]
    pairs = spark.createDataFrame(pairs_list, "a bigint, b bigint")
    adjacency = paths.materialize_adjacency(paths.undirected(edges), hot_degree)
    if hot_degree:
        assert adjacency.hot
    got = {(r.a, r.b): (r.linkage_chain, r.hops) for r in paths.shortest_paths(adjacency, pairs).collect()}
    for a, b in pairs_list:
        want = _bfs_paths(adj, a, b, 15)
        assert got.get((a, b)) == (None if want is None else (want, len(want) - 1))
    source = vertices[0]
    dist = {r.patent: r.hops for r in paths.hop_distances(adjacency, source).collect()}
    seen, frontier, want = {source}, [source], {source: 0}
    for h in range(1, 16):
        frontier = [u for v in frontier for u in adj[v] if u not in seen and not seen.add(u)]
        want.update({u: h for u in frontier})
    assert dist == want


def test_self_citing_source_is_at_distance_zero(spark):
    edges = spark.createDataFrame([(7, 7), (1, 2)], "citing bigint, cited bigint")
    got = paths.hop_distances(paths.undirected(edges), 7, vertices=graph.citation_vertices(edges)).collect()
    assert [(r.patent, r.hops) for r in got] == [(7, 0)]
    assert paths.hop_distances(paths.undirected(edges), 99, vertices=graph.citation_vertices(edges)).count() == 0


def test_components_against_union_find(spark, sf01):
    edges = citations.citation_graph(spark, sf01)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in edges.collect():
        ra, rb = find(r.citing), find(r.cited)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = {r.patent: (r.component, r.component_size) for r in citations.citation_components(spark, sf01).collect()}
    assert got == want


def test_import_is_idempotent(spark, sf01):
    from runnel.session import shared_dir
    target = shared_dir(spark, "test_graph")
    pairs = citations.edge_csv_scan(spark, sf01)
    first = citations.import_citations(spark, pairs, target).first()
    second = citations.import_citations(spark, pairs, target).first()
    assert tuple(first) == tuple(second)


def test_approximations_within_bounds(spark, sf01):
    edges = web.web_edges(spark, sf01)
    exact = graph.endpoints(edges).distinct().count()
    approx = web.web_distinct_vertices_approx(spark, sf01).first().approx_vertices
    assert abs(approx - exact) <= 0.02 * exact
    degrees = sorted(r.in_degree for r in graph.in_degree(edges).collect())
    n = len(degrees)
    for r in web.in_degree_quantiles_approx(spark, sf01).collect():
        exact_rank = next(i for i in range(n) if (i + 1) >= r.q * n)
        ranks = [i for i, d in enumerate(degrees) if d == r.in_degree]
        assert min(abs(i - exact_rank) for i in ranks) <= max(1, int(0.001 * n))
    total = sum(degrees)
    heavy = {r.dst: r.est_in_degree for r in web.top_destinations_approx(spark, sf01).collect()}
    true = {r.dst: r.in_degree for r in graph.in_degree(edges).collect()}
    assert {d for d, k in true.items() if k >= 0.001 * total} <= set(heavy)
    assert all(true[d] >= 0.0005 * total and abs(true[d] - e) <= 0.0001 * total for d, e in heavy.items())


@pytest.mark.parametrize("name", ["edge_list_scan", "in_degree", "degree_distribution", "hub_edges", "hub_edge_share",
                                  "web_graph_counts", "web_top_destinations_distinct", "web_out_degree_distribution"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_web_queries_match_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    assert_matches_sql(getattr(web, name)(spark, tables), getattr(web, name.upper() + "_SQL"), tables)


def test_indegree_job_matches_sql(spark, sf01):
    assert_matches_sql(web.web_indegree_job(spark, sf01), web.TOP_DESTINATIONS_SQL, sf01)


@pytest.mark.parametrize("name, sql", [
    ("edge_list_strict_scan", "EDGE_LIST_STRICT_SCAN_SQL"), ("citation_subset_job", "CITATION_SUBSET_SQL"),
    ("edge_csv_scan", "EDGE_CSV_SCAN_SQL"), ("citation_import_job", "CITATION_IMPORT_SQL"),
    ("merge_vertices", "MERGE_VERTICES_SQL"), ("merge_edges", "MERGE_EDGES_SQL"),
    ("duplicate_vertex_ids", "DUPLICATE_VERTEX_IDS_SQL"), ("top_cited", "TOP_CITED_SQL")])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_citation_queries_match_sql(spark, data_root, name, sql, scale):
    tables = os.path.join(data_root, scale)
    assert_matches_sql(getattr(citations, name)(spark, tables), getattr(citations, sql), tables)


def test_path_search_meets_halfway(spark):
    draw = random.Random(2)
    edges = spark.createDataFrame([(v, draw.randrange(20_000)) for v in range(20_000) for _ in range(2)], "citing bigint, cited bigint")
    pairs = spark.createDataFrame([(v, v + 10_000) for v in range(20)], "a bigint, b bigint")
    assert checkpointed_mb(spark, lambda: paths.shortest_paths(paths.undirected(edges), pairs).collect()) < 4
