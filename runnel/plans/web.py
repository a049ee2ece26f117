"""Jobs over the crawled link list (``web_links``): degrees, hubs, sizes and sketches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from runnel.operators import click_distance, graph, reachability, structure
from runnel.session import configure, shared_dir
from runnel.sources import ordered_files
from runnel.sources.edge_lists import parse_edge_lines
from runnel.sources.reports import write_csv_report
from runnel.sources.tables import read_table, table_path
from runnel.streaming import hub_growth

log = logging.getLogger("runnel.web")

TOP_K = 50


def web_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_no, src, dst)`` parsed from ``web_links``."""
    configure(spark)
    return parse_edge_lines(read_table(spark, tables_dir, "web_links"))


def web_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst)`` alone, for jobs that don't need the place of a line."""
    configure(spark)
    return parse_edge_lines(read_table(spark, tables_dir, "web_links"), id_col=None)


def edge_list_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_edges(spark, tables_dir)


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.in_degree(web_links(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.degree_distribution(graph.in_degree(web_links(spark, tables_dir)))


def top_destinations(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ranked top-k destinations, repeated edges counted."""
    return graph.top_k(graph.in_degree(web_links(spark, tables_dir)), k)


def web_out_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(out_degree, num_nodes)``: how many source vertices link to each number of
    destinations (repeats counted), ascending; the companion of the in-degree report."""
    return graph.degree_distribution(graph.out_degree(web_links(spark, tables_dir)), "out_degree")


def hub_edges(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    edges = web_edges(spark, tables_dir)
    hubs = graph.top_k(graph.in_degree(edges), k)
    return graph.hub_edges(edges, hubs).select("line_no", "src", "dst", "in_degree", "rank")


def hub_edge_share(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    degrees = graph.in_degree(web_links(spark, tables_dir))
    return graph.hub_edge_share(degrees, graph.top_k(degrees, k))


def web_graph_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.graph_counts(web_links(spark, tables_dir))


def web_top_destinations_distinct(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    return graph.top_k(graph.distinct_in_degree(web_links(spark, tables_dir)), k)


def web_distinct_vertices_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.approx_vertex_count(web_links(spark, tables_dir))


def in_degree_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.degree_quantiles(graph.in_degree(web_links(spark, tables_dir)))


def top_destinations_approx(spark: SparkSession, tables_dir: str, fraction: float = 0.001) -> DataFrame:
    return graph.heavy_destinations(graph.in_degree(web_links(spark, tables_dir)), fraction)


def web_pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every page: links from important pages weigh more than plain in-degree shows."""
    return structure.pagerank(web_links(spark, tables_dir))


def web_clustering_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tightly each page's neighbours link to each other."""
    return structure.clustering(web_links(spark, tables_dir))


def web_bow_tie_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's place in the link graph's bow-tie: its strongly connected core, what leads
    there, what can be reached from there, and the rest."""
    return reachability.bow_tie(web_links(spark, tables_dir))


def web_click_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clicks apart the pages are: the share of connected page pairs within one click, two clicks and so on."""
    return click_distance.connected_pairs(web_links(spark, tables_dir))


def web_hub_growth_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          records_per_batch: int = ordered_files.RECORDS_PER_BATCH) -> DataFrame:
    """Hubs as they emerge while the link list streams in: a report at every doubling of its edges, and one on all of them.

    Each report lists the destinations that draw at least 0.1% of the edges so far. A later call
    with the same ``out_dir`` goes on where the last one stopped.
    """
    configure(spark)
    out_dir = out_dir or shared_dir(spark, "hub_growth")
    lines = ordered_files.read_in_order(spark, table_path(tables_dir, "web_links"), f"{out_dir}/_read", "line_no", records_per_batch)
    hub_growth.run_until_caught_up(lines, out_dir)
    written = hub_growth.reports(spark, out_dir)
    latest = hub_growth.latest_report(spark, out_dir)
    return written.unionByName(latest.join(written, "edges_read", "left_anti"))


def web_indegree_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = TOP_K) -> DataFrame:
    """The batch in-degree job: writes the degree distribution and the ranked top-k as
    headed CSV reports (replacing earlier ones), logs the edge count and the hub share,
    and returns the top-k report.

    The degree table is persisted because three results read it; it has one row per
    destination, far smaller than the edge list.
    """
    out_dir = out_dir or shared_dir(spark, "web_indegree")
    edges = web_links(spark, tables_dir)
    degrees = graph.in_degree(edges).persist()
    try:
        top = graph.top_k(degrees, k)
        write_csv_report(graph.degree_distribution(degrees), f"{out_dir}/in_degree_distribution")
        write_csv_report(top.select("dst", "in_degree", "rank"), f"{out_dir}/top{k}_destinations")
        share = graph.hub_edge_share(degrees, top).first()
        log.info("parsed edges: %d; %.2f%% of edges end at the top-%d destinations",
                 share["total_edges"], share["share_pct"] or 0.0, k)
    finally:
        degrees.unpersist()
    return spark.read.option("header", True).schema("dst bigint, in_degree bigint, rank int").csv(
        f"{out_dir}/top{k}_destinations")


# DuckDB reference SQL over the input tables, one statement per query.

_EDGES_SQL = r"""
WITH parsed AS (
  SELECT line_no, regexp_split_to_array(line, '[ \t\r\n\f\x0B]+') AS p
  FROM web_links WHERE NOT starts_with(line, '#')
), edges AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS src,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS dst
  FROM parsed WHERE len(p) >= 2
), e AS (SELECT * FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL)
"""

EDGE_LIST_SCAN_SQL = _EDGES_SQL + "SELECT line_no, src, dst FROM e"
IN_DEGREE_SQL = _EDGES_SQL + "SELECT dst, count(*) AS in_degree FROM e GROUP BY dst"
DEGREE_DISTRIBUTION_SQL = _EDGES_SQL + """
SELECT in_degree, count(*) AS num_nodes FROM (SELECT dst, count(*) AS in_degree FROM e GROUP BY dst)
GROUP BY in_degree ORDER BY in_degree"""
TOP_DESTINATIONS_SQL = _EDGES_SQL + """
SELECT dst, in_degree, CAST(row_number() OVER (ORDER BY in_degree DESC, dst) AS INTEGER) AS rank
FROM (SELECT dst, count(*) AS in_degree FROM e GROUP BY dst) ORDER BY in_degree DESC, dst LIMIT 50"""
HUB_EDGES_SQL = _EDGES_SQL + """, hubs AS (
SELECT dst, in_degree, CAST(row_number() OVER (ORDER BY in_degree DESC, dst) AS INTEGER) AS rank
FROM (SELECT dst, count(*) AS in_degree FROM e GROUP BY dst) ORDER BY in_degree DESC, dst LIMIT 50)
SELECT e.line_no, e.src, e.dst, hubs.in_degree, hubs.rank FROM e JOIN hubs USING (dst)"""
HUB_EDGE_SHARE_SQL = _EDGES_SQL + """, hubs AS (
SELECT dst, in_degree FROM (SELECT dst, count(*) AS in_degree FROM e GROUP BY dst)
ORDER BY in_degree DESC, dst LIMIT 50)
SELECT (SELECT count(*) FROM e) AS total_edges,
       CAST((SELECT coalesce(sum(in_degree), 0) FROM hubs) AS BIGINT) AS hub_edges,
       CASE WHEN (SELECT count(*) FROM e) > 0
            THEN 100.0 * (SELECT coalesce(sum(in_degree), 0) FROM hubs) / (SELECT count(*) FROM e) END AS share_pct"""
WEB_GRAPH_COUNTS_SQL = _EDGES_SQL + """
SELECT (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS distinct_edges,
       (SELECT count(*) FROM (SELECT src AS v FROM e UNION SELECT dst FROM e)) AS vertices,
       (SELECT count(*) FROM e WHERE src = dst) AS self_loops"""
WEB_TOP_DESTINATIONS_DISTINCT_SQL = _EDGES_SQL + """
SELECT dst, in_degree, CAST(row_number() OVER (ORDER BY in_degree DESC, dst) AS INTEGER) AS rank
FROM (SELECT dst, count(*) AS in_degree FROM (SELECT DISTINCT src, dst FROM e) GROUP BY dst)
ORDER BY in_degree DESC, dst LIMIT 50"""
WEB_OUT_DEGREE_DISTRIBUTION_SQL = _EDGES_SQL + """
SELECT out_degree, count(*) AS num_nodes FROM (SELECT src, count(*) AS out_degree FROM e GROUP BY src)
GROUP BY out_degree ORDER BY out_degree"""
