"""Jobs over the patent citation export and the property-graph tables built from it.

The citation graph is the distinct directed (citing, cited) pairs of the export's
strictly parsed lines whose two pieces are 64-bit integers. Vertices are every id
that cites or is cited.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from runnel.operators import arrival, cocitation, graph, growing_components, paths
from runnel.session import configure, cut_lineage_counted, shared_dir
from runnel.sources.edge_lists import integer_pairs, parse_edge_lines_strict
from runnel.sources.reports import write_csv_report
from runnel.sources.tables import read_table

log = logging.getLogger("runnel.citations")

MAX_HOPS = 15


def edge_list_strict_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return parse_edge_lines_strict(read_table(spark, tables_dir, "citation_lines"))


def citation_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(citing, cited)``: the de-duplicated integer citation graph of the export."""
    return integer_pairs(edge_list_strict_scan(spark, tables_dir)).distinct()


def edge_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer ``(citing, cited)`` rows of the new citation batch, repeats kept."""
    configure(spark)
    return integer_pairs(read_table(spark, tables_dir, "citation_batch"))


def citation_subset(pairs: DataFrame, n: int) -> DataFrame:
    """``(ord, citing, cited)``: the first n pairs in line order (a top-n, not a sort)."""
    first = pairs.orderBy("line_no").limit(n)
    return first.select(F.row_number().over(Window.orderBy("line_no")).cast("int").alias("ord"),
                        "citing", "cited")


def citation_subset_job(spark: SparkSession, tables_dir: str, n: int = 5000, out_path: str | None = None) -> DataFrame:
    """Write the first n valid pairs as one headed ``citing,cited`` CSV for import.

    Warns when the export holds fewer than n pairs; logs pairs and distinct patents.
    """
    out_path = out_path or shared_dir(spark, "citation_subset")
    subset = citation_subset(edge_list_strict_scan(spark, tables_dir), n).persist()
    try:
        write_csv_report(subset.orderBy("ord").select("citing", "cited"), out_path)
        written = subset.count()
        patents = graph.endpoints(subset, "citing", "cited").distinct().count()
        if written < n:
            log.warning("the export holds only %d citation pairs (asked for %d)", written, n)
        log.info("%d citation pairs (%d distinct patents) written to %s", written, patents, out_path)
    finally:
        subset.unpersist()
    return subset


def held_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def import_citations(spark: SparkSession, pairs: DataFrame, graph_dir: str) -> DataFrame:
    """Merge integer citation pairs into the vertex and edge tables under ``graph_dir``.

    Each id becomes one vertex and each directed pair one edge; ids and pairs the
    tables already hold are skipped (anti-joins), so re-importing changes nothing, also
    after a stop between the two writes. Raises, before writing anything, if the vertex
    table holds an id twice. Returns one row
    ``(patents, citations)`` with the table sizes.
    """
    vertex_path, edge_path = f"{graph_dir}/patents", f"{graph_dir}/citations"
    new_edges = pairs.select("citing", "cited").distinct()
    new_vertices = graph.endpoints(new_edges, "citing", "cited", "patent_id").distinct()
    held_vertices, held_edges = held_table(spark, vertex_path), held_table(spark, edge_path)
    if held_vertices is not None:
        if not graph.duplicate_ids(held_vertices).isEmpty():
            raise RuntimeError(f"patent ids are not unique in {vertex_path}")
        new_vertices = new_vertices.join(held_vertices, "patent_id", "left_anti")
    if held_edges is not None:
        new_edges = new_edges.join(held_edges, ["citing", "cited"], "left_anti")
    new_vertices.write.mode("append").parquet(vertex_path)
    new_edges.write.mode("append").parquet(edge_path)
    vertices, edges = spark.read.parquet(vertex_path), spark.read.parquet(edge_path)
    return (vertices.agg(F.count(F.lit(1)).alias("patents"))
            .crossJoin(edges.agg(F.count(F.lit(1)).alias("citations"))))


def citation_import_job(spark: SparkSession, tables_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Import the citation batch into (by default) an empty graph; ``(patents, citations)``."""
    graph_dir = graph_dir or shared_dir(spark, "citation_graph")
    counts = import_citations(spark, edge_csv_scan(spark, tables_dir), graph_dir)
    return spark.createDataFrame([counts.first()], "patents bigint, citations bigint")


def merge_vertices(spark: SparkSession, tables_dir: str, vertex_path: str | None = None) -> DataFrame:
    """Existing patent vertices merged with the batch's endpoints: ``(patent_id, is_new)``.

    The new ids are appended to the vertex table at ``vertex_path`` (by default a
    table of additions in the shared folder), whose ids count as existing; the merge
    result is returned.
    """
    configure(spark)
    vertex_path = vertex_path or shared_dir(spark, "patent_vertices")
    existing = read_table(spark, tables_dir, "patent_nodes").select("patent_id")
    added = held_table(spark, vertex_path)
    if added is not None:
        existing = existing.unionByName(added)
    new = graph.endpoints(edge_csv_scan(spark, tables_dir), "citing", "cited", "patent_id")
    merged, _ = cut_lineage_counted(graph.merge_ids(existing, new))
    append_new_vertices(merged, vertex_path)
    log.info("%d new patent ids appended to %s", merged.where("is_new").count(), vertex_path)
    return merged


def append_new_vertices(merged: DataFrame, vertex_path: str) -> None:
    """Append only the ids a merge marked new to a vertex table."""
    merged.where("is_new").select("patent_id").write.mode("append").parquet(vertex_path)


def merge_edges(spark: SparkSession, tables_dir: str, edge_path: str | None = None) -> DataFrame:
    """Existing citation edges merged with the batch: ``(citing, cited, is_new)``.

    The new pairs are appended to the edge table at ``edge_path`` (by default a table
    of additions in the shared folder), whose pairs count as existing; the merge result
    is returned.
    """
    edge_path = edge_path or shared_dir(spark, "citation_edges")
    existing, added = citation_graph(spark, tables_dir), held_table(spark, edge_path)
    if added is not None:
        existing = existing.unionByName(added)
    merged, _ = cut_lineage_counted(graph.merge_pairs(existing, edge_csv_scan(spark, tables_dir)))
    append_new_edges(merged, edge_path)
    return merged


def append_new_edges(merged: DataFrame, edge_path: str) -> None:
    """Append only the pairs a merge marked new to an edge table."""
    merged.where("is_new").select("citing", "cited").write.mode("append").parquet(edge_path)


def duplicate_vertex_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return graph.duplicate_ids(read_table(spark, tables_dir, "patent_nodes"))


def cited_degrees(edges: DataFrame) -> DataFrame:
    """``(patent, in_degree)``: distinct citing patents per cited patent."""
    return graph.in_degree(edges, "cited").withColumnRenamed("cited", "patent")


def top_cited(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    degrees = cited_degrees(citation_graph(spark, tables_dir))
    return graph.top_k(degrees, k, id_col="patent").select("patent", "in_degree", F.col("rank").cast("int"))


def related_patents_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Related prior art: for every patent, the ``k`` patents that most later ones cite together with it."""
    return cocitation.cited_together(citation_graph(spark, tables_dir), k).withColumnRenamed("item", "patent")


def vertex_neighbours(spark: SparkSession, tables_dir: str, targets: DataFrame) -> DataFrame:
    """Distinct out- and in-neighbours of each target patent that is a vertex."""
    return graph.neighbours(citation_graph(spark, tables_dir), targets)


def citation_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.undirected(citation_graph(spark, tables_dir))


def shortest_path(spark: SparkSession, tables_dir: str, a: int, b: int, max_hops: int = MAX_HOPS) -> DataFrame:
    return paths.shortest_path(citation_adjacency(spark, tables_dir), a, b, max_hops)


def shortest_paths_batch(spark: SparkSession, tables_dir: str, pairs: DataFrame,
                         max_hops: int = MAX_HOPS) -> DataFrame:
    return paths.shortest_paths(citation_adjacency(spark, tables_dir), pairs, max_hops)


def citation_hop_distances(spark: SparkSession, tables_dir: str, source: int,
                           max_hops: int = MAX_HOPS) -> DataFrame:
    edges = citation_graph(spark, tables_dir)
    return paths.hop_distances(paths.undirected(edges), source, max_hops,
                               vertices=graph.citation_vertices(edges))


def citation_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = citation_graph(spark, tables_dir)
    return paths.connected_components(paths.undirected(edges), graph.citation_vertices(edges))


def citations_in_batches(spark: SparkSession, tables_dir: str, first: int) -> DataFrame:
    """``(citing, cited, batch)`` of the export in line order: ``first`` citations, then each time as many as before."""
    pairs = integer_pairs(edge_list_strict_scan(spark, tables_dir), keep=("line_no",))
    doublings = F.floor(F.col("number") / F.lit(first))  # its binary digits tell how often the first batch was doubled
    return (arrival.numbered(pairs, ("line_no", "citing", "cited"))
            .select("citing", "cited", F.when(doublings == 0, 1).otherwise(F.length(F.bin(doublings)) + 1).cast("int").alias("batch")))


def citation_components_update_job(spark: SparkSession, tables_dir: str, first: int = 100, store_dir: str | None = None) -> DataFrame:
    """Components kept up to date while citations arrive: which patents every batch adds or moves.

    The export comes in growing batches, the new citation batch last. The components are
    stored in ``store_dir``; a later run with the same folder completes what is missing.
    """
    store_dir = store_dir or shared_dir(spark, "citation_components")
    arriving = shared_dir(spark, "citation_arrivals")
    citations_in_batches(spark, tables_dir, first).write.partitionBy("batch").parquet(arriving)
    export = spark.read.schema("citing bigint, cited bigint, batch int").parquet(arriving)
    last = export.agg(F.max("batch")).first()[0] or 0
    for batch in range(1, last + 1):
        growing_components.add_batch(spark, store_dir, batch, export.where(F.col("batch") == batch))
    growing_components.add_batch(spark, store_dir, last + 1, edge_csv_scan(spark, tables_dir))
    return growing_components.changes(spark, store_dir)


def citation_analysis_job(spark: SparkSession, tables_dir: str, target: int | None = None,
                          path_to: int | None = None, max_hops: int = MAX_HOPS) -> DataFrame:
    """The analysis run as one report: helper top five, the neighbours of a target
    (default: the most-cited patent), the top ten by in-degree, and a shortest
    linkage path from the target to ``path_to`` (default: the farthest patent of
    degree one within ``max_hops``, smallest id first).

    Columns: ``section, rank, patent, in_degree, ids, hops``.
    """
    edges = citation_graph(spark, tables_dir).persist()
    degrees = cited_degrees(edges)
    helper = graph.top_k(degrees, 5, id_col="patent")
    top10 = graph.top_k(degrees, 10, id_col="patent")
    if target is None:
        first = helper.where("rank = 1").first()
        target = None if first is None else int(first["patent"])
    null_ids = F.lit(None).cast("array<bigint>")
    null_long = F.lit(None).cast("bigint")
    null_int = F.lit(None).cast("int")

    def ranked(df: DataFrame, section: str) -> DataFrame:
        return df.select(F.lit(section).alias("section"), F.col("rank").cast("int"), "patent",
                         "in_degree", null_ids.alias("ids"), null_int.alias("hops"))

    parts = [ranked(helper, "helper_top5"), ranked(top10, "top10")]
    if target is not None:
        adjacency = paths.materialize_adjacency(paths.undirected(edges))
        nb = graph.neighbours(edges, spark.createDataFrame([(target,)], "patent bigint"))
        parts.append(nb.select(F.lit("references_out").alias("section"), null_int.alias("rank"), "patent",
                               null_long.alias("in_degree"), F.col("references_out").alias("ids"), null_int.alias("hops")))
        parts.append(nb.select(F.lit("cited_by").alias("section"), null_int.alias("rank"), "patent",
                               null_long.alias("in_degree"), F.col("cited_by").alias("ids"), null_int.alias("hops")))
        if path_to is None:
            path_to = farthest_leaf(adjacency, target, max_hops)
        if path_to is not None and path_to != target:
            p = paths.shortest_path(adjacency, target, path_to, max_hops)
            parts.append(p.select(F.lit("linkage_path").alias("section"), null_int.alias("rank"),
                                  F.lit(target).cast("bigint").alias("patent"), null_long.alias("in_degree"),
                                  F.col("linkage_chain").alias("ids"), F.col("hops").cast("int")))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def farthest_leaf(adjacency, source: int, max_hops: int = MAX_HOPS) -> int | None:
    """A low-degree endpoint for a linkage path: among degree-one vertices within
    ``max_hops`` of ``source``, the farthest, smallest id first."""
    adjacency = paths.materialize_adjacency(adjacency)
    degree = adjacency.df.groupBy(F.col("src").alias("patent")).agg(F.count(F.lit(1)).alias("deg"))
    hops = paths.hop_distances(adjacency, source, max_hops)
    best = (hops.join(degree.where("deg = 1"), "patent")
            .orderBy(F.col("hops").desc(), F.col("patent").asc()).first())
    return None if best is None else int(best["patent"])


# DuckDB reference SQL over the input tables.

_STRICT_SQL = r"""
WITH kept AS (
  SELECT line_no, regexp_split_to_array(regexp_replace(line, '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g'),
                                        '[ \t\r\n\f\x0B]+') AS p
  FROM citation_lines
  WHERE NOT starts_with(line, '#')
    AND regexp_replace(line, '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g') <> ''
), strict AS (SELECT line_no, p[1] AS citing, p[2] AS cited FROM kept WHERE len(p) = 2)
"""
_INT = r"""CASE WHEN regexp_full_match(trim({c}, ' \t\r\n' || chr(12) || chr(11)), '[+-]?[0-9]+')
               THEN TRY_CAST(trim({c}, ' \t\r\n' || chr(12) || chr(11)) AS BIGINT) END"""
_GRAPH_SQL = _STRICT_SQL + f""", ints AS (
  SELECT {_INT.format(c='citing')} AS citing, {_INT.format(c='cited')} AS cited FROM strict
), g AS (SELECT DISTINCT citing, cited FROM ints WHERE citing IS NOT NULL AND cited IS NOT NULL)
, batch AS (
  SELECT {_INT.format(c='citing')} AS citing, {_INT.format(c='cited')} AS cited FROM citation_batch
), b AS (SELECT * FROM batch WHERE citing IS NOT NULL AND cited IS NOT NULL)
"""

EDGE_LIST_STRICT_SCAN_SQL = _STRICT_SQL + "SELECT line_no, citing, cited FROM strict"
CITATION_SUBSET_SQL = _STRICT_SQL + """
SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS ord, citing, cited
FROM strict ORDER BY line_no LIMIT 5000"""
EDGE_CSV_SCAN_SQL = _GRAPH_SQL + "SELECT citing, cited FROM b"
CITATION_IMPORT_SQL = _GRAPH_SQL + """
SELECT (SELECT count(*) FROM (SELECT citing AS v FROM b UNION SELECT cited FROM b)) AS patents,
       (SELECT count(*) FROM (SELECT DISTINCT citing, cited FROM b)) AS citations"""
MERGE_VERTICES_SQL = _GRAPH_SQL + """
SELECT v AS patent_id, bool_and(NOT old) AS is_new FROM (
  SELECT patent_id AS v, true AS old FROM patent_nodes
  UNION ALL SELECT citing, false FROM b UNION ALL SELECT cited, false FROM b) GROUP BY v"""
MERGE_EDGES_SQL = _GRAPH_SQL + """
SELECT citing, cited, bool_and(NOT old) AS is_new FROM (
  SELECT citing, cited, true AS old FROM g UNION ALL SELECT citing, cited, false FROM b)
GROUP BY citing, cited"""
DUPLICATE_VERTEX_IDS_SQL = """
SELECT patent_id, count(*) AS copies FROM patent_nodes GROUP BY patent_id HAVING count(*) > 1"""
TOP_CITED_SQL = _GRAPH_SQL + """
SELECT cited AS patent, count(*) AS in_degree,
       CAST(row_number() OVER (ORDER BY count(*) DESC, cited) AS INTEGER) AS rank
FROM g GROUP BY cited ORDER BY in_degree DESC, patent LIMIT 10"""
RELATED_PATENTS_SQL = _GRAPH_SQL + """, pairs AS (
SELECT x.cited AS patent, y.cited AS related, count(*) AS shared
FROM g x JOIN g y ON x.citing = y.citing AND x.cited <> y.cited GROUP BY x.cited, y.cited)
SELECT patent, related, shared,
       CAST(row_number() OVER (PARTITION BY patent ORDER BY shared DESC, related) AS INTEGER) AS rank
FROM pairs QUALIFY rank <= 10"""
