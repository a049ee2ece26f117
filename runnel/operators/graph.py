"""Degree analysis and merges over edge tables.

Edges are DataFrames of ``(src, dst)`` (link graph) or ``(citing, cited)`` (citation
graph). Degrees are hash aggregates with a map-side partial step, so a destination
that receives a large share of all edges is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_degree(edges: DataFrame, dst: str = "dst") -> DataFrame:
    """``(dst, in_degree)``: incoming edges per destination, repeats counted."""
    return edges.groupBy(dst).agg(F.count(F.lit(1)).alias("in_degree"))


def distinct_in_degree(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """In-degree when repeated edges count once: distinct sources per destination.

    The distinct step shuffles on the whole pair, so a hot destination spreads over
    many tasks; the count per destination is then partial-aggregated.
    """
    return in_degree(edges.select(src, dst).distinct(), dst)


def out_degree(edges: DataFrame, src: str = "src") -> DataFrame:
    """``(src, out_degree)``: outgoing edges per source, repeats counted."""
    return edges.groupBy(src).agg(F.count(F.lit(1)).alias("out_degree"))


def degree_distribution(degrees: DataFrame, degree_col: str = "in_degree") -> DataFrame:
    """``(<degree>, num_nodes)`` in ascending order of the degree; no zero row."""
    return (degrees.groupBy(degree_col).agg(F.count(F.lit(1)).alias("num_nodes"))
            .orderBy(degree_col))


def top_k(degrees: DataFrame, k: int, id_col: str = "dst", degree_col: str = "in_degree") -> DataFrame:
    """The k highest degrees, ties by the smaller id, numbered ``rank`` 1..k.

    Planned as a top-k (TakeOrderedAndProject); the rank window then sees k rows.
    """
    order = [F.col(degree_col).desc(), F.col(id_col).asc()]
    top = degrees.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def hub_edges(edges: DataFrame, hubs: DataFrame, dst: str = "dst") -> DataFrame:
    """Edges ending at a hub, with the hub's in_degree and rank.

    ``hubs`` is a top-k table of at most k rows, so it is broadcast and the edge
    side is never shuffled.
    """
    return edges.join(F.broadcast(hubs.select(dst, "in_degree", "rank")), dst, "inner")


def hub_edge_share(degrees: DataFrame, hubs: DataFrame) -> DataFrame:
    """``(total_edges, hub_edges, share_pct)`` from the degree table; no edge join needed."""
    totals = degrees.agg(F.sum("in_degree").cast("bigint").alias("total_edges"))
    hub = hubs.agg(F.coalesce(F.sum("in_degree"), F.lit(0)).cast("bigint").alias("hub_edges"))
    both = totals.crossJoin(hub)
    return both.select(
        F.coalesce("total_edges", F.lit(0)).cast("bigint").alias("total_edges"),
        F.col("hub_edges"),
        F.when(F.col("total_edges") > 0, F.col("hub_edges") * 100.0 / F.col("total_edges")).alias("share_pct"),
    )


def endpoints(edges: DataFrame, src: str = "src", dst: str = "dst", name: str = "id") -> DataFrame:
    """Every endpoint of every edge, one row per (edge, end)."""
    return edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias(name))


def graph_counts(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(edges, distinct_edges, vertices, self_loops)`` in one row."""
    basic = edges.agg(F.count(F.lit(1)).alias("edges"),
                      F.count(F.when(F.col(src) == F.col(dst), 1)).alias("self_loops"))
    distinct_edges = edges.select(src, dst).distinct().agg(F.count(F.lit(1)).alias("distinct_edges"))
    vertices = endpoints(edges, src, dst).distinct().agg(F.count(F.lit(1)).alias("vertices"))
    return (basic.crossJoin(distinct_edges).crossJoin(vertices)
            .select("edges", "distinct_edges", "vertices", "self_loops"))


def approx_vertex_count(edges: DataFrame, rsd: float = 0.005, src: str = "src", dst: str = "dst") -> DataFrame:
    """HyperLogLog++ estimate of the distinct endpoints (order- and partition-independent)."""
    return endpoints(edges, src, dst).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_vertices"))


def degree_quantiles(degrees: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 100_000) -> DataFrame:
    """``(q, in_degree)``: approximate quantiles of the in-degree distribution.

    ``percentile_approx`` merges per-partition sketches; rank error is at most
    1/accuracy of the number of destinations, and each value is one that occurs.
    """
    qs = [float(q) for q in qs]
    values = degrees.agg(F.percentile_approx("in_degree", qs, accuracy).alias("v"))
    return values.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                F.col("v").alias("in_degree"))).alias("z")
                         ).select(F.col("z.q").alias("q"), F.col("z.in_degree").cast("bigint").alias("in_degree"))


def heavy_destinations(degrees: DataFrame, fraction: float = 0.001) -> DataFrame:
    """``(dst, est_in_degree)`` for destinations with at least ``fraction`` of all edges.

    Degrees are exact (partial hash aggregate), so the estimate has no error; the
    edge total is a one-row aggregate joined by broadcast.
    """
    total = degrees.agg(F.sum("in_degree").alias("n"))
    return (degrees.crossJoin(F.broadcast(total))
            .where(F.col("in_degree") >= F.col("n") * F.lit(fraction))
            .select("dst", F.col("in_degree").alias("est_in_degree")))


# ---------------------------------------------------------------------------
# Citation graph: vertices and merges


def merge_ids(existing: DataFrame, new: DataFrame, id_col: str = "patent_id") -> DataFrame:
    """``(id, is_new)`` for every id in either table; ``is_new`` when not in ``existing``.

    One shuffle: both sides are tagged and combined with a partial max per id.
    """
    tagged = (existing.select(F.col(id_col).alias(id_col), F.lit(1).alias("_old"))
              .unionByName(new.select(F.col(id_col).alias(id_col), F.lit(0).alias("_old"))))
    return (tagged.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("_old").alias("_old"))
            .select(id_col, (F.col("_old") == 0).alias("is_new")))


def merge_pairs(existing: DataFrame, new: DataFrame, left: str = "citing", right: str = "cited") -> DataFrame:
    """``(left, right, is_new)`` for every distinct directed pair in either table."""
    tagged = (existing.select(left, right, F.lit(1).alias("_old"))
              .unionByName(new.select(left, right, F.lit(0).alias("_old"))))
    return (tagged.groupBy(left, right).agg(F.max("_old").alias("_old"))
            .select(left, right, (F.col("_old") == 0).alias("is_new")))


def duplicate_ids(vertices: DataFrame, id_col: str = "patent_id") -> DataFrame:
    """``(id, copies)`` for ids held by more than one row."""
    return (vertices.groupBy(id_col).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def citation_vertices(edges: DataFrame) -> DataFrame:
    """``(patent)``: every id that cites or is cited, once."""
    return endpoints(edges, "citing", "cited", "patent").distinct()


def neighbours(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """``(patent, references_out, cited_by)`` for each target that is a vertex.

    Each direction is aggregated separately (no out x in row product); lists are
    sorted and distinct, empty rather than NULL. A target is a vertex if either list
    has an entry, so only the targets' own edges are shuffled.
    """
    wanted = targets.select(F.col(targets.columns[0]).cast("bigint").alias("patent")).distinct()
    out = (edges.join(wanted.withColumnRenamed("patent", "citing"), "citing", "left_semi")
           .groupBy(F.col("citing").alias("patent"))
           .agg(F.sort_array(F.collect_set("cited")).alias("references_out")))
    inc = (edges.join(wanted.withColumnRenamed("patent", "cited"), "cited", "left_semi")
           .groupBy(F.col("cited").alias("patent"))
           .agg(F.sort_array(F.collect_set("citing")).alias("cited_by")))
    empty = F.array().cast("array<bigint>")
    return (out.join(inc, "patent", "full")
            .select("patent",
                    F.coalesce("references_out", empty).alias("references_out"),
                    F.coalesce("cited_by", empty).alias("cited_by")))
