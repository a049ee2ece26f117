"""Structure of a directed link graph: PageRank and clustering around each vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.operators.graph import endpoints
from runnel.operators.paths import Adjacency, undirected
from runnel.session import cut_lineage, cut_lineage_counted, cut_lineage_in_place


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0005) -> DataFrame:
    """``(vertex, score)`` for every endpoint of the distinct edges ``(src, dst)``.

    Vertices without outgoing edges spread their score over all vertices. Rounds go on
    until no score moves by more than ``tolerance`` of the smallest possible score, which
    bounds every score's relative error by ``tolerance``, however large the graph. Vertices that
    nothing links to all have the same score, so the rounds keep one number for them, and per
    destination the weight with which it counts. The edges between the others stay in
    place, as do their scores; a round moves one number per destination and task.
    """
    adjacency = Adjacency(edges.select("src", "dst").distinct())
    leaving = adjacency.df.groupBy(F.col("src").alias("vertex")).agg((F.lit(1.0) / F.count(F.lit(1))).alias("share"))
    entered = adjacency.df.groupBy(F.col("dst").alias("vertex")).agg(F.lit(True).alias("entered"))
    vertices, n = cut_lineage_counted(leaving.join(entered, "vertex", "full"))
    if n == 0:
        return vertices.select("vertex", F.lit(0.0).alias("score"))
    unlinked, linked = vertices.where(F.col("entered").isNull()), vertices.where("entered")
    weights = (adjacency.step(unlinked.select(F.col("vertex").alias("v"), "share"))
               .groupBy(F.col("dst").alias("vertex")).agg(F.sum("share").alias("weight")))
    scores = cut_lineage_in_place(linked.join(weights, "vertex", "left").select(
        "vertex", "share", F.coalesce("weight", F.lit(0.0)).alias("weight"), F.lit(1.0 / n).alias("score")), "vertex")
    between = Adjacency(adjacency.df.join(linked.select(F.col("vertex").alias("src")), "src", "left_semi"))
    alike, loose = n - scores.count(), scores.where(F.col("share").isNull()).count() / n
    smallest, even, before = (1 - damping) / n, 1.0 / n, float("inf")
    while True:
        given = scores.where(F.col("share").isNotNull()).select(F.col("vertex").alias("v"), (F.col("score") * F.col("share")).alias("given"))
        received = between.step(given).groupBy(F.col("dst").alias("vertex")).agg(F.sum("given").alias("received"))
        base = smallest + damping * loose / n
        new = F.lit(base) + damping * (F.coalesce("received", F.lit(0.0)) + F.col("weight") * F.lit(even))
        scores = cut_lineage_in_place(scores.withColumnRenamed("score", "before").join(received, "vertex", "left")
                                      .select("vertex", "share", "weight", new.alias("score"), F.abs(new - F.col("before")).alias("moved")), "vertex")
        most, moved, loose = scores.agg(*(F.coalesce(c, F.lit(0.0)) for c in (
            F.max("moved"), F.sum("moved"), F.sum(F.when(F.col("share").isNull(), F.col("score")))))).first()
        step, even = abs(base - even) if alike else 0.0, base
        most, moved = max(most, step), moved + alike * step
        # All changes together shrink in every round, until they are rounding errors.
        if most <= tolerance * smallest or moved >= before:
            return scores.select("vertex", "score").unionByName(unlinked.select("vertex", F.lit(even).alias("score")))
        before = moved


def clustering(edges: DataFrame) -> DataFrame:
    """``(vertex, degree, triangles, clustering)`` with edge direction ignored.

    Each edge is held by its end of lower degree, so no vertex holds more than the square
    root of twice the number of edges, hubs included. A triangle is an entry that the
    lists of both ends of an edge share, and is found once.
    """
    pairs = cut_lineage(undirected(edges, "src", "dst"))
    degrees = cut_lineage(pairs.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("degree")))
    low = F.struct(F.col("src_degree").alias("degree"), F.col("src").alias("vertex"))
    high = F.struct(F.col("dst_degree").alias("degree"), F.col("dst").alias("vertex"))
    held = cut_lineage(
        pairs.join(degrees.select(F.col("vertex").alias("src"), F.col("degree").alias("src_degree")), "src")
        .join(degrees.select(F.col("vertex").alias("dst"), F.col("degree").alias("dst_degree")), "dst")
        .where(low < high).select("src", "dst"))
    lists = held.groupBy("src").agg(F.collect_list("dst").alias("ends"))
    third = F.explode(F.array_intersect("ends", "far_ends")).alias("third")
    triangles = (held.join(lists, "src")
                 .join(lists.select(F.col("src").alias("dst"), F.col("ends").alias("far_ends")), "dst")
                 .select("src", "dst", third))
    through = (triangles.select(F.explode(F.array("src", "dst", "third")).alias("vertex"))
               .groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles")))
    none = F.lit(0).cast("bigint")
    counted = (endpoints(edges, name="vertex").distinct().join(degrees, "vertex", "left").join(through, "vertex", "left")
               .select("vertex", F.coalesce("degree", none).alias("degree"), F.coalesce("triangles", none).alias("triangles")))
    possible = F.col("degree").cast("double") * (F.col("degree") - 1)
    return counted.select("*", F.when(F.col("degree") >= 2, 2 * F.col("triangles") / possible).alias("clustering"))
