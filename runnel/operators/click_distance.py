"""How many steps apart the vertices of a directed graph are, estimated with one sketch per vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.operators.paths import Adjacency
from runnel.session import cut_lineage, cut_lineage_in_place

SKETCH_BITS = 12


def connected_pairs(edges: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``(clicks, pairs, share)``: ordered pairs of different vertices at most so many steps apart.

    Each vertex keeps a distinct-count sketch of what it reaches, of at most 2 ** ``sketch_bits``
    bytes, which takes in those of the vertices that it links to, one step a round. The standard error is
    1.04 / sqrt(2 ** ``sketch_bits``), 1.6% by default. The pairs are the same when every edge is
    reversed, so sketches may as well hold what reaches a vertex; the way that needs fewer of them is
    taken. A vertex with nothing to take in needs none. Edges and sketches stay in place, only
    vertices whose sketch grew pass it on, and sketches are merged within tasks before they move.
    The rounds end when no sketch grows, so there are as many as the largest distance.
    """
    links = cut_lineage(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    leaving, entered = (links.select(end).distinct().count() for end in ("src", "dst"))
    near, far = ("src", "dst") if leaving <= entered else ("dst", "src")
    links = links.select(F.col(near).alias("vertex"), F.col(far).alias("other"))
    keepers = cut_lineage(links.select("vertex").distinct())
    first = (links.unionByName(keepers.select("vertex", F.col("vertex").alias("other")))
             .groupBy("vertex").agg(F.hll_sketch_agg("other", sketch_bits).alias("reach")))
    reached = cut_lineage_in_place(first.select("vertex", "reach", F.hll_sketch_estimate("reach").alias("size"), F.lit(True).alias("grew")), "vertex")
    passing = Adjacency(links.join(keepers.select(F.col("vertex").alias("other")), "other", "left_semi")
                        .select(F.col("other").alias("src"), F.col("vertex").alias("dst")))
    within = []
    while True:
        grew, pairs = reached.agg(F.count_if("grew"), F.sum(F.col("size").cast("double") - 1)).first()
        if not grew:
            break
        within.append((len(within) + 1, pairs))
        received = (passing.step(reached.where("grew").select(F.col("vertex").alias("v"), F.col("reach").alias("passed")))
                    .groupBy(F.col("dst").alias("vertex")).agg(F.hll_union_agg("passed").alias("received")))
        joined = F.coalesce(F.hll_union("reach", "received"), "reach")
        size = F.greatest("size", F.hll_sketch_estimate("joined"))
        reached = cut_lineage_in_place(
            reached.join(received, "vertex", "left").select("vertex", joined.alias("joined"), "size")
            .select("vertex", F.col("joined").alias("reach"), size.alias("size"), (size > F.col("size")).alias("grew")), "vertex")
    rows = [(clicks, pairs, pairs / within[-1][1]) for clicks, pairs in within]
    return edges.sparkSession.createDataFrame(rows, "clicks int, pairs double, share double")
