"""What can be reached in a directed graph: searches, strongly connected components, bow-tie.

A search first folds chains: a vertex with a single incoming edge is reached exactly when the
vertex before it is, so it is replaced by the top of its chain, found by doubling the distance
in every round. The rounds of a search therefore grow with the depth of what remains, not
with the length of chains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.operators.graph import endpoints
from runnel.operators.paths import Adjacency, component_roots
from runnel.session import cut_lineage, cut_lineage_counted

AHEAD, BEHIND, BOTH = 1, 2, 3


def reverse(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def chain_tops(edges: DataFrame, fixed: DataFrame | None = None) -> DataFrame:
    """``(v, top)`` for every vertex with one incoming edge: the last vertex before it that has none or several.

    ``fixed`` vertices ``(v)`` count as tops. Vertices on a cycle that nothing enters, and
    those below it, have no top and give no row. ``edges`` are distinct and without self-loops.
    """
    single = (edges.groupBy(F.col("dst").alias("v")).agg(F.count(F.lit(1)).alias("n"), F.min("src").alias("top"))
              .where("n = 1").select("v", "top"))
    if fixed is not None:
        single = single.join(fixed, "v", "left_anti")
    tops, before = cut_lineage(single), None
    while True:
        above = tops.select(F.col("v").alias("top"), F.col("top").alias("next"))
        moved = tops.join(above, "top", "left")
        # A chain always finishes some vertices, so an unchanged number is all cycles.
        unfinished = moved.where(F.col("next").isNotNull()).count()
        if unfinished in (0, before):
            return moved.where(F.col("next").isNull()).select("v", "top")
        tops, before = cut_lineage(moved.select("v", F.coalesce("next", "top").alias("top"))), unfinished


def reached(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """``(v)``: the vertices that ``sources`` (``v``) lead to over any number of edges, themselves included.

    ``edges`` are distinct and without self-loops. They are shuffled once; after that, each
    round moves only the vertices it has just reached.
    """
    sources = cut_lineage(sources.select("v").distinct())
    tops = cut_lineage(chain_tops(edges, sources))
    folded = (edges.join(tops.select(F.col("v").alias("dst")), "dst", "left_anti")
              .join(tops.select(F.col("v").alias("src"), "top"), "src", "left")
              .select(F.coalesce("top", "src").alias("src"), "dst").where(F.col("src") != F.col("dst")).distinct())
    adjacency = Adjacency(folded)
    levels, size = [sources], 1
    while size:
        seen = reduce(DataFrame.unionByName, levels)
        level, size = cut_lineage_counted(adjacency.step(levels[-1]).select(F.col("dst").alias("v")).distinct()
                                          .join(seen, "v", "left_anti"))
        levels.append(level)
    seen = reduce(DataFrame.unionByName, levels)
    return cut_lineage(seen.unionByName(tops.join(seen.withColumnRenamed("v", "top"), "top", "left_semi").select("v")))


def sides(edges: DataFrame, pivots: DataFrame) -> DataFrame:
    """``(v, side)`` of all vertices on a path with a pivot: ahead of it, behind it, or both.

    Those on both sides form the pivot's strongly connected component. Give at most one
    pivot for each group of vertices that edges connect.
    """
    marks = (reached(edges, pivots).select("v", F.lit(AHEAD).alias("side"))
             .unionByName(reached(reverse(edges), pivots).select("v", F.lit(BEHIND).alias("side"))))
    return cut_lineage(marks.groupBy("v").agg(F.sum("side").cast("int").alias("side")))


def _within_sides(edges: DataFrame, found: DataFrame) -> DataFrame:
    """The edges that may still lie on a cycle: those between vertices on the same side, but not on both."""
    side_of = lambda end: found.select(F.col("v").alias(end), F.col("side").alias(f"{end}_side"))
    here, there = (F.coalesce(f"{end}_side", F.lit(0)) for end in ("src", "dst"))
    return (edges.join(side_of("src"), "src", "left").join(side_of("dst"), "dst", "left")
            .where((here == there) & (here != BOTH)).select("src", "dst"))


def _without_dead_ends(edges: DataFrame) -> DataFrame:
    """``edges`` without those that start where no cycle passes: at vertices that nothing enters, and in chains below them."""
    tops = chain_tops(edges)
    starts = (edges.select("src").distinct().join(tops.select(F.col("v").alias("src"), "top"), "src", "left")
              .select("src", F.coalesce("top", "src").alias("top")))
    dead = starts.join(edges.select(F.col("dst").alias("top")).distinct(), "top", "left_anti")
    return edges.join(dead.select("src"), "src", "left_anti")


def _trimmed(edges: DataFrame) -> tuple[DataFrame, int]:
    """Removes dead ends on both sides for as long as that takes away a good part of the edges."""
    edges, size = cut_lineage_counted(edges)
    while size:
        before = size
        edges, size = cut_lineage_counted(reverse(_without_dead_ends(reverse(_without_dead_ends(edges)))))
        if size > 0.9 * before:
            break
    return edges, size


def cyclic_components(edges: DataFrame) -> DataFrame:
    """``(v, component)`` of all strongly connected components of two or more vertices; named by the smallest.

    Each round takes one pivot in every connected part and finds its component by a search
    both ways. A component lies on one side of every other vertex, so the sides become
    separate parts, and the rounds grow with about the log of the number of components in a row.
    """
    found = edges.sparkSession.createDataFrame([], "v bigint, component bigint")
    while True:
        edges, size = _trimmed(edges)
        if not size:
            return found
        roots = component_roots(edges)
        parts = cut_lineage(endpoints(edges, name="v").distinct().join(roots, "v", "left")
                            .select("v", F.coalesce("root", "v").alias("part")))
        pivots = parts.groupBy("part").agg(F.min_by("v", F.xxhash64("v")).alias("v"))
        side = sides(edges, pivots)
        members = cut_lineage(side.where(F.col("side") == BOTH).join(parts, "v").select("v", "part"))
        names = members.groupBy("part").agg(F.min("v").alias("component"), F.count(F.lit(1)).alias("n")).where("n > 1")
        found = found.unionByName(members.join(names, "part").select("v", "component"))
        edges = _within_sides(edges, side)


def _with_ends(side: DataFrame, links: DataFrame, leaves: DataFrame, enters: DataFrame) -> DataFrame:
    """``side`` with the vertices that have links on one side only, placed by what they link to or are linked from."""
    ahead = (links.join(leaves.select(F.col("v").alias("dst")), "dst", "left_anti")
             .join(side.where(F.col("side") != BEHIND).select(F.col("v").alias("src")), "src", "left_semi")
             .select(F.col("dst").alias("v"), F.lit(AHEAD).alias("side")))
    behind = (links.join(enters.select(F.col("v").alias("src")), "src", "left_anti")
              .join(side.where(F.col("side") != AHEAD).select(F.col("v").alias("dst")), "dst", "left_semi")
              .select(F.col("src").alias("v"), F.lit(BEHIND).alias("side")))
    return side.unionByName(ahead.unionByName(behind).distinct().join(side, "v", "left_anti"))


def bow_tie(edges: DataFrame) -> DataFrame:
    """``(vertex, component, component_size, region)`` of every endpoint of ``(src, dst)``.

    ``component`` is the smallest vertex of its strongly connected component. The largest
    component is the core (of equals, that of smallest name); ``region`` is ``core``, ``in`` for
    vertices that lead to it, ``out`` for those it leads to, and ``other``. Repeated edges and
    self-loops change nothing.
    """
    vertices = cut_lineage(endpoints(edges, name="v").distinct())
    links = cut_lineage(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    leaves = cut_lineage(links.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("leaves")))
    enters = cut_lineage(links.groupBy(F.col("dst").alias("v")).agg(F.count(F.lit(1)).alias("enters")))
    # Only vertices with links on both sides lie amid paths or on cycles; the others are placed at the end.
    inner = cut_lineage(links.join(enters.select(F.col("v").alias("src")), "src", "left_semi")
                        .join(leaves.select(F.col("v").alias("dst")), "dst", "left_semi").select("src", "dst"))
    # Most link graphs have one large core, and their best linked vertex lies in it.
    none = F.lit(0)
    hub = (leaves.join(enters, "v", "full").select("v", F.least(F.coalesce("leaves", none), F.coalesce("enters", none)).alias("links"))
           .orderBy(F.desc("links"), "v").select("v").limit(1))
    side = sides(inner, hub)
    core = side.where(F.col("side") == BOTH).select("v")
    name = core.agg(F.min("v")).first()[0]
    cyclic = cyclic_components(_within_sides(inner, side)).unionByName(core.withColumn("component", F.lit(name).cast("bigint")))
    labels = cut_lineage(vertices.join(cyclic, "v", "left").select("v", F.coalesce("component", "v").alias("component")))
    sizes = cut_lineage(labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")))
    largest = sizes.orderBy(F.desc("component_size"), "component").first()
    if largest and largest["component"] != name:
        # A single vertex may have links on one side only.
        side = sides(inner if largest["component_size"] > 1 else links, labels.where(F.col("v") == largest["component"]).select("v"))
    side = _with_ends(side, links, leaves, enters)
    core_name = F.lit(largest["component"] if largest else None).cast("bigint")
    region = (F.when(F.col("component") == core_name, "core").when(F.col("side") == BEHIND, "in")
              .when(F.col("side") == AHEAD, "out").otherwise("other"))
    return (labels.join(sizes, "component").join(side, "v", "left")
            .select(F.col("v").alias("vertex"), "component", "component_size", region.alias("region")))
