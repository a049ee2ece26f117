"""Traversals of an undirected graph: shortest paths, hop distances, components.

Each is a loop of distributed joins, one round per hop. Every round's frontier is
checkpointed to the shared checkpoint folder, so plans stay small and a lost
executor only recomputes the current round. On an undirected graph the neighbours of
level L lie in levels L-1, L and L+1, so "not yet visited" is an anti-join against
the two latest levels, never against everything reached so far.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.session import cut_lineage, cut_lineage_counted, cut_lineage_in_place

log = logging.getLogger("runnel.paths")


def undirected(edges: DataFrame, left: str = "citing", right: str = "cited") -> DataFrame:
    """``(src, dst)`` adjacency with both directions, distinct, without self-loops."""
    forward = edges.select(F.col(left).alias("src"), F.col(right).alias("dst"))
    backward = edges.select(F.col(right).alias("src"), F.col(left).alias("dst"))
    return forward.unionByName(backward).where(F.col("src") != F.col("dst")).distinct()


class Adjacency:
    """Edges ready for repeated frontier joins.

    Rows ``(src, dst)`` are checkpointed once, dealt out and sorted by ``src``, and stay
    in place in every join. A vertex whose degree exceeds ``hot_degree`` is a hot key:
    its rows are spread over ``buckets`` salts by a hash of ``dst``, and frontier
    rows at that vertex are repeated once per salt, so no single task holds a
    hub's whole neighbour list. Other vertices use salt 0. The hot ids number at
    most edges / hot_degree.
    """

    def __init__(self, adjacency: DataFrame, hot_degree: int | None = None, buckets: int | None = None):
        spark = adjacency.sparkSession
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = buckets or n
        base, size = cut_lineage_counted(adjacency.select("src", "dst"))
        if hot_degree is None:
            hot_degree = max(10_000, size // (4 * n))
        degrees = base.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
        self.hot = [r["src"] for r in degrees.where(F.col("deg") > hot_degree).select("src").collect()]
        if not self.hot:
            self.df = cut_lineage_in_place(base, "src")
            return
        salt = F.when(F.col("src").isin(self.hot), F.pmod(F.xxhash64("dst"), F.lit(self.buckets))).otherwise(F.lit(0))
        self.df = cut_lineage_in_place(base.select("src", "dst", salt.cast("int").alias("salt")), "src", "salt")

    def step(self, frontier: DataFrame) -> DataFrame:
        """Each frontier row ``(v, ...)`` with every edge that leaves its vertex; rows at hot vertices meet each salt."""
        if not self.hot:
            return frontier.join(self.df, frontier["v"] == self.df["src"])
        salts = F.when(F.col("v").isin(self.hot), F.sequence(F.lit(0), F.lit(self.buckets - 1))).otherwise(F.array(F.lit(0)))
        salted = frontier.withColumn("salt", F.explode(salts))
        return salted.join(self.df, (salted["v"] == self.df["src"]) & (salted["salt"] == self.df["salt"])).drop("salt")


def materialize_adjacency(adjacency, hot_degree: int | None = None) -> Adjacency:
    """Checkpoint the adjacency once (see ``Adjacency``); every round then shuffles
    only the frontier, and the edge list is parsed and de-duplicated once."""
    if isinstance(adjacency, Adjacency):
        return adjacency
    return Adjacency(adjacency, hot_degree)


def _step(frontier: DataFrame, adjacency: Adjacency) -> DataFrame:
    """Neighbours of a frontier ``(source, v)``, one row per (source, neighbour)."""
    return adjacency.step(frontier).select("source", F.col("dst").alias("v")).distinct()


def _step_with_paths(frontier: DataFrame, adjacency: Adjacency, forward: bool) -> DataFrame:
    """``_step`` with the smallest ``path`` from the source to the neighbour, or back to the source unless ``forward``."""
    # All paths to one level have equal length, so the smallest path to a vertex
    # extends the smallest path to one of its predecessors, at either end.
    best = (adjacency.step(frontier).groupBy("source", F.col("dst").alias("v")).agg(F.min("path").alias("path")))
    longer = F.array_append("path", F.col("v")) if forward else F.concat(F.array("v"), "path")
    return best.select("source", "v", longer.alias("path"))


def shortest_paths(adjacency, pairs: DataFrame, max_hops: int = 15, hot_degree: int | None = None) -> DataFrame:
    """``(a, b, linkage_chain, hops)`` for each distinct pair joined within ``max_hops``.

    ``linkage_chain`` lists the vertices from a to b of the lexicographically
    smallest among the shortest paths. Pairs with an absent endpoint, or no path of
    at most ``max_hops`` edges, give no row. The search goes out from both ends, each time
    from those whose frontiers are smaller together, until they meet: two searches of half the
    distance see far fewer vertices than one of the whole. Ends whose pairs are all found
    leave the frontier.
    """
    adjacency = materialize_adjacency(adjacency, hot_degree)
    spark = adjacency.df.sparkSession
    vertices = adjacency.df.select(F.col("src").alias("v")).distinct()
    todo = (pairs.select(F.col("a").cast("bigint").alias("a"), F.col("b").cast("bigint").alias("b"))
            .where(F.col("a") != F.col("b")).distinct()
            .join(vertices.withColumnRenamed("v", "a"), "a", "left_semi")
            .join(vertices.withColumnRenamed("v", "b"), "b", "left_semi"))
    todo = cut_lineage(todo)
    frontier, previous, size = {}, {}, {}
    for end in ("a", "b"):
        frontier[end], size[end] = cut_lineage_counted(todo.select(F.col(end).alias("source")).distinct()
                                                       .select("source", F.col("source").alias("v"), F.array("source").alias("path")))
        previous[end] = frontier[end].limit(0)
    result = spark.createDataFrame([], "a bigint, b bigint, linkage_chain array<bigint>, hops int")
    for hops in range(1, max_hops + 1):
        end = "a" if size["a"] <= size["b"] else "b"
        still_open = frontier[end].join(todo.select(F.col(end).alias("source")).distinct(), "source", "left_semi")
        step, size[end] = cut_lineage_counted(
            _step_with_paths(still_open, adjacency, forward=end == "a")
            .join(frontier[end].select("source", "v"), ["source", "v"], "left_anti")
            .join(previous[end].select("source", "v"), ["source", "v"], "left_anti"))
        if size[end] == 0:
            break
        previous[end], frontier[end] = frontier[end], step
        from_a = todo.join(frontier["a"].withColumnRenamed("source", "a"), "a")
        to_b = frontier["b"].select(F.col("source").alias("b"), "v", F.col("path").alias("rest"))
        chain = F.concat("path", F.slice("rest", F.lit(2), F.size("rest")))
        hit, met = cut_lineage_counted(from_a.join(to_b, ["b", "v"]).groupBy("a", "b").agg(F.min(chain).alias("linkage_chain")))
        log.info("hop %d done", hops)
        if met == 0:
            continue
        result = result.unionByName(hit.select("a", "b", "linkage_chain", F.lit(hops).alias("hops")))
        todo, left = cut_lineage_counted(todo.join(hit, ["a", "b"], "left_anti"))
        if left == 0:
            break
    return result


def shortest_path(adjacency, a: int, b: int, max_hops: int = 15, hot_degree: int | None = None) -> DataFrame:
    """``(linkage_chain, hops)``: one row for a shortest path from a to b, or none."""
    if a == b:
        raise ValueError("shortest path endpoints must differ")
    adjacency = materialize_adjacency(adjacency, hot_degree)
    pair = adjacency.df.sparkSession.createDataFrame([(int(a), int(b))], "a bigint, b bigint")
    return shortest_paths(adjacency, pair, max_hops).select("linkage_chain", "hops")


def hop_distances(adjacency, source: int, max_hops: int = 15, hot_degree: int | None = None,
                  vertices: DataFrame | None = None) -> DataFrame:
    """``(patent, hops)`` for every vertex within ``max_hops`` of ``source``, itself at 0.

    ``vertices`` (a ``patent`` column) decides whether the source exists; without
    it, a vertex whose only edges are self-loops (absent from the adjacency) counts
    as absent.
    """
    adjacency = materialize_adjacency(adjacency, hot_degree)
    spark = adjacency.df.sparkSession
    known = (adjacency.df.select(F.col("src").alias("patent")) if vertices is None
             else vertices.select("patent"))
    start = (known.where(F.col("patent") == F.lit(int(source)))
             .select(F.col("patent").alias("source"), F.col("patent").alias("v")).distinct())
    frontier = cut_lineage(start)
    previous = frontier.limit(0)
    levels = [frontier.select(F.col("v").alias("patent"), F.lit(0).alias("hops"))]
    size = frontier.count()
    for hops in range(1, max_hops + 1):
        if size == 0:
            break
        step = (_step(frontier, adjacency)
                .join(frontier, ["source", "v"], "left_anti")
                .join(previous, ["source", "v"], "left_anti"))
        previous = frontier
        frontier, size = cut_lineage_counted(step)
        levels.append(frontier.select(F.col("v").alias("patent"), F.lit(hops).alias("hops")))
    result = spark.createDataFrame([], "patent bigint, hops int")
    for level in levels:
        result = result.unionByName(level.select("patent", F.col("hops").cast("int").alias("hops")))
    return result


def component_roots(links: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """``(v, root)`` for every vertex with a link to another: the smallest id it reaches.

    Alternates two steps on edges held as (larger, smaller) pairs: first every edge
    moves its smaller end to that end's smallest neighbour, then all smaller
    neighbours of a vertex are tied to the smallest one. Both keep components intact
    and contract paths, so the rounds grow with the log of the graph's size, whatever
    its diameter. The loop ends when a round changes nothing: each vertex is then tied
    to its root alone. A hub is only ever the many-rows side of a join against one
    row per vertex, which adaptive execution can split.
    """
    high, low = F.greatest(left, right).alias("v"), F.least(left, right).alias("root")
    edges = cut_lineage(links.select(high, low).where(F.col("v") != F.col("root")).distinct())
    mark = _edge_mark(edges)
    if not mark[0]:
        return edges
    while True:
        lowest = edges.groupBy(F.col("v").alias("root")).agg(F.min("root").alias("next"))
        edges = cut_lineage(edges.join(lowest, "root", "left")
                            .select("v", F.coalesce("next", "root").alias("root")).distinct())
        lowest = edges.groupBy("v").agg(F.min("root").alias("next"))
        tied = edges.join(lowest, "v").select(F.inline(F.array(
            F.struct("v", F.col("next").alias("root")),
            F.struct(F.col("root").alias("v"), F.col("next").alias("root")))))
        edges = cut_lineage(tied.where(F.col("v") != F.col("root")).distinct())
        before, mark = mark, _edge_mark(edges)
        if mark == before:
            return edges


def _edge_mark(edges: DataFrame) -> tuple:
    """Row count and order-free hash of a distinct edge set, to see whether it changed."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("v", "root"))).first())


def connected_components(adjacency: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(patent, component, component_size)``: component = smallest id in the component."""
    roots = component_roots(adjacency).withColumnRenamed("v", "patent")
    labels = vertices.join(roots, "patent", "left").select(
        "patent", F.coalesce("root", "patent").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("patent", "component", "component_size")
