"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Vectors of length one are projected on random directions and cut into cells; close vectors
tend to share a cell. A query visits its own cell and those next to it, in the order in
which they are expected to hold near vectors, in several tables. Whatever shares a visited
cell is compared exactly.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from runnel.session import cut_lineage
from runnel.sources.tables import read_table

TABLES = 6
DIRECTIONS = 6
CELL_WIDTH = 2.5
PROBES = 24
NEAREST = 5
QUERY_STEP = 50
# Cells are split into this many parts, so that a full one is searched by several tasks.
PARTS = 2
SCAN_PARTS = 64

_KEYED = "key bigint, part int, is_query boolean, vec_id bigint, vector binary"


def probe_order(directions: int, probes: int) -> list[list[int]]:
    """The likeliest neighbouring cells, as ranks of the cell walls to cross, nearest wall first.

    Of the 2M walls around a point, the j-th nearest is expected at a known squared
    distance; a cell's cost is the sum over the walls crossed to reach it. Walls of rank
    j and 2M+1-j lie opposite each other, so no cell needs both.
    """
    m = directions
    near = [j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(1, m + 1)]
    far = [1 - j / (m + 1) + j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(1, m + 1)]
    cells = []
    for crossed in product((0, 1, 2), repeat=m):
        cost = sum((near if c == 1 else far)[i] for i, c in enumerate(crossed) if c)
        cells.append((cost, [i if c == 1 else 2 * m - 1 - i for i, c in enumerate(crossed) if c]))
    return [walls for _, walls in sorted(cells, key=lambda cell: cell[0])[:probes]]


def _cells(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """Keys of the cells each vector visits in one table, its own first."""
    rng = np.random.default_rng([7, table, vectors.shape[1]])
    directions = rng.normal(size=(vectors.shape[1], DIRECTIONS))
    shift, codes = rng.uniform(0, 1, DIRECTIONS), rng.integers(1, 1 << 62, DIRECTIONS)
    length = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    at = vectors / length @ directions / CELL_WIDTH + shift
    cell = np.floor(at)
    own = (cell.astype(np.int64) * codes).sum(axis=1)
    walls = np.argsort(np.concatenate((at - cell, cell + 1 - at), axis=1), axis=1)
    step = np.concatenate((-codes, codes))[walls]
    return np.stack([own + step[:, crossed].sum(axis=1) for crossed in probe_order(DIRECTIONS, probes)], axis=1) + table


def _vectors(column: pa.Array, kind: str) -> np.ndarray:
    """Packed rows of numbers of one kind, as 64-bit floats."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).astype(np.float64)


def _packed(vectors: DataFrame, kind: str) -> DataFrame:
    """``(vec_id, vector)`` of the vectors that take part, their numbers packed as they are stored."""
    def pack(batches):
        for batch in batches:
            rows = np.array(batch.column("embedding").to_pylist(), kind)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([r.tobytes() for r in rows], pa.binary())],
                                             names=["vec_id", "vector"])

    values = F.col("embedding").cast("array<double>")
    sound = (values.isNotNull() & F.col("vec_id").isNotNull()
             & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
             & F.exists(values, lambda x: x != 0))
    vectors = vectors.where(sound).select(F.col("vec_id").cast("bigint").alias("vec_id"), values.alias("embedding"))
    common = (vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first())
    return vectors.where(F.size("embedding") == (common["n"] if common else 0)).mapInArrow(pack, "vec_id bigint, vector binary")


def _keyed(rows: DataFrame, is_query: bool, kind: str) -> DataFrame:
    """One row per vector and visited cell; a query visits every part of a cell."""
    def run(batches):
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                vectors = _vectors(part.column("vector"), kind)
                if not len(vectors):
                    continue
                keys = np.concatenate([_cells(vectors, t, PROBES if is_query else 1) for t in range(TABLES)], axis=1)
                copies = PARTS if is_query else 1
                again = np.repeat(np.arange(len(part)), keys.shape[1] * copies)
                own = part.take(pa.array(again))
                parts = (np.tile(np.arange(PARTS), len(again) // PARTS) if is_query
                         else own.column("vec_id").to_numpy() % PARTS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(keys.ravel(), copies)), pa.array(parts, pa.int32()),
                     pa.array(np.full(len(again), is_query)), own.column("vec_id"), own.column("vector")],
                    names=["key", "part", "is_query", "vec_id", "vector"])

    return rows.mapInArrow(run, _KEYED)


def _compare(k: int, kind: str):
    """The ``k`` nearest rows of each query among those that share its cell part.

    Rows come sorted by cell part with the queries first. Queries of the open part are
    kept; the other rows pass by in batches.
    """
    def near(queries: tuple, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        query_ids, query_vectors = queries
        unit = lambda v: v / np.sqrt(np.einsum("ij,ij->i", v, v))[:, None]
        found = [(np.empty(0, np.int64),) * 2 + (np.empty(0),)]
        for i in range(0, len(query_ids), 512):
            own_ids, own = query_ids[i:i + 512], query_vectors[i:i + 512]
            rough = unit(own) @ unit(vectors).T
            rough[own_ids[:, None] == ids] = -2
            least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -1.5)
            q, v = np.nonzero(rough >= np.maximum(least, -1.5)[:, None] - 1e-9)
            keep = own_ids[q] != ids[v]
            q, v = q[keep], v[keep]
            # Row by row in one fixed order of sums, so equal vectors score exactly alike.
            dot = lambda a, b: np.einsum("ij,ij->i", a, b)
            score = dot(own[q], vectors[v]) / np.sqrt(dot(own[q], own[q]) * dot(vectors[v], vectors[v]))
            found.append((own_ids[q], ids[v], np.clip(score, -1, 1)))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    def run(batches):
        place, queries = None, None
        for batch in batches:
            if not len(batch):
                continue
            keys, parts = batch.column("key").to_numpy(), batch.column("part").to_numpy()
            is_query = batch.column("is_query").to_numpy(zero_copy_only=False)
            ids, vectors = batch.column("vec_id").to_numpy(), _vectors(batch.column("vector"), kind)
            change = (np.diff(keys) != 0) | (np.diff(parts) != 0) | (np.diff(is_query.astype(int)) != 0)
            bounds = [0, *(np.flatnonzero(change) + 1).tolist(), len(keys)]
            for a, b in zip(bounds, bounds[1:]):
                if (keys[a], parts[a]) != place:
                    place, queries = (keys[a], parts[a]), None
                if is_query[a]:
                    own = (ids[a:b], vectors[a:b])
                    queries = own if queries is None else tuple(map(np.concatenate, zip(queries, own)))
                elif queries is not None:
                    yield near(queries, ids[a:b], vectors[a:b])
    return run


def _search(keyed: DataFrame, k: int, kind: str) -> DataFrame:
    """The ``k`` best distinct answers of every query over all cells."""
    found = (keyed.repartition("key", "part").sortWithinPartitions("key", "part", F.desc("is_query"))
             .mapInArrow(_compare(k, kind), "query_id bigint, vec_id bigint, score double").distinct())
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for each ``vec_id`` in ``queries``.

    Ties go to the smaller ``vec_id``; a query is no answer to itself. Vectors that are null,
    zero, hold a null or non-finite number, or differ in length from most take no part.
    Of equal vectors only the first ``k`` + 1 by id can be among the nearest, so only
    those are searched. A query that found fewer than ``k`` is compared with every row, in blocks.
    """
    kind = "f4" if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else "f8"
    packed = _packed(vectors, kind)
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = cut_lineage(packed.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"))
    asked = cut_lineage(packed.join(queries.select("vec_id").distinct(), "vec_id", "left_semi"))
    found = cut_lineage(_search(_keyed(asked, True, kind).unionByName(_keyed(rows, False, kind)), k, kind))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = asked.join(full, "vec_id", "left_anti")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(SCAN_PARTS)).cast("bigint")
    everywhere = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SCAN_PARTS - 1).cast("bigint")))
    scan = [r.select(key.alias("key"), F.lit(0).alias("part"), F.lit(is_query).alias("is_query"), "vec_id", "vector")
            for r, key, is_query in ((short, everywhere, True), (rows, block, False))]
    # Without any such query, the rows need not move.
    rest = [_search(scan[0].unionByName(scan[1]), k, kind)] if not short.isEmpty() else []
    answers = found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi")
    for more in rest:
        answers = answers.unionByName(more)
    return answers.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other vectors of every fiftieth embedding, among all embeddings."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
