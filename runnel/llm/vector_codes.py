"""Compressing vectors into short codes: every part of a vector is replaced by its nearest codebook entry.

The nearest entry is found by slicing and intersecting. Per dimension the entries'
coordinates are sorted, and a 64-bit mask for each place tells which entries lie before
it. A first guess gives a radius that no nearer entry can leave; the two masks at its ends
give the entries inside it along one dimension, and the AND over all dimensions leaves a few
candidates, which are then compared exactly. All arithmetic is on whole numbers, so codes
and codebooks don't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runnel.session import cut_lineage, cut_lineage_counted
from runnel.sources.tables import read_table

PARTS = 16
ENTRIES = 64  # one bit of a mask each
ROUNDS = 2
SCALE = 256
# Squared distances of scaled components up to this size fit 64 bits in any number of dimensions in use.
LARGEST = 1 << 26
BROADCAST_LABELS = 50_000

_FOUND = "codes binary, error bigint"


class Codebook:
    """The entries of one part, ready to find the nearest of many points."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, axis=0)
        bits = np.uint64(1) << self.order.astype(np.uint64)
        self.before = np.concatenate((np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)))

    def _distance(self, points: np.ndarray, at: np.ndarray) -> np.ndarray:
        return ((points - self.entries[at]) ** 2).sum(axis=1)

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """A mask for every point of all entries that may be nearest to it, the nearest among them."""
        dims = range(points.shape[1])
        last = len(self.entries) - 1
        guesses = [self.order[np.minimum(np.searchsorted(self.sorted[:, d], points[:, d]), last), d] for d in dims]
        radius = np.ceil(np.sqrt(np.min([self._distance(points, guess) for guess in guesses], axis=0))).astype(np.int64)
        mask = np.full(len(points), ~np.uint64(0))
        for d in dims:
            low = np.searchsorted(self.sorted[:, d], points[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], points[:, d] + radius, "right")
            mask &= self.before[high, d] ^ self.before[low, d]
        return mask

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each point's nearest entry, the lower one of equals, and its squared distance."""
        entry, error = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        mask, left = self.candidates(points), np.arange(len(points))
        while len(left):
            at = np.bitwise_count((mask & -mask) - np.uint64(1)).astype(np.int64)  # the lowest entry not yet compared
            distance = self._distance(points[left], at)
            nearer = distance < error[left]
            entry[left[nearer]], error[left[nearer]] = at[nearer], distance[nearer]
            mask &= mask - np.uint64(1)
            left, mask = left[mask != 0], mask[mask != 0]
        return entry, error


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is complete and finite, and as long as most of these vectors."""
    values = F.col(column)
    sound = vectors.where(values.isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))))
    common = sound.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return sound.where(F.size(column) == (common["n"] if common else 0))


def _scaled(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as whole numbers, cut into parts: rows x parts x dimensions."""
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // SCALE} of zero")
    return values.astype(np.int64).reshape(len(column), parts, -1)


def _sums(books: list[Codebook], column: str):
    """Per task: how many parts each entry is nearest to, and their sum in every dimension."""
    shape = (len(books), *books[0].entries.shape)

    def run(batches):
        total, count = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            points = _scaled(batch.column(column), len(books))
            for p, book in enumerate(books):
                entry, _ = book.nearest(points[:, p])
                np.add.at(total[p], entry, points[:, p])
                count[p] += np.bincount(entry, minlength=shape[1])[:, None]
        place = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"place": place, "total": total.ravel()[place], "n": count.ravel()[place]})
    return run


def learn(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, key: str = "vec_id",
          column: str = "embedding") -> list[Codebook]:
    """Codebooks of ``usable`` vectors, one for each part.

    They start from the vectors of smallest ``key``. Every round moves each entry to the
    rounded-down mean of the parts nearest to it; entries nearest to none stay. Only sums
    per entry leave the tasks. Without vectors there is no codebook.
    """
    if not 0 < entries <= ENTRIES:
        raise ValueError(f"a codebook has 1 to {ENTRIES} entries")
    first = vectors.select(key, column).orderBy(F.col(key).asc_nulls_last(), column).limit(entries).collect()
    if not first:
        return []
    if len(first[0][column]) % parts:
        raise ValueError(f"vectors of {len(first[0][column])} components don't have {parts} equal parts")
    seeds = _scaled(pa.array([row[column] for row in first], pa.list_(pa.float64())), parts)
    books = [Codebook(seeds[:, p]) for p in range(parts)]
    for _ in range(rounds):
        means = np.stack([book.entries for book in books])
        found = (vectors.select(column).mapInArrow(_sums(books, column), "place bigint, total bigint, n bigint")
                 .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
        for place, total, n in found:
            means.ravel()[place] = total // n
        books = [Codebook(entries) for entries in means]
    return books


def encode(vectors: DataFrame, books: list[Codebook], column: str = "embedding") -> DataFrame:
    """``vectors`` without the vector, with ``codes``, one byte for each part, and ``error``.

    ``error`` is the squared distance, in scaled whole numbers, between the vector and what its
    codes stand for. The vectors must be ``usable``. Other columns of these names are replaced.
    """
    rest = [c for c in vectors.columns if c not in (column, "codes", "error")]
    schema = StructType([vectors.schema[c] for c in rest]
                        + vectors.sparkSession.createDataFrame([], _FOUND).schema.fields)
    if not books:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches):
        for batch in batches:
            points = _scaled(batch.column(column), len(books))
            entry, error = zip(*(book.nearest(points[:, p]) for p, book in enumerate(books)))
            codes = np.stack(entry, axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(sum(error))],
                names=schema.names)

    return vectors.select(*rest, column).mapInArrow(run, schema)


def decode(coded: DataFrame, books: list[Codebook], column: str = "embedding") -> DataFrame:
    """``coded`` with the vector that its ``codes`` stand for."""
    rest = [c for c in coded.columns if c != column]
    schema = StructType([coded.schema[c] for c in rest]
                        + coded.sparkSession.createDataFrame([], f"`{column}` array<double>").schema.fields)

    def run(batches):
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(len(batch), -1)
            values = np.concatenate([book.entries[codes[:, p]] for p, book in enumerate(books)], axis=1) / SCALE
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(list(values), pa.list_(pa.float64()))],
                                             names=schema.names)

    return coded.select(*rest).mapInArrow(run, schema) if books else coded.sparkSession.createDataFrame([], schema)


def fingerprint(books: list[Codebook]) -> str:
    """SHA-256 of all entries' components as text, by part, entry and dimension."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.entries.ravel()).encode()).hexdigest()


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the error summed over all rows of the same ``label``; null is a label."""
    coded = cut_lineage(coded.drop("label_error"))
    sums, n = cut_lineage_counted(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    if n <= BROADCAST_LABELS:
        sums = F.broadcast(sums)
    return coded.join(sums, coded["label"].eqNullSafe(sums["_label"])).drop("_label")


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings of its label."""
    vectors = usable(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    books = learn(vectors)
    return with_label_error(encode(vectors, books)).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(fingerprint(books)).alias("codebooks_sha256"))
