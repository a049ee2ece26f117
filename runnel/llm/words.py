"""Words of many texts at once, as numpy arrays, for the operators that scan whole texts.

A word is a run of bytes other than the space and the control characters tab to
carriage return. Texts are laid out in one buffer with a line feed before, between
and after them, so no word or line ever spans two texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WHITE_SPACE = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
CHUNK_BYTES = 4 << 20

_IS_SPACE = np.isin(np.arange(256), WHITE_SPACE)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest span seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 20)
            steps = np.full(size, _BASE)
            steps[0] = 1
            back = np.full(size, _INVERSE)
            back[0] = 1
            cls.up, cls.down = np.cumprod(steps), np.cumprod(back)
        return cls.up, cls.down


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit polynomial hash of every span of bytes; equal bytes hash alike anywhere.

    Spans are in rising order and do not overlap. They are hashed block by block, so
    the working memory stays near one megabyte of text unless one span is longer.
    """
    codes = _BYTE_CODES[_LOWER] if fold_case else _BYTE_CODES
    out = np.zeros(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + (1 << 20), "right")))
        lo, hi = int(start[i]), int(end[j - 1])
        up, down = _Powers.upto(hi - lo + 1)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(codes[data[lo:hi]] * up[:hi - lo], out=sums[1:])
        s, e = start[i:j] - lo, end[i:j] - lo
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out)


class Words:
    """The words of a list of texts: ``start`` and ``end`` in ``data``, and ``text``, each
    word's text number. ``first`` holds each text's first word number, then the total."""

    def __init__(self, texts: pa.Array):
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        joined = "\n".join([t or "" for t in texts.to_pylist()])
        self.data = np.frombuffer(b"\n" + joined.encode("utf-8") + b"\n", np.uint8)
        self.offsets = np.concatenate(([1], 1 + np.cumsum(sizes + 1)))
        inside = np.diff(~_IS_SPACE[self.data].astype(bool), prepend=False)
        edges = np.flatnonzero(inside)
        self.start, self.end = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.start, self.offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A hash of every word, with A-Z in lower case."""
        return span_hashes(self.data, self.start, self.end, fold_case=True)

    def char_ends(self) -> np.ndarray:
        """Number of code points before every byte position."""
        return np.concatenate(([0], np.cumsum((self.data & 0xC0) != 0x80, dtype=np.int64)))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per word over each text."""
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[self.first[1:]] - sums[self.first[:-1]]


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch holding at most ``limit`` text bytes, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    i = 0
    while i < len(ends):
        before = ends[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(i, j - i)
        i = j


def measure_texts(docs: DataFrame, measure: Callable[[pa.RecordBatch], dict[str, pa.Array]], columns: str,
                  limit: int = CHUNK_BYTES) -> DataFrame:
    """``docs`` without its text, with the ``columns`` (a DDL list) that ``measure`` derives.

    One pass over the texts without a shuffle, in slices of bounded size. Columns of
    ``docs`` named like a derived one are replaced; all others pass through.
    """
    derived = docs.sparkSession.createDataFrame([], columns).schema
    docs = docs.drop(*derived.names)
    kept = [c for c in docs.columns if c != "text"]
    schema = StructType([docs.schema[c] for c in kept] + derived.fields)

    def run(batches):
        for batch in batches:
            for part in chunks(batch, limit=limit):
                found = {c: part.column(c) for c in kept} | measure(part)
                yield pa.RecordBatch.from_arrays([found[c] for c in schema.names], names=schema.names)

    return docs.mapInArrow(run, schema)


def keep_texts(docs: DataFrame, keep: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, unchanged, for which ``keep`` is true; one pass without a shuffle."""
    def run(batches):
        for batch in batches:
            for part in chunks(batch):
                yield part.filter(pa.array(keep(part), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts, by the CRC-32 of its key as text; false for a null key."""
    crc = F.crc32(F.col(key).cast("string").cast("binary"))
    return F.coalesce(crc % folds == fold, F.lit(False))
