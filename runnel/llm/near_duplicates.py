"""SimHash near-duplicates: texts whose fingerprints differ in few bits, grouped.

A fingerprint is cut into more blocks than the bits that may differ, so two close ones
agree in several whole blocks. Fingerprints meet where they share such a set of blocks,
and only there is their distance counted. Links join groups, found as connected components.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.llm.words import _IS_SPACE, _LOWER, Words, measure_texts
from runnel.operators.paths import component_roots
from runnel.session import cut_lineage
from runnel.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
# Blocks that close fingerprints surely share: three blocks hold 27 of the 64 bits, so
# unrelated fingerprints seldom meet, at the price of one row per set of three.
SHARED_BLOCKS = 3
CROWDED = 2048


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(texts)
    out = np.zeros(len(texts), np.uint64)
    if not len(words.start):
        return out
    inside = ~_IS_SPACE[words.data]
    keep = inside.copy()
    keep[1:] |= inside[:-1]  # one space after every word
    buffer = np.where(inside, _LOWER[words.data], np.uint8(0x20))[keep].tobytes()
    start = (np.cumsum(keep) - 1)[words.start]
    end = start + words.end - words.start
    per_text = np.where(words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0)
    owner = np.flatnonzero(per_text)
    begin = np.concatenate(([0], np.cumsum(per_text[owner])))
    head = np.arange(begin[-1]) + np.repeat(words.first[owner] - begin[:-1], per_text[owner])
    tail = np.minimum(head + shingle_words, np.repeat(words.first[owner + 1], per_text[owner])) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(buffer[a:b], 42) for a, b in zip(start[head].tolist(), end[tail].tolist())),
                         np.uint64, begin[-1])
    for text, lo, hi in zip(owner.tolist(), begin[:-1].tolist(), begin[1:].tolist()):
        votes = sum(_bit_counts(hashes[i:min(i + (1 << 16), hi)]) for i in range(lo, hi, 1 << 16))
        out[text] = np.packbits(2 * votes > hi - lo, bitorder="little").view(np.uint64)[0]
    return out


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without its text, with ``fingerprint``, the SimHash of its word shingles as a bigint.

    Texts of fewer words form one shingle; a null text or one without words gets 0.
    """
    return measure_texts(docs, lambda batch: {"fingerprint": pa.array(
        _fingerprints(batch.column("text"), shingle_words).view(np.int64))}, "fingerprint bigint")


def _block_sets(max_bits: int, shared: int) -> list[int]:
    """Bit masks of every set of ``shared`` blocks, as signed 64-bit integers."""
    edges = np.linspace(0, 64, max_bits + shared + 1).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _tie(prints: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links that join every group of close fingerprints in one block, one per fingerprint reached."""
    left, right, rest = [], [], np.unique(prints.view(np.uint64))
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            close = np.bitwise_count(rest ^ at) <= max_bits
            if close.any():
                found = rest[close]
                left += [at] * len(found)
                right += list(found)
                queue += list(found)
                rest = rest[~close]
    return left, right


def _meet(max_bits: int, crowded: int):
    """Ties fingerprints within each run of equal block keys; the input is sorted by key.

    A run of more than ``crowded`` fingerprints is not compared here: its members come
    out without a partner, for ``_crowded_links``. Memory stays at one batch and one run.
    """
    def tied(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        bounds = np.flatnonzero(np.diff(keys, prepend=~keys[:1], append=~keys[-1:]))
        left, right, alone = [], [], [np.empty(0, np.int64)]
        several = np.flatnonzero(np.diff(bounds) > 1)
        for lo, hi in zip(bounds[several].tolist(), bounds[several + 1].tolist()):
            if hi - lo > crowded:
                alone.append(prints[lo:hi])
            else:
                a, b = _tie(prints[lo:hi], max_bits)
                left += a
                right += b
        return _links(left, right, np.concatenate(alone))

    def run(batches):
        keys = prints = np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy()))
            if len(keys):
                open_run = int(np.searchsorted(keys, keys[-1]))
                yield tied(keys[:open_run], prints[:open_run])
                keys, prints = keys[open_run:], prints[open_run:]
                # Of a crowded run that goes on, one row more than the limit tells the rest.
                yield _links([], [], prints[crowded + 1:])
                keys, prints = keys[:crowded + 1], prints[:crowded + 1]
        yield tied(keys, prints)
    return run


def _links(left: list, right: list, alone: np.ndarray) -> pa.RecordBatch:
    a = np.concatenate((np.array(left, np.uint64).view(np.int64), alone))
    b = pa.concat_arrays([pa.array(np.array(right, np.uint64).view(np.int64)), pa.nulls(len(alone), pa.int64())])
    return pa.RecordBatch.from_arrays([pa.array(a), b], names=["a", "b"])


def _crowded_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints too many to compare with each other, without pairing them.

    Two fingerprints within d bits share a value within half of d of both. Each one
    names all such values, and those naming the same value are tied to its smallest
    near one. The rows grow with the fingerprints alone, and no value has more than
    a fixed number of them around it.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    masks = np.array([sum(1 << b for b in bits) for n in range(far + 1) for bits in combinations(range(64), n)], np.uint64)
    inner = np.arange(len(masks)) < sum(comb(64, n) for n in range(near + 1))

    def name_all(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for i in range(0, len(prints), 64):
                part = prints[i:i + 64]
                yield pa.RecordBatch.from_pydict({
                    "shared": (part[:, None] ^ masks.view(np.int64)).ravel(),
                    "a": np.repeat(part, len(masks)), "inner": np.tile(inner, len(part))})

    anchor = F.min(F.when(F.col("inner"), F.col("a"))).over(Window.partitionBy("shared"))
    return (prints.mapInArrow(name_all, "shared bigint, a bigint, inner boolean")
            .select("a", anchor.alias("b")).where(F.col("a") != F.col("b")).distinct())


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, shared: int = SHARED_BLOCKS,
                crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` of each other.

    Not every close pair is listed, but any two are joined by links.
    """
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
            for i, mask in enumerate(_block_sets(max_bits, shared))]
    blocks = prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
    found = cut_lineage(blocks.repartition("key").sortWithinPartitions("key")
                        .mapInArrow(_meet(max_bits, crowded), "a bigint, b bigint").distinct())
    rest = found.where(F.col("b").isNull()).select("a")
    return found.where(F.col("b").isNotNull()).unionByName(_crowded_links(rest, max_bits))


def _with_first(docs: DataFrame, name: str, value: Column, shingle_words: int, max_bits: int) -> DataFrame:
    """``docs`` without its text, with ``fingerprint`` and ``name``, the smallest ``value`` in each row's group.

    Copies share one fingerprint and are compared once.
    """
    prints = cut_lineage(fingerprints(docs.drop(name), shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min(value).alias("first"))
    roots = component_roots(close_links(distinct.select("fingerprint"), max_bits), "a", "b")
    groups = cut_lineage(distinct.join(roots.withColumnRenamed("v", "fingerprint"), "fingerprint", "left")
                         .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    named = groups.groupBy("root").agg(F.min("first").alias(name))
    return prints.join(groups.select("fingerprint", "root").join(named, "root").drop("root"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without its text, with ``fingerprint`` and ``component_id``.

    Two documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself included.
    Texts without words share the fingerprint 0 and so one group. Rows with a null id
    join groups but never name one.
    """
    return _with_first(docs, "component_id", F.col("doc_id"), shingle_words, max_bits)


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns: that of smallest ``doc_id``.

    Rows are told apart by id and text, so an id on several texts loses none of them to
    another's group; rows without an id come last. Of rows equal in both, one stays. The few
    rows that go are joined, not the many that stay.
    """
    text_hash = F.xxhash64("text")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    groups = cut_lineage(_with_first(docs.select("doc_id", "text", text_hash.alias("text_hash")), "first", own, shingle_words, max_bits)
                         .select("doc_id", "text_hash", (own == F.col("first")).alias("stays")))

    def among(rows: DataFrame, how: str, keys: DataFrame) -> DataFrame:
        return rows.join(keys, rows["doc_id"].eqNullSafe(keys["doc_id"]) & (text_hash == keys["text_hash"]), how)

    kept = among(docs, "left_anti", groups.where("not stays").select("doc_id", "text_hash").distinct())
    repeated = groups.where("stays").groupBy("doc_id", "text_hash").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return among(kept, "left_anti", repeated).unionByName(among(kept, "left_semi", repeated).dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                                        "component_id")
