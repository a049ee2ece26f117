"""Quality classifier: a factorisation machine over words, structure and metadata.

A text is described by the hashed words it holds and by statistics of its structure
(length, capitals, symbols, repeated words ...), each cut into levels. The machine
gives every feature a weight and a short vector; two features interact by the product
of their vectors. With the identity

    sum over pairs <v_i, v_j> x_i x_j = 1/2 (|sum v_i x_i|^2 - sum |v_i x_i|^2)

a text is scored in time linear in its features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.words import Words, in_fold, keep_texts, measure_texts
from runnel.sources.tables import read_table

WORD_SLOTS = 1 << 14
LEVELS = 16
RANK = 8
MAX_TRAINING_ROWS = 8000
KEEP_FROM = 0.3

FOLDS, HELD_OUT_FOLD = 5, 0


@dataclass
class Machine:
    """Weights of a trained machine; ``edges`` cut each structure statistic into levels."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    edges: np.ndarray

    def features(self, slots: np.ndarray, held: np.ndarray, stats: np.ndarray):
        """Feature numbers and values of all texts, end to end, and where each text starts."""
        levels = np.stack([np.searchsorted(e, s) for e, s in zip(self.edges, stats.T)], axis=1)
        levels += WORD_SLOTS + LEVELS * np.arange(stats.shape[1])
        starts = np.concatenate(([0], np.cumsum(held + stats.shape[1])[:-1])).astype(np.int64)
        ids = np.empty(len(slots) + levels.size, np.int64)
        values = np.ones(len(ids), np.float32)
        of_level = (starts[:, None] + np.arange(stats.shape[1])).ravel()
        of_word = np.ones(len(ids), bool)
        of_word[of_level] = False
        ids[of_level], ids[of_word] = levels.ravel(), slots
        values[of_word] = np.repeat(1 / np.sqrt(np.maximum(held, 1)), held)
        return ids, values, starts

    def raw(self, ids: np.ndarray, values: np.ndarray, starts: np.ndarray):
        """Log-odds of each text, and the vector sums that training needs."""
        scaled = self.vectors[ids] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(np.einsum("ij,ij->i", scaled, scaled), starts)
        linear = np.add.reduceat(self.weights[ids] * values, starts)
        return self.bias + linear + 0.5 * ((sums ** 2).sum(axis=1) - squares), sums, scaled

    def score(self, slots, held, stats) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(*self.features(slots, held, stats))[0], -30, 30)))


def describe(batch: pa.RecordBatch, metadata: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word slots of every text, how many each text has, and its structure statistics."""
    words = Words(batch.column("text"))
    hashes = words.hashes()
    pairs = np.unique((words.text << 14) | (hashes >> np.uint64(50)).astype(np.int64))
    held = np.bincount(pairs >> 14, minlength=len(words.counts))
    n = np.maximum(words.counts, 1)
    size = np.maximum(np.diff(words.offsets) - 1, 1)
    kinds = np.zeros(256, np.int64)
    for i, chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>@^~=_{}[]\\/", b"!?", b".,;:", b"|", b"\n")):
        kinds[list(chars)] = i + 1
    seen = kinds[words.data]
    share = lambda i: np.add.reduceat(seen == i, words.offsets[:-1], dtype=np.int64) / size
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    columns = [np.log1p(words.counts), words.per_text(words.end - words.start) / n, held / n, words.per_text(again) / n,
               *(share(i) for i in range(1, 8))]
    columns += [np.log1p(np.maximum(batch.column(c).cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False), 0))
                for c in metadata]
    return pairs & (WORD_SLOTS - 1), held, np.stack(columns, axis=1)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", metadata: tuple[str, ...] = (),
          max_rows: int = MAX_TRAINING_ROWS, passes: int = 12) -> Machine:
    """A machine learnt from at most ``max_rows`` labelled documents, picked by a hash of their id.

    The features of those documents, not their texts, go to the driver. Without any
    labelled document the machine gives every text the score 0.5.
    """
    picked = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    metadata = list(metadata)
    texts = docs.select("doc_id", "text", *metadata).join(F.broadcast(picked), "doc_id")

    def features(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        slots, held, stats = describe(batch, metadata)
        ends = np.concatenate(([0], np.cumsum(held))).astype(np.int32)
        return {"slots": pa.ListArray.from_arrays(pa.array(ends), pa.array(slots.astype(np.int32))),
                "stats": pa.array(list(stats))}

    rows = (measure_texts(texts, features, "slots array<int>, stats array<double>")
            .select("doc_id", "label", "slots", "stats").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id"))
    if rows.empty:
        width = 11 + len(metadata)
        size = WORD_SLOTS + LEVELS * width
        return Machine(0.0, np.zeros(size, np.float32), np.zeros((size, RANK), np.float32), np.zeros((width, LEVELS - 1)))
    return _fit(rows["slots"].tolist(), np.stack(rows["stats"].tolist()), rows["label"].to_numpy(), passes)


def _fit(slots: list[np.ndarray], stats: np.ndarray, label: np.ndarray, passes: int) -> Machine:
    """Logistic loss by Adagrad over shuffled batches; the same rows give the same machine."""
    batch = int(np.clip(len(label) // 20, 8, 256))
    rng = np.random.default_rng(5)
    size = WORD_SLOTS + LEVELS * stats.shape[1]
    rate = np.clip(label.mean(), 0.01, 0.99)
    machine = Machine(float(np.log(rate / (1 - rate))), np.zeros(size, np.float32),
                      rng.normal(0, 0.02, (size, RANK)).astype(np.float32),
                      np.quantile(stats, np.linspace(0, 1, LEVELS + 1)[1:-1], axis=0).T)
    seen_w, seen_v = np.full(size, 1e-3, np.float32), np.full((size, RANK), 1e-3, np.float32)
    for _ in range(passes):
        order = rng.permutation(len(label))
        for i in range(0, len(order), batch):
            rows = order[i:i + batch]
            held = np.array([len(slots[r]) for r in rows])
            ids, values, starts = machine.features(np.concatenate([slots[r] for r in rows]), held, stats[rows])
            raw, sums, scaled = machine.raw(ids, values, starts)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[rows]) / len(rows)
            lengths = held + stats.shape[1]
            pull = np.repeat(error, lengths) * values
            machine.bias -= 0.5 * float(error.sum())
            touched, at = np.unique(ids, return_inverse=True)
            step_w = np.bincount(at, pull) + 1e-5 * machine.weights[touched]
            change = pull[:, None] * (np.repeat(sums, lengths, axis=0) - scaled)
            step_v = np.stack([np.bincount(at, c) for c in change.T], axis=1) + 1e-5 * machine.vectors[touched]
            seen_w[touched] += step_w ** 2
            seen_v[touched] += step_v ** 2
            machine.weights[touched] -= 0.1 * step_w / np.sqrt(seen_w[touched])
            machine.vectors[touched] -= 0.05 * step_v / np.sqrt(seen_v[touched])
    return machine


def score(docs: DataFrame, machine: Machine, metadata: tuple[str, ...] = (), keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` without its text, with ``score`` (0 to 1) and ``predicted`` (1 from ``keep_from``).

    Null and empty texts are scored by their structure alone; null metadata counts as 0.
    """
    metadata = list(metadata)

    def judge(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = machine.score(*describe(batch, metadata))
        return {"score": pa.array(found.astype(np.float64)), "predicted": pa.array((found >= keep_from).astype(np.int32))}

    return measure_texts(docs, judge, "score double, predicted int")


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that score ``keep_from`` or more by a machine learnt from ``labels``, with all their columns."""
    metadata = ["n_chars"]
    machine = train(docs, labels, metadata=tuple(metadata))
    return keep_texts(docs, lambda batch: machine.score(*describe(batch, metadata)) >= keep_from)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, tables_dir, "labels").where(~in_fold("doc_id", FOLDS, HELD_OUT_FOLD))
    machine = train(docs, labels, metadata=("n_chars",))
    return (score(docs, machine, metadata=("n_chars",))
            .select("doc_id", in_fold("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"), "score", "predicted"))
