"""Scoring texts by a bigram model with deleted interpolation.

The probability of a token mixes its maximum-likelihood estimate after the word before it
with a smoothed estimate of the word alone. How far the first is trusted depends on how
often the context was seen: each frequency bucket has its own weight, learnt by
expectation-maximisation on counts from which the judged token itself was deleted.

The counts never meet in one place. Every chunk of documents asks for the counts of its
own distinct n-grams, packed as sorted 64-bit hashes and split by their leading bits. The
task that holds one such range adds up what all chunks bring and answers each in order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runnel.llm.words import Words, in_fold, mix
from runnel.session import shared_dir
from runnel.sources.tables import read_table

ROWS_PER_CHUNK_BITS = 11
RANGE_BYTES = 24 << 20
RATIO_STEPS = 8

FOLDS, HELD_OUT_FOLD = 5, 1

_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_END, _START = np.uint64(1), np.uint64(2)


class Grams:
    """Tokens of a chunk of texts, its words and one end each, as numbers of distinct n-grams."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        self.lengths = words.counts + 1
        self.last = np.cumsum(self.lengths) - 1
        tokens = np.full(int(self.lengths.sum()), _END)
        is_word = np.ones(len(tokens), bool)
        is_word[self.last] = False
        tokens[is_word] = words.hashes()
        before = np.roll(tokens, 1)
        before[self.last - self.lengths + 1] = _START
        self.keys, self.of = zip(*(np.unique(k, return_inverse=True) for k in (tokens, mix(before * _STEP + tokens))))
        self.context = np.roll(self.of[0], 1)  # the token before; texts' first tokens are set apart
        self.first = self.last - self.lengths + 1

    def taught(self, order: int, learn: np.ndarray) -> np.ndarray:
        """How often the texts to learn from hold each distinct n-gram."""
        return np.bincount(self.of[order], np.repeat(learn, self.lengths), len(self.keys[order])).astype(np.uint32)


@dataclass
class Model:
    """Totals of the training texts, and how far each context bucket trusts the pair estimate."""

    tokens: int
    types: int
    texts: int
    weights: np.ndarray

    def alone(self, count: np.ndarray) -> np.ndarray:
        return (count + 0.5) / (self.tokens + 0.5 * (self.types + 1))


def _packed(docs: DataFrame, learn: Column, path: str) -> DataFrame:
    """The documents in chunks, one row each: ``(chunk, size, taught, rows)``, written to ``path``.

    ``rows`` holds a run of rows of one input partition, compressed, with ``learn`` as last
    column. Every later pass reads this table, so all agree on what a chunk holds.
    """
    def pack(chunk: int, rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table.combine_chunks())
        taught = int(np.count_nonzero(table.column(table.num_columns - 1).to_numpy()))
        return pa.RecordBatch.from_pydict({"chunk": [chunk], "size": [table.nbytes], "taught": [taught],
                                           "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    def run(batches):
        chunk, rows = None, []
        for batch in batches:
            numbers, batch = batch.column(0).to_numpy(), batch.select(range(1, batch.num_columns))
            bounds = np.flatnonzero(np.diff(numbers, prepend=-1, append=-1)).tolist()
            for a, b in zip(bounds, bounds[1:]):
                if rows and numbers[a] != chunk:
                    yield pack(chunk, rows)
                    rows = []
                chunk = int(numbers[a])
                rows.append(batch.slice(a, b - a))
        if rows:
            yield pack(chunk, rows)

    number = F.shiftright(F.monotonically_increasing_id(), ROWS_PER_CHUNK_BITS)
    (docs.select(number, "*", learn).mapInArrow(run, "chunk bigint, size bigint, taught bigint, rows binary")
     .write.option("compression", "none").parquet(path))
    return docs.sparkSession.read.parquet(path)


def _unpacked(rows: bytes) -> tuple[pa.Table, pa.Array, np.ndarray]:
    """A chunk's rows, their texts, and which of them to learn from."""
    table = pa.ipc.open_stream(rows).read_all().combine_chunks()
    texts = table.column("text").combine_chunks()
    return table, texts, table.column(table.num_columns - 1).to_numpy()


def _requests(range_bits: int):
    """For every chunk, order and key range: the chunk's distinct n-grams and their training counts."""
    def run(batches):
        for batch in batches:
            for chunk, rows in zip(*(c.to_pylist() for c in batch.columns)):
                _, texts, learn = _unpacked(rows)
                grams, found = Grams(texts), []
                for order, keys in enumerate(grams.keys):
                    counts = grams.taught(order, learn)
                    ranges = (keys >> np.uint64(64 - range_bits)).astype(np.int64) if range_bits else np.zeros(len(keys), np.int64)
                    bounds = np.flatnonzero(np.diff(ranges, prepend=-1, append=-1))
                    found += [(order, int(ranges[a]), chunk, _shortened(keys[a:b]), _narrowed(counts[a:b]))
                              for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["n", "part", "chunk", "keys", "counts"])
    return run


def _narrowed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, in as few bytes each as the largest needs; the first byte tells how many."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _widened(data: bytes) -> np.ndarray:
    held = np.frombuffer(data, np.uint8, offset=1).reshape(-1, data[0])
    out = np.zeros((len(held), 8), np.uint8)
    out[:, :data[0]] = held
    return out.view("<u8").ravel()


def _shortened(keys: np.ndarray) -> bytes:
    """Rising keys as the first one and the gaps between them, which need fewer bytes."""
    return keys[:1].tobytes() + (_narrowed(np.diff(keys)) if len(keys) > 1 else b"")


def _restored(data: bytes) -> np.ndarray:
    first = np.frombuffer(data, np.uint64, 1)
    return np.cumsum(np.concatenate((first, _widened(data[8:]))), dtype=np.uint64) if len(data) > 8 else first


def _answer(table: pa.Table) -> pa.Table:
    """Total training counts of one key range, for each chunk in the order of its own keys."""
    asked = [_restored(b) for b in table.column("keys").to_pylist()]
    keys, at = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.concatenate([_widened(b) for b in table.column("counts").to_pylist()])
    totals = np.bincount(at, counts, len(keys)).astype(np.int64)
    answers = [_narrowed(totals[a]) for a in np.split(at, np.cumsum([len(a) for a in asked])[:-1])]
    once = np.zeros(len(asked), np.int64)
    once[0] = 1  # range totals ride on one of its rows
    return pa.table({"n": table.column("n"), "part": table.column("part"), "chunk": table.column("chunk"),
                     "totals": pa.array(answers, pa.binary()), "tokens": once * totals.sum(), "types": once * (totals > 0).sum()})


def _counts(grams: Grams, answers: pa.Table) -> list[np.ndarray]:
    """The corpus counts of a chunk's distinct n-grams of each order."""
    found = answers.select(["n", "part", "totals"]).sort_by([("n", "ascending"), ("part", "ascending")])
    of_order = found.column("n").to_numpy()
    blobs = found.column("totals").to_pylist()
    counts = [np.concatenate([_widened(b) for b, n in zip(blobs, of_order) if n == order]).astype(np.int64) for order in range(2)]
    if [len(c) for c in counts] != [len(k) for k in grams.keys]:
        raise RuntimeError("the documents changed while they were being scored")
    return counts


def _bucket(context_count: np.ndarray) -> np.ndarray:
    return np.frexp(context_count.astype(np.float64))[1]  # doubles in size from bucket to bucket


def _estimates(grams: Grams, counts: list[np.ndarray], texts: int):
    """Per token: count of the word, of the pair, and of the context."""
    word, pair = counts[0][grams.of[0]], counts[1][grams.of[1]]
    context = counts[0][grams.context]
    context[grams.first] = texts
    return word, pair, context


def fit(docs: DataFrame, learn: Column) -> tuple[Model, DataFrame, DataFrame]:
    """A model of the documents for which ``learn`` holds; the chunks of ``docs``, and the model's counts for each.

    The number of key ranges grows with the input, so each fits one task at any size.
    """
    spark = docs.sparkSession
    path = shared_dir(spark, "ngram-counts")
    chunks = _packed(docs, learn, f"{path}/chunks")
    size, texts = chunks.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("taught"), F.lit(0))).first()
    range_bits = max(0, int(np.ceil(np.log2(max(size, 1) / RANGE_BYTES))))
    (chunks.select("chunk", "rows").mapInArrow(_requests(range_bits), "n bigint, part bigint, chunk bigint, keys binary, counts binary")
     .groupBy("n", "part").applyInArrow(_answer, "n bigint, part bigint, chunk bigint, totals binary, tokens bigint, types bigint")
     .write.parquet(f"{path}/answers"))
    answers = spark.read.parquet(f"{path}/answers")
    tokens, types = answers.where("n = 0").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    model = Model(tokens, types, texts, np.zeros(64))

    def histogram(key, rows: pa.Table, found: pa.Table) -> pa.Table:
        """Deleted estimates of the training tokens: how much likelier a token is after its context."""
        _, own, learnt = _unpacked(rows.column("rows")[0].as_py())
        grams = Grams(own)
        word, pair, context = _estimates(grams, _counts(grams, found), texts)
        use = np.repeat(learnt, grams.lengths) & (context > 1)
        word, pair, context = word[use] - 1, pair[use] - 1, context[use] - 1
        ratio = pair / context / model.alone(word)
        level = np.where(pair > 0, np.round(RATIO_STEPS * np.log2(np.maximum(ratio, 1e-30))), -10_000).astype(np.int64)
        cells, n = np.unique(_bucket(context) * 100_000 + level + 50_000, return_counts=True)
        return pa.table({"bucket": cells // 100_000, "level": cells % 100_000 - 50_000, "n": n})

    cells = (_by_chunk(chunks, answers)
             .applyInArrow(histogram, "bucket bigint, level bigint, n bigint")
             .groupBy("bucket", "level").agg(F.sum("n").alias("n")).toPandas())
    for bucket, own in cells.groupby("bucket"):
        ratio = np.where(own["level"] > -10_000, 2.0 ** (own["level"] / RATIO_STEPS), 0.0)
        weight = 0.5
        for _ in range(100):
            weight = float(np.average(weight * ratio / (weight * ratio + 1 - weight), weights=own["n"]))
            weight = min(max(weight, 1e-6), 1 - 1e-6)
        model.weights[bucket] = weight
    # Without its judged token, a context may fall into the bucket below and leave its own without a weight.
    for bucket in range(2, len(model.weights)):
        model.weights[bucket] = model.weights[bucket] or model.weights[bucket - 1]
    return model, chunks, answers


def _by_chunk(chunks: DataFrame, answers: DataFrame):
    return (chunks.select("chunk", "rows").groupBy("chunk")
            .cogroup(answers.select("chunk", "n", "part", "totals").groupBy("chunk")))


def score(docs: DataFrame, learn: Column) -> DataFrame:
    """``docs`` without its text, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    A text's tokens are its words, with A-Z in lower case, and one end; a null text has
    only the end. ``score`` is the log10 probability of the text, ``base_score`` that by
    smoothed word counts alone, ``n_known`` how many tokens the training texts hold.
    Without training texts both scores are those of a model that knows no word.
    """
    columns = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    derived = docs.sparkSession.createDataFrame([], columns).schema
    docs = docs.drop(*derived.names)
    kept = {c: place for place, c in enumerate(docs.columns) if c != "text"}
    model, chunks, answers = fit(docs, learn)

    def judge(key, rows: pa.Table, found: pa.Table) -> pa.Table:
        table, own, _ = _unpacked(rows.column("rows")[0].as_py())
        grams = Grams(own)
        word, pair, context = _estimates(grams, _counts(grams, found), model.texts)
        base, weight = model.alone(word), model.weights[_bucket(context)]
        mixed = weight * pair / np.maximum(context, 1) + (1 - weight) * base
        total = lambda values: np.add.reduceat(values, grams.first)
        found = {"n_tokens": grams.lengths, "n_known": total((word > 0).astype(np.int64)),
                 "train_tokens": np.full(len(own), model.tokens, np.int64), "base_score": total(np.log10(base)),
                 "score": total(np.log10(mixed))}
        return pa.table({c: table.column(place) for c, place in kept.items()} | found)

    return (_by_chunk(chunks, answers)
            .applyInArrow(judge, StructType([docs.schema[c] for c in kept] + derived.fields)))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the documents outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", FOLDS, HELD_OUT_FOLD)
    return score(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                         "base_score", "score")
