"""Packing documents into training sequences that follow a token mixture.

Each source has a queue of tokenised documents. Every sequence credits each source with
its share of the window, and the source owed most is served next, by deficit round-robin,
until the window is full. What a source is owed or has had too much of carries over to
the next window. Documents are first dealt out in mixed order, since tables often hold one
source after another, and a window can only mix what its partition holds near by.
"""

from __future__ import annotations

from collections import defaultdict, deque
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runnel.llm.tokens import encoding, tokenizer_file
from runnel.sources.tables import read_table

WINDOW = 2048
END_ID = 1
# A served source gives at least this many tokens, unless its document ends.
LEAST_PIECE = 256
# A source with a smaller part of the window gives its documents whole, as far as the
# window reaches: pieces of the least length would lie many windows apart.
SMALL_SHARE = 1 / 256
# Sources without a share of their own weigh this much, so they follow when the others end.
UNNAMED = 1e-9
# Text that one task packs, and what a row takes besides its text.
PARTITION_BYTES, ROW_BYTES = 32 << 20, 256

PIECES = "source string, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class Packer:
    """Fills sequences from source queues that hold all documents of a partition.

    By default a source's share is its part of the tokens held, so that all queues last
    equally long, however many there are.
    """

    def __init__(self, shares: dict[str | None, float] | None, window: int, first_sequence: int):
        self.shares, self.window, self.sequence = shares, window, first_sequence
        self.queues: dict[str | None, deque] = defaultdict(deque)

    def add(self, source: str | None, doc_id, ids: np.ndarray) -> None:
        self.queues[source].append((doc_id, ids, 0))

    def fill(self):
        """Pieces ``(doc_id, source, start, ids, doc_tokens, sequence, offset)`` of all documents.

        The last tokens go to sequences of falling powers of two, which need no padding.
        """
        sources, queues = list(self.queues), list(self.queues.values())
        held = np.array([sum(len(ids) for _, ids, _ in queue) for queue in queues], np.int64)
        queued = int(held.sum())
        share = held / max(queued, 1)
        if self.shares:
            share = np.array([self.shares.get(source, 0.0) for source in sources]) + UNNAMED * share
        # Small sources start at different points of their turn, or the longest documents would all come first.
        turn = np.random.default_rng(self.sequence).random(len(queues)) * [len(queue[0][1]) for queue in queues]
        credit = np.where(share < SMALL_SHARE * share.sum(), -turn, 0.0)
        waiting = np.ones(len(queues), bool)
        while queued:
            size = min(self.window, 1 << (queued.bit_length() - 1))
            # A source that has ended still pays back what it had too much of; then the others share its part.
            part = np.where(waiting | (credit < 0), share, 0.0)
            part /= part.sum()
            credit += part * size
            offset = 0
            while offset < size:
                at = int(np.where(waiting, credit, -np.inf).argmax())
                doc_id, ids, start = queues[at][0]
                least = size if part[at] < SMALL_SHARE else LEAST_PIECE
                take = min(size - offset, len(ids) - start, max(int(credit[at]), least))
                yield doc_id, sources[at], start, ids[start:start + take].tobytes(), len(ids), self.sequence, offset
                offset += take
                credit[at] -= take
                if start + take < len(ids):
                    queues[at][0] = (doc_id, ids, start + take)
                else:
                    queues[at].popleft()
                    waiting[at] = bool(queues[at])
            queued -= size
            self.sequence += 1


def _dealt_out(docs: DataFrame) -> DataFrame:
    """``docs`` in partitions of bounded size that all hold a like mix of rows, in an order that only their content sets.

    Rows are dealt in turn, so no partition gets more of them, whatever repeats. The sort
    mixes what arrives from the input's parts one after another.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    return docs.repartition(max(1, ceil(size / PARTITION_BYTES))).sortWithinPartitions(F.xxhash64("doc_id", "source", "text"))


def pack(docs: DataFrame, definition: str, shares: dict[str | None, float] | None = None, window: int = WINDOW,
         end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document in a sequence: ``doc_id``, ``source``, ``start``,
    ``length`` and ``ids`` (little-endian 32-bit) of the piece, ``doc_tokens``, ``sequence_id``, ``offset``.

    A document is its text's ids and ``end_id``; a null text is that id alone. Every id
    lies in exactly one piece. ``shares`` are the sources' parts of every window, by
    default their parts of the input, so that all queues last equally long; once a queue
    is empty, the others fill the rest, and last the sources that ``shares`` leaves out. Null sources form one source. Repeated rows are
    packed as often as they occur.
    """
    docs = docs.select("doc_id", F.col("source").cast("string"), "text")
    schema = StructType([docs.schema["doc_id"], *docs.sparkSession.createDataFrame([], PIECES).schema.fields])

    def table(found: tuple) -> pa.RecordBatch:
        doc_id, source, start, ids, *rest = map(list, zip(*found))
        columns = [doc_id, source, start, [len(i) // 4 for i in ids], ids, *rest]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, to_arrow_schema(schema))],
                                          names=schema.names)

    def run(batches):
        part, encoder = TaskContext.get().partitionId(), encoding(definition)
        packer = Packer(shares, window, part << 33)
        for batch in batches:
            for doc_id, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                ids = encoder.encode_to_numpy(text or "", allowed_special="all")
                packer.add(source, doc_id, np.append(ids, np.uint32(end_id)))
        yield from map(table, batched(packer.fill(), 4096))

    return _dealt_out(docs).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return pack(docs, tokenizer_file(tokenizer_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
