"""SentencePiece encoding that knows where every piece lies in the source text, and decoding.

A text is normalised by the model's own compiled character map: at every place the longest
matching rule replaces its bytes. Each normalised byte remembers the source byte it came
from, so the pieces of the normalised text project back to exact spans of the original.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runnel.llm.words import measure_texts
from runnel.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
CACHED_CHARACTERS = 1_500_000
CHUNK_BYTES = 1 << 20

ENCODED = "ids array<int>, starts array<int>, ends array<int>"

_PARTS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall


class Model(NamedTuple):
    """What tasks need of a model file: its rules for characters, and the rest without them."""

    rules: bytes
    add_prefix: bool
    trim: bool
    own_symbols: tuple[str, ...]
    cut_at_spaces: bool
    file: bytes
    plain: bytes


def read_model(tokenizer_dir: str | None = None, name: str = MODEL) -> Model:
    """A model file, read once by the driver and sent along with the tasks."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return parse_model(f.read())


def parse_model(file: bytes) -> Model:
    """Separates a model's normalisation from its pieces."""
    from sentencepiece import sentencepiece_model_pb2 as formats  # only here, so tasks don't need it
    proto = formats.ModelProto.FromString(file)
    if proto.trainer_spec.treat_whitespace_as_suffix or not proto.normalizer_spec.escape_whitespaces:
        raise ValueError("only models that write a space at the start of a piece are supported")
    own = tuple(p.piece for p in proto.pieces if p.type == p.USER_DEFINED)
    # Where no piece goes on after a space, words never merge and can be encoded one by one.
    cut = not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces)
    spec = proto.normalizer_spec
    rules, add_prefix, trim = spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces
    spec.Clear()
    spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = "identity", False, False, False
    return Model(rules, add_prefix, trim, own, cut, file, proto.SerializeToString())


class CharacterMap:
    """A compiled character map: a trie over bytes whose leaves name replacement strings.

    The map starts with the trie's size in bytes. A trie node is 32 bits: the lowest 8 hold its
    byte, bit 8 tells that a rule ends here, and bits 10 to 30 hold the offset of its
    children (in steps of 256 if bit 9 is set). A leaf's lower 31 bits are the place of its replacement.
    """

    def __init__(self, rules: bytes):
        size = int.from_bytes(rules[:4], "little")
        self.nodes = np.frombuffer(rules[4:4 + size], "<u4").tolist()
        self.strings = rules[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement by the longest rule that matches from ``at`` on, and the bytes it replaces."""
        found, node = None, self._children(0, self.nodes[0])
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self.nodes[node]
            if unit & 0x800000FF != data[end]:
                break
            node = self._children(node, unit)
            if unit >> 8 & 1:
                found = self.nodes[node] & 0x7FFFFFFF, end + 1 - at
        if found is None:
            return None
        return self.strings[found[0]:self.strings.index(b"\0", found[0])], found[1]

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << (8 if unit >> 9 & 1 else 0))


class Normaliser:
    """Normalises texts by a model's rules; every normalised byte keeps its source byte."""

    def __init__(self, model: Model):
        self.model = model
        self.rules = CharacterMap(model.rules) if model.rules else None
        own = sorted((s.encode() for s in model.own_symbols), key=len, reverse=True)
        self.own_symbol = re.compile(b"|".join(map(re.escape, own))).match if own else None

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes, and its end, the place in the source's UTF-8."""
        if not text:
            return "", np.zeros(1, np.int64)
        if self.rules or self.own_symbol or self.model.trim:
            return self._by_rule(text.encode())
        data = np.frombuffer(text.encode(), np.uint8)
        sources = np.repeat(np.arange(len(data)), np.where(data == 0x20, 3, 1))
        prefix = SPACE if self.model.add_prefix else ""
        return prefix + text.replace(" ", SPACE), np.concatenate((np.zeros(3 * len(prefix), np.int64), sources, [len(data)]))

    def _step(self, data: bytes, at: int) -> tuple[bytes, int]:
        """What stands for the source from ``at`` on, and how many bytes it takes."""
        if self.own_symbol and (own := self.own_symbol(data, at)):
            return own[0], len(own[0])
        if self.rules and (found := self.rules.longest(data, at)):
            return found
        lead = data[at]
        size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return data[at:at + size], size

    def _by_rule(self, data: bytes) -> tuple[str, np.ndarray]:
        space, trim = SPACE.encode(), self.model.trim
        out, sources, at, after_space = [], [], 0, trim
        while at < len(data):
            new, size = self._step(data, at)
            if after_space:
                new = new.lstrip(b" ")
            if new:
                if not out and self.model.add_prefix:
                    out, sources = [space], [at] * 3
                after_space = trim and new.endswith(b" ")
                new = new.replace(b" ", space)
                out.append(new)
                sources += [at] * len(new)
            at += size
        joined, end = b"".join(out), len(data)
        while trim and joined.endswith(space):
            joined = joined[:-3]
            end = sources[len(joined)]
        return joined.decode(), np.array([*sources[:len(joined)], end], np.int64)


class Encoder:
    """Encodes texts piece by piece; words seen before are looked up, in a memory of bounded size."""

    def __init__(self, model: Model):
        self.normalise, self.cut = Normaliser(model), model.cut_at_spaces
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model.plain)
        self.sizes = np.array([1 if self.pieces.is_byte(i) else len(self.pieces.id_to_piece(i).encode())
                               for i in range(self.pieces.vocab_size())])
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _learn(self, parts: set[str]) -> None:
        if self.held > CACHED_CHARACTERS:
            self.known.clear()
            self.held = 0
        new = [p for p in parts if p not in self.known]
        self.held += sum(map(len, new))
        unknown = self.pieces.unk_id()
        for part, ids in zip(new, self.pieces.encode(new)):
            sizes = self.sizes[ids]
            if unknown in ids:  # its size is that of what it stands for
                texts = self.pieces.encode(part, out_type=str)
                sizes = [len(t.encode()) if i == unknown else size for i, t, size in zip(ids, texts, sizes)]
            self.known[part] = np.array([ids, sizes], np.int32).T.tobytes()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """Ids of every text with the end id last, and where each piece starts and ends in the text's UTF-8."""
        normalised = [self.normalise(text) for text in texts]
        parts = [_PARTS(text) if self.cut else [text] if text else [] for text, _ in normalised]
        self._learn({p for own in parts for p in own})
        end_id, found = self.pieces.eos_id(), ([], [], [])
        for own, (_, sources) in zip(parts, normalised):
            ids, sizes = np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32).reshape(-1, 2).T
            ends = np.cumsum(np.append(sizes, 0))
            for out, values in zip(found, (np.append(ids, end_id), sources[ends - np.append(sizes, 0)], sources[ends])):
                out.append(values)
        return found


@lru_cache(maxsize=1)
def _encoder(model: Model) -> Encoder:
    return Encoder(model)


@lru_cache(maxsize=1)
def _decoder(file: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=file)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(arrays), pa.int32()))


def encode(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without its text, with the ``ids`` of its pieces and an end id, and where they lie.

    Piece i stands for the bytes ``starts[i]`` to before ``ends[i]`` of the text in UTF-8. What a
    model adds itself, such as a space in front, takes no bytes. A null text is empty: only the end id.
    """
    def measure(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = _encoder(model).encode([t or "" for t in batch.column("text").to_pylist()])
        return dict(zip(("ids", "starts", "ends"), map(_lists, found)))

    return measure_texts(docs, measure, ENCODED, limit=CHUNK_BYTES)


def decode(encoded: DataFrame, model: Model) -> DataFrame:
    """``encoded`` with ``text``, what its ``ids`` stand for; null ids stand for an empty text."""
    rest = [c for c in encoded.columns if c != "text"]
    schema = StructType([encoded.schema[c] for c in rest] + encoded.sparkSession.createDataFrame([], "text string").schema.fields)

    def run(batches):
        for batch in batches:
            ids = batch.column("ids").to_numpy(zero_copy_only=False)
            texts = ["" if own is None else _decoder(model.file).decode(own.tolist()) for own in ids]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(*rest).mapInArrow(run, schema)


def piece_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, with digests of its ids and of the text they decode to."""
    model = read_model(tokenizer_dir)
    encoded = encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return decode(encoded.select("doc_id", "ids"), model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
