"""Exact token counts at every prefix of a text, for a byte-level BPE vocabulary.

The last token of a prefix's encoding is the only token that ends there and may follow
the last token of the shorter prefix before it. So one pass over a text's pieces finds
the token count of every prefix from the counts of shorter ones. The stored table then
tells how much text fits a budget, or what a cut costs, without encoding again.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.words import measure_texts
from runnel.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
CACHED_PIECES = 600_000

# How the vocabulary's tokenizer cuts text before merging bytes. Both patterns cut
# alike; the second is the faster one for engines with possessive repeats.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FAST_PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

_FIND_ANY = regex.compile(PIECES).findall
_FIND_ASCII = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII).findall
_LONG_SPACE = regex.compile(r"\s\s").search


def _pieces(text: str) -> list[str]:
    return _FIND_ASCII(text) if text.isascii() else _FIND_ANY(text)


def tokenizer_file(tokenizer_dir: str | None = None, name: str = TOKENIZER) -> str:
    """Content of a tokenizer file, read once by the driver and sent along with the tasks."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoding(definition: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level BPE ``tokenizers`` file as a fast encoder with the same ids."""
    definition = json.loads(definition)
    special = {t["content"]: t["id"] for t in definition["added_tokens"]}
    # The file writes every byte as one printable character: printable Latin-1 as itself, the rest from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in definition["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte-level", pat_str=FAST_PIECES, mergeable_ranks=ranks, special_tokens=special)


class PrefixCounter:
    """Token counts at every prefix of a text, kept as the change that each character brings.

    Pieces seen before are looked up; both memories are emptied when they reach a fixed size.
    """

    def __init__(self, definition: str):
        self.encoding = encoding(definition)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.encoding.special_tokens_set)) + ")")
        ordinary = set(range(self.encoding.n_vocab)) - {
            self.encoding.encode_single_token(t) for t in self.encoding.special_tokens_set}
        self.tokens = {i: self.encoding.decode_single_token_bytes(i) for i in ordinary}
        self.ids = {token: i for i, token in self.tokens.items()}
        self.longest = max(map(len, self.ids))
        self.follows: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}

    def _may_follow(self, first: int, second: int) -> bool:
        """Whether merging the bytes of two tokens gives back those two tokens."""
        pair = [self.tokens[first], self.tokens[second]]
        try:
            return self.encoding.encode_ordinary(b"".join(pair).decode()) == [first, second]
        except UnicodeDecodeError:  # the tokens cut a character, which only bytes can show
            parts = [bytes([b]) for b in b"".join(pair)]
        while len(parts) > 1:
            rank, at = min((self.ids.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts == pair

    def learn(self, pieces: set[str]) -> None:
        """Count all prefixes of new pieces; in sorted order, each starts from what it shares with the last."""
        if len(self.pieces) + len(pieces) > CACHED_PIECES:
            self.pieces.clear()
        if len(self.follows) > 2 * CACHED_PIECES:
            self.follows.clear()
        ids, follows, wide = self.ids, self.follows, 1 << 32
        before, counts, last = b"", [0], [-1]
        for piece in sorted(pieces):
            data = piece.encode()
            shared = len(os.path.commonprefix((before, data)))
            del counts[shared + 1:], last[shared + 1:]
            for end in range(shared + 1, len(data) + 1):
                for start in range(max(0, end - self.longest), end):
                    token = ids.get(data[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = last[start] * wide + token
                        fits = follows.get(pair)
                        if fits is None:
                            fits = follows[pair] = self._may_follow(last[start], token)
                        if not fits:
                            continue
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
            before, own = data, counts
            if not piece.isascii():
                own = [n for n, b in zip(counts, data + b"a") if b & 0xC0 != 0x80]
            if piece in ("'re", "'ve", "'ll"):  # cut short, these are a quote and a letter
                own = [0, 1, 2, own[3]]
            self.pieces[piece] = bytes([(b - a) & 255 for a, b in zip(own, own[1:])])

    def piece(self, piece: str) -> bytes:
        """Change of the token count at every character of a piece, as signed bytes."""
        if piece not in self.pieces:
            self.learn({piece})
        return self.pieces[piece]

    def tables(self, texts: list[str]) -> list[bytes]:
        """``table`` of every text, with the new pieces of all of them counted together."""
        found = [None if self.specials.search(t) or _LONG_SPACE(t) else _pieces(t) for t in texts]
        new = {p for pieces in found if pieces for p in pieces if p not in self.pieces}
        if len(self.pieces) + len(new) > CACHED_PIECES:
            new = {p for pieces in found if pieces for p in pieces}
        self.learn(new)
        return [self.table(t) if pieces is None else b"".join(map(self.pieces.__getitem__, pieces))
                for t, pieces in zip(texts, found)]

    def table(self, text: str) -> bytes:
        """Change of the token count at every character of a text, as signed bytes."""
        changes, count, shown = [], 0, 0  # tokens so far, and those shown for the prefix so far
        for part in self.specials.split(text):
            if part in self.encoding.special_tokens_set:
                count += 1
                for i in range(1, len(part)):
                    now = before + len(self.encoding.encode_ordinary(tail + part[:i]))
                    changes.append(now - shown)
                    shown = now
                changes.append(count - shown)
                shown, before, tail = count, count, ""
                continue
            pieces, tail, before = _pieces(part), "", count
            for i, piece in enumerate(pieces):
                if i == len(pieces) - 2 or len(pieces) == 1:
                    tail, before = "".join(pieces[i:]), count
                own = np.frombuffer(self.piece(piece), np.int8).tolist()
                total = sum(own)
                own[0] += count - shown
                shown = count + total
                if i and pieces[i - 1].isspace() and piece[0].isspace():
                    # Until more text follows, this space belongs to the run before it.
                    run = sum(np.frombuffer(self.piece(pieces[i - 1] + piece[0]), np.int8).tolist())
                    run -= sum(np.frombuffer(self.piece(pieces[i - 1]), np.int8).tolist())
                    early = run - own[0]
                    own[0] = run
                    if len(own) > 1:
                        own[1] -= early
                    else:
                        shown += early
                changes += own
                count += total
        return np.array(changes, np.int8).tobytes()


@lru_cache(maxsize=1)
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def prefix_tables(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` without its text, with ``n_bytes`` (UTF-8), ``n_tokens`` and ``changes``.

    ``changes`` holds one signed byte per character: how many tokens that character adds
    to the count of the prefix it ends. Special strings in a text are special tokens.
    A null text counts as empty.
    """
    def measure(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts, counter = batch.column("text"), _counter(definition)
        tables = counter.tables([t or "" for t in texts.to_pylist()])
        return {"n_bytes": pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                "n_tokens": pa.array([int(np.frombuffer(t, np.int8).sum(dtype=np.int64)) for t in tables], pa.int64()),
                "changes": pa.array(tables, pa.binary())}

    return measure_texts(docs, measure, "n_bytes bigint, n_tokens bigint, changes binary")


def fitting_prefix(tables: DataFrame, limit: int) -> DataFrame:
    """``tables`` with ``fits``: how many characters the longest prefix of at most ``limit`` tokens has."""
    schema = tables.drop("fits").selectExpr("*", "0L AS fits").schema

    def run(batches):
        for batch in batches:
            counts = [np.cumsum(np.frombuffer(c, np.int8), dtype=np.int64) for c in batch.column("changes").to_pylist()]
            fits = pa.array([int(np.flatnonzero(np.append(0, c) <= limit)[-1]) for c in counts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, fits], names=schema.names)

    return tables.drop("fits").mapInArrow(run, schema)


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (prefix_tables(docs, tokenizer_file(tokenizer_dir))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")))
