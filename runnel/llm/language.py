"""Language identification of whole, possibly mixed texts.

Every run of letters is a word. Its script narrows the candidate languages, letter
trigrams score the word in each candidate, and a Viterbi pass over the words finds the
best labelling when every change of language costs a fixed penalty. The result is a
list of spans, so a text quoting another language is labelled piece by piece.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.words import in_fold, measure_texts
from runnel.sources.tables import read_table

# First and last code point of the letters of each script; all other letters form one more.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)], "armenian": [(0x530, 0x58F)], "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)], "devanagari": [(0x900, 0x97F)], "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)], "thai": [(0xE00, 0xE7F)], "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)], "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
UNKNOWN = "und"
SLOT_BITS = 15
TEXTS_PER_LANGUAGE = 1500
SWITCH_PENALTY = 12.0
LEAST_SCRIPT_SHARE = 0.01

FOLDS, HELD_OUT_FOLD = 4, 2


@dataclass
class Model:
    """Log-probability of each trigram slot in each language, and the scripts each is written in."""

    languages: list[str]
    trigrams: np.ndarray
    writes: np.ndarray


@cache
def _script_table() -> np.ndarray:
    """Script number of every code point, 0 where it is not a letter."""
    table = np.fromiter((chr(i).isalpha() for i in range(0x32400)), np.uint8, 0x32400) * np.uint8(len(SCRIPTS) + 1)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            part = table[first:last + 1]
            part[part > 0] = number
    return np.concatenate((table, [0])).astype(np.uint8)


class Letters:
    """Words of letters in a list of texts: where each starts and ends, its text and its script,
    and the trigram slots around its letters, one more than it has letters."""

    def __init__(self, texts: pa.Array):
        lowered = [(t or "").lower() for t in texts.to_pylist()]
        points = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le"), np.uint32)
        self.offsets = np.concatenate(([1], 1 + np.cumsum([len(t) + 1 for t in lowered], dtype=np.int64)))
        script = _script_table()[np.minimum(points, 0x32400)]
        # A word ends where letters end or the script changes.
        change = np.flatnonzero(np.diff(script)) + 1
        self.start = change[script[change] > 0]
        self.end = change[script[change - 1] > 0]
        self.script = script[self.start].astype(np.int64) - 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.counts = np.diff(self.first)
        letters = np.where(script > 0, points, 0).astype(np.uint32)
        hashed = letters * np.uint32(0x9E3779B1)
        hashed[1:] += letters[:-1] * np.uint32(0x85EBCA77)
        hashed[2:] += letters[:-2] * np.uint32(0xC2B2AE3D)
        self.slots = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - SLOT_BITS)


def train(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Trigram counts per ``lang`` from about ``texts_per_language`` texts of each, picked by a hash.

    Only the counts, at most one per language and slot, reach the driver. Rows
    without a text or language teach nothing.
    """
    docs = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 20)) * F.col("texts") < texts_per_language * (1 << 20)
    sample = docs.join(F.broadcast(sizes), "lang").where(drawn).select("lang", "text")

    def count(batches):
        for batch in batches:
            langs = pd.Series(batch.column("lang").to_pylist(), dtype=object)
            for lang, rows in langs.groupby(langs).groups.items():
                found = Letters(batch.column("text").take(pa.array(rows)))
                scripts = np.bincount(found.script, found.end - found.start, len(SCRIPTS) + 1)
                slots = np.bincount(found.slots[_around(found)[0]], minlength=1 << SLOT_BITS)
                counts = np.concatenate((slots, scripts)).astype(np.int64)
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "slot": at, "n": counts[at]})

    counts = (sample.mapInArrow(count, "lang string, slot bigint, n bigint")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros(((1 << SLOT_BITS) + len(SCRIPTS) + 1, len(languages)))
    table[counts["slot"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    slots, scripts = table[:1 << SLOT_BITS], table[1 << SLOT_BITS:]
    writes = scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    writes[~writes.any(axis=1)] = True  # a script no text was seen in rules nothing out
    return Model(languages, np.log((slots + 0.5) / (slots.sum(axis=0) + 0.5 * len(slots))).astype(np.float32), writes)


def _around(found: Letters) -> tuple[np.ndarray, np.ndarray]:
    """Positions of every word's trigrams, end to end, and where each word's begin."""
    lengths = found.end - found.start + 1
    begin = np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64)
    return np.arange(lengths.sum()) + np.repeat(found.start - begin, lengths), begin


def _best_labels(scores: np.ndarray, first: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Language number of each word on every text's best path; texts advance side by side."""
    order = np.argsort(-counts, kind="stable")
    heads, lengths = first[:-1][order], counts[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    came_from = np.empty(scores.shape, np.uint8 if scores.shape[1] <= 256 else np.int32)
    own = np.arange(scores.shape[1])
    for t in range(steps):
        n = active[t]
        at, now = heads[:n] + t, value[:n]
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best][:, None] - penalty
        came_from[at] = np.where(switched > now, best[:, None], own)
        np.maximum(now, switched, out=now)
        now += scores[at]
    label = np.zeros(len(scores), np.int64)
    current = value.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = heads[:n] + t
        label[at] = current[:n]
        current[:n] = came_from[at, current[:n]]
    return label


def _label(texts: pa.Array, model: Model, penalty: float) -> dict[str, pa.Array]:
    found, n = Letters(texts), len(model.languages)
    if not n or not len(found.start):
        return {"lang_pred": pa.array([UNKNOWN] * len(texts)), "score": pa.array(np.zeros(len(texts))),
                "spans": pa.array([[]] * len(texts), SPANS)}
    at, begin = _around(found)
    scores = np.add.reduceat(model.trigrams[found.slots[at]], begin)
    scores[~model.writes[found.script]] -= 1e4
    label = _best_labels(scores, found.first, found.counts, penalty)
    owner = np.repeat(np.arange(len(texts)), found.counts)
    letters = np.bincount(owner * n + label, found.end - found.start, len(texts) * n).reshape(-1, n)
    best = letters.argmax(axis=1)
    total = letters.sum(axis=1)
    names = np.array([*model.languages, UNKNOWN], object)
    opens = np.flatnonzero(np.diff(owner * n + label, prepend=-1))
    closes = np.append(opens[1:], len(label)) - 1
    shift = found.offsets[owner[opens]]
    spans = pa.StructArray.from_arrays([pa.array(names[label[opens]], pa.string()), pa.array(found.start[opens] - shift),
                                        pa.array(found.end[closes] - shift)], ["lang", "start", "end"])
    ends = np.searchsorted(owner[opens], np.arange(len(texts) + 1)).astype(np.int32)
    return {"lang_pred": pa.array(names[np.where(total > 0, best, n)], pa.string()),
            "score": pa.array(letters.max(axis=1) / np.maximum(total, 1)), "spans": pa.ListArray.from_arrays(pa.array(ends), spans)}


SPANS = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def identify(docs: DataFrame, model: Model, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` without its text, with ``spans`` (language, first and past-last code point of
    the lower-cased text), ``lang_pred``, the language of most letters, and ``score``, its share of them.

    A text that is null or has no letters is ``und`` with score 0 and no spans, as is
    every text under a model that learnt no language. Ties go to the first language by name.
    """
    return measure_texts(docs, lambda batch: _label(batch.column("text"), model, penalty),
                         "lang_pred string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learnt from the ones outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", FOLDS, HELD_OUT_FOLD)
    return (identify(docs.drop("lang"), train(docs.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
