"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

Machine-made pages repeat themselves: menus, error lines, keyword lists. For several
n-gram lengths the rule measures which share of a text's characters lies in n-grams
found twice or more in that text, and which share lies in repeated lines. Long n-grams
get tighter bounds, since prose repeats short phrases but seldom long ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from runnel.llm.words import Words, keep_texts, measure_texts, mix, span_hashes
from runnel.sources.tables import read_table

# The most of a text's word characters that may lie in repeated n-grams of each length, and
# in repeated lines. Of texts labelled good, about two in a thousand repeat more than this.
MAX_COVERED = {5: 0.18, 7: 0.15, 10: 0.10}
MAX_LINE_COVERED = 0.15
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
BASE_WINDOW = 5

SYMBOLS = b"#*$%&|<>"
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "line_coverage double, ngram_coverage array<double>, base_failed boolean, kept boolean")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def _covered_words(words: Words, hashes: np.ndarray, lengths: list[int]):
    """For each n-gram length, which words lie in an n-gram that its text holds twice."""
    owner = mix(words.text.astype(np.uint64) + np.uint64(1))
    rolled, n = hashes, 1
    for length in sorted(lengths):
        while n < length:  # a window's hash grows by one word at a time
            rolled, n = rolled[:-1] * _STEP + hashes[n:], n + 1
        at = np.flatnonzero(words.text[:max(0, len(hashes) - n + 1)] == words.text[n - 1:])
        starts = np.zeros(len(hashes) + n, np.int64)
        starts[at[_repeated(mix(rolled[at]) ^ owner[at])] + n] = 1
        seen = np.cumsum(starts)
        yield length, seen[n:] > seen[:-n]


def _repeated_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines equal to an earlier one, and per word: whether its line is repeated."""
    breaks = np.flatnonzero(words.data == 0x0A)
    start, end = breaks[:-1] + 1, breaks[1:]
    first = np.searchsorted(words.start, start)
    held = np.diff(np.append(first, len(words.start)))
    start, end, first, held = (x[held > 0] for x in (start, end, first, held))
    text = words.text[first]
    keys = span_hashes(words.data, start, end) ^ mix(text.astype(np.uint64) + np.uint64(1))
    _, original = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[original] = False
    return (np.bincount(text[again], minlength=len(words.counts)), np.repeat(_repeated(keys), held))


def _measure(texts: pa.Array) -> dict[str, pa.Array]:
    words = Words(texts)
    ends = words.char_ends()
    chars = ends[words.end] - ends[words.start]
    total = words.per_text(chars)
    share = lambda covered: words.per_text(chars * covered) / np.maximum(total, 1)
    marks = np.concatenate(([0], np.cumsum(np.isin(words.data, np.frombuffer(SYMBOLS, np.uint8)))))
    symbols = marks[words.offsets[1:] - 1] - marks[words.offsets[:-1]]
    dup_lines, in_dup_line = _repeated_lines(words)
    line_share = share(in_dup_line)
    covered = dict(_covered_words(words, span_hashes(words.data, words.start, words.end), sorted({BASE_WINDOW, *MAX_COVERED})))
    repeat_words = words.per_text(covered[BASE_WINDOW])
    failed = (words.counts < MIN_WORDS) | (100 * repeat_words > MAX_REPEATED_PERCENT * words.counts)
    shares = np.stack([share(covered[n]) for n in MAX_COVERED], axis=1)
    kept = ~failed & (shares <= list(MAX_COVERED.values())).all(axis=1) & (line_share <= MAX_LINE_COVERED)
    coverage = pa.FixedSizeListArray.from_arrays(pa.array(shares.ravel()), len(MAX_COVERED)).cast(pa.list_(pa.float64()))
    return {"n_words": pa.array(words.counts), "word_chars": pa.array(total), "n_symbols": pa.array(symbols),
            "n_dup_lines": pa.array(dup_lines), "n_repeat_words": pa.array(repeat_words),
            "line_coverage": pa.array(line_share), "ngram_coverage": coverage,
            "base_failed": pa.array(failed), "kept": pa.array(kept)}


def repetition_rules(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with the measures of repetition and the verdict ``kept``.

    A null or empty text has no words, so it fails the least length. Each text is
    judged alone, so repeated rows get equal verdicts; an empty table gives an empty one.
    """
    return measure_texts(docs, lambda batch: _measure(batch.column("text")), MEASURES)


def keep_varied(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    return keep_texts(docs, lambda batch: _measure(batch.column("text"))["kept"].to_numpy(zero_copy_only=False))


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's repetition measures and whether it is kept."""
    return repetition_rules(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
