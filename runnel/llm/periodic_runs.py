"""Periodic runs in texts: stretches of words that repeat with one period, end to end.

Runs are found by matching a text's own blocks inside it. A run of period q holds, close to
its start, a block of some power-of-two length from q to 2q, and that block occurs again
exactly q words later. So every block that starts at a multiple of half its length asks for
its next occurrence in the window after it: the smallest larger place in its range of the
suffix array, which a wavelet tree answers. Occurrences inside such a window lie evenly
spaced, and their step is a candidate period, which is then extended as far as it holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.llm.words import Words, measure_texts, mix, span_hashes

LEAST_WORDS = 6
LEAST_PERIODS = 4
SHORTEST_BLOCK = 4

RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class Factors:
    """Suffix array of a sequence of letters, with the class of every block of power-of-two length.

    ``classes[k][i]`` is the first place in the suffix array of the suffixes that share the
    2^k letters from ``i`` on, so equal blocks have equal classes. The last level has no two equal.
    """

    def __init__(self, letters: np.ndarray):
        n = len(letters)
        self.order = np.argsort(letters, kind="stable")
        found = letters[self.order]
        self.classes = [np.empty(n, np.int64)]
        self.classes[0][self.order] = self._starts(np.arange(n), found)
        width = 1
        while (slots := self.tied_slots(-1)).size:
            # Only suffixes that still share their class with another can change place.
            at, own = self.order[slots], self.classes[-1]
            after = np.where(at + width < n, own[np.minimum(at + width, n - 1)], -1)
            key = own[at] * (n + 1) + after + 1
            by_key = np.argsort(key, kind="stable")
            self.order[slots] = at[by_key]
            finer = own.copy()
            finer[at[by_key]] = self._starts(slots, key[by_key])
            self.classes.append(finer)
            width *= 2

    @staticmethod
    def _starts(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """For sorted keys, the slot of the first equal one."""
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        return np.repeat(slots[first], np.diff(np.append(first, len(keys))))

    def sizes(self, level: int) -> np.ndarray:
        """How many suffixes each class has, by the class's number."""
        return np.bincount(self.classes[level], minlength=len(self.order))

    def tied_slots(self, level: int) -> np.ndarray:
        """Places in the suffix array whose class has several suffixes."""
        return np.flatnonzero(self.sizes(level)[self.classes[level][self.order]] > 1)

    def matching(self, a: np.ndarray, b: np.ndarray, backward: bool = False) -> np.ndarray:
        """How many letters agree from ``a`` and ``b`` on, or up to them when going backward."""
        n, total = len(self.order), np.zeros(len(a), np.int64)
        for level in range(len(self.classes) - 1, -1, -1):
            width, own = 1 << level, self.classes[level]
            at = [x - total - width + 1 if backward else x + total for x in (a, b)]
            inside = (np.minimum(*at) >= 0) & (np.maximum(*at) < n)
            same = own[np.clip(at[0], 0, n - 1)] == own[np.clip(at[1], 0, n - 1)]
            total += np.where(inside & same, width, 0)
        return total


class WaveletTree:
    """Numbers in a fixed order that finds, in any range of places, the smallest one above a value."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max()).bit_length())
        self.zeros = []
        for bit in range(self.bits - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate(([0], np.cumsum(~one))))
            values = np.concatenate((values[~one], values[one]))

    def _levels(self):
        return zip(range(self.bits - 1, -1, -1), self.zeros)

    def next_above(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest number above ``value`` in the places from ``low`` to before ``high``; -1 if none is."""
        start, end, upto = low, high, np.zeros(len(low), np.int64)
        for bit, zeros in self._levels():  # counts the numbers below value + 1
            a, b, right = zeros[start], zeros[end], (value + 1 >> bit & 1).astype(bool)
            upto += np.where(right, b - a, 0)
            start, end = np.where(right, zeros[-1] + start - a, a), np.where(right, zeros[-1] + end - b, b)
        upto = np.where(value + 1 >> self.bits, high - low, upto)
        exists, found = upto < high - low, np.zeros(len(low), np.int64)
        start, end = low, high
        for bit, zeros in self._levels():  # and takes the one that comes after them
            a, b = zeros[start], zeros[end]
            right = upto >= b - a
            upto -= np.where(right, b - a, 0)
            found |= right.astype(np.int64) << bit
            start, end = np.where(right, zeros[-1] + start - a, a), np.where(right, zeros[-1] + end - b, b)
            end = np.maximum(start, end)
        return np.where(exists, found, -1)


def find_runs(letters: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs, by start, then period.

    A run keeps its smallest period q over ``least`` letters and ``periods`` times q at
    least, and no neighbouring letter extends it. ``periods`` is at least 4, and ``least`` at least 6.
    """
    if periods < LEAST_PERIODS or least < LEAST_WORDS:
        raise ValueError("runs are found from 4 periods and 6 letters on")
    none = np.empty((0, 3), np.int64)
    if len(letters) < least:
        return none
    factors, n = Factors(letters), len(letters)
    first = SHORTEST_BLOCK.bit_length() - 1
    if len(factors.classes) <= first:
        return none
    # Blocks that occur once have no period, so the tree holds only the others.
    slots = factors.tied_slots(first)
    if not len(slots):
        return none
    tree, place = WaveletTree(factors.order[slots]), np.zeros(n + 1, np.int64)
    place[slots + 1] = 1
    place = np.cumsum(place)
    starts, steps = [], []
    for level in range(first, len(factors.classes)):
        block, own, size = 1 << level, factors.classes[level], factors.sizes(level)
        at = np.arange(0, n, block // 2)
        at = at[size[own[at]] > 1]
        low = own[at]
        step = tree.next_above(place[low], place[low + size[low]], at) - at
        near = (step > 0) & (step <= block)
        at, step = at[near], step[near]
        # Blocks of one period that overlap by it lie in one run, so the first speaks for them.
        order = np.lexsort((at, step))
        at, step = at[order], step[order]
        head = (np.diff(step, prepend=0) != 0) | (np.diff(at, prepend=0) > block)
        starts.append(at[head])
        steps.append(step[head])
    at, period = np.concatenate(starts), np.concatenate(steps)
    start = at - factors.matching(at - 1, at + period - 1, backward=True)
    length = at + period + factors.matching(at, at + period) - start
    found = np.stack((start, length, period), axis=1)[length >= np.maximum(least, periods * period)]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of every text, with one space between them."""
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.start[keep]] = 1
    edges[words.end[keep]] -= 1
    inside = np.cumsum(edges[:-1]).astype(bool)
    last = np.diff(words.text[keep], append=-1) != 0
    space = words.end[keep][~last]
    out = np.where(inside, words.data, np.uint8(0x20))
    inside[space] = True
    size = np.concatenate(([0], np.cumsum(inside)))
    offsets = np.append(0, size[np.minimum(words.offsets[1:], len(words.data))])
    return pa.StringArray.from_buffers(len(words.counts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out[inside]))


def _measure(texts: pa.Array, least: int, periods: int) -> dict[str, pa.Array]:
    words = Words(texts)
    # A word of another text is another letter, so no run leaves its text.
    letters = span_hashes(words.data, words.start, words.end) ^ mix(words.text.astype(np.uint64) + np.uint64(1))
    runs = find_runs(letters, least, periods)
    start, length, period = runs.T
    edges = np.zeros(len(letters) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    collapsed = _joined(words, np.cumsum(edges[:-1]) == 0)
    columns = [pa.array(start - words.first[words.text[start]]), pa.array(length), pa.array(period)]
    offsets = np.searchsorted(start, words.first).astype(np.int32)
    return {"runs": pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
            "collapsed": collapsed}


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> DataFrame:
    """``docs`` without its text, with ``runs`` and ``collapsed``.

    ``runs`` lists each stretch of ``(start, length, period)`` words, numbered from 0, by start,
    then period; see ``find_runs``. ``collapsed`` is the text's words joined by one space,
    without those that only repeat a run's first period. A null or empty text has no runs
    and is empty when collapsed. Each text is judged alone, so repeated rows give equal results.
    """
    return measure_texts(docs, lambda batch: _measure(batch.column("text"), least, periods), RUNS)


def run_digests(found: DataFrame) -> list[Column]:
    """Columns that sum up the ``runs`` and ``collapsed`` text of ``periodic_runs``: how many there
    are, the longest one, and SHA-256 digests of both."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return [F.size("runs").cast("bigint").alias("n_runs"), (-longest["start"]).alias("start"), longest["length"].alias("length"),
            (-longest["period"]).alias("period"),
            F.floor(1000 * longest["length"] / -longest["period"]).alias("exponent_milli"),
            F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")]
