import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from runnel.llm import periodic_runs as pr

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    """Every run by trying all periods at all places."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            own = words[start:end]
            if end - start >= max(6, 4 * q) and not any(own[p:] == own[:-p] for p in range(1, q)):
                found.append((start, end - start, q))
            start = max(start + 1, end - q + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_words(rng):
    """Few letters, so runs are frequent, overlap and nest."""
    words = [rng.choice("ab"[:rng.choice([1, 2])] + "c") for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(3)):
        part = [rng.choice("abc") for _ in range(rng.randrange(1, 14))]
        words += part * rng.randrange(1, 7) + part[:rng.randrange(len(part))]
    return words


def test_runs_match_a_search_over_all_periods(spark):
    rng = random.Random(13)
    texts = [random_words(rng) for _ in range(400)]
    # A run of every period up to 40, of the least length that counts and of one word less.
    for q in range(1, 41):
        part = [f"w{i}" for i in range(q)]
        least = max(6, 4 * q)
        texts += [["x", *(part * 7)[:least], "y"], ["x", *(part * 7)[:least - 1], "y"]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    for row in pr.periodic_runs(docs).collect():
        words = texts[row["doc_id"]]
        want = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == want, words
        assert row["collapsed"] == collapsed(words, want)


def test_smallest_number_above_matches_plain_search():
    rng = np.random.default_rng(3)
    values = rng.permutation(300)
    low = rng.integers(0, 300, 500)
    high = np.minimum(low + rng.integers(0, 60, 500), 300)
    above = rng.integers(0, 300, 500)
    want = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, above)]
    assert pr.WaveletTree(values).next_above(low, high, above).tolist() == want


def test_odd_rows(odd_docs):
    found = {}
    for row in pr.periodic_runs(odd_docs).collect():
        found.setdefault(row["doc_id"], []).append(row)
        assert row["size"] == "kept"
    assert all(found[i][0]["collapsed"] == "" and found[i][0]["runs"] == [] for i in (1, 2, 3))
    assert [tuple(r) for r in found[None][0]["runs"]] == [(0, 30_000, 1)] and found[None][0]["collapsed"] == "word"
    assert len(found[7]) == 2 and found[7][0] == found[7][1]
    assert pr.periodic_runs(odd_docs.limit(0)).count() == 0


def test_longest_run_is_summed_up(spark):
    docs = spark.createDataFrame([("a a a a a a x b c b c b c b c d e d e d e d e",), ("one two",)], "text string")
    long, none = (r.asDict() for r in pr.periodic_runs(docs).select(*pr.run_digests(docs)).orderBy(F.desc("n_runs")).collect())
    assert [long[c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [3, 7, 8, 2, 4000]
    assert [none[c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [0, None, None, None, None]


def test_weaker_runs_are_refused():
    with pytest.raises(ValueError):
        pr.find_runs(np.arange(9), periods=3)
