import hashlib

import numpy as np
import pytest
from pyspark.errors import PythonException

from runnel.llm import vector_codes as vc


def plain_codes(vectors, parts, entries, rounds):
    """Codebooks and codes by comparing every part with every entry; vectors come by rising id."""
    points = np.floor(256 * np.array(vectors)).astype(int).reshape(len(vectors), parts, -1)
    books = points[:entries].copy()

    def assign():
        distance = ((points[:, None] - books[None]) ** 2).sum(axis=-1)
        return distance.argmin(axis=1), distance.min(axis=1)
    for _ in range(rounds):
        code, _ = assign()
        for part in range(parts):
            for entry in range(len(books)):
                own = points[code[:, part] == entry, part]
                if len(own):
                    books[entry, part] = own.sum(axis=0) // len(own)
    return books.transpose(1, 0, 2), *assign()


@pytest.mark.parametrize("spread", [0.3, 0.01])  # the small one gives many equal entries and ties
def test_codes_match_a_full_comparison(spark, spread):
    rng = np.random.default_rng(5)
    points = rng.normal(0, spread, (900, 12)).round(4)
    points[700:720] = points[3]
    rows = [(i, p.tolist(), i % 3 or None) for i, p in enumerate(points)]
    odd = [(-1, None, 1), (-2, [None] + [0.0] * 11, 1), (-3, [float("nan")] * 12, 2), (-4, [float("-inf")] * 12, 2), (-5, [1.0], 1)]
    vectors = vc.usable(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int").repartition(5))
    books = vc.learn(vectors, parts=3)
    want, codes, errors = plain_codes(points, 3, 64, 2)
    assert np.array_equal(np.stack([book.entries for book in books]), want)
    assert vc.fingerprint(books) == hashlib.sha256(",".join(map(str, want.ravel())).encode()).hexdigest()
    coded = vc.with_label_error(vc.encode(vectors, books))
    found = {r["vec_id"]: r for r in coded.collect()}
    assert len(found) == 900
    errors = errors.sum(axis=1)
    for i, row in found.items():
        assert (list(row["codes"]), row["error"]) == (codes[i].tolist(), errors[i])
        assert row["label_error"] == sum(errors[i % 3::3])
    for row in vc.decode(coded, books).collect():
        gap = np.floor(256 * points[row["vec_id"]]) - 256 * np.array(row["embedding"])
        assert (gap ** 2).sum() == row["error"]


def test_candidates_are_few_and_hold_the_nearest():
    rng = np.random.default_rng(6)
    book = vc.Codebook(rng.integers(-90, 90, (64, 4)))
    points = rng.integers(-90, 90, (2000, 4))
    mask, (entry, _) = book.candidates(points), book.nearest(points)
    assert (mask >> entry.astype(np.uint64) & np.uint64(1)).all()
    assert np.bitwise_count(mask).mean() < 16


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(2, [0.5, -0.5], "a"), (1, [0.1, 0.2], "b")], "vec_id bigint, embedding array<float>, codes string")
    books = vc.learn(vectors, parts=2)
    found = {r["vec_id"]: r for r in vc.encode(vectors, books).collect()}  # the clashing column is replaced
    assert {i: (list(r["codes"]), r["error"]) for i, r in found.items()} == {1: ([0, 0], 0), 2: ([1, 1], 0)}
    none = vc.usable(vectors.limit(0))
    assert vc.learn(none) == [] and vc.encode(none, []).count() == 0
    with pytest.raises(ValueError):
        vc.learn(vectors, parts=3)
    with pytest.raises(PythonException, match="within"):
        vc.encode(spark.createDataFrame([(1, [1e9, 0.0])], "vec_id bigint, embedding array<double>"), books).collect()
