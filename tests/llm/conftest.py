import pytest

# Odd texts for every operator: missing, empty, only white space, repeated, not Latin, very long.
ODD_TEXTS = [None, "", " \t\n ", "One", "the Cat sat on the mat and the Cat sat on the mat", "naïve café — 東京 123",
             "a b c d\r\ne f", "a b c d\r\ne f", "word " * 30_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, a repeated id, a missing id, a missing source and an extra column."""
    ids = [1, 2, 3, 4, 5, 6, 7, 7, None]
    rows = [(i, text, None if n % 4 == 0 else "web", "kept") for n, (i, text) in enumerate(zip(ids, ODD_TEXTS))]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")
