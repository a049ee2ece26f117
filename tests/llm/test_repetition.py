import math
import re
from collections import Counter

from runnel.llm import repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words, seen, again = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(repeated), failed)


VARIED = " ".join(f"word{i}" for i in range(50))


def test_measures_match_plain_count(spark, odd_docs):
    more = spark.createDataFrame([(20, VARIED, "web", "kept"), (21, "a b\n a b\na b\n\n\na b", "web", "kept"),
                                  (22, f"{VARIED} # | <b> {VARIED[:60]}", "web", "kept")], odd_docs.schema)
    docs = odd_docs.unionByName(more)
    found = repetition.repetition_rules(docs).collect()
    got = sorted((r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
                 for r in found)
    assert got == sorted(plain_measures(r["text"]) for r in docs.collect())
    assert not any(r["kept"] for r in found if r["base_failed"])


def plain_coverage(text, n):
    """Share of word characters in n-grams of words that the text holds twice."""
    words = WORD.findall(text)
    grams = Counter(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    inside = {i + k for i in range(len(words) - n + 1) if grams[tuple(words[i:i + n])] > 1 for k in range(n)}
    return sum(len(words[i]) for i in inside) / max(1, sum(map(len, words)))


def plain_line_coverage(text):
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    chars = {line: sum(map(len, WORD.findall(line))) for line in lines}
    return sum(n * chars[line] for line, n in lines.items() if n > 1) / max(1, sum(n * chars[line] for line, n in lines.items()))


def test_coverage_matches_plain_count_and_decides_alone(spark):
    long_words = " ".join(f"extraordinarily{i}" for i in range(7))
    texts = [VARIED, f"{VARIED} a b c d e f g x {VARIED[:40]}", "\n".join([VARIED, "home about us", VARIED[:90], "home about us"]),
             # A tenth of the words, and so within the rule on words, but a third of the characters.
             " ".join([long_words, *(f"w{i}" for i in range(120)), long_words])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in repetition.repetition_rules(docs).collect()}
    for i, text in enumerate(texts):
        assert math.isclose(found[i]["line_coverage"], plain_line_coverage(text), abs_tol=1e-12)
        for share, n in zip(found[i]["ngram_coverage"], repetition.MAX_COVERED):
            assert math.isclose(share, plain_coverage(text, n), abs_tol=1e-12)
    assert found[0]["kept"] and not found[3]["base_failed"] and not found[3]["kept"]


def test_varied_text_stays_and_repeated_lines_go(spark, odd_docs):
    menu = "\n".join([f"{VARIED[:200]}"] + ["home about contact login"] * 30)
    docs = spark.createDataFrame([(1, VARIED), (2, menu)], "doc_id bigint, text string")
    assert [r["doc_id"] for r in repetition.keep_varied(docs).collect()] == [1]
    assert repetition.repetition_rules(odd_docs.limit(0)).count() == 0
