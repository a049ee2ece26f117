"""Learnt operators: accuracy on texts they did not see, and exact parts against plain counts."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from runnel.llm import language, ngram_model, quality

# Made-up sentences' words: careful prose against sales talk, and three languages.
PROSE = "the committee reviewed evidence from several studies before it reached a balanced conclusion about rivers".split()
SALES = "BUY now!!! cheap pills $$$ click HERE free winner >>> casino bonus".split()
WORDS = {
    "en": "the house which they have bought with that money was there when this weather came through".split(),
    "de": "das haus welches sie mit dem geld gekauft haben war nicht schlecht und wir gehen jetzt durch".split(),
    "ru": "этот дом который они купили был здесь когда пришла плохая погода".split(),
}


def sentence(rng, words, n=25):
    return " ".join(rng.choices(words, k=n))


def test_quality_separates_unseen_texts(spark, odd_docs):
    rng = random.Random(1)
    rows = [(i, sentence(rng, PROSE if i % 2 else SALES), i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, truth int")
    labels = docs.where("doc_id < 400").select("doc_id", F.col("truth").alias("quality"))
    machine = quality.train(docs, labels)
    unseen = quality.score(docs.where("doc_id >= 400"), machine).collect()
    assert sum(r["predicted"] == r["truth"] for r in unseen) >= 0.95 * len(unseen)
    odd = quality.score(odd_docs, machine).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert quality.score(odd_docs.limit(0), machine).count() == 0


def test_quality_without_labels_is_undecided(odd_docs):
    labels = odd_docs.select("doc_id", F.lit(1).alias("quality")).limit(0)
    assert {r["score"] for r in quality.score(odd_docs, quality.train(odd_docs, labels)).collect()} == {0.5}


def test_linear_time_identity_equals_sum_over_pairs():
    import numpy as np
    rng = np.random.default_rng(2)
    machine = quality.Machine(0.1, rng.normal(size=30), rng.normal(size=(30, 4)), np.zeros((0, 0)))
    ids, values = np.array([3, 7, 9, 21]), np.array([1.0, 0.5, 2.0, 1.0])
    pairs = sum(machine.vectors[ids[i]] @ machine.vectors[ids[j]] * values[i] * values[j]
                for i in range(4) for j in range(i))
    want = 0.1 + machine.weights[ids] @ values + pairs
    assert math.isclose(machine.raw(ids, values, np.array([0]))[0][0], want, rel_tol=1e-9)


def test_languages_and_spans_of_mixed_text(spark, odd_docs):
    rng = random.Random(4)
    langs = list(WORDS)
    rows = [(i, sentence(rng, WORDS[langs[i % 3]]), langs[i % 3]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train(docs.where("doc_id < 150"))
    unseen = language.identify(docs.where("doc_id >= 150"), model).collect()
    assert sum(r["lang_pred"] == r["lang"] for r in unseen) >= 0.95 * len(unseen)

    parts = [sentence(rng, WORDS["en"]), sentence(rng, WORDS["ru"]), sentence(rng, WORDS["de"])]
    mixed = spark.createDataFrame([(1, " ".join(parts))], "doc_id bigint, text string")
    spans = language.identify(mixed, model).first()["spans"]
    assert [s["lang"] for s in spans] == ["en", "ru", "de"]
    assert spans[1]["start"] == len(parts[0]) + 1 and spans[1]["end"] == len(parts[0]) + 1 + len(parts[1])

    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify(odd_docs, model).collect()}
    assert odd[1] == odd[2] == odd[3] == "und" and odd[4] != "und"
    unlearnt = language.identify(odd_docs, language.train(docs.limit(0))).collect()
    assert {r["lang_pred"] for r in unlearnt} == {"und"}


def test_word_estimates_match_plain_counts_and_context_helps(spark, odd_docs):
    rng = random.Random(5)
    # Words follow each other in a fixed circle, with some noise, so contexts tell much.
    texts = [" ".join(PROSE[(i + k + (rng.random() < 0.1)) % len(PROSE)] for k in range(30)) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, "", "Unseen words"])), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in ngram_model.score(docs, F.col("doc_id") % 4 != 0).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate([*texts, None, "", "Unseen words"])}
    counts = Counter(t for i, own in tokens.items() if i % 4 for t in own)
    total, types = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (types + 1))) for t in own)
        assert math.isclose(found[i]["base_score"], base, rel_tol=1e-9)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(own), sum(counts[t] > 0 for t in own))
        assert found[i]["train_tokens"] == total and found[i]["score"] <= 0
    assert all(found[i]["score"] > found[i]["base_score"] + 10 for i in range(0, 80, 4))
    # The mixed score, from plain counts and the learnt weights.
    learn = F.col("doc_id") % 4 != 0
    weights = ngram_model.fit(docs, learn)[0].weights
    pairs = Counter(p for i, own in tokens.items() if i % 4 for p in zip(["<start>", *own], own))
    before = Counter({**counts, "<start>": sum(i % 4 != 0 for i in tokens)})
    for i, own in tokens.items():
        mixed = 0
        for context, t in zip(["<start>", *own], own):
            weight = weights[before[context].bit_length()]
            mixed += math.log10(weight * pairs[context, t] / max(1, before[context])
                                + (1 - weight) * (counts[t] + 0.5) / (total + 0.5 * (types + 1)))
        assert math.isclose(found[i]["score"], mixed, rel_tol=1e-9)
    clashing = ngram_model.score(docs.withColumn("chunk", F.lit(1)).withColumn("learn", F.lit("x")), learn)
    assert {(r["chunk"], r["learn"]) for r in clashing.collect()} == {(1, "x")}
    odd = ngram_model.score(odd_docs, F.coalesce(F.col("doc_id") > 3, F.lit(False)))
    assert odd.count() == odd_docs.count() and "size" in odd.columns
    assert ngram_model.score(docs.limit(0), F.lit(True)).count() == 0


def test_contexts_of_every_part_are_trusted(spark):
    # Each part has contexts of its own frequency, in pairs that always recur.
    rows = [(part, " ".join(f"left{part} right{part}" for _ in range(2 ** (part + 3)))) for part in range(6)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 6), "doc_id bigint, text string")
    for row in ngram_model.score(docs, F.lit(True)).collect():
        assert row["score"] > 0.7 * row["base_score"], row


def test_numbers_and_keys_survive_their_short_form():
    import numpy as np
    rng = np.random.default_rng(4)
    for n, most in ((1, 1), (5, 300), (1000, 1 << 63)):
        values = rng.integers(0, most, n, dtype=np.uint64)
        assert np.array_equal(ngram_model._widened(ngram_model._narrowed(values)), values)
        assert np.array_equal(ngram_model._restored(ngram_model._shortened(np.unique(values))), np.unique(values))
