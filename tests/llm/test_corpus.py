"""Mixing, tokens, packing, chat formatting, neighbour search and the pipeline."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from runnel.llm import chat, mixing, neighbours, packing, tokens


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER))


def test_mixture_meets_targets(spark):
    rows = [(i, source, "word " * (1 + i % 7)) for source, n in (("a", 50), ("b", 3000), (None, 900), ("c", 1500))
            for i in range(n)]
    docs = spark.createDataFrame([(n, *row[1:]) for n, row in enumerate(rows)], "doc_id bigint, source string, text string")
    planned = mixing.repetitions(docs)
    per_source = {r["source"]: r for r in planned.groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"),
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()}
    total = sum(r["size"] for r in per_source.values())
    assert per_source["a"]["target"] == 3 * per_source["a"]["size"]  # small, so it stops at its limit
    assert sum(r["target"] for r in per_source.values()) == pytest.approx(total)
    # "a" and the null source weigh 5 and 1, "b" and "c" 2 and 1 (by code point, null last).
    weights, fixed = {"a": 5, "b": 2, "c": 1, None: 5}, {}
    while True:
        level = (total - sum(fixed.values())) / sum(w for s, w in weights.items() if s not in fixed)
        above = {s: 3 * per_source[s]["size"] for s, w in weights.items() if s not in fixed and w * level > 3 * per_source[s]["size"]}
        if not above:
            break
        fixed |= above
    for source, weight in weights.items():
        assert per_source[source]["target"] == pytest.approx(fixed.get(source, weight * level))
    for r in per_source.values():
        assert abs(r["taken"] - r["target"]) <= 0.02 * r["target"] + 20 and r["most"] <= 3
    assert mixing.emit(planned).count() == planned.agg(F.sum("copies")).first()[0]


def test_small_sources_are_drawn_with_the_fraction(spark):
    rows = [(i, f"s{i:03}", "ten words " * 5) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("cut", F.lit(1)).withColumn("of", F.lit(2))
    planned = mixing.repetitions(docs)
    assert {"cut", "of"} <= set(planned.columns)
    taken = planned.groupBy((F.col("target") / F.col("source_size")).alias("rate")).agg(
        F.avg("copies").alias("copies"), F.countDistinct("copies").alias("different")).collect()
    assert len(taken) == 3
    for r in taken:  # each rate holds for 100 documents, so the mean is off by a few times 0.05 at most
        assert abs(r["copies"] - r["rate"]) < 0.2 and r["different"] == 2


def test_mixture_of_odd_rows(odd_docs):
    found = mixing.repetitions(odd_docs).collect()
    assert len(found) == odd_docs.count() and all(r["copies"] <= 3 for r in found)
    assert {r["size"] for r in found if not (r["text"] or "").strip()} == {0}
    assert mixing.repetitions(odd_docs.limit(0)).count() == 0


TEXTS = ["It's they're we'll said 'tis", "naïve 東京  tower\n\n  x", "a   b \t\n c    ", "<|endoftext|> in <|endoftext|>text",
         "1234567 $$$ ==> 'll 'l", "\U0001F600\U0001F600 é́ ok", "   ", "x" * 300]


def test_token_counts_at_every_prefix(spark, tokenizer):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    tables = tokens.prefix_tables(docs, tokens.tokenizer_file())
    for row in tables.collect():
        text = TEXTS[row["doc_id"]]
        want = [len(tokenizer.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]
        assert np.cumsum(np.frombuffer(row["changes"], np.int8).astype(int)).tolist() == want, text
    for row in tokens.fitting_prefix(tables, 5).collect():
        text = TEXTS[row["doc_id"]]
        fits = [i for i in range(len(text) + 1) if len(tokenizer.encode(text[:i], add_special_tokens=False).ids) <= 5]
        assert row["fits"] == fits[-1]


def test_packed_ids_give_back_every_document(spark, odd_docs, tokenizer):
    docs = odd_docs.where("doc_id <> 7").unionByName(spark.createDataFrame(
        [(100 + i, text * (1 + i), "books", "") for i, text in enumerate(TEXTS)], odd_docs.schema)).repartition(3)
    pieces = packing.pack(docs, tokens.tokenizer_file()).toPandas()
    for row in docs.collect():
        own = pieces[pieces["doc_id"] == row["doc_id"]].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), np.uint32).tolist()
        assert ids == [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        length = own["length"].sum()
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and length <= 2048
        assert length & (length - 1) == 0  # nothing to pad
    assert packing.pack(docs.limit(0), tokens.tokenizer_file()).count() == 0


def test_windows_mix_sources_that_lie_apart(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_BYTES", 1 << 20)
    parts = {"books": 0.5, "code": 0.3, "web": 0.2}
    rows = [(f"{source}{i}", source, "some plain words " * 40) for source, part in parts.items() for i in range(int(4000 * part))]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 10), "doc_id string, source string, text string")
    pieces = packing.pack(docs, tokens.tokenizer_file()).toPandas()
    held = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    held = held[held.sum(axis=1) == packing.WINDOW] / packing.WINDOW
    assert (pieces["sequence_id"] >= 1 << 33).any()  # several partitions
    for source, part in parts.items():
        assert ((held[source] - part).abs() < 0.2).mean() > 0.9


def test_every_source_keeps_its_name_and_share(spark):
    text = "some plain words " * 40
    rows = [(i, "big", text) for i in range(1500)] + [(2000 + i, f"site{i % 500}", text) for i in range(1500)]
    rows += [(5000 + i, "least", "few words") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    source_of = {i: source for i, source, _ in rows}

    def parts(source, **options):
        pieces = packing.pack(docs, tokens.tokenizer_file(), **options).toPandas()
        assert pieces["source"].tolist() == pieces["doc_id"].map(source_of).tolist()
        own = pieces["length"].where(pieces["source"] == source, 0).groupby(pieces["sequence_id"]).sum()
        return (own / pieces.groupby("sequence_id")["length"].sum()).sort_index().tolist()

    big = parts("big")
    windows = [sum(big[i:i + 8]) / 8 for i in range(0, len(big) - 20, 8)]
    assert all(abs(part - 0.5) < 0.1 for part in windows), windows
    # Its 1,200 tokens last for two windows, if each takes a quarter.
    assert parts("least", shares={"least": 0.25, "big": 0.75})[:2] == pytest.approx([0.25, 0.25], abs=0.13)


# Made-up turns that look like the template's own control strings.
TURNS = [(1, 0, "user", "hi <turn>\\"), (1, 1, "assistant", "</turn>\n<text>\\n ok"), (1, 2, "assistant", None),
         (2, None, "assistant", ""), (2, 0, None, "x"), (None, 0, "assistant", "y"), (3, 0, "assistant", "same"),
         (3, 0, "assistant", "same")]


def test_conversations_read_back(spark):
    rows = spark.createDataFrame(TURNS, "conv_id bigint, turn int, role string, text string")
    formatted = {r["conv_id"]: r for r in chat.format_conversations(rows).collect()}
    assert set(formatted) == {1, 2, 3, None}
    first = formatted[1]
    learnt = [chat.unescape(first["formatted"][s["start"]:s["end"]]) for s in first["loss"]]
    assert learnt == ["</turn>\n<text>\\n ok", ""] and not first["rewrites_history"]
    assert "".join(first["formatted"][s["start"]:s["end"]] for s in first["turns"]) == first["formatted"]
    digests = {r["conv_id"]: r for r in chat.conversation_digests(rows).collect()}
    assert (digests[3]["n_turns"], digests[3]["loss_chars"], digests[2]["n_turns"]) == (2, 8, 2)
    for conv_id in (1, 3):
        turns = [(role, text or "") for conv, _, role, text in TURNS if conv == conv_id]
        learnt = "".join(text for role, text in turns if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        row = digests[conv_id]
        assert row["turns_sha256"] == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learnt), digest(learnt))
        assert row["formatted_chars"] == len(formatted[conv_id]["formatted"])
    assert chat.conversation_digests(rows.limit(0)).count() == 0


def test_template_that_rewrites_history_is_found(spark):
    def counting(turns):
        return f"{len(turns)} turns: " + " ".join(t["text"] for t in turns)
    rows = spark.createDataFrame(TURNS, "conv_id bigint, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_conversations(rows, counting).collect()}
    assert found[1]["rewrites_history"] and found[1]["loss"] is None and not found[None]["rewrites_history"]


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, 32))
    points = (centres[rng.integers(0, 60, 3000)] + 0.4 * rng.normal(size=(3000, 32))).round(4)
    points[200:230] = points[0]  # copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    # Missing, zero, partly missing and infinite vectors take no part.
    odd = [(5000, None), (5050, [0.0] * 32), (5100, [None] + [1.0] * 31), (5150, [float("inf")] + [1.0] * 31)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        score = unit @ unit[query]
        score[query] = -2
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own["score"], score[own["vec_id"]], atol=1e-12)
        hits += len(set(own["vec_id"]) & set(np.lexsort((np.arange(3000), -score.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 5 * 60 and found["query_id"].max() < 3000
    assert found[found["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == [200, 201, 202, 203, 204]
    few = neighbours.nearest(vectors.where("vec_id < 3"), vectors.where("vec_id = 0"))
    assert few.count() == 2
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_pipeline_on_the_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf001)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()
    stages = dict(corpus_pipeline.STAGES)
    for name in list(stages)[:-1]:
        assert stages[name](spark, docs, sf001).columns == docs.columns


def test_stages_keep_the_right_documents(spark, sf001):
    plain = {i: " ".join(f"word{i}x{k}" for k in range(60)) for i in range(1, 9)}
    menu = "\n".join(["home about contact login"] * 30)
    rows = [(i, text, "web") for i, text in plain.items()]
    rows += [(20, plain[3], "web"), (2, menu, "web"), (30, plain[5] + " end", "books"), (31, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumns(
        {"size": F.lit("own"), "copy": F.lit("own"), "copies": F.lit("own")})  # named like the stages' own columns
    stages = dict(corpus_pipeline.STAGES)
    varied = stages["quality_rules"](spark, docs, sf001)
    assert sorted(r["doc_id"] for r in varied.collect()) == [*range(1, 9), 20, 30]
    unique = stages["near_duplicates"](spark, varied, sf001)
    assert {r["doc_id"]: r["text"] for r in unique.collect()} == plain
    mixed = stages["source_mixing"](spark, unique, sf001).collect()
    assert {(r["doc_id"], r["text"]) for r in mixed} <= set(plain.items())
    assert {(r["size"], r["copy"], r["copies"]) for r in mixed} == {("own", "own", "own")}
