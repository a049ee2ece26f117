"""Prepares a corpus of documents for training, stage by stage.

Bad texts go first, by a learnt judgement and by rules on repetition; then near copies;
what is left is mixed to the sources' target weights and packed into sequences. Every
stage is written to shared storage and read again, so a lost executor repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm import mixing, near_duplicates, packing, quality, repetition, tokens
from runnel.session import shared_dir
from runnel.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def keep_varied(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not repeat themselves."""
    return repetition.keep_varied(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))  # keeps columns named like the plan's
    return mixing.emit(mixing.repetitions(rows)).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack(docs, tokens.tokenizer_file())


STAGES = [
    ("quality_classifier", keep_good),
    ("quality_rules", keep_varied),
    ("near_duplicates", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed corpus made from the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = shared_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
