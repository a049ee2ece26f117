"""What is cited together: pairs of items that share lists, counted and ranked for each item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1000


def cited_together(edges: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """``(item, related, shared, rank)``: for every item the ``k`` others that most lists share with it.

    ``edges`` are distinct ``(citing, cited)`` pairs; ties go to the smaller related item.
    A list of more than ``block`` items is dealt into blocks, and every pair of blocks meets in a
    group of its own, so no task pairs up a whole long list. Each pair of items is counted
    once for both directions, in part before the shuffle, and only the best ``k`` of each
    task go on to the ranking.
    """
    length = edges.groupBy("citing").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    blocks = F.ceil(F.col("length") / F.lit(block)).cast("int")
    dealt = (edges.join(length, "citing")
             .select("citing", "cited", blocks.alias("blocks"), F.pmod(F.xxhash64("cited"), blocks).cast("int").alias("own")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("citing", F.col("own").alias("i"), every.alias("j"), F.col("cited").alias("a"))
    right = dealt.select("citing", every.alias("i"), F.col("own").alias("j"), F.col("cited").alias("b"))
    shared = (left.join(right, ["citing", "i", "j"]).where(F.col("a") < F.col("b"))
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))
    both = shared.select("shared", F.inline(F.array(
        F.struct(F.col("a").alias("item"), F.col("b").alias("related")),
        F.struct(F.col("b").alias("item"), F.col("a").alias("related")))))
    best = Window.partitionBy("item").orderBy(F.desc("shared"), "related")
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item", "related", "shared", "rank"))
