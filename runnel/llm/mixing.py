"""Mixing sources to target weights: how often each document is repeated.

Words are summed per source, each source gets a target by weight, and target over size
is the repetition rate of its documents. A document is taken floor(rate) times, and once
more when a draw seeded by its id falls below the rate's fraction. Where a source has many
documents, the bound of the draw is moved slightly, to the place in the source's own
histogram of draws at which the words taken meet the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.session import cut_lineage, cut_lineage_counted
from runnel.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
SLICES = 2048
# Sources whose draws fill fewer slices of the histogram keep the fraction itself as their bound.
LEAST_SLICES = 64
BROADCAST_SOURCES = 50_000


def with_size(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words of its text; a null text has none."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"))


def _draw() -> Column:
    """A number from 0 to 1 that a document's id fixes."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) / F.lit(float(1 << 53))


def targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources by code point, null last, take the weights in turn and share the total size
    by weight. No target exceeds ``most_repeats`` times its source; the rest is shared
    again. That is one level of words per unit of weight at which the capped shares add
    up to the total. The table has one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = (sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (turn % len(weights)).cast("int")))
               .withColumn("cap", F.lit(float(most_repeats)) * F.col("source_size"))
               .withColumn("full_at", F.col("cap") / F.col("weight")))
    rising = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("cap").over(rising), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(rising), F.lit(0.0))
    full = (before + F.col("full_at") * weight_left) <= F.col("total")
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    level = (F.col("total") - F.col("taken")) / F.col("open_weight")
    return (weighed.withColumn("total", F.sum("source_size").over(everything)).withColumn("full", full)
            .withColumns({"open_weight": open_weight, "taken": taken})
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * level).alias("target")))


def repetitions(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often to take each row.

    Repeated rows are documents of their own with equal draws; a null source is a
    source; empty texts have size 0 and weigh nothing. The same documents always give
    the same copies. Columns of ``docs`` with these names are replaced. Sizes are summed
    per source and hash slice before any shuffle, so a source of any size is one small
    group, and the documents meet one row per source.
    """
    docs = with_size(docs.drop("source_size", "target", "copies"))
    slices = cut_lineage(docs.groupBy("source", F.floor(_draw() * SLICES).alias("slice")).agg(F.sum("size").alias("held")))
    plan = (targets(slices.groupBy("source").agg(F.sum("held").alias("source_size")), weights, most_repeats)
            .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
            .withColumn("rest", F.col("target") - F.floor("rate") * F.col("source_size")))
    reached = F.sum("held").over(Window.partitionBy(slices["source"]).orderBy("slice"))
    misses = (slices.join(plan.select(F.col("source").alias("of"), "rest"), slices["source"].eqNullSafe(F.col("of")))
              .withColumn("miss", F.abs(reached - F.col("rest"))))
    fitted = F.when(F.min("miss") < F.first("rest"), F.min_by(F.col("slice") + 1, "miss")).otherwise(F.lit(0)) / SLICES
    bounds = misses.groupBy(F.col("source").alias("of")).agg(F.when(F.count(F.lit(1)) >= LEAST_SLICES, fitted).alias("fitted"))
    plan, n_sources = cut_lineage_counted(
        plan.join(bounds, plan["source"].eqNullSafe(bounds["of"]))
        .select("of", "source_size", "target", F.floor("rate").alias("whole"),
                F.coalesce("fitted", F.col("rate") - F.floor("rate")).alias("bound")))
    if n_sources <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    copies = F.least(plan["whole"] + F.when(_draw() < plan["bound"], 1).otherwise(0), F.lit(most_repeats)).cast("int")
    return (docs.join(plan, docs["source"].eqNullSafe(plan["of"]))
            .select(*(docs[c] for c in docs.columns), plan["source_size"], plan["target"], copies.alias("copies")))


def emit(planned: DataFrame) -> DataFrame:
    """Each row of ``repetitions`` as often as its ``copies`` say."""
    return (planned.where(F.col("copies") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return repetitions(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
