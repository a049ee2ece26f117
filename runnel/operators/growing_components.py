"""Connected components kept in a stored table while edges arrive in batches.

The table is a log of changes, one folder per batch. A component is named by its smallest id,
so merging can only lower a vertex's component, and the lowest one logged is the current one.
A batch reads the table once and searches only among its own edges and the components that they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from runnel.operators.graph import endpoints
from runnel.operators.paths import component_roots
from runnel.session import cut_lineage

CHANGES = "patent bigint, component bigint, former_component bigint, batch int"


def changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every vertex that a batch added or moved, with its component before and after it."""
    try:
        logged = spark.read.schema(CHANGES).parquet(store_dir)
    except AnalysisException:  # before the first batch
        logged = spark.createDataFrame([], CHANGES)
    return logged.select("batch", "patent", "component", "former_component")


def current(logged: DataFrame) -> DataFrame:
    """``(patent, component)`` as the logged changes left it."""
    return logged.groupBy("patent").agg(F.min("component").alias("component"))


def changed_by(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``(patent, component, former_component)`` of what new ``(citing, cited)`` edges add to ``labels`` or move.

    Known ends are replaced by their components, so the search handles only new vertices and the
    components that the edges join, without seeing other members or edges within a component. Only
    members of components that get another name are then looked up.
    """
    ends = cut_lineage(endpoints(edges, "citing", "cited", "patent").distinct().join(labels, "patent", "left"))
    name = F.coalesce("component", "patent")
    joined = (edges.select("citing", "cited").where(F.col("citing") != F.col("cited")).distinct()
              .join(ends.select(F.col("patent").alias("citing"), name.alias("src")), "citing")
              .join(ends.select(F.col("patent").alias("cited"), name.alias("dst")), "cited"))
    roots = component_roots(joined.select("src", "dst"))
    added = (ends.where(F.col("component").isNull()).select("patent")
             .join(roots.withColumnRenamed("v", "patent"), "patent", "left")
             .select("patent", F.coalesce("root", "patent").alias("component"), F.lit(None).cast("bigint").alias("former_component")))
    moved = (labels.withColumnRenamed("component", "v").join(roots, "v")
             .select("patent", F.col("root").alias("component"), F.col("v").alias("former_component")))
    return added.unionByName(moved)


def add_batch(spark: SparkSession, store_dir: str, batch: int, edges: DataFrame) -> None:
    """Bring the table in ``store_dir`` up to date with the edges of ``batch``; batches count up from 1.

    A batch is judged by those before it alone and logs only what its folder lacks. So one that
    was stopped halfway is completed by running it again, and a finished one stays as it is.
    """
    logged = changes(spark, store_dir)
    new = changed_by(current(logged.where(F.col("batch") < batch)), edges)
    (new.join(logged.where(F.col("batch") == batch), "patent", "left_anti")
     .write.mode("append").parquet(f"{store_dir}/batch={batch}"))
