"""Session settings and the shared folder used for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Reference times of the data are UTC; every job pins the session zone.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # A JSON object may name a member twice; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC session zone, AQE)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _checkpoint_base(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # Single-machine sessions only: a cluster must name a shared folder.
        return tempfile.mkdtemp(prefix="runnel-")
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable ``DataFrame.checkpoint()`` has a shared target."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_checkpoint_base(spark))
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint location, unique to this call."""
    return f"{_checkpoint_base(spark)}/runnel/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and cut its lineage.

    Iterative jobs (graph traversals) call this each round so plans stay small
    and a lost executor recomputes one round, not the whole loop.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Persist first so the checkpoint write reuses the rows the eager count computed.
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def cut_lineage_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``cut_lineage`` that also returns the row count, from the same pass.

    The checkpoint is written after the count (its first action), reading the
    persisted rows, so a loop that needs both pays for one computation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.persist()
    try:
        checkpointed = df.checkpoint(eager=False)
        return checkpointed, checkpointed.count()
    finally:
        df.unpersist()


def cut_lineage_in_place(df: DataFrame, *keys: str) -> DataFrame:
    """``cut_lineage`` that keeps the rows dealt out and sorted by ``keys``.

    Later joins and aggregates on all ``keys`` read them where they lie, without moving
    or sorting them again. Adaptive planning leaves a plan's partitioning open, so it is
    off while this one is made; keys that may be hot need a salt among ``keys``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.repartition(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
