"""Hubs of a growing link list: at every doubling of its edges, the destinations that draw most of them.

State is a summary of at most ``counters`` destinations, whatever the number of vertices. When
a batch leaves more, the largest count that has no room is taken off all of them. Each such
cut removes that count from more than ``counters`` destinations at once, so after n edges no
count is short by more than n / ``counters``, and none is ever too high.

Each batch writes its reports and summary to folders of its own, then one record that names
them. Readers see recorded batches only, and a batch that comes again after a stop is
skipped if it was recorded, so no edge is lost or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from runnel.operators.arrival import numbered
from runnel.sources.edge_lists import parse_edge_lines

REPORTS = "edges_read bigint, dst bigint, est_in_degree bigint, batch bigint, attempt string"
SUMMARY = "dst bigint, edges bigint"
RECORDS = "batch bigint, attempt string, edges_read bigint"
FRACTION = 0.001
COUNTERS = 20_000
FIRST_REPORT = 10_000


def _records(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        return spark.read.schema(RECORDS).parquet(f"{out_dir}/records")
    except AnalysisException:  # nothing recorded yet
        return spark.createDataFrame([], RECORDS)


def _summary(spark: SparkSession, out_dir: str, record) -> DataFrame:
    if record is None:
        return spark.createDataFrame([], SUMMARY)
    return spark.read.schema(SUMMARY).parquet(f"{out_dir}/summary/{record.attempt}")


def reports_due(read: int, upto: int, first: int = FIRST_REPORT) -> list[int]:
    """The doublings of ``first`` above ``read`` and up to ``upto``."""
    due = first
    while due <= read:
        due *= 2
    doublings = []
    while due <= upto:
        doublings.append(due)
        due *= 2
    return doublings


def _listed(counts: DataFrame, n: int, fraction: float, counters: int) -> DataFrame:
    """Counts that may belong to a destination with ``fraction`` of ``n`` edges."""
    return counts.where(F.col("est_in_degree") >= n * (fraction - 1 / counters))


def merged_counts(summary: DataFrame, edges: DataFrame, read: int, due: list[int]) -> DataFrame:
    """``(dst, edges, at_0, at_1, ...)``: counts after the new edges, and after each number of edges in ``due``.

    Edges are put in order only if a report falls among them, which happens less and less often.
    """
    if due:
        edges = numbered(edges, ("line_no", "src", "dst")).withColumn("place", F.col("number") + F.lit(read + 1))
    else:
        edges = edges.withColumn("place", F.lit(read + 1))
    weighed = (edges.select("dst", F.lit(1).cast("bigint").alias("edges"), "place")
               .unionByName(summary.select("dst", "edges", F.lit(0).alias("place"))))
    at = [F.coalesce(F.sum(F.when(F.col("place") <= n, F.col("edges"))), F.lit(0)).alias(f"at_{i}") for i, n in enumerate(due)]
    return weighed.groupBy("dst").agg(F.sum("edges").alias("edges"), *at)


def pruned(counts: DataFrame, counters: int) -> DataFrame:
    """The ``counters`` largest counts, less the largest one left out."""
    top = counts.select("dst", "edges").orderBy(F.desc("edges"), "dst").limit(counters + 1)
    left_out = top.agg(F.when(F.count(F.lit(1)) > counters, F.min("edges")).otherwise(0).alias("left_out"))
    return (top.crossJoin(F.broadcast(left_out)).where(F.col("edges") > F.col("left_out"))
            .select("dst", (F.col("edges") - F.col("left_out")).alias("edges")))


def start(lines: DataFrame, out_dir: str, fraction: float = FRACTION, counters: int = COUNTERS, first: int = FIRST_REPORT,
          trigger: dict | None = None) -> StreamingQuery:
    """Start or resume the watch on a stream of link-list lines; its whole state is in ``out_dir``.

    Batches must follow each other by ``line_no``, as those of ``ordered_files.read_in_order`` do.
    """
    last = _records(lines.sparkSession, out_dir).orderBy(F.desc("batch")).first()

    def advance(batch: DataFrame, batch_id: int) -> None:
        nonlocal last
        if last is not None and batch_id <= last.batch:
            return
        spark, attempt = batch.sparkSession, f"batch-{batch_id}-{uuid.uuid4().hex}"
        read = 0 if last is None else last.edges_read
        edges = parse_edge_lines(batch).persist()
        upto = read + edges.count()
        due = reports_due(read, upto, first)
        counts = merged_counts(_summary(spark, out_dir, last), edges, read, due).persist()
        try:
            for i, n in enumerate(due):
                report = counts.select(F.lit(n).cast("bigint").alias("edges_read"), "dst", F.col(f"at_{i}").alias("est_in_degree"))
                (_listed(report, n, fraction, counters).coalesce(1)
                 .write.mode("append").parquet(f"{out_dir}/reports/batch={batch_id}/attempt={attempt}"))
            pruned(counts, counters).write.parquet(f"{out_dir}/summary/{attempt}")
        finally:
            counts.unpersist()
            edges.unpersist()
        record = spark.createDataFrame([(batch_id, attempt, upto)], RECORDS).coalesce(1)
        record.write.mode("append").parquet(f"{out_dir}/records")
        last = record.first()

    return (lines.writeStream.foreachBatch(advance).option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def run_until_caught_up(lines: DataFrame, out_dir: str, **settings) -> None:
    """Read everything available now, then stop; takes the settings of ``start``."""
    query = start(lines, out_dir, trigger={"processingTime": "0 seconds"}, **settings)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(edges_read, dst, est_in_degree)`` of every report written so far."""
    try:
        written = spark.read.schema(REPORTS).parquet(f"{out_dir}/reports")
    except AnalysisException:  # no report was due yet
        written = spark.createDataFrame([], REPORTS)
    return (written.join(_records(spark, out_dir).select("batch", "attempt"), ["batch", "attempt"], "left_semi")
            .select("edges_read", "dst", "est_in_degree"))


def latest_report(spark: SparkSession, out_dir: str, fraction: float = FRACTION, counters: int = COUNTERS) -> DataFrame:
    """The same report on all edges read so far, wherever the stream stands."""
    last = _records(spark, out_dir).orderBy(F.desc("batch")).first()
    n = 0 if last is None else last.edges_read
    counts = _summary(spark, out_dir, last).select(F.lit(n).cast("bigint").alias("edges_read"), "dst", F.col("edges").alias("est_in_degree"))
    return _listed(counts, n, fraction, counters)
