import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from runnel.operators import timeseries as ts
from runnel.streaming import downsample

PARTS = 6


def _write_log_files(spark, writes, folder, parts):
    """Split the write log into files by written_at order, oldest file first."""
    ranked = writes.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("written_at", "write_id")))
    for i in parts:
        path = os.path.join(folder, f"part={i:02d}")
        ranked.where(F.col("_part") == i + 1).drop("_part").coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_700_000_000 + i, 1_700_000_000 + i))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stream_matches_batch_and_survives_restart(spark, sf01):
    writes = spark.read.parquet(f"{sf01}/point_writes.parquet")
    work = tempfile.mkdtemp(prefix="runnel-downsample-")
    src, out = os.path.join(work, "log"), os.path.join(work, "task")

    def stream():
        return spark.readStream.schema(writes.schema).option("maxFilesPerTrigger", 1).parquet(src)

    _write_log_files(spark, writes, src, range(0, 3))
    downsample.start(stream(), out, trigger={"availableNow": True}).awaitTermination()
    _write_log_files(spark, writes, src, range(3, PARTS))
    got = downsample.run_until_caught_up(stream(), out)
    want = ts.all_hourly_runs(writes)
    assert _rows(got) == _rows(want)
