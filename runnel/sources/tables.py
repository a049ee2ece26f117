"""Reading the input tables of a folder of Parquet files."""

from __future__ import annotations

import glob
import os
import re

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, read lazily so filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One input table as a file stream.

    A table is either a folder of Parquet files or a single file; a single file is
    matched by a glob so the stream's base path stays the folder that holds it.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(path):
        base = path.rsplit("/", 1)[0]
        leaf = path.rsplit("/", 1)[1]
        pattern = leaf[:-1] + "[" + leaf[-1] + "]"
        return reader.option("basePath", base).parquet(f"{base}/{pattern}")
    return reader.parquet(path)


def _is_single_file(path: str) -> bool:
    local = re.sub(r"^file:", "", path)
    if os.path.exists(local):
        return os.path.isfile(local)
    return bool(glob.glob(local)) and not os.path.isdir(local)
