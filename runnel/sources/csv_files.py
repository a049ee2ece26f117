"""Headed CSV files with a byte-order mark, blank lines and '#' comment lines."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.text import WHITESPACE

_BOM = "\ufeff"
BROADCAST_FILES = 50_000


def read_commented_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files whose lines may be comments ('#' after optional white
    space) or blank, giving string columns named by the trimmed, lower-cased header.

    Cells are kept as written (untrimmed); empty cells are empty strings. Each file's
    first kept line is its header; files may order their columns differently, but must
    name the same ones. Lines are read as text and parsed with
    ``from_csv``, so indented comments, which the CSV reader's ``comment`` option
    misses, are dropped before parsing. Records must not span lines.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("pos"),
        F.regexp_replace("value", f"^{_BOM}", "").alias("line"))
    kept = raw.where(~F.col("line").rlike(f"^{WHITESPACE}*(#|$)"))
    # One header row per file: the number of files bounds what the driver sees.
    headers = kept.groupBy("file").agg(F.min_by("line", "pos").alias("header"), F.min("pos").alias("pos")).collect()
    if not headers:
        raise ValueError(f"no header line in {path}")
    layouts = [[name.strip().lower() for name in next(csv.reader([h["header"]]))] for h in headers]
    names = layouts[0]
    if any(sorted(layout) != sorted(names) for layout in layouts):
        raise ValueError(f"the files in {path} have different columns")
    header_rows = spark.createDataFrame(
        [(h["file"], h["pos"], [layout.index(name) for name in names]) for h, layout in zip(headers, layouts)],
        "file string, header_pos bigint, places array<int>")
    if len(headers) <= BROADCAST_FILES:
        header_rows = F.broadcast(header_rows)
    body = kept.join(header_rows, "file").where(F.col("pos") != F.col("header_pos"))
    schema = ", ".join(f"`c{i}` string" for i in range(len(names)))
    options = {"nullValue": "\u0000", "emptyValue": "", "escape": '"'}
    parsed = body.select("places", F.from_csv("line", schema, options).alias("r"))
    cells = F.array(*[f"r.c{i}" for i in range(len(names))])
    # The parser yields NULL only for an empty cell (the null marker never occurs).
    return parsed.select(*[F.coalesce(F.get(cells, F.col("places")[i]), F.lit("")).alias(name) for i, name in enumerate(names)])
