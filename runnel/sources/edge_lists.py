"""Edge-list text parsers: the crawled link list and the citation export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions import int64_text, split_ws, strip_ws
from runnel.operators.common import evaluate_once


def parse_edge_lines(lines: DataFrame, line_col: str = "line", id_col: str | None = "line_no") -> DataFrame:
    """Link-list lines to integer edges ``(line_no, src, dst)``.

    Lines starting with '#' are comments. A line is split at runs of white space,
    keeping a leading empty piece, so an indented line has no valid source. The
    first two pieces must be signed 64-bit integers; later pieces are ignored.
    Repeated edges and self-loops are kept. Without an ``id_col``, only the ids are read.
    """
    # At most three pieces: the ids and an untouched rest (a long anchor text stays whole).
    pieces = F.split(F.col(line_col), "[ \t\r\n\f\x0B]+", 3)
    src = int64_text(F.get(pieces, 0), trim=False)
    dst = int64_text(F.get(pieces, 1), trim=False)
    parsed = evaluate_once(lines.where(~F.col(line_col).startswith("#"))
                           .select(*([F.col(id_col).alias("line_no")] if id_col else []), src.alias("src"), dst.alias("dst")))
    return parsed.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def parse_edge_lines_strict(lines: DataFrame, line_col: str = "line", id_col: str = "line_no") -> DataFrame:
    """Citation-export lines to string pairs ``(line_no, citing, cited)``.

    Skips lines starting with '#' and lines that are blank after trimming; keeps only
    lines of exactly two white-space-separated pieces, as unchecked strings.
    """
    text = F.col(line_col)
    trimmed = evaluate_once(lines.where(~text.startswith("#"))
                            .select(F.col(id_col).alias("line_no"), strip_ws(text).alias("t")))
    pieces = evaluate_once(trimmed.where(F.col("t") != "").select("line_no", split_ws(F.col("t")).alias("p")))
    return (pieces.where(F.size("p") == 2)
            .select("line_no", F.col("p")[0].alias("citing"), F.col("p")[1].alias("cited")))


def integer_pairs(pairs: DataFrame, left: str = "citing", right: str = "cited", keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep rows whose two cells are signed 64-bit integers (trimmed), as bigint columns.

    Of the other columns, only those named in ``keep`` stay.
    """
    a, b = int64_text(F.col(left)), int64_text(F.col(right))
    return (evaluate_once(pairs.select(*keep, a.alias(left), b.alias(right)))
            .where(F.col(left).isNotNull() & F.col(right).isNotNull()))


def read_edge_text(spark: SparkSession, path: str) -> DataFrame:
    """Read edge-list text files (plain or gzip, by extension) as lines.

    Columns: ``source_file``, ``block_start`` and ``line_no``. ``line_no`` is taken at
    the scan and increases along each file split, so ordering by
    (source_file, block_start, line_no) is file order without a global sort key.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def read_citation_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed ``citing,cited`` CSV as strings (no schema inference)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)
