import datetime as dt

from pyspark.sql import functions as F

from runnel.functions import (
    finite_number,
    int64_text,
    truncated_long,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_int64_text(spark):
    cells = [" 12 ", "+12", "-7", "12.0", "12a", "n/a", "", None, "9223372036854775807", "9223372036854775808"]
    assert _one_col(spark, cells, int64_text) == [12, 12, -7, None, None, None, None, None, 9223372036854775807, None]


def test_finite_number(spark):
    cells = ["-3.5", "12.", ".5", "1e2", " 4 ", "nan", "inf", "1_000", "0x1A", "--", "", "1d", "1e999", None]
    assert _one_col(spark, cells, finite_number) == [-3.5, 12.0, 0.5, 100.0, 4.0] + [None] * 9


def test_truncated_long(spark):
    assert _one_col(spark, ["-3.9", "1e3", "12.0", "NaN", "n/a", "1e30"], truncated_long) == [-3, 1000, 12, None, None, None]
