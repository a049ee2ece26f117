import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from runnel.operators import climate as sheets
from runnel.plans import climate
from runnel.session import shared_dir
from runnel.sources.csv_files import read_commented_csv

from helpers import assert_matches_sql


def test_layout_detection(spark):
    assert sheets.detect_layout(spark.createDataFrame([("1",)], "` JanMean ` string")) == "wide"
    assert sheets.detect_layout(spark.createDataFrame([("1", "2")], "Date string, t string")) == "long"
    with pytest.raises(ValueError):
        sheets.detect_layout(spark.createDataFrame([("1", "2")], "a string, b string"))


def test_bare_month_row_defaults(spark):
    # Made-up wide row with bare month columns.
    df = spark.createDataFrame([("2020-2029", "Snow Depth", "3")], "decade string, type string, feb string")
    got = [tuple(r) for r in sheets.unpivot_wide(df, use_decade=True).collect()]
    assert got == [("climate", "Fairbanks", "historical", "n/a", "n/a", "snow_depth", dt.datetime(2024, 2, 1), 3.0)]


def test_statistics_override_bare_months(spark):
    # Made-up row: January has statistic columns (one empty), so the bare cell is ignored.
    df = spark.createDataFrame([("1961-1990", "Temperature", "5", "", "2")],
                               "daterange string, type string, jan string, janMean string, janMax string")
    got = [(r.field, r.value) for r in sheets.unpivot_wide(df, use_decade=False).collect()]
    assert got == [("temperature_max", 2.0)]


def test_long_rows(spark):
    # Made-up long rows: the last two dates cannot be read.
    dates = ["2020-1-5", "2020-03", "1/2/2020", "2020", "2020-02-30", "2020-01-05 10:00:00"]
    df = spark.createDataFrame([(d, "1.5", "x") for d in dates], "date string, ` Temperature ` string, remarks string")
    got = [(r.field, r.time) for r in sheets.unpivot_long(df).collect()]
    assert got == [("temperature", dt.datetime(2020, 1, 5)), ("temperature", dt.datetime(2020, 3, 1)),
                   ("temperature", dt.datetime(2020, 1, 2)), ("temperature", dt.datetime(2020, 1, 1))]


def test_undatable_report_counts_dropped_rows(spark, sf01):
    report = climate.climate_undatable_rows(spark, sf01).collect()
    stats = spark.read.parquet(f"{sf01}/climate_monthly_stats.parquet")
    kept = climate.date_rows_by_span(spark, sf01).count()
    bare = spark.read.parquet(f"{sf01}/climate_monthly_bare.parquet").count()
    assert sum(r.dropped_rows for r in report if r.sheet == "climate_monthly_bare") == bare - kept
    dated_stats = sheets.date_rows_by_span(stats, use_decade=False).count()
    assert sum(r.dropped_rows for r in report if r.sheet == "climate_monthly_stats") == stats.count() - dated_stats


def test_ingest_is_idempotent_and_keyed(spark, sf01):
    path = shared_dir(spark, "test_ingest")
    first = climate.climate_sheet_ingest(spark, sf01, store_path=path)
    rows = sorted(map(tuple, first.collect()), key=str)
    again = sorted(map(tuple, climate.climate_sheet_ingest(spark, sf01, store_path=path).collect()), key=str)
    assert rows == again
    keys = {r[:7] for r in rows}
    assert len(keys) == len(rows)


def test_ingest_last_point_wins(spark):
    # Made-up sheets whose points share a key: the later sheet's value wins.
    a = spark.createDataFrame([("2020", "5")], "date string, t string")
    b = spark.createDataFrame([("2020-01-01", "7")], "date string, t string")
    points = None
    for no, df in enumerate([a, b]):
        ordered = df.select("*", F.struct(F.lit(no).alias("sheet"), F.lit("f").alias("file"),
                                          F.lit(0).cast("bigint").alias("row")).alias(sheets.ORDER_COL))
        p = sheets.sheet_points(ordered)
        points = p if points is None else points.unionByName(p)
    assert [r.value for r in sheets.last_by_order(points).collect()] == [7.0]


def test_commented_csv(spark, tmp_path):
    # Made-up CSV text with a byte-order mark, comments and blank lines.
    text = "\ufeff# header follows\n   # indented\n\n  Jan , DEC \n1,\n# note\n \n\t# x\n, 2 \n"
    (tmp_path / "a.csv").write_text(text, encoding="utf-8")
    rows = [tuple(r) for r in read_commented_csv(spark, str(tmp_path / "a.csv")).collect()]
    assert rows == [("1", ""), ("", " 2 ")]


@pytest.mark.parametrize("name", ["date_rows_by_span", "label_series", "unpivot_monthly_stats",
                                  "unpivot_monthly_values", "unpivot_dated_rows", "climate_undatable_rows"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sheet_queries_match_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    assert_matches_sql(getattr(climate, name)(spark, tables), getattr(climate, name.upper() + "_SQL"), tables)


def _with_row_numbers(sql: str, sheet_no: int) -> str:
    carried = (sql.replace(", year, unnest([", ", year, file_row_number AS rn, unnest([")
               .replace("SELECT t, unnest([", "SELECT t, file_row_number AS rn, unnest([")
               .replace("AS value\nFROM cells", f"AS value, rn, {sheet_no} AS sheet_no\nFROM cells"))
    assert carried.count("file_row_number") == 1 and "sheet_no" in carried
    return carried


def test_ingest_matches_sql_in_storage_order(spark, data_root):
    import duckdb

    for scale in ("sf0.01", "odd"):
        tables = os.path.join(data_root, scale)
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for name in climate.SHEETS:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet', "
                        "file_row_number=true)")
        parts = [climate.UNPIVOT_MONTHLY_STATS_SQL, climate.UNPIVOT_MONTHLY_VALUES_SQL, climate.UNPIVOT_DATED_ROWS_SQL]
        union = " UNION ALL ".join(f"SELECT * FROM ({_with_row_numbers(sql, i)})" for i, sql in enumerate(parts))
        key = "measurement, community, scenario, resolution, daterange, field, time"
        sql = (f"SELECT {key}, value FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
               f"ORDER BY sheet_no DESC, rn DESC) AS r FROM ({union})) WHERE r = 1")
        want = sorted((tuple(r[:6]) + (r[6].replace(tzinfo=None), r[7]) for r in con.execute(sql).fetchall()), key=str)
        got = sorted(map(tuple, climate.climate_sheet_ingest(spark, tables).collect()), key=str)
        assert got == want
