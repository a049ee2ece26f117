"""Climate sheets to tagged points.

Three layouts are read: wide sheets with monthly statistics (``janMin`` ...
``decMax``), wide sheets with one cell per month (``jan`` ... ``dec``), and long
sheets with one dated row per reading. The layout is detected from the header on
the driver; all row work is column expressions plus one ``explode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.functions import finite_number, lower_trimmed, parse_sheet_date, span_year, strip_ws
from runnel.operators.common import evaluate_once
from runnel.sources.store import SERIES

# Month column stems in calendar order.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
STATISTICS = ["min", "mean", "max"]
# Date columns of long sheets, by priority.
DATE_COLUMNS = ["date", "time", "timestamp", "datetime"]
# Tag defaults of wide sheets.
TAG_DEFAULTS = {"community": "Fairbanks", "scenario": "historical", "resolution": "n/a", "daterange": "n/a"}
MEASUREMENT = "climate"
LONG_COMMUNITY = "Fairbanks"

POINT_COLUMNS = SERIES + ["time", "value"]
# Optional column a caller adds to order rows for resolving repeated point keys.
ORDER_COL = "_ingest_order"


def header_map(df: DataFrame) -> dict[str, str]:
    """Trimmed, lower-cased header -> actual column name (first occurrence wins)."""
    out: dict[str, str] = {}
    for name in df.columns:
        if name != ORDER_COL:
            out.setdefault(name.strip().lower(), name)
    return out


def detect_layout(df: DataFrame) -> str:
    """'wide' if any header is a month or month+statistic, else 'long' with a date column.

    Raises ValueError for a sheet with neither.
    """
    headers = header_map(df)
    wide = set(MONTHS) | {m + s for m in MONTHS for s in STATISTICS}
    if any(h in wide for h in headers):
        return "wide"
    if any(h in headers for h in DATE_COLUMNS):
        return "long"
    raise ValueError(f"unknown sheet layout, header: {df.columns}")


def _cell(headers: dict[str, str], name: str) -> Column:
    return F.col(f"`{headers[name]}`") if name in headers else F.lit(None).cast("string")


def wide_span(df: DataFrame, use_decade: bool = True) -> Column:
    """The span cell judged for a wide row: daterange, or decade when daterange is null or ''."""
    headers = header_map(df)
    daterange = _cell(headers, "daterange")
    if not use_decade or "decade" not in headers:
        return daterange
    return F.when(daterange.isNull() | (daterange == ""), _cell(headers, "decade")).otherwise(daterange)


def date_rows_by_span(df: DataFrame, use_decade: bool = True) -> DataFrame:
    """All columns plus ``year``, the span's midpoint year; rows without one are dropped."""
    return evaluate_once(df.withColumn("year", span_year(wide_span(df, use_decade)))).where(F.col("year").isNotNull())


def field_stem(type_cell: Column) -> Column:
    """type trimmed, lower-cased, spaces to '_'; 'value' when empty or null."""
    stem = F.replace(F.lower(strip_ws(type_cell)), F.lit(" "), F.lit("_"))
    return F.when(stem.isNull() | (stem == ""), F.lit("value")).otherwise(stem)


def _tag(cell: Column, default: str) -> Column:
    return F.when(cell.isNull() | (cell == ""), F.lit(default)).otherwise(cell)


def series_labels(df: DataFrame) -> list[Column]:
    """measurement and the four defaulted tags of a wide row, as named columns."""
    headers = header_map(df)
    return [F.lit(MEASUREMENT).alias("measurement")] + [
        _tag(_cell(headers, tag), default).alias(tag) for tag, default in TAG_DEFAULTS.items()]


def label_series(df: DataFrame) -> DataFrame:
    """``(id, measurement, community, scenario, resolution, daterange, field_stem)``."""
    headers = header_map(df)
    return df.select(_cell(headers, "id").alias("id"), *series_labels(df),
                     field_stem(_cell(headers, "type")).alias("field_stem"))


def projection_changes(df: DataFrame, first_projected: int = 2020) -> DataFrame:
    """Projected monthly means against the historical mean of the same place, quantity and month.

    Rows equal in every column count once. A row is historical when its span's year lies
    before ``first_projected`` or its span reads 'historical'; other undated rows are left
    out. Returns ``(community, field_stem, scenario, year, month, historical_mean,
    projected_mean, change)``, the last three rounded to nine decimals.
    """
    headers = header_map(df)
    span = _cell(headers, "daterange")
    cells = F.array(*[F.struct(F.lit(n).alias("month"), _cell(headers, m + "mean").alias("cell"))
                      for n, m in enumerate(MONTHS, start=1)])
    dated = evaluate_once(df.distinct().select(
        *[c for c in series_labels(df)[1:3]], field_stem(_cell(headers, "type")).alias("field_stem"),
        span_year(span).alias("year"), F.coalesce(lower_trimmed(span) == "historical", F.lit(False)).alias("named"),
        cells.alias("cells")))
    past = F.col("named") | (F.col("year") < first_projected)
    values = evaluate_once(
        dated.where(F.col("named") | F.col("year").isNotNull())
        .select("community", "scenario", "field_stem", "year", past.alias("past"), F.inline("cells"))
        .select("community", "scenario", "field_stem", "year", "past", "month", finite_number(F.col("cell")).alias("value"))
    ).where(F.col("value").isNotNull())
    place = ["community", "field_stem", "month"]
    historical = values.where("past").groupBy(*place).agg(F.avg("value").alias("historical"))
    projected = values.where("not past").groupBy(*place, "scenario", "year").agg(F.avg("value").alias("projected"))
    return projected.join(historical, place).select(
        "community", "field_stem", "scenario", "year", "month", F.round("historical", 9).alias("historical_mean"),
        F.round("projected", 9).alias("projected_mean"),
        F.round(F.col("projected") - F.col("historical"), 9).alias("change"))


def _month_cells(df: DataFrame) -> list[tuple[int, str, str]]:
    """(month number, field suffix, column) per month cell.

    A month with any statistic column takes only its statistics; else its bare column.
    """
    headers = header_map(df)
    cells = []
    for number, month in enumerate(MONTHS, start=1):
        stats = [(s, headers[month + s]) for s in STATISTICS if month + s in headers]
        if stats:
            cells += [(number, "_" + s, col) for s, col in stats]
        elif month in headers:
            cells.append((number, "", headers[month]))
    return cells


def unpivot_wide(df: DataFrame, use_decade: bool) -> DataFrame:
    """Wide rows to points: one per month cell holding a finite number.

    An ``ORDER_COL`` column, when present, is carried as ``_order`` with the cell
    position appended, for resolving repeated point keys by ingest order.
    """
    order = F.col(ORDER_COL) if ORDER_COL in df.columns else None
    headers = header_map(df)
    cells = _month_cells(df)
    if not cells:
        return _empty_points(df, order is not None)
    dated = evaluate_once(df.select("*", span_year(wide_span(df, use_decade)).alias("_year"))).where(
        F.col("_year").isNotNull())
    stem = field_stem(_cell(headers, "type"))
    entries = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(n).alias("month"), F.lit(suffix).alias("suffix"),
                                 F.col(f"`{col}`").alias("cell"))
                        for i, (n, suffix, col) in enumerate(cells)])
    base = dated.select(*series_labels(df), stem.alias("_stem"), "_year",
                        *([order.alias("_order")] if order is not None else []),
                        F.explode(entries).alias("c"))
    cols = [
        "measurement", "community", "scenario", "resolution", "daterange",
        F.concat(F.col("_stem"), F.col("c.suffix")).alias("field"),
        F.try_make_timestamp(F.col("_year"), F.col("c.month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("time"),
        finite_number(F.col("c.cell")).alias("value"),
    ]
    if order is not None:
        cols.append(F.struct(F.col("_order.*"), F.col("c.pos").alias("cell")).alias("_order"))
    values = evaluate_once(base.select(*cols))
    return values.where(F.col("time").isNotNull() & F.col("value").isNotNull())


def unpivot_long(df: DataFrame) -> DataFrame:
    """Long rows to points: one per numeric cell of a readable date row."""
    order = F.col(ORDER_COL) if ORDER_COL in df.columns else None
    headers = header_map(df)
    date_key = next(h for h in DATE_COLUMNS if h in headers)
    others = [(i, name) for i, name in enumerate(df.columns) if name not in (headers[date_key], ORDER_COL)]
    if not others:
        return _empty_points(df, order is not None)
    entries = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(name.strip().lower()).alias("field"),
                                 F.col(f"`{name}`").alias("cell")) for i, name in others])
    dated = evaluate_once(df.select("*", parse_sheet_date(F.col(f"`{headers[date_key]}`")).alias("_time"))).where(
        F.col("_time").isNotNull())
    base = dated.select("_time", *([order.alias("_order")] if order is not None else []),
                        F.explode(entries).alias("c"))
    null = F.lit(None).cast("string")
    cols = [F.lit(MEASUREMENT).alias("measurement"), F.lit(LONG_COMMUNITY).alias("community"),
            null.alias("scenario"), null.alias("resolution"), null.alias("daterange"),
            F.col("c.field").alias("field"), F.col("_time").alias("time"),
            finite_number(F.col("c.cell")).alias("value")]
    if order is not None:
        cols.append(F.struct(F.col("_order.*"), F.col("c.pos").alias("cell")).alias("_order"))
    return evaluate_once(base.select(*cols)).where(F.col("value").isNotNull())


def _empty_points(df: DataFrame, ordered: bool) -> DataFrame:
    null = F.lit(None)
    cols = [null.cast("string").alias(c) for c in SERIES] + [null.cast("timestamp").alias("time"),
                                                              null.cast("double").alias("value")]
    if ordered:
        cols.append(null.cast("struct<sheet:int,file:string,row:bigint,cell:int>").alias("_order"))
    return df.select(*cols).where(F.lit(False))


def sheet_points(df: DataFrame) -> DataFrame:
    """Points of any supported sheet, by its detected layout."""
    layout = detect_layout(df)
    if layout == "wide":
        # Statistics sheets date rows by daterange alone; bare-month sheets fall back to decade.
        has_stats = any(suffix for _, suffix, _ in _month_cells(df))
        return unpivot_wide(df, use_decade=not has_stats)
    return unpivot_long(df)


def undatable_rows(df: DataFrame, sheet: str) -> DataFrame:
    """The rows ingest drops for want of a year or date: ``(sheet, raw_text, <row>)``."""
    layout = detect_layout(df)
    if layout == "wide":
        has_stats = any(suffix for _, suffix, _ in _month_cells(df))
        judged = wide_span(df, use_decade=not has_stats)
        bad = span_year(judged).isNull()
    else:
        headers = header_map(df)
        judged = F.col(f"`{headers[next(h for h in DATE_COLUMNS if h in headers)]}`")
        bad = parse_sheet_date(judged).isNull()
    row = [F.col(f"`{c}`") for c in df.columns if c != ORDER_COL]
    return df.select(F.lit(sheet).alias("sheet"), judged.alias("raw_text"), *row).where(bad)


def undatable_summary(rows: DataFrame) -> DataFrame:
    """``(sheet, raw_text, dropped_rows)`` per distinct raw text."""
    return rows.groupBy("sheet", "raw_text").agg(F.count(F.lit(1)).alias("dropped_rows"))


def last_by_order(points: DataFrame) -> DataFrame:
    """One row per point key: the value of the point latest in ``_order``."""
    key = SERIES + ["time"]
    return (points.groupBy(*key).agg(F.max_by("value", "_order").alias("value"))
            .select(*key, "value"))


def normalized_header_names(df: DataFrame) -> DataFrame:
    """Rename columns to their trimmed, lower-cased headers."""
    return df.select(*[F.col(f"`{c}`").alias(c.strip().lower()) for c in df.columns])


__all__ = [
    "MONTHS", "detect_layout", "date_rows_by_span", "label_series", "unpivot_wide", "unpivot_long",
    "sheet_points", "undatable_rows", "undatable_summary", "last_by_order", "lower_trimmed",
    "normalized_header_names", "field_stem",
]
