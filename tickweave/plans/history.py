"""History queries over the clean typed history table.

Point and window look-ups, latest values, newest N points, long/wide/typed
shapes, calendar resampling and filling, presentation by period, strict
uniqueness checks and restatement merges.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.dates import period_end, period_label, period_start
from tickweave.functions.text import clean_text
from tickweave.operators.shape import latest_dated, pivot_last, typed_value_columns, value_text, wide_to_long
from tickweave.plans.ingest import (HISTORY_INGEST_SQL, RESOLVED_HISTORY_SQL, history_table, land_history,
                                    resolve_history)
from tickweave.session import prepare, run_path
from tickweave.sources import read_table

POINT_FIELDS = ["PX_LAST", "PX_VOLUME", "CUR_MKT_CAP", "FUND_NET_ASSET_VAL"]
WIDE_FIELDS = ["PX_LAST", "PX_VOLUME", "EQY_WEIGHTED_AVG_PX", "TURNOVER", "CUR_MKT_CAP", "FUND_NET_ASSET_VAL"]

# Declared type of each field; fields not listed are float64.
FIELD_TYPES = {"FUT_CUR_GEN_TICKER": "string", "PX_VOLUME": "int64"}


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def field_type(field_col="field") -> F.Column:
    expr = F.lit("float64")
    for name, kind in FIELD_TYPES.items():
        expr = F.when(F.col(field_col) == name, F.lit(kind)).otherwise(expr)
    return expr


def numeric(history: DataFrame) -> DataFrame:
    return history.filter(F.col("value_num").isNotNull())


# --------------------------------------------------------------------------- look-ups

def point_lookup(history: DataFrame, requests: DataFrame, as_of) -> DataFrame:
    """One row per request (ticker, field): latest value on or before ``as_of``, null row when none."""
    latest = (numeric(history).filter(F.col("date") <= F.lit(_date(as_of)))
              .groupBy("ticker", "field").agg(latest_dated().alias("w")))
    req = requests.withColumn("field", F.upper(F.trim("field")))
    return (req.join(latest, ["ticker", "field"], "left")
            .select("ticker", "field", value_text(F.col("w.value_num"), F.lit(None)).alias("value"),
                    F.col("w.date").alias("value_date")))


def point_values(spark: SparkSession, base: str, fields=tuple(POINT_FIELDS), as_of="2025-06-30") -> DataFrame:
    """Every history ticker x ``fields``: latest value as text and its date; no request dropped."""
    prepare(spark)
    raw = read_table(spark, base, "field_history")
    tickers = raw.select(F.trim("ticker").alias("ticker")).distinct()
    requests = tickers.select("ticker", F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"))
    return point_lookup(history_table(spark, base), requests, as_of)


def history_window(spark: SparkSession, base: str, start=None, end="2025-06-30",
                   fields=("PX_LAST", "PX_VOLUME")) -> DataFrame:
    """Long history of ``fields`` with dates in [start, end]; start defaults to end minus 8 weeks."""
    prepare(spark)
    e = _date(end)
    s = _date(start) if start else e - dt.timedelta(weeks=8)
    wanted = [f.strip().upper() for f in fields]
    return (numeric(history_table(spark, base))
            .filter(F.col("date").between(F.lit(s), F.lit(e)) & F.col("field").isin(wanted))
            .select("ticker", "date", "field", F.col("value_num").alias("value")))


def latest_field_value(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Latest non-null cleaned value per ticker and field; ties by loaded_at, then text."""
    prepare(spark)
    raw = read_table(spark, base, "field_history")
    rows = raw.select(F.trim("ticker").alias("ticker"), F.upper(F.trim("field")).alias("field"), "date",
                      "loaded_at", clean_text("value").alias("value")).filter(F.col("value").isNotNull())
    if as_of is not None:
        rows = rows.filter(F.col("date") <= F.lit(_date(as_of)))
    return (rows.groupBy("ticker", "field").agg(F.max(F.struct("date", "loaded_at", "value")).alias("w"))
            .select("ticker", "field", F.col("w.date").alias("date"), F.col("w.value").alias("value")))


def newest_points(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` latest dated values per ticker and field, rank 1 the newest.

    ``row_number <= n`` lets Spark cut each group to n rows in every map task
    before the shuffle, so a hot ticker sends at most n rows per task.
    """
    prepare(spark)
    w = Window.partitionBy("ticker", "field").orderBy(F.col("date").desc())
    return (numeric(history_table(spark, base))
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("ticker", "field", "date", F.col("value_num").alias("value"), "rank"))


# --------------------------------------------------------------------------- shapes

def long_to_wide(spark: SparkSession, base: str, date="2025-06-30", fields=tuple(WIDE_FIELDS)) -> DataFrame:
    """Raw value text of each field on ``date``, one row per ticker; last load wins even when null."""
    prepare(spark)
    raw = read_table(spark, base, "field_history")
    rows = (raw.filter(F.col("date") == F.lit(_date(date)))
            .select(F.trim("ticker").alias("ticker"), F.upper(F.trim("field")).alias("field"), "loaded_at", "value")
            .filter(F.col("ticker").isNotNull() & F.col("field").isNotNull() & F.col("field").isin(list(fields))))
    return pivot_last(rows, list(fields), ["loaded_at", "value"])


def wide_to_long_job(spark: SparkSession, base: str, date="2025-06-30") -> DataFrame:
    """The wide table of :func:`long_to_wide` back to long rows, null cells included."""
    return wide_to_long(long_to_wide(spark, base, date), WIDE_FIELDS)


def typed_long(spark: SparkSession, base: str) -> DataFrame:
    """Resolved history values spread over six typed columns by each field's declared type."""
    prepare(spark)
    resolved = resolve_history(read_table(spark, base, "field_history"))
    return resolved.select("ticker", "date", "field", *typed_value_columns(field_type(), F.col("value")))


def long_with_dtype(spark: SparkSession, base: str) -> DataFrame:
    """History rows with the value as text plus the field's type name."""
    prepare(spark)
    h = history_table(spark, base)
    return h.select("ticker", "date", "field", value_text(F.col("value_num"), F.col("value_text")).alias("value"),
                    field_type().alias("dtype"))


# --------------------------------------------------------------------------- calendar

def resample(history: DataFrame, periodicity: str = "M", date_mode: str = "ACTUAL") -> DataFrame:
    """Last value per ticker, field and calendar period, dated by the value or the period end."""
    p = periodicity.upper()
    if p not in ("W", "M", "Q", "S", "Y"):
        raise ValueError("periodicity must be W, M, Q, S or Y")
    mode = date_mode.upper()
    if mode not in ("ACTUAL", "CALENDAR"):
        raise ValueError("date mode must be ACTUAL or CALENDAR")
    last = (numeric(history).groupBy("ticker", "field", period_start("date", p).alias("_p"))
            .agg(latest_dated().alias("w")))
    d = F.col("w.date") if mode == "ACTUAL" else period_end(F.col("_p"), p)
    return last.select("ticker", "field", d.alias("date"), F.col("w.value_num").alias("value"))


def period_resample(spark: SparkSession, base: str, periodicity: str = "M", date_mode: str = "ACTUAL") -> DataFrame:
    prepare(spark)
    return resample(history_table(spark, base), periodicity, date_mode)


def fiscal_periods(history: DataFrame, calendar: DataFrame, periodicity: str = "Q") -> DataFrame:
    """Last value of each company's own fiscal quarters (Q), half-years (S) or years (Y).

    ``history`` holds (ticker, date, field, value_num) and ``calendar`` (ticker, year_end_month), one row per
    ticker. A fiscal year ends with that month and is named after the calendar year of its last day. Tickers
    without a calendar are left out.
    """
    months = {"Q": 3, "S": 6, "Y": 12}.get(periodicity.upper())
    if months is None:
        raise ValueError(f"unknown periodicity {periodicity!r}; use Q, S or Y")
    rows = numeric(history).join(calendar, "ticker")
    year = F.year("date") + (F.month("date") > F.col("year_end_month")).cast("int")
    part = F.floor(F.pmod(F.month("date") - F.col("year_end_month") - 1, F.lit(12)) / months).cast("int") + 1
    end = F.last_day(F.add_months(F.make_date(year, F.col("year_end_month"), F.lit(1)), part * months - 12))
    label = {3: F.concat(year.cast("string"), F.lit("Q"), part.cast("string")), 6: F.concat(year.cast("string"), F.lit("H"), part.cast("string")),
             12: year.cast("string")}[months]
    return (rows.groupBy("ticker", "field", label.alias("period"), end.alias("period_end")).agg(latest_dated().alias("w"))
            .select("ticker", "field", "period", "period_end", "w.date", F.col("w.value_num").alias("value")))


def fill_calendar(series: DataFrame, keys, days: str = "WEEKDAYS", fill: str = "PREVIOUS",
                  value_col: str = "value") -> DataFrame:
    """Densify each series to every day (or weekday) between its first and last date.

    Missing days take the latest earlier value (PREVIOUS) or null (NIL) and are
    flagged ``filled``.  The calendar of a key is bounded by its date span, and
    the forward fill is a running window within the key.
    """
    days, fill = days.upper(), fill.upper()
    if days not in ("WEEKDAYS", "ALL") or fill not in ("PREVIOUS", "NIL"):
        raise ValueError("days must be WEEKDAYS or ALL and fill PREVIOUS or NIL")
    keys = list(keys)
    span = series.groupBy(*keys).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    cal = span.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("date"))
    joined = cal.join(series.select(*keys, "date", F.col(value_col).alias("_v")), keys + ["date"], "left")
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    carried = F.last("_v", ignorenulls=True).over(w) if fill == "PREVIOUS" else F.col("_v")
    out = joined.select(*keys, "date", carried.alias(value_col), F.col("_v").isNull().alias("filled"))
    # Weekends go after the fill, so Monday can take a weekend's value.
    return out.filter(F.dayofweek("date").between(2, 6)) if days == "WEEKDAYS" else out


def calendar_fill(spark: SparkSession, base: str, days: str = "WEEKDAYS", fill: str = "PREVIOUS") -> DataFrame:
    prepare(spark)
    series = numeric(history_table(spark, base)).select("ticker", "field", "date", F.col("value_num").alias("value"))
    return fill_calendar(series, ["ticker", "field"], days, fill).select("ticker", "field", "date", "value", "filled")


def period_presentation(spark: SparkSession, base: str, periodicity: str = "M", descending: bool = False,
                        **window_args) -> DataFrame:
    """History window rows, last per period, labelled and sorted ticker, date, field."""
    prepare(spark)
    rows = history_window(spark, base, **window_args)
    last = (rows.groupBy("ticker", "field", period_label("date", periodicity).alias("period"))
            .agg(F.max(F.struct("date", "value")).alias("w"))
            .select("ticker", "period", "field", F.col("w.value").alias("value"), F.col("w.date").alias("date")))
    d = F.col("date").desc() if descending else F.col("date").asc()
    return last.orderBy(F.col("ticker").asc(), d, F.col("field").asc())


def panel(history: DataFrame, fields: list[str], periodicity: str = "M") -> DataFrame:
    """One row per ticker and date with a value in any of ``fields``, a column per field and the period's label."""
    rows = numeric(history).filter(F.col("field").isin(fields))
    wide = rows.groupBy("ticker", "date").agg(*[F.max(F.when(F.col("field") == f, F.col("value_num"))).alias(f) for f in fields])
    return wide.select("ticker", "date", period_label("date", periodicity).alias("period"), *fields)


def history_panel(spark: SparkSession, base: str, start=None, end=None, periodicity: str = "M", descending: bool = False) -> DataFrame:
    """Daily history in horizontal layout, by ticker and date; nothing is carried forward."""
    prepare(spark)
    rows = history_table(spark, base)
    if start is not None:
        rows = rows.filter(F.col("date") >= F.lit(_date(start)))
    if end is not None:
        rows = rows.filter(F.col("date") <= F.lit(_date(end)))
    return panel(rows, WIDE_FIELDS, periodicity).orderBy("ticker", F.col("date").desc() if descending else F.col("date"))


# --------------------------------------------------------------------------- quality and merges

class ConflictError(ValueError):
    """A key whose rows carry different values."""


def conflicts(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Keys (ticker, date, upper field) whose rows carry two or more distinct cleaned values.

    A null value counts as a value.  With ``strict``, a ConflictError is raised
    at once when any conflicting key exists.
    """
    rows = raw.select(F.trim("ticker").alias("ticker"), "date", F.upper(F.trim("field")).alias("field"),
                      clean_text("value").alias("value"))
    g = (rows.groupBy("ticker", "date", "field")
         .agg(F.array_sort(F.collect_set("value")).alias("_set"),
              F.max(F.col("value").isNull().cast("int")).alias("_has_null"),
              F.count(F.lit(1)).alias("n_rows")))
    values = F.when(F.col("_has_null") == 1, F.concat(F.array(F.lit(None).cast("string")), F.col("_set"))) \
        .otherwise(F.col("_set"))
    out = (g.withColumn("n_values", (F.size("_set") + F.col("_has_null")).cast("long"))
           .filter(F.col("n_values") >= 2)
           .select("ticker", "date", "field", "n_values", "n_rows", values.alias("values")))
    first = out.select("ticker", "date", "field").first() if strict else None
    if first:
        raise ConflictError(f"conflicting history values for {first.ticker} {first.field} {first.date}")
    return out


def history_conflicts(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    prepare(spark)
    return conflicts(read_table(spark, base, "field_history"), strict)


def merge_restatements(base_rows: DataFrame, batch_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged, changes): upsert the batch's resolved keys into the base's.

    Both sides are resolved per key (latest load wins).  ``changes`` has one
    row per batch key with action insert, update or same; ``merged`` is the
    resolved table over both sides, so merging the same batch again is a no-op.
    """
    b, n = resolve_history(base_rows), resolve_history(batch_rows)
    keys = ["ticker", "date", "field"]
    joined = n.alias("n").join(b.alias("b"), keys, "left")
    action = (F.when(F.col("b.loaded_at").isNull(), F.lit("insert"))
              .when(F.col("n.value").eqNullSafe(F.col("b.value")), F.lit("same"))
              .otherwise(F.lit("update")))
    changes = joined.select(*keys, F.col("b.value").alias("old_value"), F.col("n.value").alias("new_value"),
                            action.alias("action"))
    merged = resolve_history(base_rows.unionByName(batch_rows))
    return merged, changes


def history_restatement_merge(spark: SparkSession, base: str, cut="2025-01-01 00:00:00",
                              out: str | None = None) -> DataFrame:
    """Split the loads at ``cut``, merge the later batch into the earlier table, report each batch key."""
    prepare(spark)
    raw = read_table(spark, base, "field_history")
    c = F.to_timestamp(F.lit(cut))
    first, later = raw.filter(F.col("loaded_at") < c), raw.filter(F.col("loaded_at") >= c)
    _, changes = merge_restatements(first, later)
    out = out or run_path(spark, "history_merge")
    land_history(first, out)
    land_history(later, out)
    return changes


# --------------------------------------------------------------------------- reference SQL (DuckDB)

POINT_VALUES_SQL = f"""
WITH h AS ({HISTORY_INGEST_SQL}),
t AS (SELECT DISTINCT trim(ticker) AS ticker FROM field_history),
r AS (SELECT ticker, f.field FROM t, (VALUES ('PX_LAST'), ('PX_VOLUME'), ('CUR_MKT_CAP'), ('FUND_NET_ASSET_VAL')) f(field)),
l AS (SELECT ticker, field, max(date) AS value_date, arg_max(value_num, date) AS v
      FROM h WHERE value_num IS NOT NULL AND date <= DATE '2025-06-30' GROUP BY ALL)
SELECT r.ticker, r.field,
       CASE WHEN l.v IS NULL THEN NULL
            ELSE regexp_replace(CAST(l.v AS VARCHAR), '\\.0$', '') END AS value,
       l.value_date
FROM r LEFT JOIN l USING (ticker, field)
"""

HISTORY_WINDOW_SQL = f"""
WITH h AS ({HISTORY_INGEST_SQL})
SELECT ticker, date, field, value_num AS value FROM h
WHERE value_num IS NOT NULL AND date BETWEEN DATE '2025-05-05' AND DATE '2025-06-30'
  AND field IN ('PX_LAST', 'PX_VOLUME')
"""

LATEST_FIELD_VALUE_SQL = """
SELECT ticker, field, date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, field ORDER BY date DESC, loaded_at DESC, value DESC) rn
  FROM (SELECT trim(ticker) AS ticker, upper(trim(field)) AS field, date, loaded_at,
               CASE WHEN lower(trim(value)) IN ('', 'nan', 'n/a', '#n/a', 'null') THEN NULL ELSE trim(value) END AS value
        FROM field_history) s WHERE value IS NOT NULL) r
WHERE rn = 1
"""

NEWEST_POINTS_SQL = f"""
WITH h AS ({HISTORY_INGEST_SQL})
SELECT ticker, field, date, value, rank FROM (
  SELECT ticker, field, date, value_num AS value,
         row_number() OVER (PARTITION BY ticker, field ORDER BY date DESC) AS rank
  FROM h WHERE value_num IS NOT NULL) r WHERE rank <= 5
"""

LONG_TO_WIDE_SQL = """
WITH r AS (
  SELECT trim(ticker) AS ticker, upper(trim(field)) AS field, loaded_at, value FROM field_history
  WHERE date = DATE '2025-06-30' AND ticker IS NOT NULL AND field IS NOT NULL),
l AS (SELECT ticker, field, value FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, field ORDER BY loaded_at DESC, value DESC NULLS LAST) rn
        FROM r WHERE field IN ('PX_LAST','PX_VOLUME','EQY_WEIGHTED_AVG_PX','TURNOVER','CUR_MKT_CAP','FUND_NET_ASSET_VAL')) x
      WHERE rn = 1)
SELECT ticker,
  max(value) FILTER (WHERE field = 'PX_LAST') AS PX_LAST,
  max(value) FILTER (WHERE field = 'PX_VOLUME') AS PX_VOLUME,
  max(value) FILTER (WHERE field = 'EQY_WEIGHTED_AVG_PX') AS EQY_WEIGHTED_AVG_PX,
  max(value) FILTER (WHERE field = 'TURNOVER') AS TURNOVER,
  max(value) FILTER (WHERE field = 'CUR_MKT_CAP') AS CUR_MKT_CAP,
  max(value) FILTER (WHERE field = 'FUND_NET_ASSET_VAL') AS FUND_NET_ASSET_VAL
FROM l GROUP BY ticker
"""

PERIOD_RESAMPLE_SQL = f"""
WITH h AS ({HISTORY_INGEST_SQL})
SELECT ticker, field, max(date) AS date, arg_max(value_num, date) AS value
FROM h WHERE value_num IS NOT NULL GROUP BY ticker, field, date_trunc('month', date)
"""

CALENDAR_FILL_SQL = f"""
WITH h AS ({HISTORY_INGEST_SQL}),
v AS (SELECT ticker, field, date, value_num AS value FROM h WHERE value_num IS NOT NULL),
s AS (SELECT ticker, field, min(date) AS lo, max(date) AS hi FROM v GROUP BY ALL),
d AS (SELECT ticker, field, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM s)
SELECT * FROM (SELECT d.ticker, d.field, d.date,
       last_value(v.value IGNORE NULLS) OVER (PARTITION BY d.ticker, d.field ORDER BY d.date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
       v.value IS NULL AS filled
FROM d LEFT JOIN v USING (ticker, field, date)) x WHERE isodow(date) <= 5
"""

HISTORY_CONFLICTS_SQL = """
WITH r AS (SELECT trim(ticker) AS ticker, date, upper(trim(field)) AS field,
                  CASE WHEN lower(trim(value)) IN ('', 'nan', 'n/a', '#n/a', 'null') THEN NULL ELSE trim(value) END AS value
           FROM field_history)
SELECT ticker, date, field,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values,
       count(*) AS n_rows,
       list_sort(list(DISTINCT value), 'ASC', 'NULLS FIRST') AS "values",
       max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS has_null
FROM r GROUP BY ALL
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) >= 2
"""

HISTORY_RESTATEMENT_MERGE_SQL = f"""
WITH b AS ({RESOLVED_HISTORY_SQL.replace('FROM field_history', "FROM field_history WHERE loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'")}),
n AS ({RESOLVED_HISTORY_SQL.replace('FROM field_history', "FROM field_history WHERE loaded_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'")})
SELECT n.ticker, n.date, n.field, b.value AS old_value, n.value AS new_value,
       CASE WHEN b.loaded_at IS NULL THEN 'insert'
            WHEN n.value IS NOT DISTINCT FROM b.value THEN 'same' ELSE 'update' END AS action
FROM n LEFT JOIN b USING (ticker, date, field)
"""
