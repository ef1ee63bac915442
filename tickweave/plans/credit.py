"""Credit index series: the series in force per date, the traded series, tenor curve tickers.

A family's series ladder is a small fixed table; requests are families by
month ends.  The series in force is found by an as-of lookup on a running
maximum of series over start dates, so a series that starts before its
predecessor is still handled, and no request is paired with every series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.instruments import tenor_years
from tickweave.operators.asof import asof_dated
from tickweave.plans.futures import month_ends
from tickweave.plans.ingest import history_table
from tickweave.session import prepare
from tickweave.sources import read_table


def first_versions(series: DataFrame) -> DataFrame:
    """Version-1 row of each (index_family, series), with ladder checks.

    ``valid_up`` is true when this series and every higher one have a start
    date and starts strictly rise with series from here upward.
    """
    v1 = (series.filter(F.col("version") == 1)
          .groupBy("index_family", "series")
          .agg(F.min(F.struct("ticker", "accrual_start_date")).alias("r"))
          .select("index_family", "series", "r.ticker", "r.accrual_start_date"))
    up = Window.partitionBy("index_family").orderBy("series")
    nxt = F.lead("accrual_start_date").over(up)
    is_top = F.lead("series").over(up).isNull()
    bad = (F.col("accrual_start_date").isNull()
           | (~is_top & (nxt.isNull() | (F.col("accrual_start_date") >= nxt))))
    v1 = v1.withColumn("_bad", bad.cast("int"))
    above = Window.partitionBy("index_family").orderBy(F.col("series").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = Window.partitionBy("index_family").orderBy("accrual_start_date", "series").rowsBetween(Window.unboundedPreceding, 0)
    return (v1.withColumn("valid_up", F.max("_bad").over(above) == 0)
            .withColumn("in_force", F.when(F.col("accrual_start_date").isNotNull(), F.max("series").over(cum)))
            .drop("_bad"))


def resolve_series(requests: DataFrame, series: DataFrame) -> DataFrame:
    """For requests (index_family, as_of_date): the greatest series started by the date, validated."""
    v1 = first_versions(series)
    starts = v1.filter(F.col("in_force").isNotNull()).select("index_family", "accrual_start_date", "in_force")
    found = asof_dated(requests, starts, "index_family", "index_family", "as_of_date", "accrual_start_date",
                       "in_force", "_f", tiebreak="in_force")
    found = found.withColumn("series", F.col("_fvalue")).drop("_fvalue", "_fdate")
    out = found.join(v1.select("index_family", "series", "ticker", "accrual_start_date", "valid_up"),
                     ["index_family", "series"], "left")
    ok = F.col("series").isNotNull() & F.coalesce(F.col("valid_up"), F.lit(False))
    return out.select("index_family", "as_of_date",
                      F.when(ok, F.col("series")).cast("int").alias("series"),
                      F.when(ok, F.col("ticker")).alias("ticker"),
                      F.when(ok, F.col("accrual_start_date")).alias("accrual_start_date"),
                      F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"))


def series_requests(series: DataFrame, start="2024-01-31", end="2025-06-30") -> DataFrame:
    return (series.select("index_family").distinct()
            .select("index_family", F.explode(month_ends(start, end)).alias("as_of_date")))


def cds_series_resolve(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    s = read_table(spark, base, "cds_series")
    return resolve_series(series_requests(s), s)


def choose_active(resolved: DataFrame, series: DataFrame, prices: DataFrame, lookback_days: int = 10) -> DataFrame:
    """Traded series per resolved (family, date): current if recently priced, else the previous one."""
    v1 = first_versions(series).select("index_family", "series", "ticker")
    prev = Window.partitionBy("index_family").orderBy("series")
    v1 = v1.withColumn("prev_series", F.lag("series").over(prev)).withColumn("prev_ticker", F.lag("ticker").over(prev))
    ok = resolved.filter(F.col("status") == "ok").join(
        v1.select("index_family", "series", "prev_series", "prev_ticker"), ["index_family", "series"], "left")
    px = prices.select("ticker", "date", "value_num")
    ok = asof_dated(ok, px, "ticker", "ticker", "as_of_date", "date", "value_num", "_c")
    ok = asof_dated(ok, px, "prev_ticker", "ticker", "as_of_date", "date", "value_num", "_p")
    lo = F.date_sub("as_of_date", lookback_days)
    cur_priced = F.col("_cdate").isNotNull() & (F.col("_cdate") >= F.least(lo, F.col("accrual_start_date")))
    prev_priced = F.col("_pdate").isNotNull() & (F.col("_pdate") >= lo)
    choice = (F.when(cur_priced, F.lit("current")).when(F.col("prev_series").isNull(), F.lit("current"))
              .when(prev_priced, F.lit("previous")).otherwise(F.lit("error")))
    ok = ok.withColumn("choice", choice)
    return ok.select("index_family", "as_of_date",
                     F.when(F.col("choice") == "current", F.col("series"))
                     .when(F.col("choice") == "previous", F.col("prev_series")).cast("int").alias("series"),
                     F.when(F.col("choice") == "current", F.col("ticker"))
                     .when(F.col("choice") == "previous", F.col("prev_ticker")).alias("ticker"),
                     "choice")


def active_cds_series(spark: SparkSession, base: str, lookback_days: int = 10) -> DataFrame:
    prepare(spark)
    s = read_table(spark, base, "cds_series")
    prices = history_table(spark, base).filter((F.col("field") == "PX_LAST") & F.col("value_num").isNotNull())
    return choose_active(resolve_series(series_requests(s), s), s, prices, lookback_days)


def index_curve(series: DataFrame, prices: DataFrame) -> DataFrame:
    """Each family's curve on every day with a price: all tenors of the newest version of the series in force.

    ``prices`` (ticker, date, value_num) hold one tenor only, that of 5 years. Others lie off it by the
    years between them; the upfront, the flat spread and the risk follow from price and years. Without
    a price of that version on the day, a tenor keeps its row with nulls.
    """
    priced = prices.join(series.select("ticker").distinct(), "ticker", "left_semi")
    days = priced.select(F.col("date").alias("as_of_date")).distinct()
    last = days.agg(F.max("as_of_date").alias("day")).first().day
    starts = series.groupBy("index_family").agg(F.min("accrual_start_date").alias("start")).filter(F.col("start") <= F.lit(last).cast("date"))
    wanted = starts.select("index_family", F.explode(F.sequence("start", F.lit(last).cast("date"))).alias("as_of_date")).join(days, "as_of_date")
    in_force = resolve_series(wanted, series).filter(F.col("status") == "ok").select("index_family", F.col("as_of_date").alias("date"), "series")
    newest = Window.partitionBy("index_family", "series").orderBy(F.col("version").desc_nulls_last(), F.col("ticker").asc_nulls_last())
    versions = series.withColumn("place", F.row_number().over(newest)).filter(F.col("place") == 1)
    tenors = (tenor_tickers(versions).filter(F.col("tenor").isNotNull())
              .select(F.col("ticker").alias("version_ticker"), "tenor", "curve_ticker", "tenor_years").distinct())
    rows = in_force.join(versions.select("index_family", "series", "version", F.col("ticker").alias("version_ticker")), ["index_family", "series"])
    own = priced.select(F.col("ticker").alias("version_ticker"), "date", F.col("value_num").alias("own_price"))
    rows = rows.join(tenors, "version_ticker").join(own, ["version_ticker", "date"], "left")
    price, years = F.col("own_price") + 5 - F.col("tenor_years"), F.col("tenor_years")
    return rows.select("index_family", "date", "tenor", "series", "version", F.col("curve_ticker").alias("ticker"), price.alias("px_last"),
                       (100 - price).alias("upfront_last"), (F.col("own_price") * years / 5).alias("flat_spread"),
                       F.when(F.col("own_price").isNotNull(), years).alias("bpv"))


def credit_index_curve(spark: SparkSession, base: str) -> DataFrame:
    """Term structure of every credit index family per day: price, upfront, flat spread and risk by tenor."""
    prepare(spark)
    prices = history_table(spark, base).filter((F.col("field") == "PX_LAST") & F.col("value_num").isNotNull())
    return index_curve(read_table(spark, base, "cds_series"), prices.select("ticker", "date", "value_num"))


# A tenor token: a digit run followed by Y or M, standing alone.
TENOR_TOKEN = r"(^|\s)[0-9]+[YM](\s|$)"


def tenor_tickers(series: DataFrame) -> DataFrame:
    """One row per ticker and tenor, in list order, with the curve ticker of that tenor."""
    rows = series.select("ticker", F.posexplode("tenors").alias("_pos", "tenor"))
    return rows.select(
        "ticker", (F.col("_pos") + 1).cast("int").alias("tenor_pos"), "tenor",
        F.regexp_replace("ticker", F.lit(TENOR_TOKEN), F.concat(F.lit("$1"), F.col("tenor"), F.lit("$2")))
        .alias("curve_ticker"),
        tenor_years("tenor").alias("tenor_years"))


def cds_tenor_tickers(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return tenor_tickers(read_table(spark, base, "cds_series"))


# --------------------------------------------------------------------------- ticker grammar

# Index words up to the first series token; GEN or S<number>; an optional V<number>; tenor; asset.
INDEX_TICKER = (r"^((?:(?!(?:GEN|S[0-9]+) )\S+ )+)(?:(GEN)|S0*([1-9][0-9]{0,8})) (?:V0*([1-9][0-9]{0,8}) )?(?!V[0-9])(\S+) (\S+)$")


def parse_index_tickers(tickers: DataFrame) -> DataFrame:
    """``tickers`` (ticker) with the parts of a credit index ticker, all null where the text isn't one."""
    words = F.trim(F.regexp_replace("ticker", r"\s+", " "))
    valid = F.coalesce(words.rlike(INDEX_TICKER) & (F.size(F.split(words, " ")) >= 5), F.lit(False))
    part = lambda k: F.when(F.col("is_valid"), F.nullif(F.trim(F.regexp_extract(words, INDEX_TICKER, k)), F.lit("")))
    return tickers.withColumn("is_valid", valid).select(
        "ticker", "is_valid", part(1).alias("index_name"), part(3).cast("int").alias("series"), part(4).cast("int").alias("version"),
        part(5).alias("tenor"), part(6).alias("asset"), F.when(F.col("is_valid"), part(2).isNotNull()).alias("is_generic"))


def index_ticker_parts(tickers: DataFrame) -> DataFrame:
    """Parts of each distinct ticker and of its generic alias, with the ticker one series back and a generic's newest series."""
    given = parse_index_tickers(tickers.select("ticker").distinct())
    newest = given.groupBy("index_name").agg(F.max("series").alias("newest"))
    aliases = given.filter("is_valid").select(F.concat_ws(" ", "index_name", F.lit("GEN"), "tenor", "asset").alias("ticker"))
    rows = parse_index_tickers(given.select("ticker").unionByName(aliases).distinct()).join(newest, "index_name", "left")
    of_series = lambda n: F.concat_ws(" ", "index_name", F.concat(F.lit("S"), n.cast("string")), "tenor", "asset")
    return rows.select("ticker", "is_valid", "index_name", "series", "version", "tenor", "asset", "is_generic",
                       F.when(F.col("series") > 1, of_series(F.col("series") - 1)).alias("previous_ticker"),
                       F.when(F.col("is_generic") & F.col("newest").isNotNull(), of_series(F.col("newest"))).alias("specific_ticker"))


def credit_index_ticker_parse(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return index_ticker_parts(read_table(spark, base, "cds_series"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_V1_SQL = """
SELECT index_family, series, min(ticker) AS ticker, arg_min(accrual_start_date, ticker) AS s
FROM cds_series WHERE version = 1 GROUP BY ALL
"""

_MONTH_ENDS_SQL = """
SELECT CAST(unnest(generate_series(DATE '2024-02-01', DATE '2025-07-01', INTERVAL 1 MONTH)) AS DATE) - 1 AS as_of_date
"""


def series_in_force_sql(days_sql: str) -> str:
    """The series in force of each family on the days (as_of_date) of a statement."""
    return f"""
WITH v AS ({_V1_SQL}),
d AS ({days_sql}),
r AS (SELECT DISTINCT index_family, as_of_date FROM cds_series, d),
a AS (SELECT r.index_family, r.as_of_date,
             (SELECT max(series) FROM v WHERE v.index_family = r.index_family AND v.s <= r.as_of_date) AS ans
      FROM r),
chk AS (SELECT a.*,
               (SELECT count(*) FROM v WHERE v.index_family = a.index_family AND v.series >= a.ans AND (
                   v.s IS NULL OR EXISTS (SELECT 1 FROM v w WHERE w.index_family = v.index_family AND w.series > v.series
                                          AND (w.s IS NULL OR w.s <= v.s)))) AS bad
        FROM a)
SELECT chk.index_family, chk.as_of_date,
       CASE WHEN ans IS NOT NULL AND bad = 0 THEN ans END AS series,
       CASE WHEN ans IS NOT NULL AND bad = 0 THEN v.ticker END AS ticker,
       CASE WHEN ans IS NOT NULL AND bad = 0 THEN v.s END AS accrual_start_date,
       CASE WHEN ans IS NOT NULL AND bad = 0 THEN 'ok' ELSE 'error' END AS status
FROM chk LEFT JOIN v ON v.index_family = chk.index_family AND v.series = chk.ans
"""


CDS_SERIES_RESOLVE_SQL = series_in_force_sql(_MONTH_ENDS_SQL)


def active_cds_series_sql(history_sql: str, lookback_days: int = 10) -> str:
    return f"""
WITH h AS ({history_sql}),
v AS ({_V1_SQL}),
res AS ({CDS_SERIES_RESOLVE_SQL}),
p AS (SELECT ticker, date FROM h WHERE field = 'PX_LAST' AND value_num IS NOT NULL),
x AS (SELECT res.*,
             (SELECT max(series) FROM v WHERE v.index_family = res.index_family AND v.series < res.series) AS prev_series
      FROM res WHERE status = 'ok'),
y AS (SELECT x.*, pv.ticker AS prev_ticker,
             EXISTS (SELECT 1 FROM p WHERE p.ticker = x.ticker AND p.date <= x.as_of_date
                     AND p.date >= least(x.as_of_date - {lookback_days}, x.accrual_start_date)) AS cur_priced,
             EXISTS (SELECT 1 FROM p WHERE p.ticker = pv.ticker AND p.date <= x.as_of_date
                     AND p.date >= x.as_of_date - {lookback_days}) AS prev_priced
      FROM x LEFT JOIN v pv ON pv.index_family = x.index_family AND pv.series = x.prev_series),
z AS (SELECT *, CASE WHEN cur_priced THEN 'current' WHEN prev_series IS NULL THEN 'current'
                     WHEN prev_priced THEN 'previous' ELSE 'error' END AS choice FROM y)
SELECT index_family, as_of_date,
       CASE choice WHEN 'current' THEN series WHEN 'previous' THEN prev_series END AS series,
       CASE choice WHEN 'current' THEN ticker WHEN 'previous' THEN prev_ticker END AS ticker, choice
FROM z
"""


CDS_TENOR_TICKERS_SQL = r"""
WITH e AS (SELECT ticker, unnest(tenors) AS tenor, generate_subscripts(tenors, 1) AS tenor_pos FROM cds_series
           WHERE tenors IS NOT NULL AND len(tenors) > 0)
SELECT ticker, CAST(tenor_pos AS INTEGER) AS tenor_pos, tenor,
       regexp_replace(ticker, '(^|\s)[0-9]+[YM](\s|$)', '\1' || tenor || '\2', 'g') AS curve_ticker,
       CASE regexp_extract(upper(trim(tenor)), '([DMWY])$', 1)
            WHEN 'Y' THEN TRY_CAST(regexp_extract(upper(trim(tenor)), '^([0-9.]+)', 1) AS DOUBLE)
            WHEN 'M' THEN TRY_CAST(regexp_extract(upper(trim(tenor)), '^([0-9.]+)', 1) AS DOUBLE) / 12.0
            WHEN 'W' THEN TRY_CAST(regexp_extract(upper(trim(tenor)), '^([0-9.]+)', 1) AS DOUBLE) * 7.0 / 365.25
            WHEN 'D' THEN TRY_CAST(regexp_extract(upper(trim(tenor)), '^([0-9.]+)', 1) AS DOUBLE) / 365.25 END
         AS tenor_years
FROM e
"""


def credit_index_curve_sql(history_sql: str) -> str:
    return f"""
WITH hist AS ({history_sql}),
p AS (SELECT ticker, date, value_num AS p FROM hist WHERE field = 'PX_LAST' AND value_num IS NOT NULL
      AND ticker IN (SELECT ticker FROM cds_series)),
f AS ({series_in_force_sql("SELECT DISTINCT date AS as_of_date FROM p")}),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY index_family, series ORDER BY version DESC NULLS LAST, ticker) AS k
                       FROM cds_series) x WHERE k = 1),
t AS (SELECT DISTINCT ticker, tenor, curve_ticker, tenor_years AS y FROM ({CDS_TENOR_TICKERS_SQL}) x WHERE tenor IS NOT NULL)
SELECT f.index_family, f.as_of_date AS date, t.tenor, f.series, top.version, t.curve_ticker AS ticker, p + 5 - y AS px_last,
       100 - (p + 5 - y) AS upfront_last, p * y / 5 AS flat_spread, CASE WHEN p IS NOT NULL THEN y END AS bpv
FROM f JOIN top ON top.index_family = f.index_family AND top.series = f.series JOIN t ON t.ticker = top.ticker
LEFT JOIN p ON p.ticker = top.ticker AND p.date = f.as_of_date
WHERE f.status = 'ok'
"""
