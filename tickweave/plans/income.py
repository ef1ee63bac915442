"""Dividends, splits, statements and holdings.

Corporate actions collapse to events, trailing dividend sums run as a range
window over day numbers, back-adjustment factors multiply along a reverse
running window, and statement percentages use a running count of totals as
the group id of detail lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.text import canonical_name, clean_text, header_name
from tickweave.operators.asof import asof_dated, asof_latest
from tickweave.plans.fx import convert_currency
from tickweave.plans.ingest import (HISTORY_INGEST_SQL, MASTER_SQL, clean_corp_actions, history_table, master_table,
                                    normalize_members)
from tickweave.session import prepare
from tickweave.sources import read_table

# Dividend history kinds and the vendor field that carries each.
DIVIDEND_KINDS = {
    "all": "DVD_Hist_All",
    "dvd": "DVD_Hist",
    "split": "Eqy_DVD_Hist_Splits",
    "gross": "Eqy_DVD_Hist_Gross",
    "adjust": "Eqy_DVD_Adjust_Fact",
    "adj_fund": "Eqy_DVD_Adj_Fund",
    "with_amt": "DVD_Hist_All_with_Amt_Status",
    "dvd_amt": "DVD_Hist_with_Amt_Status",
    "gross_amt": "DVD_Hist_Gross_with_Amt_Stat",
    "projected": "BDVD_Pr_Ex_Dts_DVD_Amts_w_Ann",
}

# Short names of dividend columns, as the vendor's dividend reports label them.
DIVIDEND_COLUMNS = {
    "declared_date": "dec_date",
    "ex_date": "ex_date",
    "record_date": "rec_date",
    "payable_date": "pay_date",
    "amount": "dvd_amt",
    "frequency": "dvd_freq",
    "dividend_type": "dvd_type",
}

CASH_TYPES = ["regular_cash", "special_cash", "interim", "final"]
SPLIT_TYPES = ["stock_split"]
EVENT_KEYS = ["ticker", "ex_date", "declared_date", "record_date", "payable_date", "dividend_type"]


def _date(d):
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def dividends(actions: DataFrame, kind: str = "all", start=None, end=None) -> DataFrame:
    """Dividend rows of one kind, ex_date within [start, end], with short column names."""
    k = kind.lower()
    if k not in DIVIDEND_KINDS:
        raise ValueError(f"unknown dividend kind {kind!r}; use one of {sorted(DIVIDEND_KINDS)}")
    rows = actions.filter(F.upper("field") == DIVIDEND_KINDS[k].upper())
    if start is not None:
        rows = rows.filter(F.col("ex_date") >= F.lit(_date(start)))
    if end is not None:
        rows = rows.filter(F.col("ex_date") <= F.lit(_date(end)))
    return rows.select("ticker", *[F.col(src).alias(dst) for src, dst in DIVIDEND_COLUMNS.items()])


def dividends_by_kind(spark: SparkSession, base: str, kind: str = "all", start=None, end=None) -> DataFrame:
    prepare(spark)
    return dividends(clean_corp_actions(read_table(spark, base, "corp_actions")), kind, start, end)


def aggregate_events(actions: DataFrame, types=None) -> DataFrame:
    """Rows sharing all event keys as one event: summed amount (null if all null) and row count.

    Keys group exactly as stored, nulls together.  ``types`` filters by
    canonical type name; a given list drops rows of null type.
    """
    rows = actions
    if types:
        keys = [canonical_name(F.lit(t)) for t in types]
        rows = rows.filter(canonical_name(clean_text("dividend_type")).isin(*keys))
    return rows.groupBy(*EVENT_KEYS).agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n_rows"))


def dividend_events_aggregate(spark: SparkSession, base: str, types=None) -> DataFrame:
    prepare(spark)
    return aggregate_events(read_table(spark, base, "corp_actions"), types)


def trailing_yield(events: DataFrame, prices: DataFrame, start, end, window_days: int = 365) -> DataFrame:
    """Trailing dividend sums and yields per ticker on price dates and ex-dates in [start, end].

    The trailing sum covers ex-dates in (date - window, date]: a range window
    over the day number, lower bound open.  Events before ``start`` count.
    """
    s, e = _date(start), _date(end)
    first = F.min(F.struct(*[F.col(c) for c in ["dividend_type", "declared_date", "record_date", "payable_date"]]))
    ev_day = (events.groupBy("ticker", F.col("ex_date").alias("date"))
              .agg(F.sum("amount").alias("dividend_amount"), first.alias("_first"), F.lit(True).alias("_ev")))
    px = prices.select("ticker", "date", F.col("price"))
    days = ev_day.join(px, ["ticker", "date"], "full_outer")
    dn = F.datediff(F.col("date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("ticker").orderBy(dn).rangeBetween(-(window_days - 1), 0)
    out = days.withColumn("trailing_dividend_amount", F.sum("dividend_amount").over(w))
    out = out.filter(F.col("date").between(F.lit(s), F.lit(e)))
    yld = F.when(F.col("price").isNotNull() & (F.col("price") != 0),
                 F.col("trailing_dividend_amount") / F.col("price"))
    return out.select("ticker", "date", "dividend_amount", "trailing_dividend_amount", "price",
                      yld.alias("dividend_yield"),
                      F.col("_first.dividend_type").alias("dividend_type"),
                      F.col("_first.declared_date").alias("declared_date"),
                      F.col("_first.record_date").alias("record_date"),
                      F.col("_first.payable_date").alias("payable_date"))


def dividend_yield(spark: SparkSession, base: str, start="2024-01-01", end="2025-06-30", window_days: int = 365,
                   types=None) -> DataFrame:
    prepare(spark)
    events = aggregate_events(read_table(spark, base, "corp_actions"), types).filter(F.col("ex_date").isNotNull())
    prices = (history_table(spark, base).filter((F.col("field") == "PX_LAST") & F.col("value_num").isNotNull())
              .select("ticker", "date", F.col("value_num").alias("price")))
    return trailing_yield(events, prices, start, end, window_days)


def adjustment_factors(actions: DataFrame, closes: DataFrame, mode: str = "all") -> DataFrame:
    """(ticker, ex_date, factor) of each action.

    Splits: 1/amount.  Cash: 1 - amount/prev, prev the last close strictly
    before the ex-date (an as-of lookup); skipped without prev or when the
    factor is not positive.
    """
    m = mode.lower()
    if m not in ("all", "dvd", "split"):
        raise ValueError("mode must be all, dvd or split")
    a = actions.filter(F.col("ex_date").isNotNull() & F.col("amount").isNotNull())
    parts = []
    if m in ("all", "split"):
        sp = a.filter(F.col("type_key").isin(SPLIT_TYPES) & (F.col("amount") > 0))
        parts.append(sp.select("ticker", "ex_date", (F.lit(1.0) / F.col("amount")).alias("factor")))
    if m in ("all", "dvd"):
        cash = (a.filter(F.col("type_key").isin(CASH_TYPES))
                .select("ticker", "ex_date", "amount", F.monotonically_increasing_id().alias("_id"))
                .withColumn("_before", F.date_sub("ex_date", 1).cast("timestamp")))
        px = closes.select("ticker", F.col("date").cast("timestamp").alias("_before"),
                           F.datediff("date", F.lit(dt.date(1970, 1, 1))).cast("long").alias("_tb"),
                           F.col("close").alias("prev"))
        with_prev = asof_latest(cash, px, ["ticker"], "_before", "_tb", ["prev"], bucket_seconds=86400 * 366)
        f = F.lit(1.0) - F.col("amount") / F.col("prev")
        parts.append(with_prev.filter(F.col("prev").isNotNull() & (f > 0))
                     .select("ticker", "ex_date", f.alias("factor")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def back_adjust(closes: DataFrame, factors: DataFrame) -> DataFrame:
    """adj_close = close x product of factors of the ticker's actions dated after the row."""
    rows = (closes.select("ticker", "date", "close", F.lit(None).cast("double").alias("_f"), F.lit(1).alias("_k"))
            .unionByName(factors.select("ticker", F.col("ex_date").alias("date"), F.lit(None).cast("double").alias("close"),
                                        F.col("factor").alias("_f"), F.lit(0).alias("_k"))))
    # Descending date; on an equal date the close comes first so that it does
    # not see the action of its own day.
    w = (Window.partitionBy("ticker").orderBy(F.col("date").desc(), F.col("_k").desc())
         .rowsBetween(Window.unboundedPreceding, 0))
    prod = F.coalesce(F.product("_f").over(w), F.lit(1.0))
    out = rows.withColumn("_p", prod).filter(F.col("_k") == 1)
    return out.select("ticker", "date", "close", (F.col("close") * F.col("_p")).alias("adj_close"),
                      F.col("_p").alias("factor"))


def adjusted_prices(spark: SparkSession, base: str, mode: str = "all") -> DataFrame:
    prepare(spark)
    closes = (history_table(spark, base).filter((F.col("field") == "PX_LAST") & F.col("value_num").isNotNull())
              .select("ticker", "date", F.col("value_num").alias("close")))
    factors = adjustment_factors(clean_corp_actions(read_table(spark, base, "corp_actions")), closes, mode)
    out = back_adjust(closes, factors)
    return out.withColumn("factor", F.when(F.col("close") != 0, F.col("adj_close") / F.col("close")))


# --------------------------------------------------------------------------- statements

N_PERIODS = 4


def statement_lines(statements: DataFrame, n_periods: int = N_PERIODS) -> DataFrame:
    """Statement lines in long form with named periods and level percentages."""
    st = statements.dropDuplicates(["ticker", "field", "row_num"])
    key = ["ticker", "field"]
    order_w = Window.partitionBy(*key).orderBy("row_num")
    # Name of each period: the first non-blank header in row order.
    hdr = st.groupBy(*key).agg(*[
        F.min_by(F.col(f"period_{j}_header"),
                 F.when(F.trim(F.col(f"period_{j}_header")) != "", F.col("row_num"))).alias(f"_h{j}")
        for j in range(1, n_periods + 1)])
    names = []
    for j in range(1, n_periods + 1):
        cand = F.when(F.col(f"_h{j}").isNotNull() & (F.trim(F.col(f"_h{j}")) != ""), header_name(F.col(f"_h{j}")))
        taken = F.lit(False)
        for i in range(1, j):
            taken = taken | (F.lower(cand) == F.lower(F.col(f"_n{i}")))
        hdr = hdr.withColumn(f"_n{j}", F.when(cand.isNotNull() & ~F.coalesce(taken, F.lit(False)), cand)
                             .otherwise(F.lit(f"period_{j}")))
        names.append(f"_n{j}")
    st = st.join(hdr.select(*key, *names), key, "left")
    st = st.withColumn("_gid", F.sum(F.when(F.col("level") == 1, 1).otherwise(0)).over(
        order_w.rowsBetween(Window.unboundedPreceding, 0)))
    long = st.select(*key, "row_num", "level", F.trim("label").alias("label"), "_gid", F.explode(F.array(*[
        F.struct(F.col(f"_n{j}").alias("period"), F.col(f"period_{j}_value").alias("value"), F.lit(j).alias("_j"))
        for j in range(1, n_periods + 1)])).alias("p")).select("*", "p.*").drop("p")
    lvl1 = F.sum(F.when(F.col("level") == 1, F.col("value"))).over(Window.partitionBy(*key, "_j"))
    lvl2 = F.sum(F.when(F.col("level") == 2, F.col("value"))).over(Window.partitionBy(*key, "_j", "_gid"))
    pct = (F.when(F.col("value").isNull(), F.lit(None).cast("double"))
           .when((F.col("level") == 1) & (lvl1 != 0), F.lit(100.0) * F.col("value") / lvl1)
           .when((F.col("level") == 2) & (lvl2 != 0), F.lit(100.0) * F.col("value") / lvl2))
    return long.select(*key, "row_num", "level", "label", "period", "value", pct.alias("pct"))


def statement_report(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return statement_lines(read_table(spark, base, "statements"))


# --------------------------------------------------------------------------- holdings

def fund_holdings(spark: SparkSession, base: str) -> DataFrame:
    """Members of each fund (security_type ETP) per snapshot, with ISIN, name and weight rank."""
    prepare(spark)
    members = normalize_members(read_table(spark, base, "constituents"))
    funds = master_table(spark, base).filter(F.col("security_type") == "ETP").select(F.col("ticker").alias("holder_ticker"))
    sec = read_table(spark, base, "securities").select(F.trim("ticker").alias("_mt"), "isin", F.trim("name").alias("name"))
    rows = (members.join(funds, "holder_ticker", "left_semi")
            .withColumn("_mt", F.concat(F.col("member"), F.lit(" Equity")))
            .join(sec, "_mt", "left"))
    w = Window.partitionBy("holder_ticker", "as_of_date").orderBy(F.col("weight").desc_nulls_last(), F.col("member").asc())
    return rows.select(F.col("holder_ticker").alias("fund"), "as_of_date", F.col("member").alias("ticker"), "isin",
                       "name", "weight", "shares", F.row_number().over(w).alias("position"))


def index_members_asof(spark: SparkSession, base: str, as_of="2025-03-15") -> DataFrame:
    """Members of each equity index in its latest snapshot on or before ``as_of``."""
    prepare(spark)
    members = normalize_members(read_table(spark, base, "constituents")).filter(F.col("as_of_date") <= F.lit(_date(as_of)))
    idx = master_table(spark, base).filter(F.col("security_type") == "Equity Index").select(F.col("ticker").alias("holder_ticker"))
    members = members.join(idx, "holder_ticker", "left_semi")
    latest = members.groupBy("holder_ticker").agg(F.max("as_of_date").alias("as_of_date"))
    return (members.join(latest, ["holder_ticker", "as_of_date"], "left_semi")
            .select(F.col("holder_ticker").alias("index_ticker"), F.col("as_of_date").alias("snapshot_date"),
                    "member", "weight"))


def market_values(members: DataFrame, prices: DataFrame, currencies: DataFrame, fx: DataFrame, max_age_days: int = 10) -> DataFrame:
    """US dollar value of each holder's members per snapshot, and the weight of those that could be priced.

    A price (ticker, date, value_num) counts for less than ``max_age_days`` days and is converted at the
    rate of its own date. Members without shares, price, currency or rate add nothing.
    """
    rows = asof_dated(members.withColumn("ticker", F.concat("member", F.lit(" Equity"))), prices, "ticker", "ticker", "as_of_date", "date",
                      "value_num", "price_")
    fresh = F.col("price_date") > F.date_sub("as_of_date", max_age_days)
    rows = rows.withColumn("price", F.when(fresh, F.col("price_value"))).drop("price_value")
    rows = convert_currency(rows, currencies, fx, on_missing="null", value_col="price", date_col="price_date")
    value = F.when(F.col("local_currency").isNotNull(), F.col("shares") * F.col("value"))
    return rows.withColumn("usd", value).groupBy("holder_ticker", "as_of_date").agg(
        F.count(F.lit(1)).alias("n_members"), F.count("usd").alias("n_priced"), F.sum("usd").alias("market_value_usd"),
        F.sum(F.when(F.col("usd").isNotNull(), F.col("weight"))).alias("priced_weight"))


def holdings_market_value(spark: SparkSession, base: str) -> DataFrame:
    """What each fund's and index's holdings were worth in US dollars at every snapshot."""
    prepare(spark)
    prices = history_table(spark, base).filter((F.col("field") == "PX_LAST") & F.col("value_num").isNotNull())
    currencies = (master_table(spark, base).filter(F.col("ticker").isNotNull())
                  .groupBy("ticker").agg(F.min(F.struct("security_id", "currency")).alias("first")).select("ticker", "first.currency"))
    return market_values(normalize_members(read_table(spark, base, "constituents")), prices, currencies, read_table(spark, base, "fx_rates"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

DIVIDEND_EVENTS_AGGREGATE_SQL = """
SELECT ticker, ex_date, declared_date, record_date, payable_date, dividend_type, sum(amount) AS amount, count(*) AS n_rows
FROM corp_actions GROUP BY ALL
"""

DIVIDEND_YIELD_SQL = f"""
WITH h AS ({HISTORY_INGEST_SQL}),
ev AS (SELECT ticker, ex_date, declared_date, record_date, payable_date, dividend_type, sum(amount) AS amount
       FROM corp_actions WHERE ex_date IS NOT NULL GROUP BY ALL),
px AS (SELECT ticker, date, value_num AS price FROM h WHERE field = 'PX_LAST' AND value_num IS NOT NULL),
d AS (SELECT ticker, date FROM px WHERE date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
      UNION SELECT ticker, ex_date FROM ev WHERE ex_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'),
same AS (SELECT ticker, ex_date AS date, sum(amount) AS dividend_amount FROM ev GROUP BY ALL),
firsts AS (SELECT * FROM (SELECT ticker, ex_date AS date, dividend_type, declared_date, record_date, payable_date,
           row_number() OVER (PARTITION BY ticker, ex_date ORDER BY dividend_type NULLS FIRST, declared_date NULLS FIRST,
                              record_date NULLS FIRST, payable_date NULLS FIRST) rn FROM ev) x WHERE rn = 1),
tr AS (SELECT d.ticker, d.date, sum(ev.amount) AS trailing FROM d JOIN ev
       ON ev.ticker = d.ticker AND ev.ex_date > d.date - 365 AND ev.ex_date <= d.date GROUP BY ALL)
SELECT d.ticker, d.date, same.dividend_amount, tr.trailing AS trailing_dividend_amount, px.price,
       CASE WHEN px.price IS NOT NULL AND px.price <> 0 THEN tr.trailing / px.price END AS dividend_yield,
       firsts.dividend_type, firsts.declared_date, firsts.record_date, firsts.payable_date
FROM d LEFT JOIN same USING (ticker, date) LEFT JOIN tr USING (ticker, date) LEFT JOIN px USING (ticker, date)
LEFT JOIN firsts USING (ticker, date)
"""

ADJUSTED_PRICES_SQL = f"""
WITH h AS ({HISTORY_INGEST_SQL}),
px AS (SELECT ticker, date, value_num AS close FROM h WHERE field = 'PX_LAST' AND value_num IS NOT NULL),
ca AS (SELECT DISTINCT * FROM corp_actions),
a AS (SELECT ticker, ex_date, amount,
             regexp_replace(regexp_replace(lower(trim(dividend_type)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS k
      FROM ca WHERE ex_date IS NOT NULL AND amount IS NOT NULL),
sp AS (SELECT ticker, ex_date, 1.0 / amount AS f FROM a WHERE k = 'stock_split' AND amount > 0),
cash AS (SELECT a.ticker, a.ex_date, 1 - a.amount / (SELECT arg_max(close, date) FROM px
                 WHERE px.ticker = a.ticker AND px.date < a.ex_date) AS f
         FROM a WHERE k IN ('regular_cash', 'special_cash', 'interim', 'final')),
f AS (SELECT * FROM sp UNION ALL SELECT * FROM cash WHERE f IS NOT NULL AND f > 0),
j AS (SELECT px.ticker, px.date, px.close, coalesce(product(f.f), 1.0) AS p FROM px LEFT JOIN f
      ON f.ticker = px.ticker AND f.ex_date > px.date GROUP BY ALL)
SELECT ticker, date, close, close * p AS adj_close, CASE WHEN close <> 0 THEN p END AS factor FROM j
"""

INDEX_MEMBERS_ASOF_SQL = """
WITH m AS (SELECT holder_ticker, as_of_date, trim(member_ticker_and_exchange_code) AS member, percent_weight
           FROM constituents WHERE trim(member_ticker_and_exchange_code) <> ''),
g AS (SELECT holder_ticker, as_of_date, member, sum(percent_weight) AS weight FROM m GROUP BY ALL),
i AS (SELECT trim(ticker) AS t FROM securities WHERE security_type = 'Equity Index'),
l AS (SELECT holder_ticker, max(as_of_date) AS d FROM g WHERE as_of_date <= DATE '2025-03-15'
      AND holder_ticker IN (SELECT t FROM i) GROUP BY ALL)
SELECT g.holder_ticker AS index_ticker, g.as_of_date AS snapshot_date, member, weight
FROM g JOIN l ON g.holder_ticker = l.holder_ticker AND g.as_of_date = l.d
"""

HOLDINGS_MARKET_VALUE_SQL = f"""
WITH h AS ({HISTORY_INGEST_SQL}),
c AS (SELECT ticker, arg_min(coalesce(currency, ''), security_id) AS currency FROM ({MASTER_SQL}) s WHERE ticker IS NOT NULL GROUP BY ticker),
fx AS (SELECT ticker, date, max(px_last) AS rate FROM fx_rates WHERE abs(px_last) >= 1e-12 GROUP BY ALL),
m AS (SELECT holder_ticker, as_of_date, trim(member_ticker_and_exchange_code) || ' Equity' AS ticker, sum(percent_weight) AS weight,
             sum(shares) AS shares FROM constituents WHERE trim(member_ticker_and_exchange_code) <> '' GROUP BY ALL),
p AS (SELECT m.*, (SELECT max(date) FROM h WHERE h.ticker = m.ticker AND field = 'PX_LAST' AND value_num IS NOT NULL
                   AND date > m.as_of_date - 10 AND date <= m.as_of_date) AS day FROM m),
v AS (SELECT p.*, p.shares * CASE WHEN upper(c.currency) = 'USD' THEN h.value_num WHEN c.currency <> '' THEN
               h.value_num / (fx.rate * CASE WHEN regexp_matches(c.currency, '[a-z]$') THEN 100.0 ELSE 1.0 END) END AS usd
      FROM p LEFT JOIN h ON h.ticker = p.ticker AND h.field = 'PX_LAST' AND h.date = p.day LEFT JOIN c ON c.ticker = p.ticker
      LEFT JOIN fx ON fx.date = p.day AND fx.ticker = 'USD' || upper(c.currency) || ' Curncy')
SELECT holder_ticker, as_of_date, count(*) AS n_members, count(usd) AS n_priced, sum(usd) AS market_value_usd,
       sum(CASE WHEN usd IS NOT NULL THEN weight END) AS priced_weight
FROM v GROUP BY ALL
"""
