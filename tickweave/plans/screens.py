"""Saved equity screens and portfolio positions.

A saved screen is a named set of criteria over the security master and the
latest history values on or before the screen date.  A portfolio is a holder
of the member table (a fund or an index); its positions are the members of
its latest snapshot on or before the date, priced from history.  Both are
joins and grouped look-ups: the latest value of each (ticker, field) is one
aggregate with map-side partial maxima, so no task holds a whole history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.operators.shape import latest_dated
from tickweave.plans.ingest import history_table, master_table, normalize_members
from tickweave.session import prepare
from tickweave.sources import read_table

# Saved screens: name -> (description, Spark SQL condition over the screen's columns).
# Columns available: asset_class, security_type, country, currency, sector, exchange_code,
# listed_date, px_last, cur_mkt_cap, px_volume.
SAVED_SCREENS = {
    "LargeCaps": ("Common stocks with a market capitalization of at least 10 billion",
                  "security_type = 'Common Stock' AND cur_mkt_cap >= 1e10"),
    "LiquidStocks": ("Common stocks that traded at least 100,000 shares on their last day",
                     "security_type = 'Common Stock' AND px_volume >= 100000"),
    "USDStocks": ("Common stocks quoted in US dollars", "security_type = 'Common Stock' AND currency = 'USD'"),
    "ListedFunds": ("Exchange-traded funds with a price", "security_type = 'ETP' AND px_last IS NOT NULL"),
    "AllEquities": ("Every equity listed on the screen date", "asset_class = 'Equity'"),
}

SCREEN_FIELDS = ["PX_LAST", "CUR_MKT_CAP", "PX_VOLUME"]


class UnknownScreenError(KeyError):
    """No saved screen has the requested name."""


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def latest_values(history: DataFrame, fields: Sequence[str], as_of) -> DataFrame:
    """Wide (ticker, <field>..., <field>_date...) of the latest numeric value of each field on or before ``as_of``."""
    wanted = [f.upper() for f in fields]
    latest = (history.filter(F.col("value_num").isNotNull() & F.col("field").isin(wanted)
                             & (F.col("date") <= F.lit(_date(as_of))))
              .groupBy("ticker", "field").agg(latest_dated().alias("w")))
    aggs = []
    for f in wanted:
        aggs.append(F.max(F.when(F.col("field") == f, F.col("w.value_num"))).alias(f.lower()))
        aggs.append(F.max(F.when(F.col("field") == f, F.col("w.date"))).alias(f"{f.lower()}_date"))
    return latest.groupBy("ticker").agg(*aggs)


def run_screen(master: DataFrame, history: DataFrame, name: str, as_of) -> DataFrame:
    """Securities that pass saved screen ``name`` on ``as_of``: listed by then and meeting its criteria."""
    if name not in SAVED_SCREENS:
        raise UnknownScreenError(f"no saved screen named {name!r}; known: {', '.join(sorted(SAVED_SCREENS))}")
    _, condition = SAVED_SCREENS[name]
    listed = master.filter(F.col("listed_date") <= F.lit(_date(as_of)))
    rows = listed.join(latest_values(history, SCREEN_FIELDS, as_of), "ticker", "left")
    return (rows.filter(F.expr(condition))
            .select(F.lit(name).alias("screen"), F.lit(_date(as_of)).alias("as_of"), "ticker", "name",
                    "security_type", "country", "currency", "sector", "exchange_code", "px_last", "cur_mkt_cap",
                    "px_volume"))


def equity_screen(spark: SparkSession, base: str, name: str = "LargeCaps", as_of="2025-06-30") -> DataFrame:
    prepare(spark)
    return run_screen(master_table(spark, base), history_table(spark, base), name, as_of)


def positions(members: DataFrame, master: DataFrame, history: DataFrame, portfolio: str, as_of,
              fields: Sequence[str] = ("PX_LAST",)) -> DataFrame:
    """Members of ``portfolio`` in its latest snapshot on or before ``as_of``, with requested fields.

    Member codes ("ABCDE UA") are matched to master tickers with the
    " Equity" suffix.  ``market_value`` is shares times the last price;
    ``weight`` is as delivered.
    """
    d = _date(as_of)
    own = members.filter((F.col("holder_ticker") == portfolio) & (F.col("as_of_date") <= F.lit(d)))
    snap = own.agg(F.max("as_of_date").alias("as_of_date"))
    held = own.join(snap, "as_of_date", "left_semi").withColumn("ticker", F.concat(F.col("member"), F.lit(" Equity")))
    vals = latest_values(history, fields, as_of)
    sec = master.select("ticker", "name", "currency", "isin")
    out = held.join(sec, "ticker", "left").join(vals, "ticker", "left")
    value_cols = [F.col(f.lower()) for f in fields] + [F.col(f"{f.lower()}_date") for f in fields]
    mv = F.col("shares") * F.col("px_last") if "PX_LAST" in [f.upper() for f in fields] else F.lit(None)
    return out.select(F.col("holder_ticker").alias("portfolio"), F.col("as_of_date").alias("snapshot_date"),
                      F.col("member").alias("position"), "ticker", "name", "isin", "currency", "shares", "weight",
                      *value_cols, mv.cast("double").alias("market_value"))


def portfolio_positions(spark: SparkSession, base: str, portfolio: str | None = None, as_of="2025-06-30",
                        fields: Sequence[str] = ("PX_LAST",)) -> DataFrame:
    """Positions of a named portfolio; without a name, of the fund with the most member rows."""
    prepare(spark)
    members = normalize_members(read_table(spark, base, "constituents"))
    if portfolio is None:
        funds = master_table(spark, base).filter(F.col("security_type") == "ETP").select(
            F.col("ticker").alias("holder_ticker"))
        top = (members.join(funds, "holder_ticker", "left_semi").groupBy("holder_ticker").count()
               .orderBy(F.desc("count"), "holder_ticker").first())
        if top is None:
            raise ValueError("no fund holds members")
        portfolio = top.holder_ticker
    return positions(members, master_table(spark, base), history_table(spark, base), portfolio, as_of, fields)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

def _latest_sql(history_sql: str, fields: Sequence[str], as_of: str) -> str:
    names = ", ".join(f"'{f}'" for f in fields)
    cols = ", ".join(f"max(v) FILTER (WHERE field = '{f}') AS {f.lower()}, "
                     f"max(d) FILTER (WHERE field = '{f}') AS {f.lower()}_date" for f in fields)
    return f"""
SELECT ticker, {cols} FROM (
  SELECT ticker, field, arg_max(value_num, date) AS v, max(date) AS d FROM ({history_sql}) h
  WHERE value_num IS NOT NULL AND field IN ({names}) AND date <= DATE '{as_of}' GROUP BY ALL) l
GROUP BY ticker
"""


def equity_screen_sql(master_sql: str, history_sql: str, as_of: str = "2025-06-30") -> str:
    """The LargeCaps screen on ``as_of`` over the clean master and history statements."""
    return f"""
WITH m AS ({master_sql}), w AS ({_latest_sql(history_sql, SCREEN_FIELDS, as_of)})
SELECT 'LargeCaps' AS screen, DATE '{as_of}' AS as_of, ticker, name, security_type, country, currency, sector,
       exchange_code, px_last, cur_mkt_cap, px_volume
FROM m LEFT JOIN w USING (ticker)
WHERE listed_date <= DATE '{as_of}' AND security_type = 'Common Stock' AND cur_mkt_cap >= 1e10
"""


def portfolio_positions_sql(master_sql: str, history_sql: str, as_of: str = "2025-06-30") -> str:
    """Positions of the fund with the most member rows, priced by the last close on or before ``as_of``."""
    return f"""
WITH m AS ({master_sql}),
mem AS (SELECT holder_ticker, as_of_date, trim(member_ticker_and_exchange_code) AS member,
               sum(percent_weight) AS weight, CAST(sum(shares) AS BIGINT) AS shares
        FROM constituents WHERE trim(member_ticker_and_exchange_code) <> '' GROUP BY ALL),
pf AS (SELECT holder_ticker FROM mem WHERE holder_ticker IN (SELECT ticker FROM m WHERE security_type = 'ETP')
       GROUP BY holder_ticker ORDER BY count(*) DESC, holder_ticker LIMIT 1),
snap AS (SELECT holder_ticker, max(as_of_date) AS as_of_date FROM mem
         WHERE holder_ticker IN (SELECT holder_ticker FROM pf) AND as_of_date <= DATE '{as_of}' GROUP BY ALL),
w AS ({_latest_sql(history_sql, ["PX_LAST"], as_of)})
SELECT mem.holder_ticker AS portfolio, mem.as_of_date AS snapshot_date, member AS position,
       member || ' Equity' AS ticker, m.name, m.isin, m.currency, shares, weight, px_last, px_last_date,
       CAST(shares * px_last AS DOUBLE) AS market_value
FROM mem JOIN snap USING (holder_ticker, as_of_date)
LEFT JOIN m ON m.ticker = member || ' Equity' LEFT JOIN w ON w.ticker = member || ' Equity'
"""
