"""Option screens and chain selection over an option-chain table.

The chain table has one row per option contract: underlying, ticker,
put_call ('C' or 'P'), expiry, strike, underlying_price, delta, gamma, vega,
theta, ivol, open_interest, volume, bid, ask, exchange, exercise_style ('A'
or 'E') and periodicity ('W', 'M', 'Q' or 'Y').  A screen is one filter of
the bounds given.  Chain selection ranks within one underlying (a few
thousand contracts), so its windows stay small however large the table is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.session import prepare
from tickweave.sources import read_table

PUT_CALL = {"C": "C", "CALL": "C", "P": "P", "PUT": "P"}
EXERCISE = {"A": "A", "AMERICAN": "A", "E": "E", "EUROPEAN": "E"}
EXPIRY_MATCH = {"E": "E", "EXACT": "E", "C": "C", "CLOSEST": "C"}


def _code(value, table: dict, what: str) -> str:
    key = str(value).strip().upper()
    if key not in table:
        raise ValueError(f"unknown {what} {value!r}")
    return table[key]


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def moneyness() -> Column:
    """Strike over the underlying's price, null without a positive price."""
    return F.when(F.col("underlying_price") > 0, F.col("strike") / F.col("underlying_price"))


def screen(chain: DataFrame, put_call=None, expiry_from=None, expiry_to=None, strike_min=None, strike_max=None,
           delta_min=None, delta_max=None, gamma_min=None, gamma_max=None, vega_min=None, vega_max=None,
           theta_min=None, theta_max=None, iv_min=None, iv_max=None, moneyness_lo=None, moneyness_hi=None,
           min_open_interest=None, min_volume=None, min_bid=None, max_ask=None, exchange=None, exercise=None,
           extra: Column | str | None = None) -> DataFrame:
    """Contracts that meet every bound given; bounds are inclusive and unset ones do not filter."""
    cond = F.lit(True)

    def between(col: Column, lo, hi):
        nonlocal cond
        if lo is not None:
            cond = cond & (col >= F.lit(lo))
        if hi is not None:
            cond = cond & (col <= F.lit(hi))

    if put_call is not None:
        cond = cond & (F.upper(F.trim("put_call")) == _code(put_call, PUT_CALL, "put/call"))
    between(F.col("expiry"), _day(expiry_from) if expiry_from else None, _day(expiry_to) if expiry_to else None)
    between(F.col("strike"), strike_min, strike_max)
    between(F.col("delta"), delta_min, delta_max)
    between(F.col("gamma"), gamma_min, gamma_max)
    between(F.col("vega"), vega_min, vega_max)
    between(F.col("theta"), theta_min, theta_max)
    between(F.col("ivol"), iv_min, iv_max)
    between(moneyness(), moneyness_lo, moneyness_hi)
    between(F.col("open_interest"), min_open_interest, None)
    between(F.col("volume"), min_volume, None)
    between(F.col("bid"), min_bid, None)
    between(F.col("ask"), None, max_ask)
    if exchange is not None:
        cond = cond & (F.upper(F.trim("exchange")) == str(exchange).strip().upper())
    if exercise is not None:
        cond = cond & (F.upper(F.trim("exercise_style")) == _code(exercise, EXERCISE, "exercise type"))
    if extra is not None:
        cond = cond & (F.expr(extra) if isinstance(extra, str) else extra)
    return chain.filter(F.coalesce(cond, F.lit(False)))


def select_chain(chain: DataFrame, put_call=None, expiry=None, expiry_match="E", strike=None, points: int = 0,
                 periodicity: str | None = None, exercise=None) -> DataFrame:
    """Members of each underlying's chain picked by expiry and strike.

    Expiry: with ``expiry_match`` exact, contracts expiring on ``expiry``;
    closest, those of the expiry nearest to it per underlying (the earlier on
    a tie).  Strike: a number, or 'ATM' for the underlying's price; the
    strike nearest to it (the lower on a tie) is chosen per underlying and
    expiry, and ``points`` more distinct strikes on each side are kept.
    Put/call, periodicity and exercise filter first.
    """
    c = chain
    if put_call is not None:
        c = c.filter(F.upper(F.trim("put_call")) == _code(put_call, PUT_CALL, "put/call"))
    if periodicity:
        c = c.filter(F.upper(F.trim("periodicity")) == periodicity.strip().upper())
    if exercise is not None:
        c = c.filter(F.upper(F.trim("exercise_style")) == _code(exercise, EXERCISE, "exercise type"))
    if expiry is not None:
        d = _day(expiry)
        if _code(expiry_match, EXPIRY_MATCH, "expiry match") == "E":
            c = c.filter(F.col("expiry") == F.lit(d))
        else:
            dist = F.abs(F.datediff("expiry", F.lit(d)))
            best = (c.groupBy("underlying").agg(F.min(F.struct(dist.alias("_d"), F.col("expiry").alias("_e"))).alias("_b"))
                    .select("underlying", F.col("_b._e").alias("expiry")))
            c = c.join(best, ["underlying", "expiry"], "left_semi")
    if strike is None:
        return c
    ref = (F.col("underlying_price") if str(strike).strip().upper() == "ATM" else F.lit(float(strike)))
    strikes = c.select("underlying", "expiry", "strike", ref.alias("_ref")).groupBy("underlying", "expiry", "strike") \
        .agg(F.max("_ref").alias("_ref"))
    order = Window.partitionBy("underlying", "expiry").orderBy("strike")
    strikes = strikes.withColumn("_i", F.row_number().over(order))
    near = F.struct(F.abs(F.col("strike") - F.col("_ref")).alias("_dist"), F.col("strike").alias("_s"), F.col("_i"))
    center = strikes.filter(F.col("_ref").isNotNull()).groupBy("underlying", "expiry").agg(
        F.min(near).alias("_c")).select("underlying", "expiry", F.col("_c._i").alias("_ci"))
    keep = (strikes.join(center, ["underlying", "expiry"])
            .filter(F.abs(F.col("_i") - F.col("_ci")) <= int(points)).select("underlying", "expiry", "strike"))
    return c.join(keep, ["underlying", "expiry", "strike"], "left_semi")


CHAIN_COLUMNS = {"option_ticker": "ticker", "underlying_ticker": "underlying", "expiry_date": "expiry", "exercise_type": "exercise_style",
                 "px_last": "last", "px_bid": "bid", "px_ask": "ask", "ivol_mid": "ivol", "delta_mid": "delta", "gamma_mid": "gamma",
                 "vega_mid": "vega", "theta_mid": "theta", "open_int": "open_interest", "exchange_code": "exchange"}


def option_chain(spark: SparkSession, base: str) -> DataFrame:
    """The landed option contracts under the names that screens use."""
    prepare(spark)
    return read_table(spark, base, "option_contracts").withColumnsRenamed(CHAIN_COLUMNS)


def option_screen(spark: SparkSession, base: str, **bounds) -> DataFrame:
    """Contracts within the bounds of :func:`screen`; by default, liquid ones near the money."""
    return screen(option_chain(spark, base), **(bounds or {"moneyness_lo": 0.9, "moneyness_hi": 1.1, "min_open_interest": 1, "min_bid": 0.01}))


def option_chain_select(spark: SparkSession, base: str, expiry="2025-09-19", expiry_match: str = "closest", strike="ATM",
                        points: int = 2, **filters) -> DataFrame:
    """Chain members by expiry and strike; by default, five strikes at the money of the expiry nearest to September."""
    return select_chain(option_chain(spark, base), expiry=expiry, expiry_match=expiry_match, strike=strike, points=points, **filters)
