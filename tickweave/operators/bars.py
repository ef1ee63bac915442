"""Bars and volume-weighted prices from ticks.

All are hash aggregates on (ticker, bucket) with map-side partial
aggregation, so a ticker holding a large share of the ticks is pre-combined in
every map task before the shuffle.
"""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def floor_minutes(ts, minutes: int) -> Column:
    """``ts`` floored to ``minutes`` counted from midnight UTC of its day."""
    if not 1 <= minutes <= 1440:
        raise ValueError("bar size must be 1..1440 minutes")
    us = F.unix_micros(ts if isinstance(ts, Column) else F.col(ts))
    day = us - F.pmod(us, F.lit(MICROS_PER_DAY))
    step = F.lit(minutes * MICROS_PER_MINUTE)
    return F.timestamp_micros(day + F.floor((us - day) / step).cast("long") * step)


def micros_of_day(ts) -> Column:
    us = F.unix_micros(ts if isinstance(ts, Column) else F.col(ts))
    return F.pmod(us, F.lit(MICROS_PER_DAY))


def parse_time_of_day(text: str) -> int:
    """Microseconds after midnight of 'HH:MM[:SS[.ffffff]]'."""
    m = re.fullmatch(r"(\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?", text.strip())
    if not m:
        raise ValueError(f"bad time of day {text!r}")
    h, mi, s, frac = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0), (m.group(4) or "").ljust(6, "0")
    return ((h * 60 + mi) * 60 + s) * 1_000_000 + int(frac or 0)


def in_time_window(ts, start: str | None, end: str | None) -> Column:
    """Time of day of ``ts`` (UTC) within [start, end], both inclusive; no bound = open."""
    tod = micros_of_day(ts)
    cond = F.lit(True)
    if start:
        cond = cond & (tod >= F.lit(parse_time_of_day(start)))
    if end:
        cond = cond & (tod <= F.lit(parse_time_of_day(end)))
    return cond


def time_order_key(ts, tiebreak) -> Column:
    """One decimal(38,0) that orders rows exactly as (ts, tiebreak) does.

    Microseconds of ``ts`` times 10^20, plus the long ``tiebreak`` shifted by
    2^63 into [0, 2^64).  A single fixed-width ordering lets ``min_by`` and
    ``max_by`` run in a hash aggregate with map-side combine; a struct
    ordering would force a sort of every row first.
    """
    micros = F.unix_micros(_col(ts)).cast("decimal(38,0)")
    shifted = _col(tiebreak).cast("decimal(38,0)") + F.lit(Decimal(2 ** 63)).cast("decimal(38,0)")
    return micros * F.lit(Decimal(10 ** 20)).cast("decimal(38,0)") + shifted


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def ohlcv(ticks: DataFrame, keys: list, first_last_order=("event_time", "tick_id")) -> DataFrame:
    """open/high/low/close/volume/count/turnover per ``keys``.

    open is the value of the earliest row, ties by smallest tick_id; close the
    latest, ties by largest tick_id.
    """
    if len(first_last_order) == 2:
        order = time_order_key(*first_last_order)
    else:
        order = F.struct(*first_last_order)
    return ticks.groupBy(*keys).agg(
        F.min_by("value", order).alias("open"),
        F.max("value").alias("high"),
        F.min("value").alias("low"),
        F.max_by("value", order).alias("close"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("num_events"),
        F.sum(F.col("value") * F.col("size")).alias("turnover"),
    )


def intraday_bars(ticks: DataFrame, interval: int = 1, event_type: str = "TRADE",
                  start=None, end=None) -> DataFrame:
    """Bars of ``interval`` minutes per ticker over [start, end) from clean ticks."""
    t = ticks.filter(F.col("type") == event_type.upper())
    if start is not None:
        t = t.filter(F.col("event_time") >= F.to_timestamp(F.lit(start)))
    if end is not None:
        t = t.filter(F.col("event_time") < F.to_timestamp(F.lit(end)))
    bars = ohlcv(t.withColumn("bar_start", floor_minutes("event_time", interval)), ["ticker", "bar_start"])
    return bars.select("ticker", "bar_start", "open", "high", "low", "close",
                       F.col("volume").cast("double").alias("volume"),
                       F.col("num_events").cast("int").alias("num_events"),
                       F.col("turnover").alias("value"))


def gap_fill(bars: DataFrame, interval: int = 1) -> DataFrame:
    """Every bar start between a ticker's first and last bar of each UTC date.

    Empty bars carry the previous bar's close as open, high, low and close,
    with zero volume, events and value.  Each bar is followed by the empty ones
    up to the next bar, so only bars with trades are moved.  A day holds at most
    1440/interval bars, so the per-(ticker, day) window is bounded whatever the
    tick volume.
    """
    step = F.expr(f"INTERVAL {interval} MINUTES")
    day = Window.partitionBy("ticker", F.to_date("bar_start")).orderBy("bar_start")
    last = F.coalesce(F.lead("bar_start").over(day) - step, F.col("bar_start"))
    carry = F.last("close", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, 0))
    known = bars.filter(F.col("bar_start").isNotNull()).withColumn("_carry", carry).withColumn("_last", last)
    rows = known.withColumn("_at", F.explode(F.sequence("bar_start", "_last", step)))
    empty = F.col("_at") != F.col("bar_start")
    def fill(c, other):
        return F.when(empty, other).otherwise(F.col(c)).alias(c)
    return rows.select(
        "ticker", F.col("_at").alias("bar_start"), *[fill(c, F.col("_carry")) for c in ("open", "high", "low", "close")],
        fill("volume", F.lit(0.0)), fill("num_events", F.lit(0)), fill("value", F.lit(0.0)), empty.alias("filled"))


def vwap(trades: DataFrame, keys: list) -> DataFrame:
    """sum(value*size)/sum(size) per ``keys``; null when the size sum is 0."""
    g = trades.groupBy(*keys).agg(
        F.sum(F.col("value") * F.col("size")).alias("_pv"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("num_trades"))
    return g.withColumn("vwap", F.when(F.col("volume") != 0, F.col("_pv") / F.col("volume"))).drop("_pv")
