"""Tick jobs: intraday and daily bars, VWAP, dealer quotes, late rows, quote at trade."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.dates import relative_offset_seconds
from tickweave.operators.asof import asof_latest_each, running_max_before
from tickweave.operators.bars import gap_fill, in_time_window, intraday_bars, ohlcv, vwap
from tickweave.plans.ingest import tick_table
from tickweave.session import prepare, run_path
from tickweave.sources import read_table, write_table


def dedupe_ticks(raw: DataFrame) -> DataFrame:
    """Raw ticks with each tick_id once: the copy received first (copies carry equal content)."""
    rest = [c for c in raw.columns if c not in ("tick_id", "receive_time")]
    return (raw.groupBy("tick_id").agg(F.min(F.struct("receive_time", *rest)).alias("k"))
            .select("tick_id", "k.*").select(*raw.columns))


def ohlcv_bars(spark: SparkSession, base: str, interval: int = 1, event_type: str = "TRADE",
               start=None, end=None) -> DataFrame:
    """Intraday bars per ticker of ``interval`` minutes from clean ticks, late rows included."""
    prepare(spark)
    return intraday_bars(tick_table(spark, base), interval, event_type, start, end)


def gap_filled_bars(spark: SparkSession, base: str, interval: int = 1) -> DataFrame:
    """Intraday bars with empty bars filled from the previous close; dropping filled rows gives the bars."""
    prepare(spark)
    return gap_fill(intraday_bars(tick_table(spark, base), interval), interval)


def ticker_vwap(spark: SparkSession, base: str, start_time: str | None = None,
                end_time: str | None = None) -> DataFrame:
    """Daily VWAP, volume and trade count per ticker over an optional UTC time-of-day window."""
    prepare(spark)
    t = tick_table(spark, base)
    trades = t.filter((F.col("type") == "TRADE") & in_time_window(F.col("event_time"), start_time, end_time))
    return vwap(trades, ["ticker", "trade_date"]).select("ticker", "trade_date", "vwap", "volume", "num_trades")


def daily_bars_from(ticks: DataFrame) -> DataFrame:
    """Daily open, high, low, close, volume and trade count per ticker from clean trades."""
    d = ohlcv(ticks.filter(F.col("type") == "TRADE"), ["ticker", "trade_date"])
    return d.select("ticker", "trade_date", "open", "high", "low", "close", F.col("volume").cast("long"),
                    F.col("num_events").alias("num_trades"))


def daily_bars(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return daily_bars_from(tick_table(spark, base))


def instant(local: str | dt.datetime, zone: str = "UTC") -> dt.datetime:
    """A local time as UTC. A time that the zone's clocks skip or show twice is an error."""
    time = dt.datetime.fromisoformat(local) if isinstance(local, str) else local
    first, second = (time.replace(tzinfo=ZoneInfo(zone), fold=fold) for fold in (0, 1))
    if first.utcoffset() != second.utcoffset():
        raise ValueError(f"{time} is skipped or ambiguous in {zone}")
    return first.astimezone(dt.timezone.utc)


def ticks_by_range(spark: SparkSession, base: str, start="2025-02-10 00:00:00", end="2025-02-14 23:59:59.999999", zone: str = "UTC",
                   event_types: Sequence[str] = ("TRADE",), tickers: Sequence[str] | None = None) -> DataFrame:
    """Ticks of the chosen types and tickers from ``start`` to ``end``, both included, as the feed sent them.

    Of the copies of a tick that match, the one received first counts. Null values and sizes are kept.
    """
    prepare(spark)
    typ, ticker = F.upper(F.trim("type")), F.trim("ticker")
    rows = read_table(spark, base, "ticks").filter(F.col("event_time").between(F.lit(instant(start, zone)), F.lit(instant(end, zone))))
    rows = rows.filter(typ.isin([t.strip().upper() for t in event_types]))
    if tickers is not None:
        rows = rows.filter(ticker.isin([t.strip() for t in tickers]))
    return dedupe_ticks(rows).select("tick_id", ticker.alias("ticker"), F.col("event_time").alias("time"), typ.alias("type"), "value", "size",
                                     "condition_codes", "broker_code")


TICKS_BY_RANGE_SQL = """
SELECT tick_id, trim(ticker) AS ticker, event_time AS time, upper(trim(type)) AS type, value, size, condition_codes, broker_code
FROM (SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY receive_time) AS copy FROM ticks
      WHERE upper(trim(type)) = 'TRADE' AND event_time BETWEEN '2025-02-10' AND '2025-02-14 23:59:59.999999') t
WHERE copy = 1
"""


def dealer_quotes(spark: SparkSession, base: str, reference_time=None, offset: str = "-1h") -> DataFrame:
    """BID and ASK ticks with a broker code in [R + offset, R], sorted by ticker, time, tick_id.

    R defaults to the greatest event_time.  The time range is a literal
    predicate, so it reaches the parquet scan.  Fails when no quote in the
    range carries a broker code.
    """
    prepare(spark)
    raw = read_table(spark, base, "ticks")
    if reference_time is None:
        ref = raw.agg(F.max("event_time")).first()[0]
    else:
        ref = spark.range(1).select(F.to_timestamp(F.lit(reference_time))).first()[0]
    secs = relative_offset_seconds(offset)
    lo = F.lit(ref) + F.expr(f"INTERVAL {secs} SECONDS") if secs < 0 else F.lit(ref)
    hi = F.lit(ref) if secs < 0 else F.lit(ref) + F.expr(f"INTERVAL {secs} SECONDS")
    q = raw.filter(F.col("event_time").between(lo, hi))
    q = dedupe_ticks(q)
    side = F.upper(F.trim("type"))
    broker = F.trim("broker_code")
    out = (q.filter(side.isin("BID", "ASK") & broker.isNotNull() & (broker != ""))
           .select("ticker", F.col("event_time").alias("time"), side.alias("side"), F.col("value").alias("price"),
                   "size", broker.alias("broker"), "tick_id"))
    if out.isEmpty():
        raise ValueError("no dealer quote with a broker code in the requested range")
    return out.orderBy("ticker", "time", "tick_id").drop("tick_id")


def late_rows(raw: DataFrame, delay_minutes: int = 10, bucket_seconds: int = 10) -> DataFrame:
    """Rows whose event_time is earlier than the watermark they saw on arrival.

    The watermark of a row is the greatest event_time among rows received
    strictly earlier, minus the delay.
    """
    d = running_max_before(raw, "receive_time", "event_time", bucket_seconds, "_seen")
    wm = F.col("_seen") - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
    d = d.withColumn("watermark", wm)
    return (d.filter(F.col("watermark").isNotNull() & (F.col("event_time") < F.col("watermark")))
            .select("tick_id", "ticker", "event_time", "receive_time", "type", "value", "size", "watermark",
                    (F.unix_micros("watermark") - F.unix_micros("event_time")).alias("lateness_us")))


def tick_late_rows(spark: SparkSession, base: str, delay_minutes: int = 10, out: str | None = None) -> DataFrame:
    """Write the late rows to a side table and return it."""
    prepare(spark)
    late = late_rows(read_table(spark, base, "ticks"), delay_minutes)
    return write_table(late, out or run_path(spark, "late_ticks"))


def quotes_at_trades(ticks: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each trade with the prevailing bid and ask of its ticker at its event time."""
    typ = F.upper(F.trim("type"))
    base = ticks.withColumn("_type", typ).filter(F.col("value").isNotNull())
    trades = base.filter(F.col("_type") == "TRADE").select("tick_id", "ticker", "event_time", "value", "size")
    quotes = base.filter(F.col("_type").isin("BID", "ASK")).select(
        "ticker", "event_time", "tick_id", F.when(F.col("_type") == "BID", F.col("value")).alias("bid"),
        F.when(F.col("_type") == "ASK", F.col("value")).alias("ask"))
    out = asof_latest_each(trades, quotes, ["ticker"], "event_time", "tick_id", ["bid", "ask"], bucket_seconds)
    mid = F.when(F.col("bid").isNotNull() & F.col("ask").isNotNull(), (F.col("bid") + F.col("ask")) / 2)
    side = (F.when(F.col("ask").isNotNull() & (F.col("value") >= F.col("ask")), F.lit("buy"))
            .when(F.col("bid").isNotNull() & (F.col("value") <= F.col("bid")), F.lit("sell")))
    return out.select("tick_id", "ticker", "event_time", F.col("value").alias("price"), "size", "bid", "ask",
                      mid.alias("mid"), side.alias("side"))


def quote_at_trade(spark: SparkSession, base: str) -> DataFrame:
    """Trades enriched with the prevailing bid and ask (replays once)."""
    prepare(spark)
    return quotes_at_trades(dedupe_ticks(read_table(spark, base, "ticks")))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

CLEAN_TICKS_SQL = """
SELECT tick_id, ticker, event_time, receive_time, CAST(timezone('UTC', event_time) AS DATE) AS trade_date,
       type, value, size, condition_codes, broker_code FROM (
  SELECT tick_id, trim(ticker) AS ticker, event_time, receive_time, upper(trim(type)) AS type, value, size,
         nullif(condition_codes, '') AS condition_codes, nullif(broker_code, '') AS broker_code,
         row_number() OVER (PARTITION BY tick_id ORDER BY receive_time) AS rn
  FROM ticks
  WHERE trim(ticker) <> '' AND upper(trim(type)) IN ('TRADE', 'BID', 'ASK')
    AND value IS NOT NULL AND isfinite(value) AND value > 0 AND size IS NOT NULL AND size >= 0) t
WHERE rn = 1
"""

OHLCV_BARS_SQL = f"""
WITH t AS ({CLEAN_TICKS_SQL})
SELECT ticker, time_bucket(INTERVAL '1 minute', event_time) AS bar_start,
       arg_min(value, (event_time, tick_id)) AS open, max(value) AS high, min(value) AS low,
       arg_max(value, (event_time, tick_id)) AS close, sum(size)::DOUBLE AS volume,
       count(*)::INTEGER AS num_events, sum(value * size) AS value
FROM t WHERE type = 'TRADE' GROUP BY ALL
"""

TICKER_VWAP_SQL = f"""
WITH t AS ({CLEAN_TICKS_SQL})
SELECT ticker, trade_date, CASE WHEN sum(size) <> 0 THEN sum(value * size) / sum(size) END AS vwap,
       sum(size)::BIGINT AS volume, count(*) AS num_trades
FROM t WHERE type = 'TRADE' GROUP BY ALL
"""

DAILY_BARS_SQL = f"""
WITH t AS ({CLEAN_TICKS_SQL})
SELECT ticker, trade_date, arg_min(value, (event_time, tick_id)) AS open, max(value) AS high, min(value) AS low,
       arg_max(value, (event_time, tick_id)) AS close, sum(size)::BIGINT AS volume, count(*) AS num_trades
FROM t WHERE type = 'TRADE' GROUP BY ALL
"""

TICK_LATE_ROWS_SQL = """
WITH r AS (SELECT receive_time, max(event_time) AS m FROM ticks GROUP BY receive_time),
p AS (SELECT receive_time, max(m) OVER (ORDER BY receive_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM r),
w AS (SELECT t.*, p.seen - INTERVAL 10 MINUTE AS watermark FROM ticks t JOIN p USING (receive_time))
SELECT tick_id, ticker, event_time, receive_time, type, value, size, watermark,
       epoch_us(watermark) - epoch_us(event_time) AS lateness_us
FROM w WHERE watermark IS NOT NULL AND event_time < watermark
"""


def quote_at_trade_sql(ticks: str = "ticks") -> str:
    """Trades with prevailing quotes, from the table or subquery ``ticks``."""
    return f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY receive_time) rn FROM {ticks} t) x WHERE rn = 1),
tr AS (SELECT tick_id, ticker, event_time, value, size FROM d WHERE upper(trim(type)) = 'TRADE' AND value IS NOT NULL),
b AS (SELECT ticker, event_time, tick_id, value FROM d WHERE upper(trim(type)) = 'BID' AND value IS NOT NULL),
a AS (SELECT ticker, event_time, tick_id, value FROM d WHERE upper(trim(type)) = 'ASK' AND value IS NOT NULL),
tb AS (SELECT tr.tick_id, arg_max(b.value, (b.event_time, b.tick_id)) AS bid FROM tr JOIN b
       ON b.ticker = tr.ticker AND b.event_time <= tr.event_time GROUP BY tr.tick_id),
ta AS (SELECT tr.tick_id, arg_max(a.value, (a.event_time, a.tick_id)) AS ask FROM tr JOIN a
       ON a.ticker = tr.ticker AND a.event_time <= tr.event_time GROUP BY tr.tick_id)
SELECT tr.tick_id, tr.ticker, tr.event_time, tr.value AS price, tr.size, tb.bid, ta.ask,
       CASE WHEN tb.bid IS NOT NULL AND ta.ask IS NOT NULL THEN (tb.bid + ta.ask) / 2 END AS mid,
       CASE WHEN ta.ask IS NOT NULL AND tr.value >= ta.ask THEN 'buy'
            WHEN tb.bid IS NOT NULL AND tr.value <= tb.bid THEN 'sell' END AS side
FROM tr LEFT JOIN tb USING (tick_id) LEFT JOIN ta USING (tick_id)
"""


QUOTE_AT_TRADE_SQL = quote_at_trade_sql()
