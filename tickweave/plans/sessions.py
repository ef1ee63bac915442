"""Trading sessions, session filters on ticks, market open/close instants, market facts.

Session bounds are minutes of the local day.  Exchange rules are a small
fixed table; ticks are filtered by joining each ticker to its exchange's
session (a lookup table broadcast behind a size check) and comparing the
tick's local time of day, all as column expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.text import clean_text
from tickweave.operators.joins import broadcast_if_small
from tickweave.plans.ingest import master_table, tick_table
from tickweave.session import prepare
from tickweave.sources import read_table

SESSIONS = ["day", "pre", "post", "am", "pm", "allday"]
DAY_MIN = 1440


def hhmm_minutes(col) -> Column:
    """Minutes of the day from 'HH:MM' or 'HHMM' text; null otherwise."""
    s = F.regexp_replace(F.trim(F.col(col) if isinstance(col, str) else col), ":", "")
    ok = s.rlike(r"^[0-9]{3,4}$")
    n = s.try_cast("int")
    return F.when(ok, (F.floor(n / 100) * 60 + n % 100).cast("int"))


def minutes_text(m) -> Column:
    m = F.pmod(m, F.lit(DAY_MIN))
    return F.format_string("%02d:%02d", (m / 60).cast("int"), (m % 60).cast("int"))


def session_bounds(rules: DataFrame) -> DataFrame:
    """One row per exchange and named session with start and end minutes (mod 24h)."""
    o, c = hhmm_minutes("regular_open"), hhmm_minutes("regular_close")
    ls, le = hhmm_minutes("lunch_start"), hhmm_minutes("lunch_end")
    fo, fc = hhmm_minutes("futures_open"), hhmm_minutes("futures_close")
    pre, post = F.col("pre_minutes"), F.col("post_minutes")
    cont = F.coalesce(F.col("continuous"), F.lit(False))
    has_pre, has_post = F.coalesce(pre, F.lit(0)) != 0, F.coalesce(post, F.lit(0)) != 0
    lunch = ls.isNotNull() & le.isNotNull()

    def pair(start, end, cond=None):
        ok = start.isNotNull() & end.isNotNull()
        if cond is not None:
            ok = ok & cond
        return F.when(ok, F.struct(F.pmod(start, F.lit(DAY_MIN)).alias("s"), F.pmod(end, F.lit(DAY_MIN)).alias("e")))

    reg = {
        "day": pair(o, c),
        "pre": pair(o - pre, o, has_pre),
        "post": pair(c + 1, c + post, has_post),
        "am": pair(o, ls, lunch),
        "pm": pair(le, c, lunch),
        "allday": pair(F.when(has_pre, o - pre).otherwise(o), F.when(has_post, c + post).otherwise(c)),
    }
    cday = pair(fo, fc)
    cols = [F.when(cont, cday if n in ("day", "allday") else F.lit(None)).otherwise(reg[n]).alias(n) for n in SESSIONS]
    wide = rules.select("exchange_code", "mic", "timezone", *cols)
    long = wide.select("exchange_code", "mic", "timezone",
                       F.explode(F.array(*[F.struct(F.lit(n).alias("session"), F.col(n).alias("b")) for n in SESSIONS]))
                       .alias("x"))
    return (long.filter(F.col("x.b").isNotNull())
            .select("exchange_code", "mic", "timezone", F.col("x.session").alias("session"),
                    F.col("x.b.s").alias("start_min"), F.col("x.b.e").alias("end_min")))


def sessions_of(rules: DataFrame, exchange_codes: DataFrame) -> DataFrame:
    codes = exchange_codes.select(clean_text("exchange_code").alias("exchange_code")).filter(
        F.col("exchange_code").isNotNull()).distinct()
    return session_bounds(rules).join(codes, "exchange_code", "left_semi")


def exchange_sessions(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    s = sessions_of(read_table(spark, base, "exchange_rules"), read_table(spark, base, "securities"))
    return s.select("exchange_code", "mic", "timezone", "session", minutes_text(F.col("start_min")).alias("start_local"),
                    minutes_text(F.col("end_min")).alias("end_local"))


def in_session(local_us: Column, start_min: Column, end_min: Column) -> Column:
    """Local time of day (microseconds) within [start, end]; an end before the start wraps midnight."""
    s, e = start_min.cast("long") * 60_000_000, end_min.cast("long") * 60_000_000
    return F.when(s <= e, (local_us >= s) & (local_us <= e)).otherwise((local_us >= s) | (local_us <= e))


def ticks_in_session(ticks: DataFrame, master: DataFrame, sessions: DataFrame, session: str = "day") -> DataFrame:
    lookup = (master.filter(F.col("ticker").isNotNull() & F.col("exchange_code").isNotNull())
              .groupBy("ticker").agg(F.min("exchange_code").alias("exchange_code"))
              .join(sessions.filter(F.col("session") == session), "exchange_code"))
    t = ticks.join(broadcast_if_small(lookup), "ticker")
    local = F.from_utc_timestamp("event_time", F.col("timezone"))
    local_us = F.unix_micros(local) - F.unix_micros(F.date_trunc("day", local))
    t = t.withColumn("_local", local).filter(in_session(local_us, F.col("start_min"), F.col("end_min")))
    return t.select("tick_id", "ticker", "exchange_code", "session",
                    F.date_format("_local", "HH:mm:ss.SSSSSS").alias("local_time"), "type", "value", "size")


def session_ticks(spark: SparkSession, base: str, session: str = "day") -> DataFrame:
    prepare(spark)
    sessions = sessions_of(read_table(spark, base, "exchange_rules"), read_table(spark, base, "securities"))
    return ticks_in_session(tick_table(spark, base), master_table(spark, base), sessions, session)


# --------------------------------------------------------------------------- market timing

TIMINGS = {"BOD": ("day", "start_min"), "EOD": ("day", "end_min"), "FINISHED": ("allday", "end_min")}


def local_to_utc(local: Column, tz: Column) -> tuple[Column, Column]:
    """(utc instant, ok) for a naive local wall time in zone ``tz``.

    Offsets are read one day before and after; each gives a candidate
    instant, kept when it maps back to the same wall time.  No candidate means
    the wall time does not exist on that date, two distinct ones mean it is
    ambiguous; both are not ok.
    """
    day = F.expr("INTERVAL 1 DAY")

    def offset_us(x):
        return F.unix_micros(F.from_utc_timestamp(x, tz)) - F.unix_micros(x)

    oa, ob = offset_us(local - day), offset_us(local + day)
    ua = F.timestamp_micros(F.unix_micros(local) - oa)
    ub = F.timestamp_micros(F.unix_micros(local) - ob)
    va = F.from_utc_timestamp(ua, tz) == local
    vb = F.from_utc_timestamp(ub, tz) == local
    both = va & vb & (ua != ub)
    ok = (va | vb) & ~both
    return F.when(ok, F.when(va, ua).otherwise(ub)), F.coalesce(ok, F.lit(False))


def weekdays(start: str, end: str) -> Column:
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
    return F.array(*[F.lit(d) for d in days if d.weekday() < 5])


def timing_of(requests: DataFrame, sessions: DataFrame, timing: str = "EOD", zone: str | None = None) -> DataFrame:
    """UTC instant and local text of the open, close or extended close per (ticker, exchange_code, date)."""
    sess, edge = TIMINGS[timing.upper()]
    s = sessions.filter(F.col("session") == sess).select("exchange_code", "timezone", F.col(edge).alias("_min"))
    r = requests.join(broadcast_if_small(s), "exchange_code", "left")
    local = F.timestamp_micros(F.unix_micros(F.col("date").cast("timestamp")) + F.col("_min").cast("long") * 60_000_000)
    utc, ok = local_to_utc(local, F.col("timezone"))
    r = r.withColumn("utc_time", utc).withColumn("_ok", ok & F.col("_min").isNotNull())
    z = F.lit(zone) if zone else F.col("timezone")
    return r.select("ticker", "date", F.lit(timing.upper()).alias("timing"),
                    F.when(F.col("_ok"), F.col("utc_time")).alias("utc_time"),
                    F.when(F.col("_ok"), F.date_format(F.from_utc_timestamp("utc_time", z), "yyyy-MM-dd HH:mm"))
                    .alias("local_text"),
                    z.alias("zone"), F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("error")).alias("status"))


def market_timing(spark: SparkSession, base: str, timing: str = "EOD", zone: str | None = None,
                  start: str = "2025-03-03", end: str = "2025-03-14") -> DataFrame:
    prepare(spark)
    sessions = sessions_of(read_table(spark, base, "exchange_rules"), read_table(spark, base, "securities"))
    req = (master_table(spark, base).filter(F.col("exchange_code").isNotNull())
           .select("ticker", "exchange_code", F.explode(weekdays(start, end)).alias("date")))
    return timing_of(req, sessions, timing, zone)


# --------------------------------------------------------------------------- market facts

def market_facts(master: DataFrame, rules: DataFrame, chain: DataFrame) -> DataFrame:
    by_code = rules.select("exchange_code", F.col("timezone").alias("_tz_code"))
    by_country = (rules.filter(F.col("country").isNotNull()).groupBy("country")
                  .agg(F.min(F.struct("exchange_code", "timezone")).alias("_r"))
                  .select("country", F.col("_r.timezone").alias("_tz_country")))
    cycles = (chain.filter(F.col("cycle").isNotNull()).groupBy(F.col("generic_ticker").alias("ticker"))
              .agg(F.min("cycle").alias("cycle")))
    m = (master.join(broadcast_if_small(by_code), "exchange_code", "left")
         .join(broadcast_if_small(by_country), "country", "left").join(cycles, "ticker", "left"))
    fut = (F.coalesce(F.col("security_type") == "Future Generic", F.lit(False))
           | F.coalesce(F.col("asset_class") == "Comdty", F.lit(False)))
    return m.select("security_id", "ticker", F.col("exchange_code").alias("exchange"),
                    F.coalesce("_tz_code", "_tz_country", F.lit("UTC")).alias("timezone"), "cycle",
                    fut.alias("is_future"))


def market_info(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return market_facts(master_table(spark, base), read_table(spark, base, "exchange_rules"),
                        read_table(spark, base, "futures_chain"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

def _mins(c: str) -> str:
    return (f"CASE WHEN regexp_matches(replace(trim({c}), ':', ''), '^[0-9]{{3,4}}$') THEN "
            f"CAST(replace(trim({c}), ':', '') AS INTEGER) // 100 * 60 + CAST(replace(trim({c}), ':', '') AS INTEGER) % 100 END")


SESSION_BOUNDS_SQL = f"""
WITH r AS (SELECT exchange_code, mic, timezone, coalesce(continuous, false) AS cont,
                  {_mins('regular_open')} AS o, {_mins('regular_close')} AS c, {_mins('lunch_start')} AS ls,
                  {_mins('lunch_end')} AS le, {_mins('futures_open')} AS fo, {_mins('futures_close')} AS fc,
                  coalesce(pre_minutes, 0) AS pre, coalesce(post_minutes, 0) AS post
           FROM exchange_rules
           WHERE exchange_code IN (SELECT trim(exchange_code) FROM securities WHERE exchange_code IS NOT NULL)),
s AS (SELECT exchange_code, mic, timezone, 'day' AS session, CASE WHEN cont THEN fo ELSE o END AS s,
             CASE WHEN cont THEN fc ELSE c END AS e FROM r
      UNION ALL SELECT exchange_code, mic, timezone, 'allday', CASE WHEN cont THEN fo WHEN pre <> 0 THEN o - pre ELSE o END,
             CASE WHEN cont THEN fc WHEN post <> 0 THEN c + post ELSE c END FROM r
      UNION ALL SELECT exchange_code, mic, timezone, 'pre', o - pre, o FROM r WHERE NOT cont AND pre <> 0
      UNION ALL SELECT exchange_code, mic, timezone, 'post', c + 1, c + post FROM r WHERE NOT cont AND post <> 0
      UNION ALL SELECT exchange_code, mic, timezone, 'am', o, ls FROM r WHERE NOT cont AND ls IS NOT NULL AND le IS NOT NULL
      UNION ALL SELECT exchange_code, mic, timezone, 'pm', le, c FROM r WHERE NOT cont AND ls IS NOT NULL AND le IS NOT NULL)
SELECT exchange_code, mic, timezone, session, ((s % 1440) + 1440) % 1440 AS start_min, ((e % 1440) + 1440) % 1440 AS end_min
FROM s WHERE s IS NOT NULL AND e IS NOT NULL
"""

EXCHANGE_SESSIONS_SQL = f"""
SELECT exchange_code, mic, timezone, session,
       lpad(CAST(start_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(start_min % 60 AS VARCHAR), 2, '0') AS start_local,
       lpad(CAST(end_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(end_min % 60 AS VARCHAR), 2, '0') AS end_local
FROM ({SESSION_BOUNDS_SQL}) b
"""


def session_ticks_sql(clean_ticks_sql: str, master_sql: str, session: str = "day") -> str:
    return f"""
WITH t AS ({clean_ticks_sql}),
m AS (SELECT ticker, min(exchange_code) AS exchange_code FROM ({master_sql}) x
      WHERE ticker IS NOT NULL AND exchange_code IS NOT NULL GROUP BY 1),
b AS (SELECT * FROM ({SESSION_BOUNDS_SQL}) y WHERE session = '{session}'),
j AS (SELECT t.*, b.exchange_code, b.session, b.start_min, b.end_min,
             timezone(b.timezone, CAST(t.event_time AS TIMESTAMPTZ)) AS lt
      FROM t JOIN m USING (ticker) JOIN b ON b.exchange_code = m.exchange_code),
k AS (SELECT *, epoch_us(lt) - epoch_us(date_trunc('day', lt)) AS us FROM j)
SELECT tick_id, ticker, exchange_code, session, strftime(lt, '%H:%M:%S.%f') AS local_time, type, value, size
FROM k
WHERE CASE WHEN start_min <= end_min THEN us BETWEEN CAST(start_min AS BIGINT) * 60000000 AND CAST(end_min AS BIGINT) * 60000000
           ELSE us >= CAST(start_min AS BIGINT) * 60000000 OR us <= CAST(end_min AS BIGINT) * 60000000 END
"""


def market_info_sql(master_sql: str) -> str:
    return f"""
WITH m AS ({master_sql}),
bc AS (SELECT country, arg_min(timezone, exchange_code) AS tz FROM exchange_rules WHERE country IS NOT NULL GROUP BY 1),
cy AS (SELECT generic_ticker AS ticker, min(cycle) AS cycle FROM futures_chain WHERE cycle IS NOT NULL GROUP BY 1)
SELECT m.security_id, m.ticker, m.exchange_code AS exchange, coalesce(r.timezone, bc.tz, 'UTC') AS timezone, cy.cycle,
       coalesce(m.security_type = 'Future Generic', false) OR coalesce(m.asset_class = 'Comdty', false) AS is_future
FROM m LEFT JOIN exchange_rules r ON r.exchange_code = m.exchange_code LEFT JOIN bc ON bc.country = m.country
       LEFT JOIN cy ON cy.ticker = m.ticker
"""
