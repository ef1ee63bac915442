"""Technical studies of daily series per ticker.

Moving-window studies are window functions over a bounded row frame
partitioned by ticker, so they stay inside Spark's generated code.  Studies
whose value depends on its own previous value (exponential averages, Wilder
smoothing, stop-and-reverse, Hurst regressions) use one ``applyInPandas``
pass per ticker on the daily series only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.operators.recursive import ema_values, per_series, wilder_values
from tickweave.plans.ingest import history_table, tick_table
from tickweave.plans.ticks import daily_bars_from
from tickweave.session import prepare


def _w(key: str, order: str, rows: int | None = None):
    w = Window.partitionBy(key).orderBy(order)
    if rows is None:
        return w
    return w.rowsBetween(-(rows - 1), 0)


def full(col: Column, n_col: Column, n: int) -> Column:
    """``col`` where the window holds ``n`` rows, else null."""
    return F.when(n_col >= n, col)


def closes(spark: SparkSession, base: str) -> DataFrame:
    """(ticker, date, close, volume): dates with a PX_LAST value, volume of the same date if any."""
    h = history_table(spark, base).filter(F.col("field").isin("PX_LAST", "PX_VOLUME"))
    return (h.groupBy("ticker", "date")
            .agg(F.max(F.when(F.col("field") == "PX_LAST", F.col("value_num"))).alias("close"),
                 F.max(F.when(F.col("field") == "PX_VOLUME", F.col("value_num"))).alias("volume"))
            .filter(F.col("close").isNotNull()))


def daily(spark: SparkSession, base: str) -> DataFrame:
    return daily_bars_from(tick_table(spark, base))


# --------------------------------------------------------------------------- moving averages

def moving_averages_of(px: DataFrame, period: int = 20) -> DataFrame:
    p = period
    rn = F.row_number().over(_w("ticker", "date"))
    d = px.withColumn("_rn", rn)
    w = _w("ticker", "date", p)
    vol = F.coalesce(F.col("volume"), F.lit(0.0))
    d = d.withColumn("sma", full(F.avg("close").over(w), F.col("_rn"), p))
    wsum = F.sum(F.col("close") * F.col("_rn")).over(w) - (F.col("_rn") - p) * F.sum("close").over(w)
    d = d.withColumn("wma", full(wsum / F.lit(p * (p + 1) / 2.0), F.col("_rn"), p))
    sv = F.sum(vol).over(w)
    d = d.withColumn("vma", full(F.when(sv != 0, F.sum(F.col("close") * vol).over(w) / sv), F.col("_rn"), p))
    d = d.withColumn("tma", full(F.avg("sma").over(w), F.col("_rn"), 2 * p - 1))
    return d.select("ticker", "date", "close", "sma", "wma", "vma", "tma")


def moving_averages(spark: SparkSession, base: str, period: int = 20) -> DataFrame:
    prepare(spark)
    return moving_averages_of(closes(spark, base), period)


# --------------------------------------------------------------------------- EMA / MACD

EMA_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("ticker", T.StringType()), ("date", T.DateType()), ("close", T.DoubleType()), ("ema", T.DoubleType()),
    ("macd", T.DoubleType()), ("signal", T.DoubleType()), ("histogram", T.DoubleType())]])


def _ema_macd(pdf: pd.DataFrame) -> pd.DataFrame:
    x = pdf["close"].to_numpy(dtype="float64")
    pdf["ema"] = ema_values(x, 20)
    macd = ema_values(x, 12) - ema_values(x, 26)
    pdf["macd"] = macd
    pdf["signal"] = ema_values(macd, 9)
    pdf["histogram"] = pdf["macd"] - pdf["signal"]
    return pdf


def ema_macd_of(px: DataFrame) -> DataFrame:
    return per_series(px.select("ticker", "date", "close"), ["ticker"], "date", EMA_SCHEMA, _ema_macd)


def ema_macd(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return ema_macd_of(closes(spark, base))


# --------------------------------------------------------------------------- RSI / ATR

def true_range() -> Column:
    """Range of a bar that takes in the previous close ``_prev``, if there is one."""
    span = F.col("high") - F.col("low")
    return F.when(F.col("_prev").isNull(), span).otherwise(
        F.greatest(span, F.abs(F.col("high") - F.col("_prev")), F.abs(F.col("low") - F.col("_prev"))))


def rsi_atr_of(bars: DataFrame, period: int = 14) -> DataFrame:
    p = period
    w = _w("ticker", "trade_date")
    wp = _w("ticker", "trade_date", p)
    prev = F.lag("close").over(w)
    d = bars.withColumn("_prev", prev).withColumn("_rn", F.row_number().over(w))
    ch = F.col("close") - F.col("_prev")
    # greatest() skips nulls: the first row has no change, and so neither gain nor loss.
    d = d.withColumn("_gain", F.when(ch.isNotNull(), F.greatest(ch, F.lit(0.0))))
    d = d.withColumn("_loss", F.when(ch.isNotNull(), F.greatest(-ch, F.lit(0.0))))
    g, lo, n = F.avg("_gain").over(wp), F.avg("_loss").over(wp), F.count("_gain").over(wp)
    d = d.withColumn("_g", g).withColumn("_l", lo).withColumn("_n", n)
    rsi = (F.when(F.col("_n") < p, F.lit(None).cast("double"))
           .when((F.col("_l") == 0) & (F.col("_g") > 0), F.lit(100.0))
           .when(F.col("_l") == 0, F.lit(None).cast("double"))
           .otherwise(100.0 - 100.0 / (1.0 + F.col("_g") / F.col("_l"))))
    d = d.withColumn("_tr", true_range())
    atr = full(F.avg("_tr").over(wp), F.col("_rn"), p)
    return d.select("ticker", "trade_date", "close", rsi.alias("rsi"), atr.alias("atr"))


def rsi_atr(spark: SparkSession, base: str, period: int = 14) -> DataFrame:
    prepare(spark)
    return rsi_atr_of(daily(spark, base), period)


# --------------------------------------------------------------------------- Bollinger

def bollinger_of(px: DataFrame, period: int = 20, k: float = 2.0, envelope_pct: float = 2.5) -> DataFrame:
    p = period
    w = _w("ticker", "date", p)
    d = px.withColumn("_rn", F.row_number().over(_w("ticker", "date")))
    d = d.withColumn("mid", full(F.avg("close").over(w), F.col("_rn"), p))
    d = d.withColumn("_sd", full(F.stddev_pop("close").over(w), F.col("_rn"), p))
    return d.select("ticker", "date", "close", "mid",
                    (F.col("mid") + k * F.col("_sd")).alias("upper"), (F.col("mid") - k * F.col("_sd")).alias("lower"),
                    (F.col("mid") * (1 + envelope_pct / 100.0)).alias("env_upper"),
                    (F.col("mid") * (1 - envelope_pct / 100.0)).alias("env_lower"))


def bollinger_bands(spark: SparkSession, base: str, period: int = 20, k: float = 2.0,
                    envelope_pct: float = 2.5) -> DataFrame:
    prepare(spark)
    return bollinger_of(closes(spark, base), period, k, envelope_pct)


# --------------------------------------------------------------------------- channels and pivots

def channel_studies_of(bars: DataFrame, period: int = 14, k: float = 2.0, fast: int = 5, slow: int = 10) -> DataFrame:
    """Keltner channel, pivot points of the previous bar, moving-average oscillator and commodity channel index."""
    w, wp = _w("ticker", "trade_date"), _w("ticker", "trade_date", period)
    mean = lambda c, n: full(F.avg(c).over(_w("ticker", "trade_date", n)), F.col("_rn"), n)
    d = (bars.withColumn("_rn", F.row_number().over(w)).withColumn("_prev", F.lag("close").over(w))
         .withColumn("_h", F.lag("high").over(w)).withColumn("_l", F.lag("low").over(w))
         .withColumn("_tr", true_range()).withColumn("_t", (F.col("high") + F.col("low") + F.col("close")) / 3))
    d = (d.withColumn("kltn_mid", mean("close", period)).withColumn("_atr", mean("_tr", period)).withColumn("mao", mean("close", fast) - mean("close", slow))
         .withColumn("_m", mean("_t", period)).withColumn("_ts", F.collect_list("_t").over(wp)))  # at most ``period`` values
    away = F.aggregate("_ts", F.lit(0.0), lambda total, x: total + F.abs(x - F.col("_m"))) / period
    pivot, span = (F.col("_h") + F.col("_l") + F.col("_prev")) / 3, F.col("_h") - F.col("_l")
    return d.select(
        "ticker", "trade_date", "kltn_mid", (F.col("kltn_mid") + k * F.col("_atr")).alias("kltn_upper"),
        (F.col("kltn_mid") - k * F.col("_atr")).alias("kltn_lower"), pivot.alias("pivot"), (2 * pivot - F.col("_l")).alias("r1"),
        (2 * pivot - F.col("_h")).alias("s1"), (pivot + span).alias("r2"), (pivot - span).alias("s2"), "mao",
        F.when(F.array_min("_ts") < F.array_max("_ts"), (F.col("_t") - F.col("_m")) / (0.015 * away)).alias("cmci"))


def channel_studies(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return channel_studies_of(daily(spark, base))


# --------------------------------------------------------------------------- range oscillators

def range_oscillators_of(bars: DataFrame, n: int = 14, smooth: int = 3, m: int = 10) -> DataFrame:
    w = _w("ticker", "trade_date")
    wn = _w("ticker", "trade_date", n)
    ws = _w("ticker", "trade_date", smooth)
    d = bars.withColumn("_rn", F.row_number().over(w))
    d = (d.withColumn("max_n", full(F.max("high").over(wn), F.col("_rn"), n))
         .withColumn("min_n", full(F.min("low").over(wn), F.col("_rn"), n)))
    rng = F.col("max_n") - F.col("min_n")
    d = d.withColumn("_k", F.when(rng != 0, 100.0 * (F.col("close") - F.col("min_n")) / rng))
    d = d.withColumn("stoch_k", F.when(F.count("_k").over(ws) == smooth, F.avg("_k").over(ws)))
    d = d.withColumn("stoch_d", F.when(F.count("stoch_k").over(ws) == smooth, F.avg("stoch_k").over(ws)))
    back = F.lag("close", m).over(w)
    d = d.withColumn("_back", back)
    return d.select(
        "ticker", "trade_date", "stoch_k", "stoch_d",
        F.when(rng != 0, -100.0 * (F.col("max_n") - F.col("close")) / rng).alias("williams_r"),
        (F.col("close") - F.col("_back")).alias("momentum"),
        F.when(F.col("_back") != 0, 100.0 * (F.col("close") / F.col("_back") - 1)).alias("roc"),
        "max_n", "min_n")


def range_oscillators(spark: SparkSession, base: str, n: int = 14, smooth: int = 3, m: int = 10) -> DataFrame:
    prepare(spark)
    return range_oscillators_of(daily(spark, base), n, smooth, m)


# --------------------------------------------------------------------------- Chaikin

CHAIKIN_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("ticker", T.StringType()), ("trade_date", T.DateType()), ("ado", T.DoubleType()), ("chaikin", T.DoubleType())]])


def _chaikin(pdf: pd.DataFrame) -> pd.DataFrame:
    a = pdf["ado"].to_numpy(dtype="float64")
    pdf["chaikin"] = ema_values(a, 3) - ema_values(a, 10)
    return pdf


def chaikin_of(bars: DataFrame) -> DataFrame:
    hl = F.col("high") - F.col("low")
    mfm = F.when(hl != 0, ((F.col("close") - F.col("low")) - (F.col("high") - F.col("close"))) / hl).otherwise(0.0)
    run = _w("ticker", "trade_date").rowsBetween(Window.unboundedPreceding, 0)
    d = bars.select("ticker", "trade_date", F.sum(mfm * F.col("volume")).over(run).alias("ado"))
    return per_series(d, ["ticker"], "trade_date", CHAIKIN_SCHEMA, _chaikin)


def chaikin_oscillator(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return chaikin_of(daily(spark, base))


# --------------------------------------------------------------------------- directional movement

DMI_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("ticker", T.StringType()), ("trade_date", T.DateType()), ("plus_di", T.DoubleType()),
    ("minus_di", T.DoubleType()), ("dx", T.DoubleType()), ("adx", T.DoubleType())]])


def _dmi(period: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        h, lo, c = (pdf[k].to_numpy(dtype="float64") for k in ("high", "low", "close"))
        n = len(pdf)
        up = np.r_[np.nan, h[1:] - h[:-1]]
        dn = np.r_[np.nan, lo[:-1] - lo[1:]]
        pdm = np.where((up > dn) & (up > 0), up, 0.0)[1:]
        mdm = np.where((dn > up) & (dn > 0), dn, 0.0)[1:]
        pc = c[:-1]
        tr = np.maximum.reduce([h[1:] - lo[1:], np.abs(h[1:] - pc), np.abs(lo[1:] - pc)]) if n > 1 else np.array([])
        s_tr, s_p, s_m = (np.r_[np.nan, wilder_values(v, period)] for v in (tr, pdm, mdm))
        with np.errstate(divide="ignore", invalid="ignore"):
            pdi = np.where(s_tr > 0, 100.0 * s_p / s_tr, np.nan)
            mdi = np.where(s_tr > 0, 100.0 * s_m / s_tr, np.nan)
            tot = pdi + mdi
            dx = np.where(tot > 0, 100.0 * np.abs(pdi - mdi) / tot, np.nan)
        adx = np.full(n, np.nan)
        first = np.flatnonzero(~np.isnan(dx))
        if len(first):
            f = first[0]
            adx[f:] = wilder_values(np.nan_to_num(dx[f:], nan=0.0), period)
        pdf["plus_di"], pdf["minus_di"], pdf["dx"], pdf["adx"] = pdi[:n], mdi[:n], dx[:n], adx
        return pdf
    return run


def directional_movement_of(bars: DataFrame, period: int = 14) -> DataFrame:
    d = bars.select("ticker", "trade_date", "high", "low", "close")
    return per_series(d, ["ticker"], "trade_date", DMI_SCHEMA, _dmi(period))


def directional_movement(spark: SparkSession, base: str, period: int = 14) -> DataFrame:
    """Wilder's +DI, -DI, DX and ADX, each smoothed with Wilder's average of ``period`` bars."""
    prepare(spark)
    return directional_movement_of(daily(spark, base), period)


# --------------------------------------------------------------------------- parabolic SAR

SAR_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("ticker", T.StringType()), ("trade_date", T.DateType()), ("high", T.DoubleType()), ("low", T.DoubleType()),
    ("sar", T.DoubleType()), ("trend", T.IntegerType())]])


def sar_values(h: np.ndarray, lo: np.ndarray, step: float = 0.02, max_af: float = 0.2):
    """Wilder's stop-and-reverse; the first bar opens a rising trend with SAR at its low."""
    n = len(h)
    sar = np.full(n, np.nan)
    trend = np.zeros(n, dtype="int32")
    if n == 0:
        return sar, trend
    up, af, ep, s = True, step, h[0], lo[0]
    sar[0], trend[0] = s, 1
    for i in range(1, n):
        s = s + af * (ep - s)
        if up:
            s = min(s, lo[i - 1], lo[i - 2] if i >= 2 else lo[i - 1])
            if lo[i] < s:
                up, s, ep, af = False, ep, lo[i], step
            elif h[i] > ep:
                ep, af = h[i], min(af + step, max_af)
        else:
            s = max(s, h[i - 1], h[i - 2] if i >= 2 else h[i - 1])
            if h[i] > s:
                up, s, ep, af = True, ep, h[i], step
            elif lo[i] < ep:
                ep, af = lo[i], min(af + step, max_af)
        sar[i], trend[i] = s, 1 if up else -1
    return sar, trend


def _sar(step: float, max_af: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        s, t = sar_values(pdf["high"].to_numpy(dtype="float64"), pdf["low"].to_numpy(dtype="float64"), step, max_af)
        pdf["sar"], pdf["trend"] = s, t
        return pdf
    return run


def parabolic_sar_of(bars: DataFrame, step: float = 0.02, max_af: float = 0.2) -> DataFrame:
    d = bars.select("ticker", "trade_date", "high", "low")
    return per_series(d, ["ticker"], "trade_date", SAR_SCHEMA, _sar(step, max_af))


def parabolic_sar(spark: SparkSession, base: str, step: float = 0.02, max_af: float = 0.2) -> DataFrame:
    """SAR per ticker and day, with trend 1 (rising) or -1 (falling)."""
    prepare(spark)
    return parabolic_sar_of(daily(spark, base), step, max_af)


# --------------------------------------------------------------------------- Ichimoku

def ichimoku_of(bars: DataFrame, conv: int = 9, base_n: int = 26, span_n: int = 52, shift: int = 26) -> DataFrame:
    w = _w("ticker", "trade_date")
    d = bars.withColumn("_rn", F.row_number().over(w))

    def mid(n):
        wn = _w("ticker", "trade_date", n)
        return full((F.max("high").over(wn) + F.min("low").over(wn)) / 2.0, F.col("_rn"), n)

    d = d.withColumn("conversion", mid(conv)).withColumn("base", mid(base_n)).withColumn("_b", mid(span_n))
    d = d.withColumn("_a", (F.col("conversion") + F.col("base")) / 2.0)
    return d.select("ticker", "trade_date", "conversion", "base",
                    F.lag("_a", shift).over(w).alias("span_a"), F.lag("_b", shift).over(w).alias("span_b"),
                    F.lead("close", shift).over(w).alias("lagging"))


def ichimoku_cloud(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return ichimoku_of(daily(spark, base))


# --------------------------------------------------------------------------- Hurst exponent

HURST_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("ticker", T.StringType()), ("date", T.DateType()), ("ret", T.DoubleType()), ("hurst", T.DoubleType())]])


def rescaled_range(x: np.ndarray) -> float:
    y = np.cumsum(x - x.mean())
    r = y.max() - y.min()
    s = x.std()
    return r / s if s > 0 else np.nan


def hurst_value(x: np.ndarray, min_chunk: int = 8) -> float:
    """Slope of log mean R/S against log chunk size over chunk sizes n, n*2, ... up to the window."""
    sizes, rs = [], []
    n = min_chunk
    while n <= len(x):
        vals = [rescaled_range(x[i:i + n]) for i in range(0, len(x) - n + 1, n)]
        vals = [v for v in vals if np.isfinite(v) and v > 0]
        if vals:
            sizes.append(n)
            rs.append(np.mean(vals))
        n *= 2
    if len(sizes) < 2:
        return np.nan
    return float(np.polyfit(np.log(sizes), np.log(rs), 1)[0])


def _hurst(window: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        c = pdf["close"].to_numpy(dtype="float64")
        with np.errstate(divide="ignore", invalid="ignore"):
            r = np.r_[np.nan, c[1:] / c[:-1] - 1.0]
        out = np.full(len(c), np.nan)
        for i in range(window, len(c)):
            seg = r[i - window + 1:i + 1]
            if np.all(np.isfinite(seg)):
                out[i] = hurst_value(seg)
        pdf["ret"], pdf["hurst"] = r, out
        return pdf
    return run


def hurst_of(px: DataFrame, window: int = 64) -> DataFrame:
    return per_series(px.select("ticker", "date", "close"), ["ticker"], "date", HURST_SCHEMA, _hurst(window))


def hurst_exponent(spark: SparkSession, base: str, window: int = 64) -> DataFrame:
    """Rescaled-range Hurst exponent of the last ``window`` daily returns per ticker and date."""
    prepare(spark)
    return hurst_of(closes(spark, base), window)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

def _closes_sql(history_sql: str) -> str:
    return f"""
SELECT ticker, date, max(CASE WHEN field = 'PX_LAST' THEN value_num END) AS close,
       max(CASE WHEN field = 'PX_VOLUME' THEN value_num END) AS volume
FROM ({history_sql}) h WHERE field IN ('PX_LAST', 'PX_VOLUME') GROUP BY ALL
HAVING max(CASE WHEN field = 'PX_LAST' THEN value_num END) IS NOT NULL
"""


def moving_averages_sql(history_sql: str, p: int = 20) -> str:
    return f"""
WITH c AS ({_closes_sql(history_sql)}),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM c),
a AS (SELECT *,
         avg(close) OVER w AS s_avg,
         sum(close * rn) OVER w - (rn - {p}) * sum(close) OVER w AS s_w,
         sum(close * coalesce(volume, 0)) OVER w AS s_cv, sum(coalesce(volume, 0)) OVER w AS s_v
      FROM r WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN {p - 1} PRECEDING AND CURRENT ROW)),
b AS (SELECT *, CASE WHEN rn >= {p} THEN s_avg END AS sma FROM a)
SELECT ticker, date, close, sma,
       CASE WHEN rn >= {p} THEN s_w / {p * (p + 1) / 2.0} END AS wma,
       CASE WHEN rn >= {p} AND s_v <> 0 THEN s_cv / s_v END AS vma,
       CASE WHEN rn >= {2 * p - 1} THEN avg(sma) OVER (PARTITION BY ticker ORDER BY date
                                   ROWS BETWEEN {p - 1} PRECEDING AND CURRENT ROW) END AS tma
FROM b
"""


def bollinger_sql(history_sql: str, p: int = 20, k: float = 2.0, e: float = 2.5) -> str:
    return f"""
WITH c AS ({_closes_sql(history_sql)}),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
             avg(close) OVER w AS m, stddev_pop(close) OVER w AS sd
      FROM c WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN {p - 1} PRECEDING AND CURRENT ROW)),
s AS (SELECT *, CASE WHEN rn >= {p} THEN m END AS mid, CASE WHEN rn >= {p} THEN sd END AS sdp FROM r)
SELECT ticker, date, close, mid, mid + {k} * sdp AS upper, mid - {k} * sdp AS lower,
       mid * (1 + {e} / 100.0) AS env_upper, mid * (1 - {e} / 100.0) AS env_lower
FROM s
"""


def rsi_atr_sql(daily_sql: str, p: int = 14) -> str:
    return f"""
WITH d AS ({daily_sql}),
a AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS pc,
             row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn FROM d),
b AS (SELECT *, CASE WHEN pc IS NOT NULL THEN greatest(close - pc, 0) END AS gain,
             CASE WHEN pc IS NOT NULL THEN greatest(pc - close, 0) END AS loss,
             CASE WHEN pc IS NULL THEN high - low
                  ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr FROM a),
c AS (SELECT *, avg(gain) OVER w AS g, avg(loss) OVER w AS l, count(gain) OVER w AS n, avg(tr) OVER w AS atr0
      FROM b WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN {p - 1} PRECEDING AND CURRENT ROW))
SELECT ticker, trade_date, close,
       CASE WHEN n < {p} THEN NULL WHEN l = 0 AND g > 0 THEN 100.0 WHEN l = 0 THEN NULL
            ELSE 100.0 - 100.0 / (1.0 + g / l) END AS rsi,
       CASE WHEN rn >= {p} THEN atr0 END AS atr
FROM c
"""


def range_oscillators_sql(daily_sql: str, n: int = 14, s: int = 3, m: int = 10) -> str:
    return f"""
WITH d AS ({daily_sql}),
a AS (SELECT *, row_number() OVER w AS rn, lag(close, {m}) OVER w AS back,
             max(high) OVER wn AS hh0, min(low) OVER wn AS ll0
      FROM d WINDOW w AS (PARTITION BY ticker ORDER BY trade_date),
                    wn AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)),
b AS (SELECT *, CASE WHEN rn >= {n} THEN hh0 END AS hh, CASE WHEN rn >= {n} THEN ll0 END AS ll FROM a),
k AS (SELECT *, CASE WHEN hh <> ll THEN 100.0 * (close - ll) / (hh - ll) END AS kr FROM b),
sk AS (SELECT *, CASE WHEN count(kr) OVER ws = {s} THEN avg(kr) OVER ws END AS stoch_k
       FROM k WINDOW ws AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN {s - 1} PRECEDING AND CURRENT ROW)),
sd AS (SELECT *, CASE WHEN count(stoch_k) OVER ws = {s} THEN avg(stoch_k) OVER ws END AS stoch_d
       FROM sk WINDOW ws AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN {s - 1} PRECEDING AND CURRENT ROW))
SELECT ticker, trade_date, stoch_k, stoch_d,
       CASE WHEN hh <> ll THEN -100.0 * (hh - close) / (hh - ll) END AS williams_r,
       close - back AS momentum, CASE WHEN back <> 0 THEN 100.0 * (close / back - 1) END AS roc,
       hh AS max_n, ll AS min_n
FROM sd
"""


def ichimoku_sql(daily_sql: str) -> str:
    def mid(n):
        return (f"CASE WHEN rn >= {n} THEN (max(high) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN "
                f"{n - 1} PRECEDING AND CURRENT ROW) + min(low) OVER (PARTITION BY ticker ORDER BY trade_date "
                f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)) / 2 END")
    return f"""
WITH d AS ({daily_sql}),
a AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn FROM d),
b AS (SELECT *, {mid(9)} AS conversion, {mid(26)} AS base, {mid(52)} AS m52 FROM a)
SELECT ticker, trade_date, conversion, base,
       lag((conversion + base) / 2, 26) OVER w AS span_a, lag(m52, 26) OVER w AS span_b,
       lead(close, 26) OVER w AS lagging
FROM b WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
"""
