import datetime as dt
import math

import numpy as np
import pytest

from tests.compare import assert_same, duck
from tickweave.plans import studies as st
from tickweave.plans.ingest import HISTORY_INGEST_SQL
from tickweave.plans.ticks import DAILY_BARS_SQL

CASES = [
    (st.moving_averages, st.moving_averages_sql(HISTORY_INGEST_SQL)),
    (st.bollinger_bands, st.bollinger_sql(HISTORY_INGEST_SQL)),
    (st.rsi_atr, st.rsi_atr_sql(DAILY_BARS_SQL)),
    (st.range_oscillators, st.range_oscillators_sql(DAILY_BARS_SQL)),
    (st.ichimoku_cloud, st.ichimoku_sql(DAILY_BARS_SQL)),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql, rel=1e-6)


def _ema(xs, p):
    a, out = 2.0 / (p + 1), []
    for x in xs:
        out.append(x if not out else a * x + (1 - a) * out[-1])
    return out


def test_ema_macd_against_loop(spark, sf001):
    got = st.ema_macd(spark, sf001).orderBy("ticker", "date").collect()
    by = {}
    for r in got:
        by.setdefault(r.ticker, []).append(r)
    for rows in by.values():
        xs = [r.close for r in rows]
        ema, macd = _ema(xs, 20), [a - b for a, b in zip(_ema(xs, 12), _ema(xs, 26))]
        sig = _ema(macd, 9)
        for r, e, m, s in zip(rows, ema, macd, sig):
            assert math.isclose(r.ema, e, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r.macd, m, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r.histogram, m - s, rel_tol=1e-9, abs_tol=1e-9)


def test_chaikin_against_loop(spark):
    d = dt.date
    rows = [("T", d(2024, 1, i + 1), 10.0 + i, 8.0 + i, 9.0 + (i % 3), 100 * (i + 1)) for i in range(12)]
    rows.append(("U", d(2024, 1, 1), 5.0, 5.0, 5.0, 10))
    bars = spark.createDataFrame(rows, "ticker string, trade_date date, high double, low double, close double, "
                                       "volume long")
    got = {(r.ticker, r.trade_date): (r.ado, r.chaikin) for r in st.chaikin_of(bars).collect()}
    ado, run = [], 0.0
    for t, day, h, lo, c, v in rows[:-1]:
        run += (((c - lo) - (h - c)) / (h - lo)) * v
        ado.append(run)
    ch = [a - b for a, b in zip(_ema(ado, 3), _ema(ado, 10))]
    for (t, day, *_), a, c in zip(rows[:-1], ado, ch):
        assert math.isclose(got[(t, day)][0], a) and math.isclose(got[(t, day)][1], c, abs_tol=1e-9)
    assert got[("U", d(2024, 1, 1))] == (0.0, 0.0)


def test_sar_reverses_on_trend_change(spark):
    d = dt.date
    highs = [10, 11, 12, 13, 14, 15, 14, 12, 10, 8]
    rows = [("T", d(2024, 1, i + 1), float(h), float(h) - 1.0, float(h) - 0.5, 1) for i, h in enumerate(highs)]
    bars = spark.createDataFrame(rows, "ticker string, trade_date date, high double, low double, close double, "
                                       "volume long")
    out = st.parabolic_sar_of(bars).orderBy("trade_date").collect()
    trends = [r.trend for r in out]
    assert trends[:6] == [1] * 6 and trends[-1] == -1
    for r in out:
        if r.trend == 1:
            assert r.sar <= r.low
        else:
            assert r.sar >= r.high


def test_dmi_bounds(spark, sf001):
    out = st.directional_movement(spark, sf001).collect()
    assert out
    for r in out:
        for v in (r.plus_di, r.minus_di, r.adx):
            assert v is None or math.isnan(v) or -1e-9 <= v <= 100 + 1e-9


def test_hurst_of_random_walk_returns(spark):
    rng = np.random.default_rng(7)
    prices = 100 * np.exp(np.cumsum(rng.normal(0, 0.01, 400)))
    base = dt.date(2020, 1, 1)
    rows = [("T", base + dt.timedelta(days=i), float(p)) for i, p in enumerate(prices)]
    px = spark.createDataFrame(rows, "ticker string, date date, close double")
    hs = [r.hurst for r in st.hurst_of(px, 128).collect() if r.hurst is not None and not math.isnan(r.hurst)]
    assert len(hs) == 400 - 128
    assert 0.3 < float(np.mean(hs)) < 0.7


def test_channel_studies_of_hand_made_bars(spark):
    rng = np.random.default_rng(3)
    closes = [float(x) for x in rng.uniform(50, 60, 20)]
    bars = [("T", dt.date(2025, 1, i + 1), c + 1.0 + i % 3, c - 2.0, c) for i, c in enumerate(closes)] + [("U", dt.date(2025, 1, i + 1), 5.0, 5.0, 5.0) for i in range(14)]
    out = st.channel_studies_of(spark.createDataFrame(bars, "ticker string, trade_date date, high double, low double, close double"))
    got = {(r.ticker, r.trade_date.day - 1): r for r in out.collect()}
    hs, ls = [b[2] for b in bars[:20]], [b[3] for b in bars[:20]]
    ranges = [hs[i] - ls[i] if i == 0 else max(hs[i] - ls[i], abs(hs[i] - closes[i - 1]), abs(ls[i] - closes[i - 1])) for i in range(20)]
    typical = [(h + lo + c) / 3 for h, lo, c in zip(hs, ls, closes)]
    for i in range(20):
        r, last = got["T", i], slice(i - 13, i + 1)
        assert (r.pivot is None) == (i == 0) and (r.mao is None) == (i < 9) and (r.kltn_upper is None) == (i < 13) == (r.cmci is None)
        if i >= 13:
            mid, m = np.mean(closes[last]), np.mean(typical[last])
            pivot = (hs[i - 1] + ls[i - 1] + closes[i - 1]) / 3
            expected = [mid, mid + 2 * np.mean(ranges[last]), mid - 2 * np.mean(ranges[last]), pivot, 2 * pivot - ls[i - 1], 2 * pivot - hs[i - 1],
                        pivot + hs[i - 1] - ls[i - 1], pivot - hs[i - 1] + ls[i - 1], np.mean(closes[i - 4:i + 1]) - np.mean(closes[i - 9:i + 1]),
                        (typical[i] - m) / (0.015 * np.mean([abs(x - m) for x in typical[last]]))]
            assert np.allclose(list(r)[2:], expected)
    assert got["U", 13].kltn_mid == 5.0 and got["U", 13].cmci is None
