import datetime as dt

import pytest

from tests.compare import assert_same, duck
from tickweave.operators.bars import gap_fill
from tickweave.plans import ingest
from tickweave.plans import ticks as t

CASES = [
    (ingest.tick_ingest, t.CLEAN_TICKS_SQL),
    (t.ohlcv_bars, t.OHLCV_BARS_SQL),
    (t.ticker_vwap, t.TICKER_VWAP_SQL),
    (t.daily_bars, t.DAILY_BARS_SQL),
    (t.tick_late_rows, t.TICK_LATE_ROWS_SQL),
    (t.quote_at_trade, t.QUOTE_AT_TRADE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def test_gap_fill_law(spark, sf001):
    bars = t.ohlcv_bars(spark, sf001)
    filled = t.gap_filled_bars(spark, sf001)
    kept = filled.filter("not filled").drop("filled")
    assert sorted(kept.collect()) == sorted(bars.collect())
    empty = filled.filter("filled")
    assert empty.filter("volume <> 0 or num_events <> 0 or open <> close").count() == 0


def test_dealer_quotes_sorted_and_fail(spark, sf001):
    rows = t.dealer_quotes(spark, sf001, offset="-2d").collect()
    assert rows and all(r.broker for r in rows)
    keys = [(r.ticker, r.time) for r in rows]
    assert keys == sorted(keys)
    with pytest.raises(ValueError):
        t.dealer_quotes(spark, sf001, reference_time="2020-01-01 00:00:00")


def test_tick_ingest_quarantine_law(spark, odd):
    from tickweave.plans.ingest import clean_ticks
    raw = spark.read.parquet(f"{odd}/ticks.parquet")
    ticks, quarantine = clean_ticks(raw)
    assert quarantine.count() > 0
    assert quarantine.join(ticks, "tick_id", "left_semi").count() == 0
    # Reading the input twice gives the same table.
    twice, _ = clean_ticks(raw.unionByName(raw))
    assert twice.exceptAll(ticks).count() == 0 and ticks.exceptAll(twice).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ticks_by_range(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(t.ticks_by_range(spark, base), duck(base), t.TICKS_BY_RANGE_SQL)
    halves = [t.ticks_by_range(spark, base, *r) for r in (("2025-02-10", "2025-02-12 09:59:59.999999"), ("2025-02-12 10:00:00", "2025-02-14 23:59:59.999999"))]
    assert halves[0].unionByName(halves[1]).select("tick_id").distinct().count() == t.ticks_by_range(spark, base).count()


def test_range_in_local_time(spark, sf001):
    local = t.ticks_by_range(spark, sf001, "2025-02-10 09:30", "2025-02-10 16:00", "America/New_York", ["bid", " Ask"])
    utc = t.ticks_by_range(spark, sf001, "2025-02-10 14:30", "2025-02-10 21:00", event_types=["BID", "ASK"])
    assert local.count() == utc.count() > 0 and local.exceptAll(utc).count() == 0
    for time in ("2025-03-09 02:30", "2025-11-02 01:30"):
        with pytest.raises(ValueError):
            t.instant(time, "America/New_York")


def test_gap_fill_moves_only_bars_with_trades(spark):
    at = dt.datetime(2025, 2, 3, 9, 30)
    bars = spark.createDataFrame([("A", at, 1.0, 2.0, 1.0, 2.0, 5.0, 1, 9.0), ("A", at + dt.timedelta(minutes=3), 3.0, 3.0, 3.0, 3.0, 5.0, 1, 9.0)],
                                 "ticker string, bar_start timestamp, open double, high double, low double, close double, volume double, num_events int, value double")
    filled = gap_fill(bars)
    assert [(r.close, r.filled) for r in filled.orderBy("bar_start").collect()] == [(2.0, False), (2.0, True), (2.0, True), (3.0, False)]
    assert filled._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
