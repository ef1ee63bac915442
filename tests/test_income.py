import pytest
from pyspark.sql import Row

from tests.compare import assert_same, duck
from tickweave.plans import income as inc

CASES = [
    (inc.dividend_events_aggregate, inc.DIVIDEND_EVENTS_AGGREGATE_SQL),
    (inc.dividend_yield, inc.DIVIDEND_YIELD_SQL),
    (inc.adjusted_prices, inc.ADJUSTED_PRICES_SQL),
    (inc.index_members_asof, inc.INDEX_MEMBERS_ASOF_SQL),
    (inc.holdings_market_value, inc.HOLDINGS_MARKET_VALUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def test_statement_percentages(spark):
    rows = [("T", "IS", 1, 1, "a", "FY 2023", 100.0), ("T", "IS", 2, 1, "b", None, 200.0),
            ("T", "IS", 3, 2, "c", None, 50.0), ("T", "IS", 4, 2, "d", "", 50.0)]
    cols = ["ticker", "field", "row_num", "level", "label", "period_1_header", "period_1_value"]
    df = spark.createDataFrame(rows, cols)
    out = {r.row_num: r for r in inc.statement_lines(df, n_periods=1).collect()}
    assert out[1].period == "fy2023"
    assert [round(out[i].pct, 3) for i in (1, 2, 3, 4)] == [33.333, 66.667, 50.0, 50.0]


def test_statement_leading_detail_rows(spark):
    rows = [("T", "IS", 1, 2, "a", "FY 2024", 30.0), ("T", "IS", 2, 2, "b", None, 70.0),
            ("T", "IS", 3, 1, "c", None, 100.0)]
    cols = ["ticker", "field", "row_num", "level", "label", "period_1_header", "period_1_value"]
    out = {r.row_num: r.pct for r in inc.statement_lines(spark.createDataFrame(rows, cols), 1).collect()}
    assert [round(out[i], 3) for i in (1, 2, 3)] == [30.0, 70.0, 100.0]


def test_trailing_yield_example(spark):
    import datetime as dt
    d = dt.date
    ev = spark.createDataFrame([
        Row(ticker="X", ex_date=d(2024, 1, 10), declared_date=None, record_date=None, payable_date=None,
            dividend_type="Regular Cash", amount=0.24),
        Row(ticker="X", ex_date=d(2024, 1, 10), declared_date=None, record_date=None, payable_date=None,
            dividend_type="Regular Cash", amount=0.01),
        Row(ticker="X", ex_date=d(2024, 4, 10), declared_date=None, record_date=None, payable_date=None,
            dividend_type="Regular Cash", amount=0.25)],
        "ticker string, ex_date date, declared_date date, record_date date, payable_date date, dividend_type string, amount double")
    events = inc.aggregate_events(ev)
    assert events.count() == 2
    px = spark.createDataFrame([("X", d(2024, 4, 11), 100.0)], "ticker string, date date, price double")
    out = {r.date: r for r in inc.trailing_yield(events, px, "2024-01-01", "2024-12-31").collect()}
    assert round(out[d(2024, 4, 11)].trailing_dividend_amount, 6) == 0.5
    assert round(out[d(2024, 4, 11)].dividend_yield, 6) == 0.005
    assert out[d(2024, 1, 10)].price is None and out[d(2024, 1, 10)].dividend_yield is None


def test_dividends_by_kind_unknown(spark, sf001):
    with pytest.raises(ValueError):
        inc.dividends_by_kind(spark, sf001, kind="nope")
    assert inc.dividends_by_kind(spark, sf001).count() > 0


def test_fund_holdings_positions(spark, sf001):
    rows = inc.fund_holdings(spark, sf001).collect()
    assert rows
    by = {}
    for r in rows:
        by.setdefault((r.fund, r.as_of_date), []).append(r.position)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by.values())
