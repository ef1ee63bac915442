import datetime as dt

import pytest

from tests.compare import assert_same, duck
from tickweave.plans import futures as fut
from tickweave.plans.ingest import HISTORY_INGEST_SQL


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_nth_contract(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(fut.futures_nth_contract(spark, base), duck(base), fut.FUTURES_NTH_CONTRACT_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_active_contract(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(fut.active_futures_contract(spark, base), duck(base),
                fut.active_futures_contract_sql(HISTORY_INGEST_SQL))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_curve(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(fut.futures_curve(spark, base), duck(base), fut.futures_curve_sql(HISTORY_INGEST_SQL))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ticker_parse(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(fut.contract_ticker_parse(spark, base), duck(base), fut.CONTRACT_TICKER_PARSE_SQL)


def test_ticker_grammar_cases(spark):
    names = ["ESH5 Index", "ESH25 Index", "ES1 Index", "XH5 Comdty", "ZH25 Comdty", "CL2 Comdty", "  GCZ4   Comdty "]
    df = spark.createDataFrame([(n,) for n in names], ["ticker"])
    got = {r.ticker.strip(): r for r in fut.parse_contract_tickers(df).collect()}
    assert got["ESH5 Index"].is_specific and got["ESH5 Index"].root == "ES" and got["ESH5 Index"].month == 3
    assert got["ESH25 Index"].year_digits == "25"
    assert not got["ES1 Index"].is_specific and got["ES1 Index"].generic_index == 1
    assert not got["XH5 Comdty"].is_specific
    assert got["ZH25 Comdty"].is_specific and got["ZH25 Comdty"].root == "Z"
    assert got["CL2 Comdty"].generic_index == 2
    assert got["GCZ4   Comdty"].month_code == "Z" and got["GCZ4   Comdty"].asset == "Comdty"


def test_nth_contract_ties_and_shortfall(spark):
    d = dt.date
    chain = spark.createDataFrame([
        ("G1", 1, "B", d(2024, 3, 1)), ("G1", 2, "A", d(2024, 3, 1)), ("G1", 3, "C", d(2024, 6, 1)),
        ("G1", 3, "C", d(2024, 6, 1)), ("G1", 4, "D", None)],
        ["generic_ticker", "chain_position", "contract_ticker", "last_tradeable_dt"])
    req = spark.createDataFrame([("G1", d(2024, 1, 31), 1), ("G1", d(2024, 1, 31), 2), ("G1", d(2024, 1, 31), 3),
                                 ("G1", d(2024, 1, 31), 4), ("G1", d(2024, 3, 1), 1)],
                                ["generic_ticker", "as_of_date", "n"])
    got = {(r.as_of_date, r.n): r.contract_ticker for r in fut.nth_contracts(req, chain).collect()}
    assert got == {(d(2024, 1, 31), 1): "A", (d(2024, 1, 31), 2): "B", (d(2024, 1, 31), 3): "C",
                   (d(2024, 1, 31), 4): None, (d(2024, 3, 1), 1): "C"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_generated_candidates_agree_with_chain(spark, request, which):
    base = request.getfixturevalue(which)
    gen = {(r.generic_ticker, r.as_of_date, r.n): r for r in fut.futures_nth_generated(spark, base).collect()}
    chain = {(r.generic_ticker, r.as_of_date, r.n): r for r in fut.futures_nth_contract(spark, base).collect()}
    assert set(gen) == set(chain)
    for k in gen:
        assert (gen[k].contract_ticker, gen[k].last_tradeable_dt) == (chain[k].contract_ticker, chain[k].last_tradeable_dt)


def test_generated_candidate_tickers(spark):
    req = spark.createDataFrame([("ROOT1 Comdty", dt.date(2025, 2, 10), 1, "HMUZ"), ("IX1 Index", dt.date(2025, 11, 3), 2, "")],
                                "generic_ticker string, as_of_date date, n int, cycle string")
    got = {r.contract_ticker for r in fut.generated_candidates(req, dt.date(2026, 1, 31)).collect()}
    assert got == {"ROOTH25 Comdty", "ROOTM25 Comdty", "ROOTU25 Comdty", "ROOTZ25 Comdty", "IXX25 Index", "IXZ25 Index", "IXF26 Index"}
    one = fut.generated_candidates(req.limit(1), dt.date(2025, 3, 1), today=dt.date(2025, 2, 20)).collect()
    assert [r.contract_ticker for r in one] == ["ROOTH5 Comdty"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_continuous_series(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(fut.futures_continuous_series(spark, base), duck(base), fut.continuous_series_sql(HISTORY_INGEST_SQL))


def test_earlier_prices_are_scaled_at_each_roll(spark):
    """Quotes made up for the test: B follows A at twice its price; C never traded beside B."""
    day = lambda n: dt.date(2025, 1, n)
    mids = {("A", 1): 10.0, ("B", 1): 20.0, ("A", 2): 11.0, ("B", 3): 24.0, ("C", 4): 5.0}
    rows = [(t, day(n), f, mid + off, None) for (t, n), mid in mids.items() for f, off in (("PX_BID", -1.0), ("PX_ASK", 1.0))]
    rows += [("G", day(n), "FUT_CUR_GEN_TICKER", None, t) for n, t in ((1, "A"), (2, "A"), (3, "B"), (4, "C"), (5, "C"))]
    got = fut.continuous_series(spark.createDataFrame(rows, "ticker string, date date, field string, value_num double, value_text string"))
    assert [(r.contract_ticker, r.rolled, r.roll_factor, round(r.adjusted, 9)) for r in got.orderBy("date").collect()] == [
        ("A", False, 1.0, 20.0), ("A", False, 1.0, 22.0), ("B", True, 2.0, 24.0), ("C", True, 1.0, 5.0)]
