import datetime as dt

import pytest

from tests.compare import assert_same, duck
from tickweave.plans import refdata as rd
from tickweave.plans.ingest import HISTORY_INGEST_SQL

CASES = [
    (rd.isin_resolve, rd.ISIN_RESOLVE_SQL),
    (rd.issuer_isins, rd.ISSUER_ISINS_SQL),
    (rd.etf_nav_relationships, rd.NAV_RELATIONSHIPS_SQL),
    (rd.etf_nav_snapshot, rd.nav_snapshot_sql(HISTORY_INGEST_SQL)),
    (rd.etf_nav_history, rd.nav_history_sql(HISTORY_INGEST_SQL)),
    (rd.ambiguous_nav_targets, rd.AMBIGUOUS_NAV_TARGETS_SQL),
    (rd.entitlement_check, rd.ENTITLEMENT_CHECK_SQL),
    (rd.unresolved_securities, rd.UNRESOLVED_SECURITIES_SQL),
    (rd.instrument_search, rd.INSTRUMENT_SEARCH_SQL),
    (rd.bond_universe, rd.BOND_UNIVERSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def test_ordered_index_is_contiguous(spark):
    from tickweave.operators.shape import ordered_index
    df = spark.range(0, 5000, 1, 7).selectExpr("id * 3 AS k").repartition(5)
    got = [r.i for r in ordered_index(df, ["k"], "i").orderBy("k").collect()]
    assert got == list(range(5000))


def test_search_cap_and_growth(spark, sf001):
    small = [r.ticker for r in rd.instrument_search(spark, sf001, max_results=3).orderBy("rank").collect()]
    big = [r.ticker for r in rd.instrument_search(spark, sf001, max_results=10).orderBy("rank").collect()]
    assert big[:len(small)] == small


def test_snapshot_fails_on_invalid_target(spark):
    req = spark.createDataFrame([("F1", "X Index", False, None, None, "nav target X Index not found")],
                                "fund_ticker string, nav_target string, nav_valid boolean, inav_target string, "
                                "inav_valid boolean, reasons string")
    hist = spark.createDataFrame([("X Index", dt.date(2025, 1, 2), "PX_LAST", 1.0)],
                                 "ticker string, date date, field string, value_num double")
    with pytest.raises(rd.ValidationError):
        rd.nav_snapshot(req, hist, dt.date(2025, 6, 30))


def test_unknown_tickers_fail_when_none_known(spark):
    ticks = spark.createDataFrame([("ZZZ Equity", dt.datetime(2025, 2, 3, 15))], "ticker string, event_time timestamp")
    hist = spark.createDataFrame([("YYY Equity", dt.date(2025, 1, 2))], "ticker string, date date")
    master = spark.createDataFrame([("AAA Equity",)], "ticker string")
    with pytest.raises(rd.ValidationError):
        rd.unknown_tickers(ticks, hist, master).collect()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_equity_coverage(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(rd.equity_coverage(spark, base), duck(base), rd.equity_coverage_sql(HISTORY_INGEST_SQL))
