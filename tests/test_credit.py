import datetime as dt

import pytest

from tests.compare import assert_same, duck
from tickweave.plans import credit
from tickweave.plans.ingest import HISTORY_INGEST_SQL

CASES = [
    (credit.cds_series_resolve, credit.CDS_SERIES_RESOLVE_SQL),
    (credit.active_cds_series, credit.active_cds_series_sql(HISTORY_INGEST_SQL)),
    (credit.cds_tenor_tickers, credit.CDS_TENOR_TICKERS_SQL),
    (credit.credit_index_curve, credit.credit_index_curve_sql(HISTORY_INGEST_SQL)),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def test_ladder_out_of_order(spark):
    d = dt.date
    rows = [("F S1", "F", 1, 1, d(2024, 1, 1), ["5Y"]), ("F S2", "F", 2, 1, d(2024, 3, 1), ["5Y"]),
            ("F S3", "F", 3, 1, d(2024, 2, 1), ["5Y"]), ("F S4", "F", 4, 1, d(2024, 6, 1), ["5Y"]),
            ("G S1", "G", 1, 1, None, ["5Y"]), ("G S2", "G", 2, 1, d(2024, 1, 1), ["5Y"]),
            ("H S1", "H", 1, 1, d(2024, 1, 1), ["5Y"]), ("H S2", "H", 2, 1, d(2024, 2, 1), ["5Y"]),
            ("H S3", "H", 3, 1, None, ["5Y"])]
    s = spark.createDataFrame(rows, "ticker string, index_family string, series int, version int, "
                                    "accrual_start_date date, tenors array<string>")
    req = spark.createDataFrame([("F", d(2023, 12, 31)), ("F", d(2024, 2, 15)), ("F", d(2024, 3, 15)),
                                 ("F", d(2024, 7, 1)), ("G", d(2024, 2, 1)), ("H", d(2024, 3, 1))],
                                ["index_family", "as_of_date"])
    got = {(r.index_family, r.as_of_date): (r.series, r.status) for r in credit.resolve_series(req, s).collect()}
    assert got[("F", d(2023, 12, 31))] == (None, "error")
    # S3 started before S2: the greatest started series is S3, and the ladder from S3 upward rises.
    assert got[("F", d(2024, 2, 15))] == (3, "ok")
    assert got[("F", d(2024, 3, 15))] == (3, "ok")
    # A higher series without a start date fails the ladder.
    assert got[("H", d(2024, 3, 1))] == (None, "error")
    assert got[("F", d(2024, 7, 1))] == (4, "ok")
    assert got[("G", d(2024, 2, 1))] == (2, "ok")


def test_tenor_expansion(spark):
    s = spark.createDataFrame([("X NA IG S41 V1 5Y Corp", ["3Y", "6M"]), ("Y 5Y", None), ("Z 5Y", [])],
                              "ticker string, tenors array<string>")
    got = [(r.tenor_pos, r.curve_ticker, round(r.tenor_years, 4)) for r in
           credit.tenor_tickers(s).orderBy("ticker", "tenor_pos").collect()]
    assert got == [(1, "X NA IG S41 V1 3Y Corp", 3.0), (2, "X NA IG S41 V1 6M Corp", 0.5)]


def test_index_tickers_are_split_by_their_grammar(spark):
    texts = ["AB CD S2 V3 5Y Corp", "AB CD S7 5Y Corp", "AB S1 V1 5Y Corp", "AB S1 5Y Corp", "AB CD S0 5Y Corp", "AB CD s2 5Y Corp", "AB CD S2 V0 5Y Corp", "", "S1 V1 5Y Corp X"]
    rows = {r.ticker: tuple(r)[1:] for r in credit.index_ticker_parts(spark.createDataFrame([(t,) for t in texts], "ticker string")).collect()}
    assert rows.pop("AB CD S2 V3 5Y Corp") == (True, "AB CD", 2, 3, "5Y", "Corp", False, "AB CD S1 5Y Corp", None)
    assert rows.pop("AB CD S7 5Y Corp") == (True, "AB CD", 7, None, "5Y", "Corp", False, "AB CD S6 5Y Corp", None)
    assert rows.pop("AB CD GEN 5Y Corp") == (True, "AB CD", None, None, "5Y", "Corp", True, None, "AB CD S7 5Y Corp")
    assert rows.pop("AB S1 V1 5Y Corp") == (True, "AB", 1, 1, "5Y", "Corp", False, None, None)
    assert set(rows) == {*texts[3:], "AB GEN 5Y Corp"} and set(rows.values()) == {(False, *[None] * 8)}
