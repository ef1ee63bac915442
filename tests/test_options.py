import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickweave.plans import options as op

COLS = ("underlying string, ticker string, put_call string, expiry date, strike double, underlying_price double, "
        "delta double, gamma double, vega double, theta double, ivol double, open_interest long, volume long, "
        "bid double, ask double, exchange string, exercise_style string, periodicity string")


@pytest.fixture(scope="module")
def chain(spark):
    # A made-up option chain for the tests: two underlyings, three expiries, five strikes, calls and puts,
    # plus odd rows with null greeks and a null underlying price.
    rows = []
    for u, px in (("AAA", 100.0), ("BBB", None)):
        for e, per in ((dt.date(2025, 7, 18), "M"), (dt.date(2025, 7, 25), "W"), (dt.date(2025, 9, 19), "Q")):
            for k in (90.0, 95.0, 100.0, 105.0, 110.0):
                for pc in ("C", "P"):
                    delta = None if k == 110.0 else (0.5 if pc == "C" else -0.5) - (k - 100.0) / 40.0
                    rows.append((u, f"{u} {e:%m/%d/%y} {pc}{k:g}", pc, e, k, px, delta, 0.02, 0.1, -0.05,
                                 20.0 + abs(k - 100.0), int(k * 10), int(k), 1.0, 1.2, "XA", "A" if u == "AAA" else "E", per))
    return spark.createDataFrame(rows, COLS)


def _brute(rows, pred):
    return sorted(r.ticker for r in rows if pred(r))


def test_screen_matches_brute_force(chain):
    rows = chain.collect()
    got = sorted(r.ticker for r in op.screen(chain, put_call="call", delta_min=0.2, moneyness_lo=0.9, moneyness_hi=1.0,
                                             expiry_to="2025-07-31", min_open_interest=950).collect())
    want = _brute(rows, lambda r: r.put_call == "C" and r.delta is not None and r.delta >= 0.2
                  and r.underlying_price and 0.9 <= r.strike / r.underlying_price <= 1.0
                  and r.expiry <= dt.date(2025, 7, 31) and r.open_interest >= 950)
    assert got == want and got
    assert op.screen(chain).count() == chain.count()
    assert op.screen(chain, extra="strike > 100", exercise="european").count() == _brute(
        rows, lambda r: r.strike > 100 and r.exercise_style == "E").__len__()
    with pytest.raises(ValueError):
        op.screen(chain, put_call="straddle")


def test_select_chain_closest_expiry_and_atm_points(chain):
    got = op.select_chain(chain, put_call="P", expiry="2025-07-20", expiry_match="closest", strike="ATM", points=1)
    rows = got.collect()
    # AAA: closest expiry to 07-20 is 07-18 (2 days); ATM strike 100, one strike either side.
    assert {(r.underlying, r.expiry, r.strike) for r in rows} == {("AAA", dt.date(2025, 7, 18), k) for k in (95.0, 100.0, 105.0)}
    exact = op.select_chain(chain, expiry="2025-09-19", strike=103)
    assert {(r.underlying, r.strike) for r in exact.collect()} == {("AAA", 105.0), ("BBB", 105.0)}
    assert op.select_chain(chain, periodicity="W").select("expiry").distinct().count() == 1
    # A tie between two strikes picks the lower one.
    tie = op.select_chain(chain, expiry="2025-09-19", strike=102.5, put_call="C")
    assert {r.strike for r in tie.collect()} == {100.0}
    assert op.select_chain(chain, expiry="2025-07-19").count() == 0
