import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickweave.plans import volatility as vol


def test_names_and_specs(spark):
    specs = ["60DAY_IMPVOL_97.5%MNY_DF", "2MTH_PUT_IMPVOL_25DELTA_DF", "12MTH_IMPVOL_100.0%MNY_DF", "USGG3M|risk_free_rate|3M||", "SOME_YLD",
             "IMPVOL_10DELTA", "MINE|value||moneyness|97.5%", "some_yld|other"]
    got = {r.field: tuple(r)[1:] for r in vol.requested(spark, specs=specs).collect()}
    assert got == {"60DAY_IMPVOL_97.5%MNY_DF": ("implied_volatility", "60D", "moneyness", 97.5),
                   "2MTH_PUT_IMPVOL_25DELTA_DF": ("implied_volatility", "2M", "delta_put", -25.0),
                   "12MTH_IMPVOL_100.0%MNY_DF": ("implied_volatility", "12M", "moneyness", 100.0),
                   "USGG3M": ("risk_free_rate", "3M", None, None), "SOME_YLD": ("rate", None, None, None),
                   "IMPVOL_10DELTA": ("implied_volatility", None, "delta", 10.0), "MINE": ("value", None, "moneyness", 97.5)}
    assert vol.requested(spark, ["MONEYNESS_3M", "moneyness_3m"]).count() == 7
    with pytest.raises(ValueError):
        vol.requested(spark, ["SKEW_9M"])


def test_tenor_years(spark):
    df = spark.createDataFrame([("30D", 30 / 365.25), ("6M", 0.5), ("2Y", 2.0), ("x", None), (None, None)], "t string, y double")
    assert df.filter(~vol.tenor_years(F.col("t")).eqNullSafe(F.col("y"))).count() == 0


def test_surface_scaling_and_derived_rows(spark):
    # Made-up history for the test: one ticker and day with two vol points, a spot and a dividend yield.
    d = dt.date(2025, 3, 3)
    rows = [("TEST Equity", d, "30DAY_IMPVOL_100.0%MNY_DF", 24.0), ("TEST Equity", d, "1MTH_CALL_IMPVOL_25DELTA_DF", 20.0),
            ("TEST Equity", d, "PX_LAST", 50.0), ("TEST Equity", d, "EQY_DVD_YLD_12M", 2.0),
            ("TEST Equity", d, "UNRELATED", 7.0), ("TEST Equity", dt.date(2024, 1, 2), "PX_LAST", 40.0)]
    h = spark.createDataFrame(rows, "ticker string, date date, field string, value_num double")
    asked = vol.requested(spark, ["MONEYNESS_30D", "DELTA_1M_2M"])
    got = {(r.metric, r.tenor, r.point): r for r in vol.surface(h, asked, "2025-01-01", include_derived=True, risk_free_rate=5).collect()}
    assert got[("implied_volatility", "30D", 100.0)].value == pytest.approx(0.24)
    assert got[("implied_volatility", "1M", 25.0)].point_type == "delta_call"
    assert got[("spot", None, None)].value == 50.0
    assert got[("dividend_yield", None, None)].value == pytest.approx(0.02)
    assert got[("risk_free_rate", None, None)].value == pytest.approx(0.05)
    y = 30 / 365.25
    assert got[("forward", "30D", None)].value == pytest.approx(50 * math.exp((0.05 - 0.02) * y))
    assert got[("discount", "2M", None)].value == pytest.approx(math.exp(-0.05 * 2 / 12))
    # 2 vol points + spot + yield + rate + forward and discount for 30D, 1M, 2M.
    assert len(got) == 2 + 3 + 2 * 3
    raw = vol.surface(h, asked, as_decimal=False).collect()
    assert sorted(r.value for r in raw) == [20.0, 24.0]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_surface_of_the_landed_history(spark, request, which):
    got = vol.vol_surface(spark, request.getfixturevalue(which)).groupBy("metric").count().collect()
    assert {r.metric for r in got} >= {"implied_volatility", "spot", "risk_free_rate", "forward", "discount"}
