import datetime as dt

import pytest

from tests.compare import assert_same, duck
from tickweave.plans import history, ingest
from tickweave.sources import SCHEMAS


def test_history_ingest_matches_sql(spark, sf001):
    hist, _ = ingest.clean_history(spark.read.parquet(f"{sf001}/field_history.parquet"))
    assert_same(hist, duck(sf001), ingest.HISTORY_INGEST_SQL)


DAY = dt.date(2025, 6, 2)


@pytest.fixture
def made_up(spark, tmp_path):
    """Small tables made up for the test: one pence, one euro and two dollar instruments, and one that the master lacks."""
    def write(name, *rows):
        schema = SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema).write.parquet(f"{tmp_path}/{name}.parquet")

    write("securities", *[{"security_id": i, "ticker": t, "currency": c, "updated_at": dt.datetime(2025, 1, 1)}
                          for i, (t, c) in enumerate([("P", "GBp"), ("E", "EUR"), ("D", "USD"), ("V", " usd "), ("G", "GBP"), ("N", None)])])
    write("fx_rates", {"ticker": "USDGBP Curncy", "date": DAY, "px_last": 0.8}, {"ticker": "USDEUR Curncy", "date": DAY, "px_last": 0.0})
    values = [("P", "PX_LAST", "160"), ("E", "PX_LAST", "5"), ("D", "PX_LAST", "7.5"), ("X", "PX_LAST", "3"), ("D", "PX_VOLUME", "1,000"), ("P", "TURNOVER", "8e7"),
              ("P", "PX_VOLUME", "9"), ("P", "EQY_WEIGHTED_AVG_PX", "9"), ("D", "EQY_WEIGHTED_AVG_PX", "2000"), ("D", "FUT_CUR_GEN_TICKER", "AH5"), ("E", "PX_VOLUME", "1.5"),
              ("E", "CUR_MKT_CAP", "n/a")]
    write("field_history", *[{"ticker": t, "field": f, "value": v, "date": DAY, "loaded_at": dt.datetime(2025, 6, 3)} for t, f, v in values])
    return str(tmp_path)


def closes_of(df):
    return {r.ticker: (r.value, r.currency, r.converted) for r in df.filter("field = 'PX_LAST'").collect()}


def test_values_go_to_the_column_of_their_type(spark, made_up):
    rows = {(r.ticker, r.field): r for r in history.typed_long(spark, made_up).collect()}
    filled = {k: {c: v for c, v in r.asDict().items() if c.startswith("value") and v is not None} for k, r in rows.items()}
    assert filled["D", "PX_LAST"] == {"value_f64": 7.5} and filled["D", "PX_VOLUME"] == {"value_i64": 1000} and filled["D", "FUT_CUR_GEN_TICKER"] == {"value_str": "AH5"}
    assert filled["E", "PX_VOLUME"] == {} == filled["E", "CUR_MKT_CAP"]
    named = {(r.ticker, r.field): (r.value, r.dtype) for r in history.long_with_dtype(spark, made_up).collect()}
    assert named["D", "PX_VOLUME"] == ("1000", "int64") and named["D", "PX_LAST"] == ("7.5", "float64") and named["D", "FUT_CUR_GEN_TICKER"] == ("AH5", "string")


def test_periods_show_their_last_value_in_order(spark, made_up):
    rows = history.period_presentation(spark, made_up, "Q", fields=["PX_LAST"], start="2025-01-01", end="2025-12-31").collect()
    assert [tuple(r) for r in rows] == [(t, "2025Q2", "PX_LAST", v, DAY) for t, v in [("D", 7.5), ("E", 5.0), ("P", 160.0), ("X", 3.0)]]
