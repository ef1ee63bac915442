import json

import duckdb
import pytest

from tests.compare import assert_same, duck
from tickweave.plans import requests as rq
from tickweave.plans import screens
from tickweave.plans.ingest import HISTORY_INGEST_SQL
from tickweave.plans.refdata import CLEAN_MASTER_SQL
from tickweave.sources import SCHEMAS


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_catalog_holds_every_loaded_field(spark, request, which):
    base = request.getfixturevalue(which)
    cat = rq.field_catalog(spark.read.parquet(f"{base}/field_history.parquet"))
    raw = duck(base).execute("SELECT DISTINCT upper(trim(field)) FROM field_history").fetchall()
    assert {r.field_id for r in cat.collect()} == {r[0] for r in raw}
    kinds = {r.field_id: r.data_type for r in cat.collect()}
    assert kinds["FUT_CUR_GEN_TICKER"] == "string" and kinds["PX_LAST"] == "double"


def test_field_search_is_case_blind_on_id_and_description(spark, sf001):
    cat = rq.field_catalog(spark.read.parquet(f"{sf001}/field_history.parquet")).collect()
    for kw in ("px", "PRICE", "Asset", "zzz"):
        got = [r.field_id for r in rq.field_search(spark, sf001, kw).collect()]
        want = sorted(r.field_id for r in cat if kw.lower() in r.field_id.lower()
                      or (r.description and kw.lower() in r.description.lower()))
        assert got == want


def test_field_validation(spark, sf001):
    rows = rq.field_validation(spark, sf001, ["px_last", " PX_VOLUME", "NOPE"]).collect()
    assert [r.status for r in rows] == ["accepted", "accepted", "rejected"]
    assert rows[2].reason == "unknown field NOPE"
    with pytest.raises(rq.UnknownFieldError):
        rq.field_validation(spark, sf001, ["PX_LAST", "NOPE"], strict=True)


def test_security_overrides_replace_global_ones(spark, odd):
    got = rq.scenario_overrides(spark, odd).collect()
    per = {}
    for r in got:
        assert (r.ticker, r.override) not in per
        per[(r.ticker, r.override)] = r
    tickers = {t for t, _ in per}
    for t in tickers:
        assert per[(t, "BEST_FPERIOD_OVERRIDE")].value == "1BF"
        assert per[(t, "EQY_FUND_CRNCY")].source in ("global", "security")
    local = spark.createDataFrame([(sorted(tickers)[0], "best_fperiod_override", "2BF")], "ticker string, override string, value string")
    master = spark.createDataFrame([(t,) for t in sorted(tickers)], "ticker string")
    merged = {(r.ticker, r.override): r for r in rq.merge_overrides(master, {"BEST_FPERIOD_OVERRIDE": "1BF"}, local).collect()}
    assert merged[(sorted(tickers)[0], "BEST_FPERIOD_OVERRIDE")].value == "2BF"
    assert merged[(sorted(tickers)[-1], "BEST_FPERIOD_OVERRIDE")].value == "1BF"


def test_yield_inputs_only_for_given_values(spark, sf001):
    assert rq.yield_overrides(yield_type="ytc", price=101.25) == [("YAS_YLD_FLAG", "2"), ("YAS_BOND_PX", "101.25")]
    assert rq.yield_overrides() == []
    assert rq.yield_overrides(settle_dt="2025-06-30", yield_type=9)[0] == ("YAS_SETTLE_DT", "20250630")
    assert rq.yield_type_code("Yield to next  put") == 4 and rq.yield_type_code("euro_yield_to_worst") == 7
    with pytest.raises(ValueError):
        rq.yield_type_code("YTX")
    got = rq.yield_analysis_inputs(spark, sf001, spread=120)
    bonds = duck(sf001).execute("SELECT count(DISTINCT security_id) FROM securities WHERE trim(security_type) = 'Corporate Bond'").fetchone()[0]
    assert got.count() == 3 * bonds
    assert {r.override_field for r in got.collect()} == {"YAS_SETTLE_DT", "YAS_YLD_FLAG", "YAS_YLD_SPREAD"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_grid_reconcile_against_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.query_text: r for r in rq.grid_reconcile(spark, base).collect()}
    rows = duckdb.connect().execute(f"SELECT query_text, payload FROM '{base}/query_results.parquet'").fetchall()
    want = {}
    for text, payload in rows:
        key = text.strip()
        w = want.setdefault(key, {"pages": 0, "reported": 0, "parsed": 0, "fields": set()})
        w["pages"] += 1
        try:
            res = json.loads(payload).get("results") or {}
        except (ValueError, AttributeError):
            res = {}
        if not isinstance(res, dict) or not res:
            continue
        n_ids, n_min = [], []
        for f, body in res.items():
            ids = ((body or {}).get("idColumn") or {}).get("values") or []
            vals = ((body or {}).get("valuesColumn") or {}).get("values") or []
            n_ids.append(len(ids))
            n_min.append(min(len(ids), len(vals)))
            w["fields"].add(f.strip().lower())
        w["reported"] += max(n_ids)
        w["parsed"] += min(n_min)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.pages, g.reported_rows, g.parsed_rows) == (w["pages"], w["reported"], w["parsed"]), k
        assert set(g.returned_fields) == w["fields"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_equity_screen(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(screens.equity_screen(spark, base), duck(base),
                screens.equity_screen_sql(CLEAN_MASTER_SQL, HISTORY_INGEST_SQL))
    with pytest.raises(screens.UnknownScreenError):
        screens.equity_screen(spark, base, "NoSuchScreen")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_portfolio_positions(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(screens.portfolio_positions(spark, base), duck(base),
                screens.portfolio_positions_sql(CLEAN_MASTER_SQL, HISTORY_INGEST_SQL))


def test_screening_pages_are_held_against_their_counts(spark):
    def page(request, number, records, rows=None, fields=2, more=False, titles=None, error=None):
        return (request, number, None, "S", len(records) if rows is None else rows, fields, more, titles, records, error)

    two, titles = [["a", "b"], ["c", None]], ["T", "U"]
    pages = [page(1, 1, two, more=True, titles=titles), page(1, 2, two[:1], fields=0), page(1, 2, two[:1], fields=0), page(2, 1, two, more=True, titles=titles),
             page(3, 2, two), page(4, 1, [["a"], None], titles=titles), page(5, 1, two, fields=3, titles=titles), page(6, 1, [], titles=None, error="x")]
    got = {r.request_id: (r.pages, r.reported_rows, r.parsed_rows, r.full_rows, r.status) for r in rq.check_pages(spark.createDataFrame(pages, SCHEMAS["grid_pages"])).collect()}
    assert got == {1: (2, 3, 3, 3, "ok"), 2: (1, 2, 2, 2, "incomplete"), 3: (1, 2, 2, 0, "incomplete"), 4: (1, 2, 1, 0, "mismatch"), 5: (1, 2, 2, 2, "mismatch"),
                   6: (1, 0, 0, 0, "error")}
