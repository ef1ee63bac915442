import datetime as dt
from zoneinfo import ZoneInfo

import pytest

from tests.compare import assert_same, duck
from tickweave.plans import sessions as se
from tickweave.plans.refdata import CLEAN_MASTER_SQL
from tickweave.plans.ticks import CLEAN_TICKS_SQL

CASES = [
    (se.exchange_sessions, se.EXCHANGE_SESSIONS_SQL),
    (se.session_ticks, se.session_ticks_sql(CLEAN_TICKS_SQL, CLEAN_MASTER_SQL)),
    (se.market_info, se.market_info_sql(CLEAN_MASTER_SQL)),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("session", ["pre", "allday"])
def test_other_sessions(spark, sf001, session):
    assert_same(se.session_ticks(spark, sf001, session), duck(sf001),
                se.session_ticks_sql(CLEAN_TICKS_SQL, CLEAN_MASTER_SQL, session))


def _wall_to_utc(day, minutes, tz):
    wall = dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=minutes)
    z = ZoneInfo(tz)
    cands = set()
    for fold in (0, 1):
        u = wall.replace(tzinfo=z, fold=fold).astimezone(dt.timezone.utc)
        if u.astimezone(z).replace(tzinfo=None) == wall:
            cands.add(u.replace(tzinfo=None))
    return cands.pop() if len(cands) == 1 else None


def test_market_timing_against_zoneinfo(spark, sf001):
    bounds = {(r.exchange_code, r.session): (r.timezone, r.start_min, r.end_min)
              for r in se.sessions_of(se.read_table(spark, sf001, "exchange_rules"),
                                      se.read_table(spark, sf001, "securities")).collect()}
    rows = se.market_timing(spark, sf001, "EOD").collect()
    master = {r.ticker: r.exchange_code for r in se.master_table(spark, sf001).collect()}
    assert rows
    for r in rows:
        tz, _, end = bounds[(master[r.ticker], "day")]
        exp = _wall_to_utc(r.date, end, tz)
        assert r.utc_time == exp and r.status == ("ok" if exp else "error")
        assert r.local_text == (dt.datetime.combine(r.date, dt.time()) + dt.timedelta(minutes=end)).strftime("%Y-%m-%d %H:%M")


def test_dst_gap_and_overlap(spark):
    # New York: 2025-03-09 02:30 does not exist; 2025-11-02 01:30 happens twice.
    sessions = spark.createDataFrame([("X", "America/New_York", "day", 150, 150), ("Y", "America/New_York", "day", 90, 90)],
                                     "exchange_code string, timezone string, session string, start_min int, end_min int")
    req = spark.createDataFrame([("A", "X", dt.date(2025, 3, 9)), ("A", "X", dt.date(2025, 3, 10)),
                                 ("B", "Y", dt.date(2025, 11, 2)), ("B", "Y", dt.date(2025, 11, 3))],
                                "ticker string, exchange_code string, date date")
    got = {(r.ticker, r.date): (r.status, r.utc_time) for r in se.timing_of(req, sessions, "EOD").collect()}
    assert got[("A", dt.date(2025, 3, 9))] == ("error", None)
    assert got[("A", dt.date(2025, 3, 10))] == ("ok", dt.datetime(2025, 3, 10, 6, 30))
    assert got[("B", dt.date(2025, 11, 2))] == ("error", None)
    assert got[("B", dt.date(2025, 11, 3))] == ("ok", dt.datetime(2025, 11, 3, 6, 30))
