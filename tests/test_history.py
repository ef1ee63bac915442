import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tickweave.plans import history as h

CASES = [
    (h.point_values, h.POINT_VALUES_SQL),
    (h.history_window, h.HISTORY_WINDOW_SQL),
    (h.latest_field_value, h.LATEST_FIELD_VALUE_SQL),
    (h.newest_points, h.NEWEST_POINTS_SQL),
    (h.long_to_wide, h.LONG_TO_WIDE_SQL),
    (h.period_resample, h.PERIOD_RESAMPLE_SQL),
    (h.calendar_fill, h.CALENDAR_FILL_SQL),
    (h.history_conflicts, h.HISTORY_CONFLICTS_SQL),
    (h.history_restatement_merge, h.HISTORY_RESTATEMENT_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_wide_round_trip(spark, sf001):
    wide = h.long_to_wide(spark, sf001)
    long = h.wide_to_long_job(spark, sf001)
    assert long.count() == 6 * wide.count()
    back = h.pivot_last(long.withColumn("o", long.field), h.WIDE_FIELDS, ["o"])
    assert sorted(back.collect()) == sorted(wide.collect())


def test_strict_conflicts_fail(spark, sf001):
    assert h.history_conflicts(spark, sf001).count()
    with pytest.raises(h.ConflictError):
        h.history_conflicts(spark, sf001, strict=True)


def test_panel_holds_every_value_of_its_fields_once(spark, sf001):
    values = h.numeric(h.history_table(spark, sf001)).filter(F.col("field").isin(h.WIDE_FIELDS))
    wide = h.history_panel(spark, sf001, descending=True)
    cells = wide.select("ticker", "date", F.expr(f"stack(6, {', '.join(f"'{f}', {f}" for f in h.WIDE_FIELDS)}) as (field, value_num)")).filter("value_num is not null")
    assert cells.exceptAll(values.select(*cells.columns)).isEmpty() and values.select(*cells.columns).exceptAll(cells).isEmpty()
    rows = [(r.ticker, -r.date.toordinal()) for r in wide.select("ticker", "date").collect()]
    assert rows == sorted(set(rows))


def test_fiscal_periods_by_hand(spark):
    """Values made up for the test; A's year ends in March, B's in December, C has no calendar."""
    d = dt.date
    rows = [("A", d(2024, 12, 31), 1.0), ("A", d(2025, 1, 1), 2.0), ("A", d(2025, 3, 31), 3.0), ("A", d(2025, 4, 1), 4.0), ("A", d(2024, 2, 29), 5.0),
            ("B", d(2024, 12, 30), 6.0), ("B", d(2024, 10, 1), 7.0), ("C", d(2025, 1, 1), 8.0), ("B", d(2025, 1, 2), None)]
    history = spark.createDataFrame([(t, x, "PX_LAST", v) for t, x, v in rows], "ticker string, date date, field string, value_num double")
    calendar = spark.createDataFrame([("A", 3), ("B", 12)], "ticker string, year_end_month int")
    got = {p: sorted((r.ticker, r.period, r.period_end, r.value) for r in h.fiscal_periods(history, calendar, p).collect()) for p in "QSY"}
    assert got["Q"] == [("A", "2024Q4", d(2024, 3, 31), 5.0), ("A", "2025Q3", d(2024, 12, 31), 1.0), ("A", "2025Q4", d(2025, 3, 31), 3.0),
                        ("A", "2026Q1", d(2025, 6, 30), 4.0), ("B", "2024Q4", d(2024, 12, 31), 6.0)]
    assert [x[1:] for x in got["S"]] == [("2024H2", d(2024, 3, 31), 5.0), ("2025H2", d(2025, 3, 31), 3.0), ("2026H1", d(2025, 9, 30), 4.0), ("2024H2", d(2024, 12, 31), 6.0)]
    assert [x[1:] for x in got["Y"]] == [("2024", d(2024, 3, 31), 5.0), ("2025", d(2025, 3, 31), 3.0), ("2026", d(2026, 3, 31), 4.0), ("2024", d(2024, 12, 31), 6.0)]
