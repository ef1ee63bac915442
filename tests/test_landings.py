"""Landing in parts, in any order and over several sessions gives what one landing gives."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.operators.shape import ordered_index
from tickweave.plans import history, income, ingest, studies
from tickweave.sources.paths import publish
from tickweave.sources.versioned import VersionedTable
from tickweave.streaming import ingest as stream_ingest, subscriptions


def parts(spark, base, table, cond):
    """Two landing folders: rows that meet ``cond``, and the rest."""
    raw = spark.read.parquet(f"{base}/{table}.parquet")
    out = []
    for c in (F.coalesce(cond, F.lit(False)), ~F.coalesce(cond, F.lit(False))):
        out.append(tempfile.mkdtemp(prefix="tickweave-part-"))
        raw.filter(c).coalesce(1).write.parquet(f"file://{out[-1]}/{table}.parquet")
    return ["file://" + x for x in out]


def same(a, b):
    """Equal rows; sums of floating-point numbers may differ in their last digits, since they add up in another order."""
    a, b = (df.withColumns({c: F.round(c, 8) for c, kind in df.dtypes if kind == "double"}) for df in (a, b))
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_order_numbers_are_complete(spark):
    n = 3_000_000
    df = spark.range(0, n, 1, 23).select(F.xxhash64("id").alias("k"), "id")
    out = ordered_index(df, ["k"]).select("input_order", "id")
    r = out.agg(F.count("*").alias("n"), F.countDistinct("input_order").alias("d"), F.min("input_order").alias("a"), F.max("input_order").alias("b"),
                F.sum("id").alias("s")).first()
    assert tuple(r) == (n, n, 0, n - 1, n * (n - 1) // 2)


@pytest.mark.parametrize("which, backwards", [("sf001", False), ("odd", True)])
def test_tables_land_in_parts(spark, request, which, backwards):
    """Rows of one key land apart, by load, arrival or chance; a part lands twice."""
    base = request.getfixturevalue(which)
    half = F.rand(5) < 0.5
    for table, cond, land, rejected in [("field_history", F.col("loaded_at") < "2025-01-15", ingest.history_ingest, ingest.history_quarantine),
                                        ("field_history", half, ingest.history_versions, ingest.history_quarantine),
                                        ("ticks", F.to_date("receive_time") < "2025-02-15", ingest.tick_ingest, ingest.tick_quarantine),
                                        ("ticks", half, ingest.tick_ingest, ingest.tick_quarantine),
                                        ("constituents", half, ingest.constituent_normalize, None)]:
        out, whole = ("file://" + tempfile.mkdtemp(prefix="tickweave-landed-") for _ in range(2))
        folders = parts(spark, base, table, cond)[::-1 if backwards else 1]
        for part in [*folders, folders[0]]:
            both = land(spark, part, out=out)
        once = land(spark, base, out=whole)
        same(both, once)
        if rejected:
            same(rejected(spark, out), rejected(spark, whole))


def test_later_rows_hide_earlier_values(spark):
    day = dt.date(2025, 1, 2)
    load = lambda hour, *values: spark.createDataFrame([("A", day, f, v, dt.datetime(2025, 1, 3, hour)) for f, v in zip("XYZ", values)],
                                                       "ticker string, date date, field string, value string, loaded_at timestamp")
    out = tempfile.mkdtemp(prefix="tickweave-hidden-")
    for rows in (load(1, "5", "7", "9"), load(3, "n/a", "oops", "10"), load(2, "6", "8", None)):
        ingest.land_history(rows, out)
    now = {r.field: (r.value_num, r.reason, r.n_loads) for r in ingest.landed_history(spark, out).collect()}
    assert now == {"X": (None, "withdrawn", 3), "Y": (None, "unparsable number", 3), "Z": (10.0, None, 3)}
    then = ingest.landed_history(spark, out, known_at=F.lit("2025-01-03 02:30:00").cast("timestamp"))
    assert {r.field: r.value_num for r in then.collect()} == {"X": 6.0, "Y": 8.0, "Z": None}
    first = ingest.landed_history(spark, out, version=1)
    assert {r.field: r.value_num for r in first.collect()} == {"X": 5.0, "Y": 7.0, "Z": 9.0}
    versions = ingest.value_versions(VersionedTable(spark, out + "/history").read()).filter("field = 'Z'").orderBy("version")
    assert [(r.version, r.value_num, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in versions.collect()] == [(1, 9.0, 1, 2), (2, None, 2, 3), (3, 10.0, 3, None)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_versions_answer_for_every_time(spark, request, which):
    base = request.getfixturevalue(which)
    versions = ingest.history_versions(spark, base)
    raw = spark.read.parquet(f"{base}/field_history.parquet")
    for at in ("2024-06-30", "2025-03-01 12:00:00", "2026-01-01"):
        known = versions.filter((F.col("valid_from") <= at) & F.coalesce(F.col("valid_to") > at, F.lit(True)) & F.coalesce("value_text", F.col("value_num").cast("string")).isNotNull())
        same(known.select(*ingest.HISTORY_KEY, "value_num", "value_text"),
             ingest.clean_history(raw.filter(F.col("loaded_at") <= at))[0].select(*ingest.HISTORY_KEY, "value_num", "value_text"))


def test_readers_see_a_landing_whole_or_not_at_all(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="tickweave-version-"))
    rows = lambda lo, hi: spark.range(lo, hi).select("id", (F.col("id") % 3).alias("p"))
    table.land(rows(0, 30), F.col("p").cast("string"), DataFrame.distinct)
    before = table.read()
    staged = table.stage(rows(20, 60), F.col("p").cast("string"))
    other = table.stage(rows(60, 90), F.col("p").cast("string"))
    assert table.read().count() == 30
    assert table.commit(staged, DataFrame.distinct).count() == 60
    assert before.count() == 30 and table.read(version=1).count() == 30
    assert table.read(lambda part: part == "1").select("p").distinct().count() == 1
    with pytest.raises(FileExistsError):
        publish("late", table._file(table.version()))
    assert table.commit(other, DataFrame.distinct).count() == 90


def test_restatement_merge_stores_the_ingested_history(spark, sf001):
    out = tempfile.mkdtemp(prefix="tickweave-merge-")
    history.history_restatement_merge(spark, sf001, out=out).count()
    stored = ingest.landed_history(spark, out).filter("reason is null").select(*ingest.HISTORY_COLUMNS)
    same(stored, ingest.history_ingest(spark, sf001))


def test_master_in_another_store_is_read_and_a_missing_one_is_an_error(spark, sf001):
    first = "file://" + tempfile.mkdtemp(prefix="tickweave-master-") + "/master"
    with pytest.raises(FileNotFoundError):
        ingest.security_master_load(spark, sf001, master_path=first)
    whole = ingest.security_master_load(spark, sf001, master_path=first, out=first, first_load=True)
    some = parts(spark, sf001, "securities", F.col("security_id") % 9 == 0)[0]
    same(ingest.security_master_load(spark, some, master_path=first), whole)


def test_files_may_land_in_any_order(spark, sf001):
    folders = parts(spark, sf001, "ticks", F.to_date("receive_time") < "2025-02-15")
    jobs = [(stream_ingest.stream_tick_ingest, ["receive_time"]), (subscriptions.stream_running_vwap, ["vwap"]), (subscriptions.stream_data_loss_counts, [])]
    for job, drop in jobs:
        results = []
        for order in (folders, folders[::-1]):
            base, out = tempfile.mkdtemp(prefix="tickweave-feed-"), tempfile.mkdtemp(prefix="tickweave-order-")
            for part in order:
                spark.read.parquet(f"{part}/ticks.parquet").coalesce(1).write.mode("append").parquet(f"{base}/ticks.parquet")
                got = job(spark, base, out_dir=out)
            results.append(got.drop(*drop))
        same(*results)
        same(results[0], job(spark, sf001).drop(*drop))


def test_weekend_values_reach_monday(spark):
    df = spark.sql("SELECT * FROM VALUES ('A', DATE'2025-01-03', 1.0), ('A', DATE'2025-01-04', 2.0), ('A', DATE'2025-01-07', 3.0) t(ticker, date, value)")
    got = history.fill_calendar(df, ["ticker"]).orderBy("date").collect()
    assert [(r.date.day, r.value, r.filled) for r in got] == [(3, 1.0, False), (6, 2.0, True), (7, 3.0, False)]


def test_rsi_needs_as_many_changes_as_its_period(spark):
    df = spark.range(5).selectExpr("'A' as ticker", "date_add(DATE'2025-01-01', int(id)) as trade_date", "double(id % 2) as close", "2.0D as high", "0.0D as low")
    assert [r.rsi is None for r in studies.rsi_atr_of(df, 3).orderBy("trade_date").collect()] == [True, True, True, False, False]


def test_dividend_types_by_any_spelling(spark, sf001):
    counts = [income.dividend_events_aggregate(spark, sf001, types=[t]).count() for t in ("Regular Cash", "regular_cash", " REGULAR  CASH")]
    assert counts[0] > 0 and len(set(counts)) == 1


def test_a_small_part_is_one_file(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="tickweave-version-"))
    staged = table.stage(spark.range(0, 4000, 1, 4).withColumn("p", F.col("id") % 3), F.col("p").cast("string"))
    assert len(table.staged_rows(staged).inputFiles()) == len(staged.parts) == 3
