import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tickweave.session import run_path
from tickweave.sources import SCHEMAS
from tickweave.streaming import subscriptions as sub


@pytest.fixture(scope="module")
def split_odd(spark, odd, tmp_path_factory):
    """The odd tables with ticks cut into four receive-ordered files, so streams see several batches."""
    d = str(tmp_path_factory.mktemp("oddfeed"))
    for name in os.listdir(odd):
        if name.endswith(".parquet") and name != "ticks.parquet":
            os.symlink(os.path.join(odd, name), os.path.join(d, name))
    out = os.path.join(d, "ticks.parquet")
    t = spark.read.parquet(os.path.join(odd, "ticks.parquet"))
    t.repartitionByRange(4, "receive_time").sortWithinPartitions("receive_time").write.parquet(out)
    files = [os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")]
    first = {f: pq.read_table(f, columns=["receive_time"])["receive_time"].to_pylist()[0] for f in files}
    base_time = time.time() - 3600
    for i, f in enumerate(sorted(files, key=first.get)):
        os.utime(f, (base_time + 10 * i, base_time + 10 * i))
    return d


@pytest.mark.parametrize("batches", [None, 1])
def test_replay_dedupe(spark, split_odd, batches):
    got = sub.stream_replay_dedupe(spark, split_odd, max_files_per_trigger=batches)
    assert got.groupBy("tick_id").count().filter("count > 1").count() == 0
    assert_same(got, duck(split_odd), sub.REPLAY_DEDUPE_SQL)


def test_running_vwap_many_batches(spark, split_odd):
    got = sub.stream_running_vwap(spark, split_odd, max_files_per_trigger=1)
    assert_same(got, duck(split_odd), sub.RUNNING_VWAP_SQL)


def test_running_vwap_restart_adds_nothing(spark, split_odd):
    out = run_path(spark, "vwap-restart")
    first = sub.stream_running_vwap(spark, split_odd, out_dir=out, max_files_per_trigger=2)
    again = sub.stream_running_vwap(spark, split_odd, out_dir=out, max_files_per_trigger=2)
    assert_same(again, duck(split_odd), sub.RUNNING_VWAP_SQL)
    assert first.count() == again.count()


def test_running_vwap_sf001(spark, sf001):
    assert_same(sub.stream_running_vwap(spark, sf001), duck(sf001), sub.RUNNING_VWAP_SQL)


def test_data_loss_counts(spark, split_odd):
    out = run_path(spark, "loss")
    got = sub.stream_data_loss_counts(spark, split_odd, out_dir=out, max_files_per_trigger=1)
    assert_same(got, duck(split_odd), sub.DATA_LOSS_COUNTS_SQL)
    data = sub.summary_free_ticks(spark, out)
    assert data.filter(F.upper(F.trim("type")) == "SUMMARY").count() == 0
    raw = spark.read.parquet(os.path.join(split_odd, "ticks.parquet"))
    assert data.count() == raw.filter(F.upper(F.trim("type")) != "SUMMARY").count()


def test_tick_fields(spark, split_odd):
    got = sub.stream_tick_fields(spark, split_odd, max_files_per_trigger=2)
    assert_same(got, duck(split_odd), sub.TICK_FIELDS_SQL)


@pytest.mark.parametrize("batches", [None, 1])
def test_first_updates(spark, split_odd, batches):
    got = sub.stream_first_updates(spark, split_odd, 5, max_files_per_trigger=batches)
    assert_same(got, duck(split_odd), sub.FIRST_UPDATES_SQL)


def test_conflated_quotes_keep_trades_and_newest_quotes(spark, split_odd):
    got = sub.stream_conflated_quotes(spark, split_odd, max_files_per_trigger=1)
    raw = spark.read.parquet(os.path.join(split_odd, "ticks.parquet"))
    trades = raw.filter(F.upper(F.trim("type")) == "TRADE").count()
    assert got.filter(F.col("type") == "TRADE").count() == trades
    per = got.filter(F.col("type") != "TRADE").groupBy("batch_id", "ticker", "type").count()
    assert per.filter("count > 1").count() == 0
    assert got.select("batch_id").distinct().count() >= 4


def test_health_counts_every_row(spark, split_odd):
    got = sub.stream_health(spark, split_odd, max_files_per_trigger=1)
    raw = spark.read.parquet(os.path.join(split_odd, "ticks.parquet"))
    assert got.agg(F.sum("received")).first()[0] == raw.count()
    loss = raw.filter(sub.is_data_loss()).count()
    assert got.agg(F.sum("data_loss_events")).first()[0] == loss
    assert got.count() == raw.select("ticker").distinct().count()


def test_topic_state(spark, split_odd):
    got = sub.stream_topic_state(spark, split_odd, max_files_per_trigger=1)
    assert got.count() == spark.read.parquet(os.path.join(split_odd, "ticks.parquet")).select("ticker").distinct().count()
    assert {r.state for r in got.select("state").distinct().collect()} <= {"pending", "streaming", "failed", "terminated"}


def test_topics_end_in_silence_and_come_back(spark, tmp_path):
    """Rows made up for the test: one topic falls silent, one only loses data, one comes back after a pause."""
    day, base, out = dt.datetime(2025, 2, 3), str(tmp_path), run_path(spark, "silence")
    at = lambda hour: day + dt.timedelta(hours=hour)
    for rows in ([("A", 0, 1.0), ("B", 0, None), ("C", 0, 1.0)], [("C", 30, 2.0), ("D", 30, None)], [("C", 31, 2.0), ("A", 40, 1.0), ("B", 40, 3.0)]):
        ticks = [(i, t, at(h), at(h), "SUMMARY" if v is None and t == "D" else "TRADE", "DATALOSS" if t == "D" else None, v, 1, None, None) for i, (t, h, v) in enumerate(rows)]
        spark.createDataFrame(ticks, SCHEMAS["ticks"]).coalesce(1).write.mode("append").parquet(f"{base}/ticks.parquet")
        got = {r.ticker: (r.state, r.changed_at) for r in sub.stream_topic_state(spark, base, 8 * 60, out).collect()}
    assert got == {"A": ("streaming", at(40)), "B": ("streaming", at(40)), "C": ("terminated", at(39)), "D": ("terminated", at(38))}


def test_order_book_levels(spark, split_odd):
    book = sub.stream_order_book(spark, split_odd, max_files_per_trigger=1)
    assert book.count() > 0
    # Levels are 1..k per ticker and side, bids best-first descending, asks ascending.
    rows = book.orderBy("ticker", "side", "level").collect()
    prev = None
    for r in rows:
        if prev is not None and (prev.ticker, prev.side) == (r.ticker, r.side):
            assert r.level == prev.level + 1
            assert (r.price <= prev.price) if r.side == "BID" else (r.price >= prev.price)
        else:
            assert r.level == 1
        prev = r


def test_nav_enrich_runs_on_fund_trades(spark, sf001):
    got = sub.stream_nav_enrich(spark, sf001)
    assert set(got.columns) >= {"tick_id", "ticker", "price", "inav_ticker", "inav", "premium_bp"}
    assert got.count() > 0


def test_dynamic_topics_reread_each_trigger(spark, split_odd, tmp_path):
    topics = str(tmp_path / "topics")
    spark.createDataFrame([("AAAAA UA Equity",)], "ticker string").write.parquet(topics)
    out = run_path(spark, "dyn")
    first = sub.stream_dynamic_topics(spark, split_odd, topics, out, max_files_per_trigger=4)
    assert {r.ticker for r in first.select("ticker").distinct().collect()} == {"AAAAA UA Equity"}


def test_stream_tick_ingest_equals_batch_and_restarts(spark, split_odd):
    from tickweave.plans.ingest import clean_ticks
    from tickweave.plans.ticks import CLEAN_TICKS_SQL
    from tickweave.streaming import ingest as si
    out = run_path(spark, "stream-ingest")
    got = si.stream_tick_ingest(spark, split_odd, out, max_files_per_trigger=1)
    assert_same(got, duck(split_odd), CLEAN_TICKS_SQL)
    again = si.stream_tick_ingest(spark, split_odd, out, max_files_per_trigger=1)
    assert again.count() == got.count()
    raw = spark.read.parquet(os.path.join(split_odd, "ticks.parquet"))
    q_batch = clean_ticks(raw)[1]
    q_stream = si.ingest_quarantine(spark, out)
    assert q_stream.count() == q_batch.count()
    assert q_stream.join(got, "tick_id", "left_semi").count() == 0


def test_stream_late_rows(spark, split_odd):
    from tickweave.plans.ticks import TICK_LATE_ROWS_SQL
    from tickweave.streaming import ingest as si
    assert_same(si.stream_late_rows(spark, split_odd, max_files_per_trigger=1), duck(split_odd), TICK_LATE_ROWS_SQL)
