import datetime as dt
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, duck
from tickweave.plans.ticks import QUOTE_AT_TRADE_SQL, TICK_LATE_ROWS_SQL
from tickweave.session import run_path
from tickweave.sources import SCHEMAS
from tickweave.streaming import chains, quotes


@pytest.fixture(scope="module")
def split_feed(spark, sf001, tmp_path_factory):
    """The sf0.01 tables with ticks cut into receive-ordered files, so the stream sees several batches."""
    d = str(tmp_path_factory.mktemp("feed"))
    for name in os.listdir(sf001):
        if name.endswith(".parquet") and name != "ticks.parquet":
            os.symlink(os.path.join(sf001, name), os.path.join(d, name))
    t = spark.read.parquet(os.path.join(sf001, "ticks.parquet"))
    out = os.path.join(d, "ticks.parquet")
    t.repartitionByRange(4, "receive_time").sortWithinPartitions("receive_time").write.parquet(out)
    # A file stream takes files in modification-time order; stamp them in receive order, as a feed lands.
    files = [os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")]
    first = {f: pq.read_table(f, columns=["receive_time"])["receive_time"].to_pylist()[0] for f in files}
    base_time = time.time() - 3600
    for i, f in enumerate(sorted(files, key=first.get)):
        os.utime(f, (base_time + 10 * i, base_time + 10 * i))
    return d


def test_chain_members_join_and_leave(spark):
    """Snapshots made up for the test: a member leaves and comes back, a chain is empty for a while."""
    day = lambda m: dt.date(2025, m, 1)
    landing, out = tempfile.mkdtemp(prefix="tickweave-chains-") + "/snapshots", run_path(spark, "chain-test")
    for rows in ([(1, "X"), (1, "Y"), (2, "X")], [(3, None)], [(4, "X"), (4, "Z"), (5, "Z")]):
        spark.createDataFrame([("U", "OPTIONS", day(m), x) for m, x in rows], chains.MEMBERS).coalesce(1).write.mode("append").parquet(landing)
        got = chains.follow_chains(spark, spark.readStream.schema(chains.MEMBERS).parquet(landing), out)
    assert sorted((r.snapshot_date.month, r.member, r.change) for r in got.collect()) == [
        (1, "X", "join"), (1, "Y", "join"), (2, "Y", "leave"), (3, "X", "leave"), (4, "X", "join"), (4, "Z", "join"), (5, "X", "leave")]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trade_quotes(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(quotes.stream_trade_quotes(spark, base), duck(base), quotes.STREAM_TRADE_QUOTES_SQL)


def test_trade_quotes_over_many_batches_equal_one_pass(spark, split_feed):
    out = run_path(spark, "trade-quotes-test")
    got = quotes.stream_trade_quotes(spark, split_feed, out_dir=out, max_files_per_trigger=1)
    assert_same(got, duck(split_feed), quotes.STREAM_TRADE_QUOTES_SQL)
    # With a delay that no tick exceeds, the feed gives what the batch job gives.
    assert_same(quotes.stream_trade_quotes(spark, split_feed, delay_minutes=60 * 24 * 60), duck(split_feed), QUOTE_AT_TRADE_SQL)


def test_trades_wait_for_quotes_within_the_delay(spark):
    """Ticks made up for the test: a bid comes after the trade it precedes; another one comes too late."""
    day = dt.datetime(2025, 2, 3, 9)
    feed, out = tempfile.mkdtemp(prefix="tickweave-feed-"), run_path(spark, "waiting-trades")
    seen = []
    for id_, type_, event, received, value in [(1, "BID", 0, 0, 9.0), (2, "TRADE", 5, 5, 10.0), (3, "BID", 4, 6, 9.5), (4, "ASK", 30, 30, 11.0),
                                               (5, "BID", 3, 31, 8.0), (6, "TRADE", 32, 32, 11.0)]:
        at = lambda minute: day + dt.timedelta(minutes=minute)
        row = (id_, "A", at(event), at(received), type_, None, value, 1, None, None)
        spark.createDataFrame([row], SCHEMAS["ticks"]).coalesce(1).write.mode("append").parquet(f"{feed}/ticks.parquet")
        seen.append(sorted((r.tick_id, r.bid, r.ask, r.side) for r in quotes.stream_trade_quotes(spark, feed, out_dir=out).collect()))
    assert seen[0] == [] and seen[1] == [(2, 9.0, None, None)]
    assert seen[2] == seen[3] == seen[4] == [(2, 9.5, None, None)]
    assert seen[5] == [(2, 9.5, None, None), (6, 9.5, 11.0, "buy")]
    tables = [quotes.TradeQuotes(out, 10).open.part(b) for b in quotes.TradeQuotes(out, 10).open.batches()]
    assert spark.read.parquet(tables[-1]).count() == 3


def test_open_trades_look_at_open_quotes_only(spark, monkeypatch):
    at = lambda minute: dt.datetime(2025, 2, 3, 10, minute)
    rows = [(1, "A", at(0), "BID", 1.0, 1), (2, "A", at(1), "BID", 2.0, 1), (3, "A", at(2), "BID", 3.0, 1), (4, "A", at(30), "TRADE", 3.0, 1)]
    handler = quotes.TradeQuotes(run_path(spark, "open-trades-test"), 10)
    handler(spark.createDataFrame(rows, quotes.OPEN_TICKS), 0)
    seen, match = [], quotes.quotes_at_trades
    monkeypatch.setattr(quotes, "quotes_at_trades", lambda ticks, *more: seen.append(ticks.count()) or match(ticks, *more))
    assert [(r.tick_id, r.bid) for r in handler.trades(spark).collect()] == [(4, 3.0)]
    assert seen == [2]
