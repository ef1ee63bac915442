"""Live trades with the bid and ask in force, over any number of micro-batches.

A trade is settled once the feed's watermark has passed it, since no quote that
is still to come can then precede it. Until then it stays open, with the quotes
that may matter: those after the watermark and each ticker's last bid and ask
before it. So what a micro-batch carries on is bounded by the delay and the
number of tickers, however long the feed runs. A busy ticker is spread over
time buckets, as in the batch job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.plans.ticks import quote_at_trade_sql, quotes_at_trades
from tickweave.sources import SCHEMAS
from tickweave.sources.paths import exists
from tickweave.streaming.bars import BarJob, on_time_sql
from tickweave.streaming.feed import BatchTable, new_run, run_available

OPEN_COLUMNS = ["tick_id", "ticker", "event_time", "type", "value", "size"]
OPEN_TICKS = T.StructType([f for f in SCHEMAS["ticks"].fields if f.name in OPEN_COLUMNS])


class TradeQuotes:
    """foreachBatch handler that settles trades and carries open ticks on to the next micro-batch."""

    def __init__(self, out_dir: str, delay_minutes: int, bucket_seconds: int = 3600):
        self.open = BatchTable(os.path.join(out_dir, "open_ticks"))
        self.settled = BatchTable(os.path.join(out_dir, "settled_trades"))
        self.delay = int(delay_minutes) * 60_000_000
        self.bucket_seconds = bucket_seconds

    def _ticks(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The open ticks of a micro-batch with a mark on those before its watermark."""
        ticks = spark.read.schema(OPEN_TICKS).parquet(self.open.part(batch_id))
        newest = ticks.agg(F.max(F.unix_micros("event_time")).alias("at")).first().at
        return ticks.withColumn("passed", F.coalesce(F.unix_micros("event_time") < F.lit(newest) - self.delay, F.lit(False)))

    def _carried(self, spark: SparkSession, batch_id: int) -> DataFrame:
        ticks = self._ticks(spark, batch_id)
        last = (ticks.filter(F.col("passed") & (F.col("type") != "TRADE")).groupBy("ticker", "type")
                .agg(F.max(F.struct("event_time", "tick_id", "value", "size")).alias("last")).select("ticker", "type", "last.*"))
        return ticks.filter(~F.col("passed")).select(*OPEN_COLUMNS).unionByName(last)

    def _settled(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Trades before the watermark with their quotes, which are before it too."""
        return quotes_at_trades(self._ticks(spark, batch_id).filter("passed").drop("passed"), self.bucket_seconds)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ticks = batch.withColumn("type", F.upper(F.trim("type"))).select(*OPEN_COLUMNS)
        ticks = ticks.filter(F.col("type").isin("TRADE", "BID", "ASK") & F.col("value").isNotNull())
        earlier = [b for b in self.open.batches() if b < batch_id]
        if earlier:
            ticks = ticks.unionByName(self._carried(spark, earlier[-1]))
        self.open.write(ticks, batch_id)
        self.settled.write(self._settled(spark, batch_id), batch_id)

    def trades(self, spark: SparkSession) -> DataFrame:
        """All trades so far; those still open carry the quotes known by now."""
        still_open = quotes_at_trades(self._carried(spark, self.open.batches()[-1]), self.bucket_seconds)
        return self.settled.read(spark, still_open.schema).select(*still_open.columns).unionByName(still_open)


def stream_trade_quotes(spark: SparkSession, base: str, delay_minutes: int = 10, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the feed over what has landed and return every trade so far with its prevailing bid and ask.

    Ticks that come more than ``delay_minutes`` behind the newest event time go to the table of
    late rows instead, since the trades that they concern are settled. Rows without an event time
    are never settled. A feed without any tick gives an empty table.
    """
    out = out_dir or new_run(spark, "stream_trade_quotes")
    job = BarJob(spark, base, out, delay_minutes, max_files_per_trigger, copy_class=F.lit(True))
    job.route()
    handler = TradeQuotes(out, delay_minutes)
    run_available(job.clean_stream().writeStream.foreachBatch(handler)
                  .option("checkpointLocation", os.path.join(out, "chk", "trade_quotes")), "trade_quotes")
    if not exists(handler.open.path):
        return quotes_at_trades(spark.createDataFrame([], SCHEMAS["ticks"]))
    return handler.trades(spark)


STREAM_TRADE_QUOTES_SQL = quote_at_trade_sql(f"({on_time_sql()})")
