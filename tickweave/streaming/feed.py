"""The tick feed, per-batch tables and query runners.

A feed is the landing folder of ticks read as a file stream.  Per-batch tables
(``BatchTable``) are folders with one sub-folder per micro-batch id.  A batch is
written once: a replayed batch id after a restart finds its folder complete and
skips the write, so downstream streams never see a batch twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickweave.session import prepare, run_path
from tickweave.sources import stream_table
from tickweave.sources.paths import exists, names


def tick_feed(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The tick stream of ``base``."""
    return stream_table(prepare(spark), base, "ticks", max_files_per_trigger)


def run_available(writer, name: str) -> StreamingQuery:
    """Start a query that processes all data available now, wait for it and re-raise its failure."""
    q = writer.trigger(availableNow=True).queryName(name).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {q.exception()}")
    return q


class BatchTable:
    """A parquet folder with one sub-folder per micro-batch, each written at most once."""

    def __init__(self, path: str):
        self.path = path

    def part(self, batch_id: int) -> str:
        return os.path.join(self.path, f"batch={batch_id:012d}")

    def done(self, batch_id: int) -> bool:
        return exists(os.path.join(self.part(batch_id), "_SUCCESS"))

    def write(self, df: DataFrame, batch_id: int) -> None:
        if not self.done(batch_id):
            df.write.mode("overwrite").parquet(self.part(batch_id))

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """All batches, with their ``batch`` id column."""
        return spark.read.schema(schema).option("basePath", self.path).parquet(os.path.join(self.path, "batch=*"))

    def batches(self) -> list[int]:
        ids = [int(name.split("=", 1)[1]) for name in names(self.path) if name.startswith("batch=")]
        return [i for i in ids if self.done(i)]

    def stream(self, spark: SparkSession, schema) -> DataFrame:
        return spark.readStream.schema(schema).parquet(os.path.join(self.path, "batch=*"))


class PartialWriter:
    """foreachBatch handler writing one aggregate of each micro-batch to a ``BatchTable``."""

    def __init__(self, table: BatchTable, aggregate):
        self.table = table
        self.aggregate = aggregate

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(self.aggregate(batch), batch_id)


def latest_per_key(log: DataFrame, keys: list[str], batch_col: str = "batch") -> DataFrame:
    """From an update log (rows of changed keys per batch), the newest row of each key."""
    rest = [c for c in log.columns if c not in keys and c != batch_col]
    return (log.groupBy(*keys).agg(F.max(F.struct(batch_col, *rest)).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest]))


def new_run(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of streaming job ``name`` (checkpoints, outputs, control)."""
    return run_path(spark, name)
