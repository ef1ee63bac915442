"""Live option and futures chains: what joins and leaves from one snapshot of a chain to the next."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.streaming.feed import BatchTable, new_run, run_available

CHAIN = ["underlying_ticker", "chain_type"]
MEMBERS = "underlying_ticker string, chain_type string, snapshot_date date, member string"
CHANGES = MEMBERS + ", change string"


def membership_changes(snapshots: DataFrame) -> DataFrame:
    """Every member that joins or leaves with a snapshot, compared with the chain's snapshot before.

    ``snapshots`` holds one row per chain, date and member, and one with a null member for an empty snapshot.
    The members of a chain's first snapshot join.
    """
    chain = Window.partitionBy(*CHAIN).orderBy("snapshot_date")
    dates = snapshots.select(*CHAIN, "snapshot_date").distinct().withColumn("next", F.lead("snapshot_date").over(chain))
    rows = snapshots.filter("member is not null").join(dates, [*CHAIN, "snapshot_date"])
    # Each member says that it is there now and was there before the next snapshot.
    said = F.explode(F.array(F.struct(F.col("snapshot_date").alias("date"), F.lit(True).alias("now")), F.struct(F.col("next").alias("date"), F.lit(False).alias("now"))))
    found = rows.select(*CHAIN, "member", said.alias("s")).filter("s.date is not null").groupBy(*CHAIN, F.col("s.date").alias("snapshot_date"), "member").agg(
        F.max("s.now").alias("now"), (~F.min("s.now")).alias("before"))
    return found.filter("now <> before").select(*CHAIN, "snapshot_date", "member", F.when(F.col("now"), "join").otherwise("leave").alias("change"))


class ChainFollower:
    """foreachBatch handler: the changes of each batch of snapshots, and the newest snapshot of every chain.

    Snapshots arrive in date order; the next batch reads the newest ones and nothing else.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.changes = BatchTable(os.path.join(out, "changes"))
        self.newest = BatchTable(os.path.join(out, "members"))

    def members(self, before: int | None = None) -> DataFrame:
        """The newest snapshot of every chain; a null member stands for an empty one."""
        found = [b for b in self.newest.batches() if before is None or b < before]
        return self.spark.read.schema(MEMBERS).parquet(self.newest.part(found[-1])) if found else self.spark.createDataFrame([], MEMBERS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        known = self.members(batch_id)
        rows = known.unionByName(batch.select(*known.columns))
        starts = known.select(*CHAIN, "snapshot_date").distinct()
        # What the carried snapshots held was reported before.
        self.changes.write(membership_changes(rows).join(starts, [*CHAIN, "snapshot_date"], "left_anti"), batch_id)
        last = rows.groupBy(*CHAIN).agg(F.max("snapshot_date").alias("snapshot_date"))
        self.newest.write(rows.join(last, [*CHAIN, "snapshot_date"], "left_semi").select(*known.columns).distinct(), batch_id)


def follow_chains(spark: SparkSession, snapshots: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Run over the stream ``snapshots`` to the end of what has landed; return all changes so far."""
    out = out_dir or new_run(spark, "stream_chains")
    follower = ChainFollower(spark, out)
    run_available(snapshots.writeStream.foreachBatch(follower).option("checkpointLocation", os.path.join(out, "chk")), "chain_changes")
    return follower.changes.read(spark, CHANGES).select(*CHAIN, "snapshot_date", "member", "change")
