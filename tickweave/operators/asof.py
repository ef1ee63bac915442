"""As-of lookups and running maxima in time order, without a range join.

Both split time into buckets.  Inside a bucket a window does the work; across
buckets a small per-bucket summary (one row per key and bucket) carries the
state forward.  No task ever holds more than one bucket of one key, so a hot
key or a long history does not land in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.operators.joins import broadcast_if_small


def _bucket(ts_col: str, seconds: int):
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(seconds * 1_000_000)).cast("long")


def asof_latest(left: DataFrame, right: DataFrame, by: Sequence[str], time_col: str, tiebreak: str,
                values: Sequence[str], bucket_seconds: int = 3600, prefix: str = "") -> DataFrame:
    """For each left row, the ``values`` of the latest right row of the same ``by`` key.

    The latest right row is the one with the greatest ``time_col`` <= the left
    row's time, ties by greatest ``tiebreak``.  A right row at an equal time
    counts.  Right rows whose value is null are expected to be filtered out by
    the caller.  Returns the left rows with the value columns added, named
    ``prefix + value``.
    """
    by = list(by)
    vals = list(values)
    lcols = left.columns
    L = left.select(*by, time_col, F.lit(1).alias("_side"), F.lit(None).cast("long").alias("_tb"),
                    F.struct(*lcols).alias("_row"),
                    *[F.lit(None).cast(right.schema[v].dataType).alias(f"_v_{v}") for v in vals])
    R = right.select(*by, time_col, F.lit(0).alias("_side"), F.col(tiebreak).cast("long").alias("_tb"),
                     F.lit(None).cast(L.schema["_row"].dataType).alias("_row"),
                     *[F.col(v).alias(f"_v_{v}") for v in vals])
    u = L.unionByName(R).withColumn("_b", _bucket(time_col, bucket_seconds))
    within = (Window.partitionBy(*by, "_b").orderBy(time_col, "_side", "_tb")
              .rowsBetween(Window.unboundedPreceding, 0))
    # The latest right row of each (key, bucket), ordered by (time, tiebreak).
    packed = F.struct(F.col(time_col).alias("_t"), F.col("_tb"), *[F.col(f"_v_{v}").alias(v) for v in vals])
    per_bucket = (u.filter(F.col("_side") == 0).groupBy(*by, "_b").agg(F.max(packed).alias("_last")))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    inb = u.withColumn("_in", F.last(F.when(F.col("_side") == 0, packed), ignorenulls=True).over(within))
    lefts = inb.filter(F.col("_side") == 1)
    # Buckets of the left side that have no right rows still need the carry:
    # take it from the latest right bucket strictly before.
    lb = lefts.select(*by, "_b").distinct()
    rb = per_bucket.select(*by, F.col("_b").alias("_rb"), "_last")
    all_b = (lb.select(*by, "_b", F.lit(None).cast(rb.schema["_last"].dataType).alias("_last"))
             .unionByName(rb.select(*by, F.col("_rb").alias("_b"), "_last")))
    carry = (all_b.groupBy(*by, "_b").agg(F.max("_last").alias("_last"))
             .select(*by, "_b", F.last("_last", ignorenulls=True).over(before).alias("_carry")))
    out = lefts.join(carry, by + ["_b"], "left").withColumn("_hit", F.coalesce("_in", "_carry"))
    return out.select("_row.*", *[F.col(f"_hit.{v}").alias(prefix + v) for v in vals])


def asof_latest_each(left: DataFrame, right: DataFrame, by: Sequence[str], time_col: str, tiebreak: str,
                     values: Sequence[str], bucket_seconds: int = 3600) -> DataFrame:
    """Like ``asof_latest``, but each value column independently: its latest non-null right value.

    One pass serves several right-hand series of the same key (for example
    bid and ask quotes, each carried in its own column and null in the
    other's rows) instead of one as-of pass per series.
    """
    by = list(by)
    vals = list(values)
    lcols = left.columns
    L = left.select(*by, time_col, F.lit(1).alias("_side"), F.lit(None).cast("long").alias("_tb"),
                    F.struct(*lcols).alias("_row"),
                    *[F.lit(None).cast(right.schema[v].dataType).alias(f"_v_{v}") for v in vals])
    R = right.select(*by, time_col, F.lit(0).alias("_side"), F.col(tiebreak).cast("long").alias("_tb"),
                     F.lit(None).cast(L.schema["_row"].dataType).alias("_row"),
                     *[F.col(v).alias(f"_v_{v}") for v in vals])
    u = L.unionByName(R).withColumn("_b", _bucket(time_col, bucket_seconds))

    def packed(v):
        return F.when((F.col("_side") == 0) & F.col(f"_v_{v}").isNotNull(),
                      F.struct(F.col(time_col).alias("_t"), F.col("_tb"), F.col(f"_v_{v}").alias("v")))

    within = (Window.partitionBy(*by, "_b").orderBy(time_col, "_side", "_tb")
              .rowsBetween(Window.unboundedPreceding, 0))
    inb = u.select("*", *[F.last(packed(v), ignorenulls=True).over(within).alias(f"_in_{v}") for v in vals])
    lefts = inb.filter(F.col("_side") == 1)
    per_bucket = u.filter(F.col("_side") == 0).groupBy(*by, "_b").agg(
        *[F.max(packed(v)).alias(f"_last_{v}") for v in vals])
    lb = lefts.select(*by, "_b").distinct()
    all_b = lb.join(per_bucket, by + ["_b"], "full_outer")
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = all_b.select(*by, "_b", *[F.last(f"_last_{v}", ignorenulls=True).over(before).alias(f"_carry_{v}")
                                     for v in vals])
    out = lefts.join(carry, by + ["_b"], "left")
    return out.select("_row.*", *[F.coalesce(f"_in_{v}", f"_carry_{v}")["v"].alias(v) for v in vals])


def running_max_before(df: DataFrame, order_col: str, value_col: str, bucket_seconds: int = 10,
                       out_col: str = "prior_max", buckets_per_block: int = 8640) -> DataFrame:
    """Add the greatest ``value_col`` over rows with strictly smaller ``order_col``.

    Rows with an equal ``order_col`` do not see one another.  Buckets of
    ``order_col`` time bound the window work inside a bucket.  The carry from
    earlier buckets is a two-level prefix maximum: within a block of
    ``buckets_per_block`` buckets (a day of 10-second buckets) by a window
    partitioned by block, and across blocks over one row per block, so no
    window without a partition ever sees more than one row per block.
    """
    us = F.unix_micros(F.col(order_col))
    d = df.withColumn("_b", _bucket(order_col, bucket_seconds)).withColumn("_o", us)
    per_bucket = (d.groupBy("_b").agg(F.max(value_col).alias("_bm"))
                  .withColumn("_blk", F.floor(F.col("_b") / F.lit(buckets_per_block)).cast("long")))
    per_block = per_bucket.groupBy("_blk").agg(F.max("_bm").alias("_km"))
    blocks_before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_carry = per_block.select("_blk", F.max("_km").over(blocks_before).alias("_kc"))
    in_block = Window.partitionBy("_blk").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (per_bucket.withColumn("_ic", F.max("_bm").over(in_block)).join(block_carry, "_blk", "left")
             .select("_b", F.greatest("_ic", "_kc").alias("_carry")))
    within = Window.partitionBy("_b").orderBy("_o").rangeBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max(value_col).over(within))
    d = d.join(carry, "_b", "left")
    prior = F.greatest("_in", "_carry")
    return d.withColumn(out_col, prior).drop("_b", "_o", "_in", "_carry")


def running_max_ceiling(df: DataFrame, order_col: str, value_col: str, bucket_seconds: int = 60) -> DataFrame:
    """(bucket, top, ceiling) per bucket of ``order_col``: the greatest ``value_col`` in it, and up to its end.

    No row of a bucket sees a running maximum above the ceiling.
    """
    tops = df.groupBy(_bucket(order_col, bucket_seconds).alias("bucket")).agg(F.max(value_col).alias("top"))
    at = F.timestamp_seconds(F.col("bucket") * bucket_seconds)
    before = running_max_before(tops.withColumn("_at", at), "_at", "top", 60 * bucket_seconds, "_before", 24)
    return before.select("bucket", "top", F.greatest("top", "_before").alias("ceiling"))


def with_ceiling(df: DataFrame, ceilings: DataFrame, order_col: str, bucket_seconds: int = 60) -> DataFrame:
    """``df`` with the ``ceiling`` of each row's bucket; null where ``order_col`` is."""
    placed = ceilings.select(F.col("bucket").alias("_bucket"), "ceiling")
    return df.withColumn("_bucket", _bucket(order_col, bucket_seconds)).join(broadcast_if_small(placed), "_bucket", "left").drop("_bucket")


def asof_dated(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_date: str,
               right_date: str, value: str, out_prefix: str, tiebreak: str | None = None,
               bucket_days: int = 366) -> DataFrame:
    """Latest right ``value`` and its date with right date <= left date, by key; dates are DateType.

    Adds ``<prefix>value`` and ``<prefix>date`` to the left rows.
    """
    l = left.withColumn("_k", F.col(left_key)).withColumn("_t", F.col(left_date).cast("timestamp"))
    r = right.select(F.col(right_key).alias("_k"), F.col(right_date).cast("timestamp").alias("_t"),
                     F.col(value).alias("_val"), F.col(right_date).alias("_vdate"),
                     (F.col(tiebreak) if tiebreak else F.lit(0)).cast("long").alias("_tb"))
    out = asof_latest(l, r, ["_k"], "_t", "_tb", ["_val", "_vdate"], bucket_days * 86400)
    return (out.withColumnRenamed("_val", f"{out_prefix}value").withColumnRenamed("_vdate", f"{out_prefix}date")
            .drop("_k", "_t"))
