"""Mixing of sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.rows import as_struct, documents
from tickweave.operators.joins import broadcast_if_small

#: A Poisson mean above this is drawn as a sum of parts, so that exp(-mean) keeps its precision.
PART = 16.0
#: Counts of one part that are told apart: the chance of more is below 1e-25 at a mean of 16.
MOST = 80


def uniform(*seeds: Column | int) -> Column:
    """A number above 0 and below 1 that depends on the seeds alone."""
    h = F.xxhash64(*[s if isinstance(s, Column) else F.lit(s) for s in seeds])
    return (F.shiftrightunsigned(h, 11) + F.lit(0.5)) * F.lit(2.0**-53)


def poisson_cdf(mean: Column) -> Column:
    """P(count <= k) for k from 0 to ``MOST``."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("cdf"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.array_append(state["cdf"], F.element_at(state["cdf"], -1) + p).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST)), start, add, lambda s: s["cdf"])


def repetition_rates(docs: DataFrame, source_column: str, weights: Mapping[str, float] | None, exponent: float,
                     size: int | None) -> DataFrame:
    """(source, rate): how often a document of each source is to appear on average."""
    counts = docs.groupBy(F.col(f"`{source_column}`").alias("source")).agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(exponent))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(F.element_at(given, F.coalesce("source", F.lit(""))).cast("double"), F.lit(0.0))
    counts = counts.withColumn("weight", weight)
    total = counts.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    if not total.weight:
        return counts.select("source", F.lit(0.0).alias("rate"))
    return counts.select("source", (F.col("weight") / total.weight * F.lit(float(size or total.n)) / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.5, size: int | None = None,
                seed: int = 7, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` repeated so that sources have their target weights, in random order.

    ``weights`` gives each source's share of the result (shares are scaled to sum to 1; a source
    that isn't named gets none; the empty name stands for rows without a source). Without it, a
    source weighs its row count to the power ``exponent``: below 1, large sources give way to small
    ones. ``size`` is the expected number of rows, by default that of ``docs``.

    Each row is repeated by a Poisson count whose mean is its source's rate. The count is inverted
    from a hash of seed, id and text, so a rerun gives the same rows, and equal rows the same count.
    Returns the struct ``doc`` with all columns and the number ``copy``, from 0. An empty table
    gives an empty result.
    """
    rates = repetition_rates(docs, source_column, weights, exponent, size)
    rates = rates.withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / PART)).cast("int"))
    rates = rates.select("source", "parts", poisson_cdf(F.col("rate") / F.col("parts")).alias("cdf"))
    rows = as_struct(docs).select("doc", F.xxhash64(F.col("doc").getField(id_column), F.col("doc").getField(text_column)).alias("key"))
    rows = rows.join(broadcast_if_small(rates), F.col("doc").getField(source_column).eqNullSafe(rates["source"]))
    count = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, part: n + F.size(
        F.filter("cdf", lambda p: p < uniform(seed, F.col("key"), part))))
    copies = (rows.withColumn("count", count).filter("count > 0")
              .select("doc", "key", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("copy"))
              .withColumn("order", F.xxhash64(F.lit(seed + 1), "key", "copy")))
    return copies.repartition("order").sortWithinPartitions("order").select("doc", "copy")


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """The documents mixed by the square root of their sources' sizes, with the copy's number."""
    return mix_sources(documents(spark, base)).select("doc.*", F.col("copy").alias("copy_number"))
