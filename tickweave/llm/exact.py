"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size. All blocks of the corpus are grouped and every distinct
block gets one integer, its name. Then neighbouring names are paired and each distinct pair gets
one new name, until a document is down to a single name. Two documents of equal length in blocks
have the same last name only if they are equal, since a name never stands for two contents.

The text itself is shuffled once, to name the blocks. Names go back to the documents by a digest of
the block; should two blocks ever share a digest, those are told apart by their content.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.llm.rows import WHITE, digest, documents, lasting, numbered, stored

BLOCK = 4096


@F.pandas_udf(T.BinaryType())
def _squeezed(texts: pd.Series) -> pd.Series:
    return pd.Series([t.translate(None, WHITE.encode()) for t in texts], dtype=object)


def squeezed(text: Column) -> Column:
    """A text without its ASCII white space; null counts as empty."""
    return _squeezed(F.coalesce(text, F.lit("")).cast("binary")).cast("string")


def blocks_of(text: Column, size: int) -> Column:
    """Consecutive blocks of ``size`` code points, the last may be shorter; one empty block for an empty text."""
    return F.when(F.octet_length(text) <= size, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)))


def _named_blocks(rows: DataFrame, texts: DataFrame, size: int, digest_of: Callable[[Column], Column]) -> DataFrame:
    """(row, at, name): the name of each block; ``rows`` holds the digests, ``texts`` the texts."""
    blocks = texts.select(F.explode(blocks_of(F.col("text"), size)).alias("block"))
    names = stored(blocks.withColumn("place", F.monotonically_increasing_id()).groupBy("block")
                   .agg(F.min("place").alias("name")).select(digest_of(F.col("block")).alias("digest"), "name"), "block-names")
    places = rows.select("row", F.posexplode("digests").alias("at", "digest"))
    shared = names.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest")
    if shared.isEmpty():
        return places.join(names, "digest").select("row", "at", "name")
    contents = (texts.select("row", F.posexplode(blocks_of(F.col("text"), size)).alias("at", "block"))
                .withColumn("digest", digest_of(F.col("block"))).join(shared, "digest", "left_semi"))
    contents = stored(contents.withColumn("place", F.monotonically_increasing_id()), "blocks-by-content")
    told_apart = contents.join(contents.groupBy("block").agg((-1 - F.min("place")).alias("name")), "block")
    return (places.join(names.join(shared, "digest", "left_anti"), "digest").select("row", "at", "name")
            .unionByName(told_apart.select("row", "at", "name")))


def text_identities(rows: DataFrame, texts: DataFrame, size: int = BLOCK,
                    digest_of: Callable[[Column], Column] = digest) -> DataFrame:
    """(row, level, name): equal pairs of level and name stand for equal texts, and only for these."""
    named = stored(_named_blocks(rows, texts, size, digest_of)
                   .join(rows.select("row", F.size("digests").alias("n")), "row"), "names")
    done, level = named.filter("n = 1").select("row", F.lit(0).alias("level"), "name"), 0
    open_ = named.filter("n > 1")
    while not open_.isEmpty():
        level += 1
        name_if = lambda odd: F.max(F.when(F.col("at") % 2 == odd, F.col("name")))
        pairs = stored(open_.groupBy("row", F.shiftright("at", 1).alias("at"), F.shiftright(F.col("n") + 1, 1).alias("n"))
                       .agg(name_if(0).alias("left"), name_if(1).alias("right"))
                       .withColumn("place", F.monotonically_increasing_id()), "name-pairs")
        names = stored(pairs.groupBy("left", "right").agg(F.min("place").alias("name")), "pair-names")
        joined = pairs.join(names, pairs["left"].eqNullSafe(names["left"]) & pairs["right"].eqNullSafe(names["right"]))
        named = stored(joined.select("row", "at", "n", "name"), "names")
        done = done.unionByName(named.filter("n = 1").select("row", F.lit(level).alias("level"), "name"))
        open_ = named.filter("n > 1")
    return done


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = BLOCK,
                 digest_of: Callable[[Column], Column] = digest) -> DataFrame:
    """One row per row of ``docs``: row, doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without their ASCII white space; a null text counts as
    empty. Of equal texts the one with the most code points stays, then the one with the smallest
    id; null ids come last, and of rows that repeat an id one stays. ``row`` numbers the rows as
    :func:`tickweave.llm.rows.numbered` does. An empty table gives an empty result.
    """
    whole = F.col("doc").getField(text_column)
    texts = numbered(docs).select("row", F.col("doc").getField(id_column).alias("id"),
                                  F.coalesce(F.length(whole), F.lit(0)).alias("points"), squeezed(whole).alias("text"))
    rows = stored(texts.select("row", "id", "points", F.sha2("text", 256).alias("text_sha256"),
                               F.transform(blocks_of(F.col("text"), size), digest_of).alias("digests")), "text-rows")
    members = stored(rows.drop("digests").join(text_identities(rows, texts, size, digest_of), "row"), "text-identities")
    best = F.min(F.struct(-F.col("points"), F.col("id").isNull(), F.col("id").alias("id"), F.col("row").alias("row")))
    groups = stored(members.groupBy("level", "name").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")), "text-groups")
    return members.join(groups, ["level", "name"]).select(
        "row", F.col("id").alias("doc_id"), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each group of equal texts keeps one; null texts count as empty, as in :func:`exact_groups`."""
    docs = lasting(docs)
    kept = exact_groups(docs).filter("kept").select("row")
    return numbered(docs).join(kept, "row", "left_semi").select("doc.*")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group, the row that stays and the text digest of every document."""
    return exact_groups(documents(spark, base)).drop("row")
