"""From raw documents to training tokens: toxic texts and copies go, sources are mixed, texts become ids.

Each stage takes ``(spark, docs, base)`` and returns a table. It is written and read again before the
next one starts, so a lost executor never repeats more than one stage. All stages but the last return
the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.llm.bpe import encoder
from tickweave.llm.exact import without_copies
from tickweave.llm.mixing import mix_sources
from tickweave.llm.near_text import without_near_copies
from tickweave.llm.rows import documents, stored
from tickweave.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose toxicity score, learned from the table ``labels``, is below 0.7."""
    return without_toxic(docs, spark.read.parquet(f"{base}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents repeated so that sources weigh as the square roots of their sizes, in random order."""
    return mix_sources(docs).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids of each document."""
    return docs.select("doc_id", "source", encoder()("text").alias("ids"))


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_copies), ("near copies", drop_near_copies), ("mixing", mix), ("encoding", encode)]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of the folder ``base``."""
    docs = documents(spark, base)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"pipeline-{name.replace(' ', '-')}")
    return docs
