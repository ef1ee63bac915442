"""Importance resampling: draws the documents that look most like a target collection.

Texts are bags of hashed runs of words. A document weighs the more, the more frequent its runs are in
the target than in the corpus, and noise that depends on its id alone turns the weights into a draw.

The CRC of a run follows from those of its words, so words are hashed once. The distinct words of a
batch, with a delimiter at both ends, form an Aho-Corasick automaton whose payloads are CRC and length.
A scan emits a text's payloads in order, and neighbouring payloads compose to those of the runs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.llm.rows import documents, lasting, numbered, stored
from tickweave.operators.shape import ordered_index

BUCKETS = 10_000
#: Bytes of cleaned text: A-Z in lower case, and a blank for all ASCII characters but letters and digits.
CLEAN = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], np.uint8)


def _shift_tables() -> np.ndarray:
    """For each k, byte position and byte value: what 2**k zero bytes make of a CRC with that byte."""
    one = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
    one = np.array([0 if b == 0 else one[b] for b in range(256)], np.uint32)
    value = np.arange(256, dtype=np.uint32)
    tables = [np.stack([one, value, value << np.uint32(8), value << np.uint32(16)])]
    while len(tables) < 31:
        tables.append(_shifted(_shifted(np.stack([value << np.uint32(8 * j) for j in range(4)]), tables[-1]), tables[-1]))
    return np.stack(tables)


def _shifted(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[0][crc & 255] ^ table[1][crc >> np.uint32(8) & 255] ^ table[2][crc >> np.uint32(16) & 255] ^ table[3][crc >> np.uint32(24)])


SHIFTS = _shift_tables()


def payload(text: bytes) -> int:
    """CRC and length of ``text`` in one number."""
    return crc32(text) << 31 | len(text)


def composed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The payloads of texts put together, each from the payloads of its two parts."""
    crc, sizes = (left >> 31).astype(np.uint32), right & 0x7FFFFFFF
    for k in range(int(sizes.max(initial=0)).bit_length()):
        some = np.flatnonzero(sizes >> k & 1)
        crc[some] = _shifted(crc[some], SHIFTS[k])
    return (crc ^ (right >> 31).astype(np.uint32)).astype(np.int64) << 31 | (left & 0x7FFFFFFF) + sizes


def feature_buckets(texts: pa.Array, longest: int = 2, buckets: int = BUCKETS) -> pa.StructArray:
    """For each text its number of words and the buckets of all its runs of 1 to ``longest`` words; null counts as empty."""
    texts = pa.concat_arrays([texts.fill_null("")])
    clean = pa.StringArray.from_buffers(len(texts), texts.buffers()[1], pa.py_buffer(CLEAN[np.frombuffer(texts.buffers()[2] or b"", np.uint8)]), offset=texts.offset)
    automaton = ahocorasick.Automaton()
    for word in pc.unique(pc.split_pattern(clean, " ").flatten()).to_pylist():
        if word:
            automaton.add_word(f" {word} ", payload(word.encode()))
    automaton.make_automaton()
    found = [np.fromiter((value for _, value in automaton.iter(f" {text} ")), np.int64) if len(automaton) else np.empty(0, np.int64)
             for text in clean.to_pylist()]
    counts = np.array([len(x) for x in found], np.int64)
    words = np.concatenate([*found, np.empty(0, np.int64)])
    owner = np.repeat(np.arange(len(texts)), counts)
    after = composed(np.full(len(words), payload(b" ")), words)
    run, owners, grams = words, [owner], [words]
    for n in range(1, longest):
        run = composed(run[:-1], after[n:])
        same = owner[:-n] == owner[n:]
        grams.append(run[same])
        owners.append(owner[:-n][same])
    owners, grams = np.concatenate(owners), np.concatenate(grams)
    grams = ((grams >> 31) % buckets).astype(np.int32)[np.argsort(owners, kind="stable")]
    offsets = np.append(0, np.cumsum(np.bincount(owners, minlength=len(texts)))).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams))], ["n_words", "buckets"])


def hashed(longest: int, buckets: int):
    """:func:`feature_buckets` as a function of a text column."""
    @F.arrow_udf(T.StructType([T.StructField("n_words", T.LongType()), T.StructField("buckets", T.ArrayType(T.IntegerType()))]))
    def of(texts: pa.Array) -> pa.Array:
        return feature_buckets(texts, longest, buckets)

    return of.asNondeterministic()


def bucket_counts(features: DataFrame) -> dict[int, int]:
    """How often each bucket occurs in all of ``features``: at most one entry a bucket, whatever the size of the table."""
    rows = features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect()
    return {r.bucket: r["count"] for r in rows}


def bucket_gains(corpus: Mapping[int, int], target: Mapping[int, int], buckets: int = BUCKETS) -> np.ndarray:
    """1,000 times the log of how much likelier each bucket is in the target than in the corpus, rounded down; counts are smoothed by 1."""
    s_all, t_all = float(sum(corpus.values()) + buckets), float(sum(target.values()) + buckets)
    return np.array([math.floor(1000 * math.log((target.get(b, 0) + 1.0) * s_all / ((corpus.get(b, 0) + 1.0) * t_all))) for b in range(buckets)], np.int64)


def mean_gain(gains: np.ndarray):
    """A function of an array of buckets: the mean of their gains, rounded down; 0 without buckets."""
    @F.arrow_udf(T.LongType())
    def of(found: pa.Array) -> pa.Array:
        offsets = found.offsets.to_numpy()
        total = np.append(0, np.cumsum(gains[found.flatten().to_numpy()]))[offsets - offsets[0]]
        sizes = np.diff(offsets)
        return pa.array(np.diff(total) // np.maximum(sizes, 1))

    return of


def gumbel(id_: Column, seed: int) -> Column:
    """1,000 times a draw from a Gumbel distribution, rounded down, that depends on the seed and the id alone."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2, buckets: int = BUCKETS,
                     seed: int = 7, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: row, doc_id, n_features, weight, score and rank (null where not drawn).

    ``weight`` is the mean gain of a text's runs of words, ``score`` adds the noise of the draw. Of the
    documents with ``least_words`` words or more, ``percent`` in a hundred are drawn, highest score first;
    of equal scores the smaller id, null ids last. A null text has no words. Rows that repeat an id share
    its noise and are drawn each for itself. ``target`` needs the text column only; without any words in
    it, all buckets are equally likely there. ``row`` numbers the rows as :func:`tickweave.llm.rows.numbered` does.
    """
    of = hashed(longest, buckets)
    rows = numbered(docs).select("row", F.col("doc").getField(id_column).alias("doc_id"), of(F.col("doc").getField(text_column)).alias("found"))
    rows = stored(rows.select("row", "doc_id", "found.*"), "word-runs")
    wanted = stored(target.select(of(F.col(text_column)).alias("found")).select("found.*"), "target-word-runs")
    gain = mean_gain(bucket_gains(bucket_counts(rows), bucket_counts(wanted), buckets))
    fit = F.col("n_words") >= least_words
    drawn = rows.filter(fit).count() * percent // 100
    weighed = rows.select("row", "doc_id", F.size("buckets").cast("long").alias("n_features"), gain("buckets").alias("weight"), (~fit).alias("short"))
    weighed = (weighed.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))
               .withColumn("below", -F.col("score")).withColumn("unnamed", F.col("doc_id").isNull()))
    placed = ordered_index(weighed, ["short", "below", "unnamed", "doc_id", "row"], "rank", 1)
    return placed.select("row", "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_ranks` draws, with all their columns."""
    docs = lasting(docs)
    drawn = importance_ranks(docs, target, **options).filter("rank is not null").select("row")
    return numbered(docs).join(drawn, "row", "left_semi").select("doc.*")


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """Weight, score and rank of every document, drawn to resemble the table ``benchmark``."""
    return importance_ranks(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet")).drop("row")
