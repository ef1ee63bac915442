"""Removal of lines that several documents share, such as menus, footers and notices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.llm.rows import WHITE, documents, numbered, stored

#: Documents without an id come after all others.
NO_ID = 2**63 - 1
LINES = "row long, owner long, at int, h long, g long"


def line_hashes(least_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (row, owner, at, h, g) for the lines of (row, owner, text) whose keys are long enough.

    A key is the line without ASCII white space at its ends and with A-Z in lower case; h and g are
    128 bits of its hash.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at, hashes = [], [], []
            for i, text in enumerate(batch.column("text")):
                for k, line in enumerate(text.as_py().lower().split(b"\n")):
                    key = line.strip(WHITE.encode())
                    if len(key) >= 4 * least_chars or len(key.decode()) >= least_chars:
                        rows.append(i)
                        at.append(k)
                        hashes.append(blake2b(key, digest_size=16).digest())
            h = np.frombuffer(b"".join(hashes), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(rows, pa.int64())), batch.column("owner").take(pa.array(rows, pa.int64())),
                 pa.array(at, pa.int32()), pa.array(h[:, 0].copy()), pa.array(h[:, 1].copy())], ["row", "owner", "at", "h", "g"])

    return explode


@F.pandas_udf(T.StringType())
def _without(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Texts without the lines at the given positions."""
    for texts, positions in parts:
        out = []
        for text, drop in zip(texts, positions):
            gone = set(drop)
            out.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if gone else text)
        yield pd.Series(out, dtype=object)


def remove_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        least_chars: int = 10, least_documents: int = 2) -> DataFrame:
    """One row per row of ``docs``: doc_id, text (what is left), n_lines and n_dropped.

    A line whose key has ``least_chars`` code points or more and stands in ``least_documents`` or
    more documents is dropped from all but the document with the smallest id, where all its
    repeats stay. A null text is one empty line. Rows with one id are one document; rows without
    an id are one document that comes last. Keys are compared by 128 bits of hash.

    Only hashes are grouped and joined; the text moves once, to meet the list of its lines that go.
    """
    texts = numbered(docs).select("row", F.col("doc").getField(id_column).alias("id"),
                                  F.coalesce(F.col("doc").getField(text_column), F.lit("")).alias("text"))
    lines = stored(texts.select("row", F.coalesce("id", F.lit(NO_ID)).alias("owner"), F.col("text").cast("binary").alias("text"))
                   .mapInArrow(line_hashes(least_chars), LINES), "lines")
    holders = lines.groupBy("h", "g", "owner").agg(F.lit(1).alias("one")).groupBy("h", "g").agg(
        F.count(F.lit(1)).alias("n"), F.min("owner").alias("first")) if least_documents > 2 else lines.groupBy("h", "g").agg(
        F.when(F.min("owner") < F.max("owner"), 2).otherwise(1).alias("n"), F.min("owner").alias("first"))
    shared = stored(holders.filter(F.col("n") >= least_documents).drop("n"), "shared-lines")
    dropped = (lines.join(shared, ["h", "g"]).filter(F.col("owner") != F.col("first"))
               .groupBy("row").agg(F.collect_list("at").alias("drop")))
    none = F.array().cast("array<int>")
    return (texts.join(dropped, "row", "left").withColumn("drop", F.coalesce("drop", none))
            .select(F.col("id").alias("doc_id"), _without("text", "drop").alias("text"),
                    F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
                    F.size("drop").cast("long").alias("n_dropped")))


def shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines, dropped lines and a digest of what is left of every document."""
    return remove_shared_lines(documents(spark, base)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
