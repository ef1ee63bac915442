"""Row identities and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.session import run_path
from tickweave.sources.sinks import write_table

#: The ASCII white-space characters: space and U+0009 to U+000D.
WHITE = " \t\n\x0b\x0c\r"


#: Texts go to Python in Arrow batches of up to so many bytes, or one row.
BATCH_BYTES = 8_000_000


def bound_batches(spark: SparkSession) -> None:
    """Bound the session's Arrow batches by bytes: their row count alone would let long texts fill an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def documents(spark: SparkSession, base: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{base}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back.

    It is computed once however often it is read, and a lost executor costs a reread, not a rerun.
    """
    return write_table(df, run_path(df.sparkSession, name))


def lasting(docs: DataFrame) -> DataFrame:
    """``docs`` itself if it reads files and at most filters them or chooses columns, else a stored copy.

    Only rows of files can be told apart for good: a computed table may come out in another order next time.
    """
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return docs if plan.nodeName() == "LogicalRelation" and docs.inputFiles() else stored(docs, "input")


def as_struct(docs: DataFrame) -> DataFrame:
    """All columns inside one struct ``doc``, where they can't clash with an operator's own."""
    bound_batches(docs.sparkSession)
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def numbered(docs: DataFrame) -> DataFrame:
    """One struct ``doc`` of all columns and a unique ``row`` number per row of ``docs``.

    Ids may repeat or be null, so operators follow rows, not ids. A number is made of the place of
    the row's file among the sorted paths and the row's place in the file. It is the same at every
    evaluation, however the files are cut into tasks. An operator that numbers a table twice calls
    :func:`lasting` first.
    """
    docs = lasting(docs)
    source = docs.metadataColumn("_metadata")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), source["file_path"].alias("path"), source["row_index"].alias("place"))
    # One row per file, of which the driver holds a list anyway.
    files = rows.select("path").distinct().select("path", F.row_number().over(Window.orderBy("path")).cast("long").alias("file"))
    bound_batches(docs.sparkSession)
    return rows.join(F.broadcast(files), "path").select("doc", (F.shiftleft("file", 36) + F.col("place")).alias("row"))


def digest(value: Column) -> Column:
    """A 16-byte digest of a text."""
    return F.unhex(F.md5(value.cast("binary")))
