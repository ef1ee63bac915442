"""Table writes that are safe to rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from storage.

    With ``mode='overwrite'`` a partitioned table loses exactly the partitions
    that ``df`` holds, whatever the session's overwrite mode; another table is
    replaced.  Reading back cuts the lineage: later stages start from the
    stored files.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.save(path)
    spark = df.sparkSession
    back = spark.read.schema(df.schema).format(fmt).load(path)
    return back.select(*df.columns)

