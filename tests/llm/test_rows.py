import tempfile

import pytest
from pyspark.sql import functions as F

from tickweave.llm.exact import without_copies
from tickweave.llm.lines import remove_shared_lines
from tickweave.llm.near_text import without_near_copies
from tickweave.llm.resampling import resample
from tickweave.llm.rows import numbered


@pytest.fixture
def folder(spark):
    """Two files of many row groups, which are cut into more or fewer tasks by a setting. The texts are made up."""
    path = tempfile.mkdtemp(prefix="tickweave-rows-") + "/documents.parquet"
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.md5((F.col("doc_id") % 3000 * 100 + i).cast("string"))), " ")
    docs = spark.range(0, 6000, 1, 2).select(F.col("id").alias("doc_id"), F.lit(None).alias("path")).withColumn("text", F.concat(words, F.lit("\nthe same last line")))
    docs.select("doc_id", "text").write.option("parquet.block.size", 200_000).parquet(path)
    yield path
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def cut(spark, size):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))


def test_numbers_do_not_depend_on_the_cut(spark, folder):
    docs, seen, tasks = spark.read.parquet(folder), [], []
    rows = numbered(docs).select("row", "doc.doc_id")
    for size in (150_000, 100_000_000):
        cut(spark, size)
        tasks.append(spark.read.parquet(folder).rdd.getNumPartitions())
        seen.append({r.doc_id: r.row for r in rows.withColumn("one", F.lit(1)).collect()})
    assert tasks[0] > 2 * tasks[1]
    assert seen[0] == seen[1] and len(set(seen[0].values())) == 6000


@pytest.mark.parametrize("job, left", [(without_copies, 3000), (without_near_copies, 3000), (lambda d: remove_shared_lines(d).filter("n_dropped > 0"), 5999),
                                       (lambda d: resample(d, d), 1500)])
def test_operators_follow_their_rows_when_the_cut_changes(spark, folder, job, left):
    cut(spark, 150_000)
    out = job(spark.read.parquet(folder))
    cut(spark, 100_000_000)
    assert out.count() == left


def test_computed_tables_are_stored_once(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.floor(F.rand() * 1e6).cast("string")).alias("text"))
    assert without_copies(docs.repartition(7)).count() > 900
    rows = numbered(docs.unionByName(docs))
    assert rows.select("row").distinct().count() == 2000
