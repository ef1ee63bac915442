import math

from tests.llm.made_up import SCHEMA, docs
from tickweave.llm.mixing import mix_sources


def test_sources_reach_their_weights(spark):
    df = spark.range(20000).selectExpr("id as doc_id", "cast(id as string) as text", "if(id % 10 < 9, 'big', 'small') as source")
    got = mix_sources(df, {"big": 1, "small": 3})
    n = dict(got.groupBy("doc.source").count().collect())
    assert abs(n["big"] - 5000) < 300 and abs(n["small"] - 15000) < 600
    counts = got.filter("doc.source = 'small'").groupBy("doc.doc_id").count().groupBy("count").count().collect()
    for k, docs_ in counts:  # the counts of one source follow a Poisson distribution with mean 7.5
        mean = 2000 * math.exp(-7.5) * 7.5**k / math.factorial(k)
        assert abs(docs_ - mean) < 6 * math.sqrt(mean) + 3
    order = [r.doc.doc_id for r in got.limit(1000).collect()]
    assert sum(a < b for a, b in zip(order, order[1:])) < 600


def test_large_rates_and_reruns(spark):
    df = spark.createDataFrame([(i, "t", "s") for i in range(50)], "doc_id long, text string, source string")
    a, b = [sorted((r.doc.doc_id, r["copy"]) for r in mix_sources(df, size=50 * 900).collect()) for _ in range(2)]
    assert a == b and abs(len(a) - 45000) < 1500


def test_odd_rows_and_clashing_columns(spark):
    df = docs(spark)
    got = mix_sources(df, exponent=0.0, size=4000).select("doc.*")
    assert got.columns == df.columns
    assert {r.source for r in got.select("source").distinct().collect()} == {None, "big", "tiny"}
    assert mix_sources(df, {"none": 1}).collect() == []
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
