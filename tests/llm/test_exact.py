from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.made_up import SCHEMA, digest, docs, tables
from tickweave.llm.exact import exact_groups, without_copies


def expected(rows):
    strip = lambda t: (t or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"})
    groups = defaultdict(list)
    for i, text in rows:
        groups[strip(text)].append((-len(text or ""), i is None, i))
    out = []
    for text, members in groups.items():
        members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
        out += [(m[2], members[0][2], len(members), k == 0, digest(text)) for k, m in enumerate(members)]
    return Counter(out)


def test_groups_equal_brute_force(spark, sf001, odd):
    for df, rows in tables(spark, sf001, odd):
        for size in (4096, 5):
            if size == 5 and len(rows) > 100:
                continue
            got = exact_groups(df, size=size).drop("row").collect()
            assert Counter(map(tuple, got)) == expected(rows)


def test_blocks_that_share_a_digest_are_told_apart(spark):
    df = docs(spark)
    weak = exact_groups(df, size=300, digest_of=lambda b: F.length(b))
    rows = [(r.doc_id, r.text) for r in df.collect()]
    assert Counter(map(tuple, weak.drop("row").collect())) == expected(rows)


def test_one_row_of_each_group_stays_with_all_its_columns(spark):
    df = docs(spark)
    left = without_copies(df)
    assert left.columns == df.columns
    kept = [r for r in exact_groups(df).collect() if r.kept]
    assert Counter(r.doc_id for r in left.collect()) == Counter(r.doc_id for r in kept)


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], SCHEMA)).collect() == []
