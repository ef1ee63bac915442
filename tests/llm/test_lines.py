from collections import Counter, defaultdict

from tests.llm.made_up import SCHEMA, tables
from tickweave.llm.lines import remove_shared_lines

LOWER = {i: i + 32 for i in range(65, 91)}


def expected(rows, least_documents):
    last = 2**63 - 1
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(last if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        gone = lambda k: len(k) >= 10 and len(holders[k]) >= least_documents and (last if i is None else i) != min(holders[k])
        kept = [x for x in lines if not gone(key(x))]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(out)


def test_lines_equal_brute_force(spark, sf001, odd):
    for df, rows in tables(spark, sf001, odd):
        for least in (2, 3):
            got = remove_shared_lines(df, least_documents=least).collect()
            assert Counter(map(tuple, got)) == expected(rows, least)


def test_empty_table(spark):
    assert remove_shared_lines(spark.createDataFrame([], SCHEMA)).collect() == []
