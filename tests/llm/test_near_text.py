import random
from collections import defaultdict

import pyarrow as pa

from tests.llm.made_up import SCHEMA, docs
from tickweave.llm.near_text import least_matches, near_groups, shingles, without_near_copies


def brute_force(rows):
    """(class_id, n_links) of each row from all pairs; ids must be distinct and not null."""
    hashes, offsets = shingles(pa.array([t for _, t in rows], pa.string()))
    sets = [set(hashes[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
    holders = defaultdict(list)
    for i, s in enumerate(sets):
        for h in s:
            holders[h].append(i)
    group, n = list(range(len(rows))), [0] * len(rows)

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, s in enumerate(sets):
        common = defaultdict(int)
        for h in s:
            for j in holders[h]:
                common[j] += 1
        for j, c in common.items():
            if j != i and c / (len(s) + len(sets[j]) - c) >= 0.8:
                n[i] += 1
                a, b = top(i), top(j)
                group[max(a, b)] = min(a, b)
    ids = defaultdict(list)
    for i, (doc, _) in enumerate(rows):
        ids[top(i)].append(doc)
    return {doc: (min(ids[top(i)]), n[i]) for i, (doc, _) in enumerate(rows)}


def changed(words, n, rng):
    out = list(words)
    for _ in range(n):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


def test_equals_brute_force(spark, sf001):
    rng = random.Random(3)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    for base in range(6):  # families of made-up texts around the threshold, one larger than a block
        words = [f"w{rng.randrange(3000)}" for _ in range(60 + 40 * base)]
        rows += [(10**6 + 10**4 * base + i, changed(words, rng.randrange(1 + len(words) // 30), rng)) for i in range(700 if base == 3 else 40)]
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys()
    wrong = {i: (got[i], want[i]) for i in want if got[i] != want[i]}
    assert len(wrong) <= 3, dict(list(wrong.items())[:5])  # a pair close to the threshold is missed once in 10,000


def test_one_row_of_each_group_stays(spark):
    df = docs(spark)
    left = without_near_copies(df)
    assert left.columns == df.columns
    groups = near_groups(df).collect()
    assert len(groups) == df.count() and left.count() == sum(r.kept for r in groups)
    by_id = {r.doc_id: r for r in groups}
    assert by_id[5].class_id == 3 and by_id[5].n_links == 5 and by_id[0].n_links == 0 and by_id[9].class_id == by_id[10].class_id


def test_short_texts_and_words(spark):
    texts = ["a b", "A, b!", "a b c", "", "one two three four five", "one two three four five six", None, "... --"]
    hashes, offsets = shingles(pa.array(texts, pa.string()))
    assert (offsets[1:] - offsets[:-1]).tolist() == [1, 1, 1, 0, 1, 2, 0, 0]
    assert hashes[0] == hashes[1] != hashes[2] and hashes[3] == hashes[4]


def test_pruning_keeps_pairs_at_the_threshold():
    least = least_matches()
    assert list(least) == [32, 64, 96, 128] and all(0.3 < m / n < 0.8 for n, m in least.items())


def test_empty_table(spark):
    assert near_groups(spark.createDataFrame([], SCHEMA)).collect() == []
