import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import SCHEMA, docs, tables
from tickweave.llm import resampling
from tickweave.llm.resampling import importance_ranks, resample


def buckets_of(text):
    """Words of a text and the buckets of its words and pairs of words, hashed one by one."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [crc32(g.encode()) % 10_000 for g in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def ranked(texts, target, percent=25, least=20):
    found = [(i, *buckets_of(t)) for i, t in texts]
    here, there = Counter(b for _, _, x in found for b in x), Counter(b for t in target for b in buckets_of(t)[1])
    ratio = lambda b: (there[b] + 1) * (sum(here.values()) + 10_000) / ((here[b] + 1) * (sum(there.values()) + 10_000))
    gain = [math.floor(1000 * math.log(ratio(b))) for b in range(10_000)]
    out = []
    for i, words, x in found:
        h = int(sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in x) // len(x) if x else 0
        out.append([i, len(x), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)])
    fit = sorted((r for r in out if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(fit[:percent * len(fit) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


def test_equals_brute_force(spark, sf001, odd):
    target = spark.read.parquet(f"{sf001}/benchmark.parquet")
    texts = [r.text for r in target.collect()]
    for df, rows in tables(spark, sf001, odd):
        for percent, least in ((25, 20), (60, 1)):
            got = importance_ranks(df, target, percent, least).drop("row").collect()
            assert sorted((tuple(r) for r in got), key=str) == ranked(rows, texts, percent, least)


def test_query_covers_every_document(spark, sf001):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert sorted((tuple(r) for r in resampling.ranked_documents(spark, sf001).collect()), key=str) == ranked(texts, target)


def test_payloads_compose():
    parts = [b"", b"a", "é".encode(), b"x" * 70_001, bytes(range(256))]
    left, right = zip(*[(a, b) for a in parts for b in parts])
    pack = lambda x: np.array([resampling.payload(t) for t in x])
    assert (resampling.composed(pack(left), pack(right)) == pack([a + b for a, b in zip(left, right)])).all()


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_runs_of_any_length(longest):
    texts = ["A b, c--d e", "", None, "one", "É é\x85É 12 \x00z"]
    got = resampling.feature_buckets(pa.array(["left out", *texts]).slice(1), longest, 97).to_pylist()
    for text, row in zip(texts, got):
        words = buckets_of(text)[0]
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        assert row == {"n_words": len(words), "buckets": [crc32(r.encode()) % 97 for r in runs]}


def test_drawn_rows_keep_their_columns(spark):
    df = docs(spark)
    drawn = resample(df, df, percent=100, least_words=1)
    assert drawn.columns == df.columns and drawn.exceptAll(df).count() == 0
    assert drawn.count() == sum(bool(buckets_of(r.text)[0]) for r in df.collect())
    empty = spark.createDataFrame([], SCHEMA)
    assert resample(empty, empty).count() == 0 and resample(df, empty, percent=0).count() == 0
