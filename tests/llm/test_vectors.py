import math

import numpy as np

from tickweave.llm import vectors
from tickweave.llm.vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, row int, home string"


def expected(rows):
    """Links and components from all pairs."""
    good = lambda v: v is not None and len(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)
    at = [i for i, (_, v) in enumerate(rows) if good(v)]
    x = np.array([rows[i][1] for i in at], float)
    x = x / np.abs(x).max(1)[:, None]
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    n, low = [0] * len(rows), [r[0] for r in rows]
    for k, i in enumerate(at):
        n[i] = int(linked[k].sum()) - 1
    ids = np.array([rows[i][0] for i in at])
    while True:
        new = np.where(linked, ids[None, :], 2**62).min(1)
        if (new == ids).all():
            break
        ids = new
    for k, i in enumerate(at):
        low[i] = int(ids[k])
    return sorted((r[0], a, b, r[0] == b) for r, a, b in zip(rows, n, low))


def test_recall_against_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        df = spark.read.parquet(f"{folder}/embeddings.parquet")
        rows = [(r.vec_id, r.embedding) for r in df.collect() if r.vec_id is not None]
        df = df.filter("vec_id is not null")
        got, want = sorted(map(tuple, near_vectors(df).collect())), expected(rows)
        assert len(got) == len(want)
        assert sum(r[1] for r in want) * 0.99 <= sum(r[1] for r in got) <= sum(r[1] for r in want)
        assert sum(a == b for a, b in zip(got, want)) >= 0.99 * len(want)


def test_groups_in_one_cell(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[0] + rng.normal(scale=0.14, size=(900, 16)), np.repeat(base[1:2], 50, 0)])
    rows = [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(x)]
    got = sorted(map(tuple, near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()))
    want = expected(rows)
    assert sum(r[1] for r in got) >= 0.99 * sum(r[1] for r in want) and [r[2] for r in got] == [r[2] for r in want]


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [1.0, 0.1]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [None, 1.0]), (8, [1.0]), (9, [0.0, 3e38]),
            (0, [1e-38, 1.0]), (None, [-1.0, 0.0])]
    got = near_vectors(spark.createDataFrame([(i, v, 1, 2, "x") for i, v in rows], SCHEMA)).collect()
    assert sorted((r.vec_id if r.vec_id is not None else -1, r.n_links, r.component_id, r.kept) for r in got if r.vec_id is not None) == [
        (0, 1, 0, True), (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), *[(i, 0, i, True) for i in range(3, 9)], (9, 1, 0, False)]
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_each_length_has_links_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 50)
    rng = np.random.default_rng(6)
    rows, want = [], []
    for length, n in ((8, 90), (5, 70), (3, 12), (1, 2)):
        x = np.repeat(rng.normal(size=(n // 2, length)), 2, 0) if length > 1 else np.ones((n, 1))
        part = [(len(rows) + i, [float(np.float32(c)) for c in v]) for i, v in enumerate(x)]
        rows, want = rows + part, want + expected(part)
    got = sorted(map(tuple, near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()))
    assert got == want and all(r[1] for r in got)


def test_nearest_cells_equal_a_full_sort():
    rng = np.random.default_rng(4)
    index, x = vectors.Index(rng.normal(size=(9, 3)), rng.normal(size=(7, 4))), rng.normal(size=(50, 7))
    a, b = index.halves(x)
    whole = (a[:, :, None] + b[:, None, :]).reshape(50, -1).argsort(1)
    for n in (1, 2, 10, 63):
        assert (np.sort(index.nearest(x, n), 1) == np.sort(whole[:, :n], 1)).all()
