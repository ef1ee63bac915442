"""Near-duplicate texts: Jaccard similarity of word shingles, with Bayesian pruning of candidates.

1. Every text gets MinHash values of its shingles. Texts with equal shingle sets are one class, and
   only one of each class goes on.
2. Texts that agree in a band of values are candidates. Their values are compared in steps; a pair is
   dropped as soon as the posterior probability that it reaches the threshold falls below a tolerance.
   What is left connects texts into small families.
3. Inside a family, the exact similarity of every pair is computed from the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.links import connected_components, stars
from tickweave.llm.rows import documents, lasting, numbered, stored

WORDS = 5
THRESHOLD = 0.8
#: Bands of MinHash values. A pair at 0.8 agrees in one with a probability of 0.99995.
BANDS, BAND = 25, 5
VALUES = 128
#: Values are compared in steps of so many, and a pair is dropped below this probability.
STEP, TOLERANCE = 32, 1e-4
#: A larger family or bucket is dealt out as pairs of blocks.
BLOCK = 512
PRIME = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)


def shingles(texts: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words of each text, and the offsets of the texts in them.

    Words are split at white space; case and all but letters and digits are ignored. A text of fewer
    words has one shingle of them all, and a text without words has none.
    """
    words = pc.ascii_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    coded = words.flatten().dictionary_encode()
    plain = pc.replace_substring_regex(coded.dictionary, r"[^\pL\pN]+", "")
    real = pc.greater(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(plain.to_numpy(zero_copy_only=False), categorize=False) if len(plain) else np.empty(0, np.uint64)
    codes = coded.indices.to_numpy()
    keep = real[codes] if len(codes) else np.empty(0, bool)
    ends = np.concatenate([[0], np.cumsum(keep)])[words.offsets.to_numpy() - words.offsets[0].as_py()]
    flat = hashes[codes[keep]] if len(codes) else hashes
    sizes = np.diff(ends)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    padded, run = np.concatenate([flat, np.zeros(n, np.uint64)]), np.zeros(len(flat), np.uint64)
    for j in range(n):
        run = run * PRIME + padded[j:j + len(flat)]
    offsets = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(offsets[-1]) + np.repeat(ends[:-1] - offsets[:-1], counts)
    out = _mixed(run[at])
    for i in np.flatnonzero((sizes > 0) & (sizes < n)):  # their runs would reach into the next text
        x = sizes[i:i + 1].astype(np.uint64)
        for k in range(ends[i], ends[i + 1]):
            x = _mixed(x * PRIME + flat[k:k + 1])
        out[offsets[i]] = x[0]
    return out, offsets


def _sliced(batch: pa.RecordBatch, most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with up to ``most`` bytes of text, or one text."""
    sizes = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy())
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, id, shingles, bands, values) of (row, id, text): a digest of the shingle set, band hashes, low bytes of the MinHash values."""
    rng = np.random.default_rng(1)
    factors = rng.integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in (part for whole in batches for part in _sliced(whole)):
        hashes, offsets = shingles(batch.column("text"))
        full = np.flatnonzero(np.diff(offsets))
        sets = [blake2b(np.unique(hashes[a:b]).tobytes(), digest_size=16).digest() for a, b in zip(offsets[full], offsets[full + 1])]
        values = np.empty((len(full), VALUES), np.uint32)
        for k in range(VALUES if len(full) else 0):
            mixed = ((hashes ^ factors[k]) * factors[k]) >> np.uint64(32)
            values[:, k] = np.minimum.reduceat(mixed.astype(np.uint32), offsets[full])
        bands = np.zeros((len(full), BANDS), np.uint64)
        for j in range(BAND):
            bands = _mixed(bands * PRIME + values[:, j:BANDS * BAND:BAND] + np.arange(1, BANDS + 1, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays([
            batch.column("row").take(pa.array(full)), pa.array(sets, pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel())),
            pa.array([v.tobytes() for v in (values & 255).astype(np.uint8)], pa.binary())], ["row", "shingles", "bands", "values"])


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """The matches that a pair needs after each step to stay in, under a uniform prior of its similarity.

    Low bytes of different values agree once in 256 times, which the likelihood takes into account.
    """
    s = (np.arange(2000) + 0.5) / 2000
    p, out = s + (1 - s) / 256, {}
    for n in range(STEP, VALUES + 1, STEP):
        def posterior(m: int) -> float:
            logs = m * np.log(p) + (n - m) * np.log1p(-p)
            weights = np.exp(logs - logs.max())
            return weights[s >= threshold].sum() / weights.sum()
        out[n] = next(m for m in range(n + 1) if posterior(m) >= tolerance)
    return out


def _families(keys: np.ndarray, rows: np.ndarray, values: np.ndarray, least: dict[int, int]) -> np.ndarray:
    """Edges (row, hub) between rows of one key that survive the comparison. Rows are sorted by key.

    Pairs that others already connect need no comparison, so a close family costs little more than its size.
    """
    hub = np.arange(len(keys))

    def top(i: int) -> int:
        while hub[i] != i:
            hub[i] = hub[hub[i]]
            i = hub[i]
        return i

    left = np.flatnonzero(keys[1:] == keys[:-1])
    step = 1
    while len(left):
        root = hub
        while not (root == root[root]).all():
            root = root[root]
        hub = root.copy()
        a = left[root[left] != root[left + step]]
        for n, m in least.items():
            if not len(a):
                break
            matches = (values[a, :n] == values[a + step, :n]).sum(1)
            a = a[matches >= m]
        for i in a:
            x, y = top(i), top(i + step)
            hub[max(x, y)] = min(x, y)
        step += 1
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
    tops = np.array([top(i) for i in range(len(keys))], int)
    edges = np.stack([rows, rows[tops]], 1) if len(keys) else np.empty((0, 2), np.int64)
    return edges[edges[:, 0] != edges[:, 1]]


def candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (a, b) from (bucket, row, values), sorted by bucket. A bucket may go on in the next batch."""
    least, rest = least_matches(), None

    def edges(part: pa.Table) -> pa.RecordBatch:
        keys, rows = part.column("bucket").to_numpy(), part.column("row").to_numpy()
        values = np.frombuffer(b"".join(part.column("values").to_pylist()), np.uint8).reshape(-1, VALUES)
        found = _families(keys, rows, values, least)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], ["a", "b"])

    for batch in batches:
        part = pa.Table.from_batches([batch])
        part = pa.concat_tables([rest, part]) if rest is not None else part
        if not len(part):
            continue
        keys = part.column("bucket").to_numpy()
        cut = int(np.argmax(keys == keys[-1]))
        rest = part.slice(cut)
        if cut:
            yield edges(part.slice(0, cut))
    if rest is not None and len(rest):
        yield edges(rest)


def dealt(members: DataFrame, key: str, size: int = BLOCK) -> DataFrame:
    """``members`` with columns low and high: the pairs of blocks of their group that each row takes part in, and its own block.

    A group of up to ``size`` rows is one block. In a larger one, each row goes to every pair that holds its block.
    """
    sizes = stored(members.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
                   .select(key, F.ceil(F.col("n") / size).cast("int").alias("blocks")), "group-sizes")
    rows = members.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    return (rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks"))


LINKS = "a long, b long, n long"


def exact_links(key: tuple, table: pa.Table) -> pa.Table:
    """Exact links of one pair of blocks: (row, null, linked documents) and edges (row, hub, null)."""
    low, high = key[1].as_py(), key[2].as_py()
    block, rows, copies = (table.column(c).to_numpy() for c in ("block", "row", "copies"))
    hashes, offsets = shingles(table.column("text").combine_chunks())
    sets = [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
    sizes = np.array([len(s) for s in sets], float)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
    shared = count[code] > 1
    owner, code = owner[shared], code[shared]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], np.unique(code[order], return_inverse=True)[1]
    common, width = np.zeros((len(a), len(b)), np.float32), 8192
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        i, j = np.searchsorted(code, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[i:j], code[i:j] - start] = 1
        common += has[a] @ has[b].T
    linked = common >= THRESHOLD * (sizes[a][:, None] + sizes[b][None, :] - common) - 1e-6
    if low == high:
        np.fill_diagonal(linked, False)
    n = [(rows[a], linked @ copies[b])] + ([(rows[b], linked.T @ copies[a])] if low != high else [])
    edges = stars(rows[a], rows[b], linked)
    who, many = np.concatenate([x for x, _ in n]), np.concatenate([x for _, x in n]).astype(np.int64)
    who, many = who[many > 0], many[many > 0]
    return pa.table({"a": pa.array(np.concatenate([who, edges[:, 0]]), pa.int64()),
                     "b": pa.array([None] * len(who) + edges[:, 1].tolist(), pa.int64()),
                     "n": pa.array(many.tolist() + [None] * len(edges), pa.int64())})


def near_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: row, doc_id, class_id, n_links and kept.

    Two documents are linked when their sets of five-word shingles have a Jaccard similarity of 0.8 or
    more. ``n_links`` counts a document's links, exact copies included; ``class_id`` is the smallest id
    among the documents it reaches by links, and the one row with ``kept`` stands for them. Documents
    without words link with nothing. Null ids come last, and ``row`` tells rows with one id apart.
    """
    texts = numbered(docs).select("row", F.col("doc").getField(id_column).alias("id"), F.col("doc").getField(text_column).alias("text"))
    signed = stored(texts.select("row", "text").mapInArrow(signatures, "row long, shingles binary, bands array<long>, values binary"), "signatures")
    copies = stored(signed.groupBy("shingles").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("copies")), "shingle-sets")
    firsts = signed.join(copies.select(F.col("first").alias("row")), "row", "left_semi")
    buckets = firsts.select("row", F.explode("bands").alias("band"))
    parts = dealt(buckets, "band", 4096).select("row", F.xxhash64("band", "low", "high").alias("bucket"))
    parts = parts.join(firsts.select("row", "values"), "row").repartition("bucket").sortWithinPartitions("bucket", "row")
    families = stored(connected_components(parts.select("bucket", "row", "values").mapInArrow(candidate_links, "a long, b long")), "families")
    members = families.withColumnRenamed("node", "row").join(copies.select(F.col("first").alias("row"), "copies"), "row")
    members = dealt(stored(members, "family-members"), "component").join(texts.select("row", "text"), "row")
    links = stored(members.select("component", "low", "high", "block", "row", "copies", "text").groupBy("component", "low", "high")
                   .applyInArrow(exact_links, LINKS), "text-links")
    counts = links.filter("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    groups = connected_components(links.filter("b is not null").select("a", "b")).withColumnRenamed("node", "first")
    classes = stored(copies.join(counts, "first", "left").join(groups, "first", "left")
                     .select("shingles", F.coalesce("component", "first").alias("class"),
                             (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")), "text-classes")
    placed = signed.select("row", "shingles").join(classes, "shingles").drop("shingles")
    rows = stored(texts.select("row", "id").join(placed, "row", "left")
                  .select("row", "id", F.coalesce("class", "row").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "text-members")
    best = stored(rows.groupBy("class").agg(F.min(F.struct(F.col("id").isNull(), F.col("id").alias("id"), F.col("row").alias("row"))).alias("best")), "kept-texts")
    return rows.join(best, "class").select("row", F.col("id").alias("doc_id"), F.col("best.id").alias("class_id"), "n_links",
                                           (F.col("row") == F.col("best.row")).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near-duplicates; those without words, null texts too, all stay."""
    docs = lasting(docs)
    return numbered(docs).join(near_groups(docs).filter("kept").select("row"), "row", "left_semi").select("doc.*")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates and the number of links of every document."""
    return near_groups(documents(spark, base)).drop("row")
