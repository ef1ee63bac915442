"""Near-duplicate embeddings through an inverted multi-index.

Each half of the unit vectors has a codebook of its own, and the pairs of codewords form a grid of
cells. Every vector is filed in its nearest cell. To find its neighbours, it visits cells from the
nearest on, as many as the target recall takes, and is compared there with all vectors filed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.links import connected_components, stars
from tickweave.llm.rows import stored

THRESHOLD = 0.9
#: The share of neighbours exactly at the threshold that the visited cells must hold. Closer ones are found more often.
RECALL = 0.99
#: Codebooks and the number of visits are fitted on at most so many vectors. All vectors are filed and compared.
SAMPLE = 20_000
#: Vectors per cell that the size of the codebooks aims at, and their largest size.
FILED, CODEWORDS = 32, 256
#: Vectors of a cell, and visitors to it, that are compared in one task.
BLOCK = 2048


def _distances(x: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return (codebook**2).sum(1) - 2 * x @ codebook.T


class Index:
    """The codebooks of both halves, and how many cells a vector visits."""

    def __init__(self, first: np.ndarray, second: np.ndarray, visits: int = 1):
        self.first, self.second, self.visits = first, second, visits

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.first.shape[1]
        return _distances(x[:, :cut], self.first), _distances(x[:, cut:], self.second)

    def home(self, x: np.ndarray) -> np.ndarray:
        a, b = self.halves(x)
        return a.argmin(1) * len(self.second) + b.argmin(1)

    def nearest(self, x: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest cells of each vector, in no order.

        Both sequences of codewords are sorted by distance. A pair at ranks i and j has (i + 1)(j + 1) - 1
        pairs before it, so only pairs with a product of up to ``n`` can be among the nearest.
        """
        a, b = self.halves(x)
        i, j = np.nonzero(np.outer(np.arange(1, a.shape[1] + 1), np.arange(1, b.shape[1] + 1)) <= n)
        by_a, by_b = a.argsort(1), b.argsort(1)
        total = np.take_along_axis(a, by_a, 1)[:, i] + np.take_along_axis(b, by_b, 1)[:, j]
        best = total.argpartition(n - 1, 1)[:, :n] if n < total.shape[1] else np.broadcast_to(np.arange(total.shape[1]), total.shape)
        return np.take_along_axis(by_a, i[best], 1) * len(self.second) + np.take_along_axis(by_b, j[best], 1)

    def visits_for(self, x: np.ndarray, recall: float, threshold: float) -> int:
        """Visits that reach the cells of a share ``recall`` of neighbours at ``threshold``, made by turning each vector in a random direction."""
        turn = np.random.default_rng(5).normal(size=x.shape)
        turn -= (turn * x).sum(1)[:, None] * x
        y = threshold * x + np.sqrt(1 - threshold**2) * turn / np.linalg.norm(turn, axis=1)[:, None]
        a, b = self.halves(x)
        p, q = np.divmod(self.home(y), len(self.second))
        at = np.arange(len(x))
        reach = (a[at, p] + b[at, q])[:, None]
        ranks = sum(((a[:, [k]] + b) < reach).sum(1) for k in range(a.shape[1]))
        return int(np.quantile(ranks, recall, method="higher")) + 1


def fit_index(vectors: DataFrame, n: int) -> Index:
    """An index for ``n`` unit vectors, fitted on at most ``SAMPLE`` of ``vectors`` (row, unit), those with the smallest hashes."""
    some = stored(vectors.orderBy(F.xxhash64("row"), "row").limit(SAMPLE).coalesce(4), "vector-sample")
    x = np.array([r.unit for r in some.select("unit").collect()])
    size, half = int(min(CODEWORDS, max(1, np.ceil(np.sqrt(n / FILED))))), x.shape[1] // 2

    def codebook(start: int, length: int) -> np.ndarray:
        if size == 1 or not length:
            return np.zeros((1, length))
        part = some.select(array_to_vector(F.slice("unit", start + 1, length)).alias("part"))
        return np.array(KMeans(featuresCol="part", k=size, maxIter=8, seed=3, initMode="random").fit(part).clusterCenters())

    index = Index(codebook(0, half), codebook(half, x.shape[1] - half))
    index.visits = index.visits_for(x[:5000], RECALL, THRESHOLD) if half else len(index.second)
    return index


def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, vec_id, size, unit) of (row, vec_id, embedding): the vectors at length 1, or null where a vector has no direction."""
    for batch in batches:
        out = []
        for vector in batch.column("embedding"):
            x = vector.values.to_numpy(zero_copy_only=False).astype(float) if vector.is_valid and len(vector) else np.zeros(1)
            most = np.abs(x).max()
            if np.isfinite(most) and most > 0:
                x = x / most
                out.append(x / np.linalg.norm(x) + 0.0)
            else:
                out.append(None)
        unit = pa.array(out, pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("vec_id"), pc.list_value_length(unit), unit], ["row", "vec_id", "size", "unit"])


def filer(index: Index):
    """Adds home and visited cells to (row, copies, unit). Of two cells only the higher visits the lower, so each pair of vectors meets once."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), BLOCK):
                batch = whole.slice(start, BLOCK)
                x = batch.column("unit").flatten().to_numpy().reshape(len(batch), -1)
                home, cells = index.home(x), index.nearest(x, index.visits)
                visited = [[h, *c[c < h].tolist()] for h, c in zip(home.tolist(), cells)]
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("copies"), batch.column("unit"), pa.array(home, pa.int32()),
                                                  pa.array(visited, pa.list_(pa.int32()))], ["row", "copies", "unit", "home", "cells"])

    return file


def compared(key: tuple, table: pa.Table) -> pa.Table:
    """Links between the filed vectors and the visitors of one part of a cell: counts (row, null, n) and edges (row, hub, null)."""
    rows, copies, home = (table.column(c).to_numpy() for c in ("row", "copies", "home"))
    x = table.column("unit").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    filed, n, edges = np.flatnonzero(table.column("filed").to_numpy(zero_copy_only=False)), np.zeros(len(rows), np.int64), []
    visitors = np.flatnonzero(~table.column("filed").to_numpy(zero_copy_only=False))
    for start in range(0, len(visitors), BLOCK):
        v = visitors[start:start + BLOCK]
        linked = x[v] @ x[filed].T >= THRESHOLD
        linked &= (home[v][:, None] != home[filed][None, :]) | (rows[v][:, None] < rows[filed][None, :])
        n[v] += linked @ copies[filed]
        n[filed] += linked.T @ copies[v]
        edges.append(stars(rows[v], rows[filed], linked))
    edges = np.concatenate([np.empty((0, 2), np.int64), *edges])
    some = n > 0
    return pa.table({"a": pa.array(np.concatenate([rows[some], edges[:, 0]]), pa.int64()), "b": pa.array([None] * int(some.sum()) + edges[:, 1].tolist(), pa.int64()),
                     "n": pa.array(n[some].tolist() + [None] * len(edges), pa.int64())})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    Vectors with a cosine of 0.9 or more, in double precision, are linked. ``n_links`` counts the other
    vectors linked directly; ``component_id`` is the smallest id that links reach, and ``kept`` marks the
    vector with that id. A vector that is null, empty or zero, or holds null or non-finite components,
    links with nothing, and vectors of different lengths don't link. Rows that repeat an id are vectors of their own.
    """
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                                 F.col("embedding").cast("array<double>").alias("embedding"))
                  .mapInArrow(units, "row long, vec_id long, size int, unit array<double>"), "unit-vectors")
    lengths = rows.filter("size > 0").groupBy("size").count()
    most = lengths.orderBy(F.desc("count"), "size").first()
    if most is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    good = rows.filter("size > 0")
    classes = stored(good.groupBy("size", "unit").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    # Each common length has an index of its own. The few vectors of another length share one cell and are all compared.
    common = [most["size"], *[r["size"] for r in lengths.filter((F.col("count") > BLOCK) & (F.col("size") != most["size"])).collect()]]
    every_row = classes.select("size", F.col("first").alias("row"), "copies", "unit")
    filed = every_row.filter(~F.col("size").isin(common)).select("row", "copies", "unit", F.lit(0).alias("home"), F.array(F.lit(0)).alias("cells"), "size")
    for size in common:
        same = every_row.filter(F.col("size") == size).drop("size")
        index = fit_index(same.select("row", "unit"), same.count())
        filed = filed.unionByName(same.mapInArrow(filer(index), "row long, copies long, unit array<double>, home int, cells array<int>")
                                  .withColumn("size", F.lit(size)))
    filed = stored(filed, "filed-vectors")
    parts = lambda n: F.greatest(F.lit(1), F.ceil(F.col(n) / BLOCK)).cast("int")
    guests = filed.select("size", F.explode("cells").alias("cell")).groupBy("size", "cell").agg(F.count(F.lit(1)).alias("guests"))
    cells = filed.groupBy("size", F.col("home").alias("cell")).agg(F.count(F.lit(1)).alias("own")).join(guests, ["size", "cell"])
    cells = stored(cells.select("size", "cell", parts("own").alias("shelves"), F.ceil(parts("guests") / 8).cast("int").alias("doors")), "cells")
    spread = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "row"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["size", "cell", "shelf", "door", "row", "copies", "home", "unit", "filed"]
    # At most CODEWORDS squared cells for each length: their table stays small.
    own = (filed.withColumn("cell", F.col("home")).join(F.broadcast(cells), ["size", "cell"]).withColumn("shelf", spread("shelves", 1))
           .withColumn("door", every("doors")).withColumn("filed", F.lit(True)).select(columns))
    visiting = (filed.withColumn("cell", F.explode("cells")).join(F.broadcast(cells), ["size", "cell"]).withColumn("door", spread("doors", 2))
                .withColumn("shelf", every("shelves")).withColumn("filed", F.lit(False)).select(columns))
    links = stored(own.unionByName(visiting).groupBy("size", "cell", "shelf", "door").applyInArrow(compared, "a long, b long, n long"), "vector-links")
    counts = links.filter("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    groups = connected_components(links.filter("b is not null").select("a", "b")).withColumnRenamed("node", "first")
    placed = stored(classes.join(counts, "first", "left").join(groups, "first", "left").select(
        "unit", F.coalesce("component", "first").alias("class"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")), "vector-classes")
    members = good.join(placed, "unit").select("row", "class", "n_links")
    members = stored(rows.select("row", "vec_id").join(members, "row", "left").select(
        "row", "vec_id", F.coalesce("class", "row").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "vector-members")
    best = stored(members.groupBy("class").agg(F.min("vec_id").alias("component_id")), "vector-components")
    return members.join(best, "class").select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
