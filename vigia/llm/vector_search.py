"""Nearest vectors by inner product through an inverted multi-index.

Vectors are cut in two halves, each half has its own centroids, and a pair of
centroids is a cell.  A query visits cells in the order of the two summed distances,
taken from a heap, until they hold enough vectors; only vectors of these cells are
compared with it, by the exact inner product of the original vectors.

How many vectors are enough depends on how clustered a table is, so it is measured: a
few queries are compared with every vector, and the number is the one at which their
cells hold the wanted share of their true neighbours.

Cells next to each other form blocks of bounded size.  A query is sent only to blocks
that hold a cell it visits, and a block is copied only as often as its queries need.

Equal vectors beyond the number of neighbours asked for can never be among the results
(ties go to the smaller id), so the index leaves them out and a vector that fills
a third of the table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.operators.joins import bounded_broadcast
from vigia.operators.stored import saved

NEIGHBOURS = 20
#: Vectors that the centroids are fitted on at most, picked by a hash.
TRAINING_VECTORS = 20_000
#: Centroids of each half at most; up to there they grow with the square root of the table.
MOST_CENTROIDS = 1_024
#: Queries that are compared with every vector to measure how far a search has to go.
MEASURED_QUERIES = 200
#: Share of the true neighbours of these queries that must lie in the visited cells.
WANTED_RECALL = 0.95
#: Vectors that a query's cells hold at least; smaller tables are thus searched whole.
LEAST_VISITED = 2_000
#: Vectors and queries that meet in one task at once.
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 4_096

_PLACED = "id long, vector array<double>, cell long"


@dataclass
class MultiIndex:
    """Centroids of both halves, how many vectors each cell holds, and how many a query has to see."""

    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray
    wanted: float = 0.0

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of the halves of each vector to the centroids of that half."""
        cut = self.left.shape[1]
        return _squared(vectors[:, :cut], self.left), _squared(vectors[:, cut:], self.right)

    def visit(self, left: np.ndarray, right: np.ndarray) -> tuple[list[int], float]:
        """Filled cells that one query visits, nearest first, and the summed distance of the last one."""
        a, b = np.argsort(left, kind="stable").tolist(), np.argsort(right, kind="stable").tolist()
        left, right, width, sizes = left.tolist(), right.tolist(), len(b), self.sizes
        heap, cells, seen, last = [(left[a[0]] + right[b[0]], 0, 0)], [], 0, 0.0
        while heap and seen < self.wanted:
            last, i, j = heappop(heap)
            cell = a[i] * width + b[j]
            if size := sizes[cell]:
                cells.append(cell)
                seen += size
            if j + 1 < width:
                heappush(heap, (left[a[i]] + right[b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heappush(heap, (left[a[i + 1]] + right[b[0]], i + 1, 0))
        return cells, last

    def first_blocks(self) -> np.ndarray:
        """Number of vectors in the cells before each one, which numbers the blocks."""
        return np.cumsum(self.sizes) - self.sizes


def _squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids) ** 2).sum(axis=2)


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """K-means centroids; the first ones are spread evenly over the points."""
    points = points[np.lexsort(points.T)]
    found = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = np.concatenate([_squared(part, found).argmin(axis=1) for part in np.array_split(points, 1 + len(points) // 4096)])
        found = np.stack([points[nearest == k].mean(axis=0) if (nearest == k).any() else found[k] for k in range(len(found))])
    return found


def _matrix(vectors: pd.Series | pa.Array) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors]) if len(vectors) else np.zeros((0, 0))


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """Columns ``id`` and ``vector`` of the rows that can be compared.

    Left out are null ids and vectors, zero vectors, those with null or non-finite
    components and those without the most common length.
    """
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.where(F.col("id").isNotNull() & fine & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def build_index(vectors: DataFrame, neighbours: int = NEIGHBOURS) -> tuple[MultiIndex, DataFrame]:
    """Fit the index and give every vector its ``cell``; ``vectors`` has usable rows ``id`` and ``vector``."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(TRAINING_VECTORS).select("vector").toArrow()["vector"]
    points = _matrix(sample.to_numpy())
    cut, count = points.shape[1] // 2, min(MOST_CENTROIDS, 1 + int(vectors.count() ** 0.5 / 3))
    index = MultiIndex(_centroids(points[:, :cut], count), _centroids(points[:, cut:], count), np.zeros(0))
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                left, right = known.distances(_matrix(part.column(1).to_numpy(zero_copy_only=False)))
                cell = left.argmin(axis=1) * len(known.right) + right.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell)], names=["id", "vector", "cell"])

    placed = saved(vectors.mapInArrow(assign, _PLACED))
    counts = placed.groupBy("cell").count().toPandas()
    sizes = np.zeros(len(index.left) * len(index.right), np.int64)
    sizes[counts["cell"]] = counts["count"]
    index.sizes = sizes
    index.wanted = max(LEAST_VISITED, neighbours + 1, _needed_vectors(index, placed, neighbours))
    return index, placed


def _needed_vectors(index: MultiIndex, placed: DataFrame, neighbours: int) -> float:
    """Vectors that a query has to see so that its cells hold the wanted share of its true neighbours."""
    asked = placed.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(MEASURED_QUERIES).toPandas()
    queries, own = _matrix(asked["vector"]), asked["id"].to_numpy()
    shared = placed.sparkSession.sparkContext.broadcast((queries, own))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, ids = shared.value
        best, cells = np.full((len(ids), neighbours), -np.inf), np.zeros((len(ids), neighbours), np.int64)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_VECTORS):
                part = batch.iloc[start : start + BLOCK_VECTORS]
                scores = np.where(part["id"].to_numpy() == ids[:, None], -np.inf, wanted @ _matrix(part["vector"]).T)
                scores = np.hstack([best, scores])
                found = np.hstack([cells, np.broadcast_to(part["cell"].to_numpy(), (len(ids), len(part)))])
                top = np.argpartition(-scores, neighbours - 1, axis=1)[:, :neighbours]
                best, cells = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top, 1)
        real = best > -np.inf
        yield pd.DataFrame({"query": np.nonzero(real)[0], "score": best[real], "cell": cells[real]})

    best = Window.partitionBy("query").orderBy(F.desc("score"), "cell")
    true = (placed.mapInPandas(nearest, "query long, score double, cell long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).toPandas())
    needed = []
    for query, cells in true.groupby("query")["cell"]:
        left, right = index.distances(queries[query : query + 1])
        sums = (left[0][:, None] + right[0]).ravel()
        order = np.argsort(sums, kind="stable")
        seen = np.empty(len(sums))
        seen[order] = np.cumsum(index.sizes[order])
        needed.extend(seen[cells])
    return float(np.quantile(needed, WANTED_RECALL, method="higher")) if needed else 0.0


def _best(scores: np.ndarray, ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, count: int):
    """Ids and exact scores of the best ``count``, those that tie with the last included."""
    fine = np.flatnonzero(scores > -np.inf)
    if len(fine) > count:
        least = np.partition(scores[fine], len(fine) - count)[len(fine) - count]
        fine = fine[scores[fine] >= least - 1e-9 * max(1.0, abs(least))]
    exact = (vectors[fine] * query).sum(axis=1)
    order = np.lexsort((ids[fine], -exact))[:count]
    return ids[fine][order], exact[order]


def search(table: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
           neighbours: int = NEIGHBOURS) -> DataFrame:
    """For each query row its nearest rows of ``table``: query_id, rank (from 1), vec_id, score, compared.

    ``compared`` counts the vectors in the cells that the query visited.  The row with
    the query's own id is no candidate.  Equal scores are ranked by id.  Rows that can't
    be compared (see ``usable_vectors``) take no part on either side.
    """
    spark = table.sparkSession
    same = Window.partitionBy("vector").orderBy("id")
    vectors = saved(usable_vectors(table, key, vector).withColumn("copy", F.row_number().over(same))
                    .where(F.col("copy") <= neighbours + 1).drop("copy"))
    if vectors.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double, compared long")
    index, placed = build_index(vectors, neighbours)
    shared = spark.sparkContext.broadcast(index)

    def to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Number the block of each vector; a cell beyond one block goes on in the next ones."""
        before = shared.value.first_blocks()
        for batch in batches:
            cell = batch["cell"].to_numpy()
            place = before[cell] + batch["spread"].to_numpy() * shared.value.sizes[cell]
            yield batch.drop(columns="spread").assign(block=(place // BLOCK_VECTORS).astype(np.int64))

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Walk the cells of each query and list the blocks that hold them."""
        known, before = shared.value, shared.value.first_blocks()
        for batch in batches:
            for start in range(0, len(batch), BLOCK_VECTORS):
                part, rows = batch.iloc[start : start + BLOCK_VECTORS], []
                for left, right in zip(*known.distances(_matrix(part["vector"]))):
                    cells, reach = known.visit(left, right)
                    first, last = before[cells] // BLOCK_VECTORS, (before[cells] + known.sizes[cells] - 1) // BLOCK_VECTORS
                    wide = [np.arange(a, b + 1) for a, b in zip(first[last > first], last[last > first])]
                    rows.append((reach, int(known.sizes[cells].sum()), np.unique(np.concatenate([first, *wide]))))
                yield part.assign(reach=[r[0] for r in rows], compared=[r[1] for r in rows], blocks=[r[2] for r in rows])

    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)
    in_blocks = placed.withColumn("spread", spread).mapInPandas(to_blocks, f"{_PLACED}, block long")
    planned = saved(usable_vectors(queries, key, vector)
                    .mapInPandas(plan, "id long, vector array<double>, reach double, compared long, blocks array<long>"))
    visits = planned.select("id", F.explode("blocks").alias("block"))
    slices = bounded_broadcast(saved(visits.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("slices"))))
    lists = (in_blocks.join(slices, "block")
             .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))).drop("slices"))
    asked = (planned.withColumn("block", F.explode("blocks")).drop("blocks").join(slices, "block")
             .withColumn("slice", F.pmod(F.xxhash64("id"), "slices")).drop("slices"))

    def rank(near: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        """Compare each query with the vectors of its cells in one block."""
        known, found = shared.value, []
        if len(near) and len(wanted):
            near = near.sort_values("cell", kind="stable")
            ids, points = near["id"].to_numpy(), _matrix(near["vector"])
            cells, starts = np.unique(near["cell"].to_numpy(), return_index=True)
            stops = np.append(starts[1:], len(ids))
            for start in range(0, len(wanted), 512):
                part = wanted.iloc[start : start + 512]
                asked_for = _matrix(part["vector"])
                left, right = known.distances(asked_for)
                visited = (left[:, cells // len(known.right)] + right[:, cells % len(known.right)]
                           <= part["reach"].to_numpy()[:, None] + 1e-9)
                scores = np.full((len(part), len(ids)), -np.inf)
                for k in np.flatnonzero(visited.any(axis=0)):
                    rows = np.flatnonzero(visited[:, k])
                    scores[rows, starts[k] : stops[k]] = asked_for[rows] @ points[starts[k] : stops[k]].T
                scores[ids == part["id"].to_numpy()[:, None]] = -np.inf
                for query, compared, row, vector_ in zip(part["id"], part["compared"], scores, asked_for):
                    own, exact = _best(row, ids, points, vector_, neighbours)
                    found.append((np.full(len(own), query), own, exact, np.full(len(own), compared)))
        columns = [np.concatenate(values) for values in zip(*found)] or [[]] * 4
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score", "compared"), columns)))

    found = (lists.groupBy("slice", "block").cogroup(asked.groupBy("slice", "block"))
             .applyInPandas(rank, "query_id long, vec_id long, score double, compared long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score", "compared"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth one."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return search(table, table.where("vec_id % 20 = 0"))
