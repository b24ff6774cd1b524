"""Nearest neighbours by inner product, through projections to a few dimensions.

One more coordinate makes all vectors equally long, so that the largest inner
product is the smallest distance. Gaussian projections to eight dimensions keep
distances in the sense that the squared projected distance, divided by the true
one, follows a chi-square distribution. The upper levels of a kd-tree over the
projections, fitted on a sample, deal all vectors into blocks of nearby ones;
each block has the lower levels of its own. A query verifies leaves in the order
of their projected distance, until the chi-square test says that any vector as
near as the current last neighbour would already have turned up with the wanted
probability. That probability bounds the expected recall from below.

A query first searches the block nearest to it. What it finds there decides, by
the same test on the boxes around whole blocks, which others it is sent to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

PROJECTED = 8
LEAF = 64
STEP_LEAVES = 8
QUERIES_AT_ONCE = 16
ROUGH_ERROR = 1e-9  # more than rounding can change a product, as a share of the longest vector's square
BLOCK_ROWS = 8_192
SAMPLE_ROWS = 100_000  # vectors that the upper levels of the tree are fitted on
FOUND = "query_id long, vec_id long, score double"


def chi_square_bound(probability: float, degrees: int = PROJECTED) -> float:
    """The value that a chi-square variable of even ``degrees`` stays below with ``probability``."""
    low, high = 0.0, 1e4
    while high - low > 1e-9:
        half = (low + high) / 4
        above = math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (low, 2 * half) if 1 - above >= probability else (2 * half, high)
    return high


class KdTree:
    """Leaves of nearby points: ``order`` lists the points leaf by leaf, ``ends`` bounds the leaves."""

    def __init__(self, points: np.ndarray):
        leaves, todo = [], [np.arange(len(points))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            axis = int(np.ptp(points[rows], axis=0).argmax())
            rows = rows[np.argpartition(points[rows, axis], len(rows) // 2)]
            todo += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
        self.order = np.concatenate(leaves)
        self.ends = np.cumsum([0] + [len(leaf) for leaf in leaves])
        self.low = np.array([points[leaf].min(0) for leaf in leaves])
        self.high = np.array([points[leaf].max(0) for leaf in leaves])

    def leaf_distances(self, points: np.ndarray) -> np.ndarray:
        """The least squared distance from each of ``points`` to the box of each leaf."""
        points = points[:, None]
        outside = np.maximum(np.maximum(self.low - points, points - self.high), 0)
        return (outside ** 2).sum(2)

    def rows(self, leaves: np.ndarray) -> np.ndarray:
        """Where the points of some leaves are in ``order``."""
        chosen = np.zeros(len(self.low), bool)
        chosen[leaves] = True
        return np.flatnonzero(np.repeat(chosen, np.diff(self.ends)))


class Regions:
    """The upper levels of a kd-tree, which deal points into ``2 ** depth`` blocks of about equal size."""

    def __init__(self, sample: np.ndarray, n_blocks: int):
        self.depth = max(0, (n_blocks - 1).bit_length())
        self.inner = (1 << self.depth) - 1
        self.axes, self.values, todo = np.zeros(self.inner, int), np.zeros(self.inner), [sample]
        for node in range(self.inner):
            points = todo[node]
            if len(points):
                self.axes[node] = np.ptp(points, axis=0).argmax()
                self.values[node] = np.median(points[:, self.axes[node]])
            right = points[:, self.axes[node]] >= self.values[node]
            todo[node] = None
            todo += [points[~right], points[right]]

    def blocks(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), int)
        for _ in range(self.depth):
            right = points[np.arange(len(points)), self.axes[node]] >= self.values[node]
            node = 2 * node + 1 + right
        return node - self.inner


class Boxes:
    """The boxes around the projections of each block, by length of the vectors."""

    def __init__(self, rows: list):
        self.found = {size: [r for r in rows if r["dimensions"] == size] for size in {r["dimensions"] for r in rows}}
        self.found = {size: (np.array([r["block"] for r in some]), np.array([r["low"] for r in some]), np.array([r["high"] for r in some]))
                      for size, some in self.found.items()}

    def distances(self, point: np.ndarray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """All blocks for vectors of that length, with the least squared distance from ``point`` to their boxes."""
        blocks, low, high = self.found[dimensions]
        return blocks, (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(1)


def projection(dimensions: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimensions + 1, PROJECTED))


def project(vectors: np.ndarray, longest: float, seed: int) -> np.ndarray:
    """Projections of vectors that one more coordinate makes as long as the longest."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    return np.column_stack([vectors, rest]) @ projection(vectors.shape[1], seed)


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Products that are equal for equal vectors, as einsum adds up every row alike."""
    return np.einsum("ij,j->i", vectors, query)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray,
                 k: int, longest: float, bound: float, seed: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and inner products of its ``k`` nearest vectors of one block. Products below
    the query's floor, its last neighbour elsewhere, need not be found.

    One matrix product for several queries says which vectors can be among the nearest; only those are
    compared exactly. It also shows how many leaves a query reaches at least, which are then taken at once.
    """
    tree = KdTree(project(vectors, longest, seed))
    ids, vectors = ids[tree.order], vectors[tree.order]
    projected = queries @ projection(vectors.shape[1], seed)[:-1]
    error = ROUGH_ERROR * longest ** 2
    found = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(start, start + QUERIES_AT_ONCE)
        rough, distances = queries[part] @ vectors.T, tree.leaf_distances(projected[part])
        most = np.partition(rough, -k)[:, -k] + error if len(ids) >= k else floors[part]
        for query_id, query, floor, products, highest, distance, leaves in zip(
                query_ids[part], queries[part], floors[part], rough, most, distances, np.argsort(distances)):
            def reach(last: float) -> float:
                return bound * (longest ** 2 + query @ query - 2 * max(floor, last))

            best_ids, best = np.zeros(0, np.int64), np.zeros(0)
            steps = np.searchsorted(distance[leaves[::STEP_LEAVES]], reach(highest), side="right")
            at, end = 0, STEP_LEAVES * max(steps, 1)
            while at < len(leaves) and distance[leaves[at]] <= reach(best[-1] if len(best) == k else floor):
                rows = tree.rows(leaves[at:end])
                rows = rows[ids[rows] != query_id]
                if len(rows) > k:
                    rows = rows[products[rows] >= np.partition(products[rows], -k)[-k] - 2 * error]
                best_ids = np.concatenate([best_ids, ids[rows]])
                best = np.concatenate([best, inner_products(vectors[rows], query)])
                order = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[order], best[order]
                at, end = end, end + STEP_LEAVES
            found.append((query_id, best_ids, best))
    return found


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, vector`` without vectors that are null, empty, zero or not finite throughout."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20, probability: float = 0.97,
                       seed: int = 11) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``is_query`` holds.

    Takes ``vec_id, embedding``; other columns are ignored. A row is no
    neighbour of its own id. ``probability`` is the least expected share of true
    neighbours found. Equal products go to the smaller id. Vectors that are null,
    zero or not finite take no part, and vectors are compared with those of the
    same length only. The driver holds the box of every block, 128 bytes for
    about 8,000 rows, and a sample of projections.
    """
    points = stored(usable_vectors(table))
    n, longest = points.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    longest, bound = math.sqrt(longest or 1.0), chi_square_bound(probability)

    def placed(rows: DataFrame, regions: Regions | None) -> DataFrame:
        """Rows with their projection and block."""
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in by_dimensions(batch):
                    projected = project(arrays(part)[1], longest, seed)
                    block = regions.blocks(projected) if regions else np.zeros(len(projected), int)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(block, pa.int32()), as_lists(projected)],
                                                     names=[*part.schema.names, "block", "projected"])
        return rows.select("vec_id", "vector").mapInArrow(place, "vec_id long, vector array<double>, block int, projected array<double>")

    sample = placed(points.where(F.pmod(F.xxhash64("vec_id"), F.lit(n // SAMPLE_ROWS + 1)) == 0), None).select("projected")
    regions = Regions(np.array([row[0] for row in sample.collect()]).reshape(-1, PROJECTED), n // BLOCK_ROWS + 1)
    # Of equal vectors only the k + 1 smallest ids can be among k neighbours.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = stored(placed(points.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1), regions)
                  .withColumn("dimensions", F.size("vector")))
    corner = lambda end: F.array(*[end(F.col("projected")[axis]) for axis in range(PROJECTED)])
    boxes = Boxes(rows.groupBy("dimensions", "block").agg(corner(F.min).alias("low"), corner(F.max).alias("high")).collect())

    def routed(queries: DataFrame, first: bool) -> DataFrame:
        """Queries (vec_id, vector, floor) with each block to search: the nearest one, or all others that
        may hold a vector nearer than the floor."""
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in by_dimensions(batch):
                    vectors, chosen = arrays(part)[1], []
                    for query, floor, point in zip(vectors, part.column("floor").to_pylist(),
                                                   vectors @ projection(vectors.shape[1], seed)[:-1]):
                        blocks, distances = boxes.distances(point, vectors.shape[1])
                        nearest = distances.argmin()
                        near = distances <= bound * (longest ** 2 + query @ query - 2 * floor)
                        near[nearest] = False
                        chosen.append(blocks[[nearest]] if first else blocks[near])
                    copied = part.take(pa.array(np.repeat(np.arange(len(chosen)), [len(c) for c in chosen])))
                    yield pa.RecordBatch.from_arrays([*copied.columns, pa.array(np.concatenate(chosen), pa.int32())],
                                                     names=[*part.schema.names, "block"])
        return (queries.select("vec_id", "vector", "floor").mapInArrow(route, "vec_id long, vector array<double>, floor double, block int")
                .withColumn("dimensions", F.size("vector")))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and asked.num_rows:
            found = search_block(*arrays(block), *arrays(asked), asked.column("floor").to_numpy(), k, longest, bound, seed)
        columns = [np.repeat([q for q, _, _ in found], [len(ids) for _, ids, _ in found]) if found else [],
                   np.concatenate([ids for _, ids, _ in found]) if found else [],
                   np.concatenate([scores for _, _, scores in found]) if found else []]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                    names=["query_id", "vec_id", "score"])

    def found_in(queries: DataFrame) -> DataFrame:
        """The best vectors of each block for the queries sent there; blocks with many queries are searched by several tasks."""
        block = ["dimensions", "block"]
        shares = queries.groupBy(*block).agg((F.floor(F.count("*") / (4 * BLOCK_ROWS)) + 1).alias("shares"))
        asked = queries.join(shares, block).withColumn("share", F.pmod(F.xxhash64("vec_id"), "shares"))
        searched = rows.join(shares, block).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        return (searched.select("vec_id", "vector", *block, "share").groupBy(*block, "share")
                .cogroup(asked.select("vec_id", "vector", "floor", *block, "share").groupBy(*block, "share")).applyInArrow(search, FOUND))

    # No product is lower than this.
    queries = points.where(is_query).distinct().withColumn("floor", F.lit(-longest * longest))
    near = stored(found_in(routed(queries, first=True)))
    floors = near.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("last"))
    others = (queries.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("last", "floor")))
    found = near.unionAll(found_in(routed(others, first=False)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def by_dimensions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, apart for each length of vector."""
    sizes = pc.list_value_length(batch.column("vector"))
    for size in pc.unique(sizes):
        yield batch.filter(pc.equal(sizes, size))


def as_lists(points: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, points.size + 1, PROJECTED, dtype=np.int32), pa.array(points.ravel()))


def arrays(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a table whose vectors have one length."""
    vectors = table.column("vector")
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return table.column("vec_id").to_numpy(), vectors.flatten().to_numpy().reshape(table.num_rows, -1)
