"""Find nearest neighbours with a forest of random-projection trees.

The trees are grown on a bounded sample and then hold every row. A query walks all
trees through one priority queue, nearest side first, until the leaves it has
opened hold enough different vectors; the rows in those leaves are ranked by exact
distance. Rows and queries meet in blocks, and each block keeps only its best.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from labrev.session import stage_table

#: Vectors that the trees are grown on, at most; trees; sampled vectors in a leaf.
SAMPLE_ROWS, TREES, LEAF_ROWS = 20_000, 12, 48
#: Share of all different vectors that a query's leaves hold together, repeats between trees counted.
SEARCH_SHARE = 1.0
_BLOCK_ROWS, _BLOCK_QUERIES = 8192, 1024


@dataclass(frozen=True)
class Tree:
    """Node i splits by ``planes[i] @ x > cuts[i]``; a child below 0 is leaf ~child."""

    planes: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    leaves: int

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), np.int64) if len(self.cuts) else np.full(len(rows), -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            right = np.einsum("ij,ij->i", rows[inner], self.planes[node]) > self.cuts[node]
            at[inner] = self.children[node, right.astype(int)]
        return ~at


def grow(sample: np.ndarray, seed: int) -> Tree:
    """Split between two random vectors at the median, until leaves are small or hold one value."""
    rng = np.random.default_rng(seed)
    planes, cuts, children, leaves = [], [], [], 0
    open_nodes = [(np.arange(len(sample)), -1, 0)]
    while open_nodes:
        rows, parent, side = open_nodes.pop()
        child = None
        if len(rows) > LEAF_ROWS:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            reach = sample[rows] @ (a - b)
            cut = np.median(reach)
            right = reach > cut
            if right.any():
                child = len(cuts)
                planes.append((a - b) / np.linalg.norm(a - b))
                cuts.append(cut / np.linalg.norm(a - b))
                children.append([0, 0])
                open_nodes += [(rows[~right], child, 0), (rows[right], child, 1)]
        if child is None:
            child, leaves = ~leaves, leaves + 1
        if parent >= 0:
            children[parent][side] = child
    width = sample.shape[1]
    return Tree(np.array(planes).reshape(-1, width), np.array(cuts), np.array(children, np.int64).reshape(-1, 2), leaves)


def opened_leaves(forest: list[Tree], sizes: list[np.ndarray], query: np.ndarray, enough: float) -> list[np.ndarray]:
    """For each tree which leaves the query opens, nearest first over all trees."""
    side = [t.planes @ query - t.cuts for t in forest]
    opened = [np.zeros(t.leaves, bool) for t in forest]
    queue = [(0.0, i, 0 if len(t.cuts) else -1) for i, t in enumerate(forest)]
    held = 0.0
    while queue and held < enough:
        far, i, node = heapq.heappop(queue)
        if node < 0:
            opened[i][~node] = True
            held += sizes[i][~node]
            continue
        right = side[i][node]
        heapq.heappush(queue, (max(far, -right), i, int(forest[i].children[node, 1])))
        heapq.heappush(queue, (max(far, right), i, int(forest[i].children[node, 0])))
    return opened


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null, not all zero, and has finite components only."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return vectors.where(F.forall(column, finite) & F.exists(column, lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = SEARCH_SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query, itself left out.

    Both tables have vec_id and embedding. Scores are Euclidean distances in double
    precision; ties go to the smaller vec_id. Rows that :func:`usable` drops take no
    part, nor do vectors of another length than most have (of equally frequent lengths, the smallest).
    With fewer than ``k`` candidates all are returned; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    good = usable(vectors).select(F.col("vec_id").cast("long"), "embedding")
    usual = good.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = usual["width"] if usual else 0
    good = good.where(F.size("embedding") == width)
    drawn = good.select("embedding", F.xxhash64("embedding").alias("key")).orderBy("key").limit(SAMPLE_ROWS).collect()
    sample = np.unique(np.array([r["embedding"] for r in drawn], np.float64).reshape(-1, max(width, 1)), axis=0)
    forest = [grow(sample, seed) for seed in range(TREES)]

    @F.arrow_udf("array<int>")
    def leaves(rows: pa.Array) -> pa.Array:
        x = _matrix(rows)
        return pa.array(np.stack([t.leaf_of(x) for t in forest], axis=1).tolist(), pa.list_(pa.int32()))

    index = stage_table(spark, good.select("vec_id", "embedding", leaves("embedding").alias("leaves")), "vector-index")
    # One row for each leaf. Equal vectors count once, so a common vector does not end a search early.
    filled = (
        index.select(F.posexplode("leaves").alias("tree", "leaf"), F.xxhash64("embedding").alias("key"))
        .groupBy("tree", "leaf").agg(F.approx_count_distinct("key").alias("n")).collect()
    )
    sizes = [np.zeros(t.leaves) for t in forest]
    for r in filled:
        sizes[r["tree"]][r["leaf"]] = r["n"]
    enough = share * sizes[0].sum()
    leaf_base = np.cumsum([0, *(t.leaves for t in forest)])

    def pack(of_query: bool, most: int):
        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for a in range(0, len(whole), most):
                    batch = whole.slice(a, most)
                    x = _matrix(batch.column(1))
                    if of_query:
                        extra = np.packbits([np.concatenate(opened_leaves(forest, sizes, q, enough)) for q in x], axis=1)
                    else:
                        extra = np.array(batch.column(2).to_pylist(), np.int32)
                    ids = batch.column(0).to_numpy()
                    yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in (ids, x, extra)], names=["ids", "x", "extra"])

        return packed

    blocks = "ids binary, x binary, extra binary"
    asked = usable(queries).where(F.size("embedding") == width).select(F.col("vec_id").cast("long"), "embedding")
    query_blocks = stage_table(spark, asked.coalesce(max(1, asked.rdd.getNumPartitions() // 8)).mapInArrow(pack(True, _BLOCK_QUERIES), blocks), "query-blocks")
    row_blocks = index.mapInArrow(pack(False, _BLOCK_ROWS), blocks)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q, q_open, ids, x, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, q_ids = np.frombuffer(ids, np.int64), np.frombuffer(q_ids, np.int64)
                x, q = np.frombuffer(x).reshape(len(ids), -1), np.frombuffer(q).reshape(len(q_ids), -1)
                own = np.frombuffer(own, np.int32).reshape(len(ids), -1) + leaf_base[:-1]
                opened = np.unpackbits(np.frombuffer(q_open, np.uint8).reshape(len(q_ids), -1), axis=1).astype(bool)
                yield _best(ids, x, own, q_ids, q, opened, k)

    found = query_blocks.toDF("q_ids", "q", "q_open").crossJoin(row_blocks).mapInArrow(rank, "query_id long, vec_id long, score double")
    place = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(ids, x, own, q_ids, q, opened, k: int) -> pa.RecordBatch:
    """The ``k`` nearest rows of one block for each query of another.

    A query is compared only with the rows in leaves that it has opened.
    """
    from_zero = (x**2).sum(axis=1)
    out: list[list[np.ndarray]] = [[], [], []]
    for i, q_id in enumerate(q_ids):
        candidates = np.flatnonzero(opened[i][own].any(axis=1) & (ids != q_id))
        if len(candidates) > k:
            rough = from_zero[candidates] - 2 * x[candidates] @ q[i]  # squared distance less that of the query from 0
            limit = np.partition(rough, k - 1)[k - 1]
            candidates = candidates[rough <= limit + 1e-9 * (1 + abs(limit))]
        distance = np.sqrt(((x[candidates] - q[i]) ** 2).sum(axis=1))
        order = np.lexsort((ids[candidates], distance))[:k]
        for column, values in zip(out, (np.full(len(order), q_id), ids[candidates][order], distance[order]), strict=True):
            column.append(values)
    columns = [np.concatenate(c) if c else np.zeros(0, t) for c, t in zip(out, (np.int64, np.int64, float), strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])
