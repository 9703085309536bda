"""Approximate nearest neighbours by inner product, with few verified candidates.

Vectors are projected on a few random directions. Such projections are stable: the squared
distance of two projections divided by the true one follows a chi-square distribution. Each
block of vectors keeps its projections in a kd-tree. A query visits leaves by their distance
in the projection, computes the true inner products of what it finds, and stops when the
chi-square test says that a nearer vector would have shown up by now with the wanted
probability.

Inner products are turned into distances by one extra coordinate that gives all vectors of
a block the same length, so vectors need not be normalised.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTED = 8
LEAF = 64
#: Vectors in a block, and queries that meet a block at once.
BLOCK_ROWS, QUERY_ROWS = 20_000, 5_000


def chi_square(x: np.ndarray | float, freedom: int = PROJECTED) -> np.ndarray | float:
    """Distribution function of the chi-square distribution for an even number of degrees."""
    half = np.asarray(x) / 2
    return 1 - np.exp(-half) * sum(half**k / math.factorial(k) for k in range(freedom // 2))


def test_value(recall: float) -> float:
    """The ratio of squared distances at which the stopping test holds."""
    low, high = 0.0, 200.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < recall else (low, middle)
    return high


class ProjectedTree:
    """A kd-tree over projections: leaves of row numbers with their bounding boxes."""

    def __init__(self, points: np.ndarray) -> None:
        self.leaves, waiting = [], [np.arange(len(points))]
        while waiting:
            rows = waiting.pop()
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                continue
            axis = int(np.ptp(points[rows], axis=0).argmax())
            order = rows[np.argpartition(points[rows, axis], len(rows) // 2)]
            waiting += [order[: len(rows) // 2], order[len(rows) // 2 :]]
        self.low = np.array([points[r].min(0) for r in self.leaves])
        self.high = np.array([points[r].max(0) for r in self.leaves])

    def distances(self, query: np.ndarray) -> np.ndarray:
        """Squared distance from a query to the box of each leaf."""
        return (np.maximum(0, np.maximum(self.low - query, query - self.high)) ** 2).sum(1)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float) -> list[tuple[int, int, float]]:
    """The best ``k`` of one block for each query: query id, vector id and inner product."""
    squares = (vectors**2).sum(1)
    longest = squares.max()
    lifted = np.hstack([vectors, np.sqrt(np.maximum(0, longest - squares))[:, None]])
    turn = np.random.default_rng(3).normal(size=(lifted.shape[1], PROJECTED))
    tree, stop = ProjectedTree(lifted @ turn), test_value(recall)
    out = []
    for query_id, query, point in zip(query_ids, queries, queries @ turn[:-1], strict=True):
        near = tree.distances(point)
        order = np.argsort(near, kind="stable")
        found, scores, at, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
        while at < len(order):
            if len(found) >= k:
                worst = longest + query @ query - 2 * scores[k - 1]
                if near[order[at]] > stop * max(worst, 1e-12):
                    break
            rows = np.concatenate([tree.leaves[i] for i in order[at : at + step]])
            rows = rows[ids[rows] != query_id]
            found, scores = np.concatenate([found, rows]), np.concatenate([scores, np.einsum("ij,j->i", vectors[rows], query)])
            best = np.lexsort((ids[found], -scores))[:k]
            found, scores, at, step = found[best], scores[best], at + step, min(2 * step, 64)
        out += [(int(query_id), int(ids[i]), float(s)) for i, s in zip(found, scores, strict=True)]
    return out


def nearest(vectors: DataFrame, k: int = 20, every: int = 20, recall: float = 0.97, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Queries are the rows whose id is divisible by ``every``; candidates are all rows with
    another id. Columns: query_id, rank from 1, vec_id and score, the inner product of the
    original vectors in double precision. Ties go to the smaller id. Missing, empty and zero
    vectors, vectors with missing or non-finite components and rows without id take no part;
    of rows with equal id and vector one counts. All vectors must have one length. With fewer
    candidates all are returned; an empty table gives an empty result.

    Every block of queries meets every block of vectors, each pair in its own task.
    """
    values = F.col(vector_col).cast("array<double>")
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), values.alias("v")).where(F.col("id").isNotNull() & usable).distinct()
    n = rows.count()
    blocks, groups = -(-n // BLOCK_ROWS) or 1, -(-n // (every * QUERY_ROWS)) or 1
    deal = lambda parts: F.pmod(F.xxhash64("id", "v"), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    base = rows.select("id", "v", deal(blocks).alias("block"), each(groups).alias("group"))
    asked = rows.where(F.col("id") % every == 0).select("id", "v", each(blocks).alias("block"), deal(groups).alias("group"))

    def search(base: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(base) and len(asked):
            matrix = lambda t: t.column("v").combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            found = search_block(base.column("id").to_numpy(), matrix(base), asked.column("id").to_numpy(), matrix(asked), k, recall)
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    found = base.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
