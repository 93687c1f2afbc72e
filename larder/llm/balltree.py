"""Exact top-k search by inner product with a ball tree per shard.

A ball tree splits a shard's vectors into nested balls. No vector in a ball
has a larger inner product with a query than the centre's plus the radius
times the query's length, so a ball whose bound is below the query's current
k-th score is skipped. Each query visits the ball with the higher bound
first. The first shard is searched before the others, and its k-th scores
are the limits that all others start with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from larder.llm.words import parts_for, stored

_LEAF = 256
_FOUND = "query_id bigint, vec_id bigint, score bigint"


class BallTree:
    """Integer vectors in nested balls; scores are exact while below 2**53."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> tuple:
        points = self.vectors[rows]
        centre = points.mean(axis=0)
        away = np.linalg.norm(points - centre, axis=1)
        ball = centre, float(away.max()) * (1 + 1e-9) + 1e-6, int(self.ids[rows].min())
        if len(rows) <= _LEAF or away.max() == 0:
            return *ball, rows, None, None
        one = points[away.argmax()]
        other = points[np.linalg.norm(points - one, axis=1).argmax()]
        order = np.argsort(points @ (other - one), kind="stable")
        half = len(rows) // 2
        return *ball, None, self._build(rows[order[:half]]), self._build(rows[order[half:]])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, limits: np.ndarray) -> tuple:
        """(scores, ids) of the k best rows of every query, best first.

        Missing places hold -inf. A row with the query's own id is no match,
        and rows scoring below the query's limit need not be found.
        """
        scores = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        lengths = np.linalg.norm(queries, axis=1)
        limits = limits.astype(float)

        def bound(node: tuple, active: np.ndarray) -> np.ndarray:
            best = queries[active] @ node[0]
            return best + lengths[active] * node[1] + np.abs(best) * 1e-9

        def visit(node: tuple, active: np.ndarray) -> None:
            best = bound(node, active)
            kth = np.maximum(scores[active, -1], limits[active])
            tie_wins = (scores[active, -1] < kth) | (node[2] < ids[active, -1])
            active = active[(best >= kth) & ((np.floor(best) > kth) | tie_wins)]
            if not len(active):
                return
            if node[3] is None:
                left_first = bound(node[4], active) >= bound(node[5], active)
                for group, order in ((active[left_first], (4, 5)), (active[~left_first], (5, 4))):
                    for child in order:
                        if len(group):
                            visit(node[child], group)
                return
            for start in range(0, len(node[3]), 4 * _LEAF):
                rows = node[3][start:start + 4 * _LEAF]
                found = queries[active] @ self.vectors[rows].T
                found[query_ids[active, None] == self.ids[rows][None]] = -np.inf
                all_scores = np.hstack([scores[active], found])
                all_ids = np.hstack([ids[active], np.broadcast_to(self.ids[rows], found.shape)])
                order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                scores[active] = np.take_along_axis(all_scores, order, 1)
                ids[active] = np.take_along_axis(all_ids, order, 1)

        visit(self.root, np.arange(len(queries)))
        return scores, ids


def usable(vector: Column) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros, which add nothing to a product."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    out[np.arange(width)[None] < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _search(k: int):
    def run(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        widest = max(max((len(v) for v in t.column("vector")), default=0) for t in (shard, block))
        tree = BallTree(shard.column("id").to_numpy(), _matrix(shard.column("vector"), widest))
        queries = block.column("id").to_numpy()
        limits = block.column("limit").to_numpy()
        scores, ids = tree.search(queries, _matrix(block.column("vector"), widest), k, limits)
        found = np.isfinite(scores)
        return pa.table({"query_id": np.repeat(queries, found.sum(axis=1)), "vec_id": ids[found],
                         "score": scores[found].astype(np.int64)})

    return run


def top_by_product(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 8192,
                   query_rows: int = 1024) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for every query.

    Both tables have the columns id (bigint) and vector (array of whole
    numbers as double). Returns query_id, rank from 1, vec_id and score; ties
    go to the smaller id, and rows with the query's own id do not count. Rows
    with a null id take no part. Of several queries with one id, the one
    whose vector is smallest, component by component, is answered; repeated
    ``vectors`` each count. Queries and vectors meet in blocks, so memory does
    not grow with either table.
    """
    vectors = stored(vectors.filter("id is not null").select("id", "vector"), "vectors")
    queries = stored(queries.filter("id is not null").groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    shards, blocks = parts_for(vectors.count(), shard_rows), parts_for(queries.count(), query_rows)
    sharded = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    blocked = queries.withColumn("block", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(blocks)).cast("int"))

    def search(first: int, stop: int, asked: DataFrame) -> DataFrame:
        rows = (sharded.filter(F.col("shard").between(first, stop - 1))
                       .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
        asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(stop - 1))))
        return rows.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(_search(k), _FOUND)

    lowest = F.lit(float("-inf"))
    found = stored(search(0, 1, blocked.withColumn("limit", lowest)), "nearest")
    if shards > 1:
        kth = found.groupBy("query_id").agg(F.min("score").cast("double").alias("limit"), F.count("*").alias("n"))
        limited = (blocked.join(kth.filter(F.col("n") == k), F.col("id") == F.col("query_id"), "left")
                          .select("id", "vector", "block", F.coalesce("limit", lowest).alias("limit")))
        found = found.unionByName(search(1, shards, limited))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))
