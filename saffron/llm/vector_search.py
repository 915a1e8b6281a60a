"""Exact search for the vectors with the highest inner products.

Vectors are dealt into shards of bounded size.  Each shard builds a KD-tree
with median splits and tight bounding boxes.  A query visits the boxes in order
of the highest inner product that any point of the box could have, and stops
when no box can beat the k-th best found so far.  Shards' results are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16384
QUERY_ROWS = 4096
LEAF_ROWS = 256


class BoxTree:
    """A KD-tree over the rows of an integer matrix."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.largest = float(np.abs(points).max(initial=0))
        self.points, self.ids = points.astype(np.float64 if self.largest < 2**52 else np.int64), ids
        self.nodes: list[tuple[int, int, int, int]] = []  # first row, last row, left child, right child (0: leaf)
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self.order = np.arange(len(ids))
        self._grow(0, len(ids))
        self.points, self.ids = self.points[self.order], ids[self.order]
        self.low, self.high = np.array(self.low, np.float64), np.array(self.high, np.float64)

    def _grow(self, first: int, last: int) -> int:
        node, rows = len(self.nodes), self.points[self.order[first:last]]
        low, high = rows.min(0), rows.max(0)
        self.nodes.append((first, last, 0, 0))
        self.low.append(low)
        self.high.append(high)
        axis = int((high - low).argmax())
        if last - first > LEAF_ROWS and high[axis] > low[axis]:
            middle = (last - first) // 2
            self.order[first:last] = self.order[first:last][np.argpartition(rows[:, axis], middle)]
            self.nodes[node] = (first, last, self._grow(first, first + middle), self._grow(first + middle, last))
        return node

    def search(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The k best ``(-score, id)`` other than ``own``; equal scores go to smaller ids."""
        size = self.largest * float(np.abs(query).max(initial=0)) * len(query)
        kind = np.float64 if size < 2**52 else np.int64  # floating point sums are exact up to here, and faster
        slack = 0.0 if kind is np.float64 else size * 2.0**-48  # more than the rounding of a bound
        positive, negative = np.maximum(query, 0).astype(np.float64), np.minimum(query, 0).astype(np.float64)
        bound = lambda node: -(self.high[node] @ positive + self.low[node] @ negative) - slack
        query = query.astype(kind)
        best: list[tuple[int, int]] = []
        boxes = [(bound(0), 0)]
        while boxes:
            least, node = heapq.heappop(boxes)
            if len(best) == k and least > best[-1][0]:
                break
            first, last, left, right = self.nodes[node]
            if left:
                heapq.heappush(boxes, (bound(left), left))
                heapq.heappush(boxes, (bound(right), right))
                continue
            scores, ids = -(self.points[first:last].astype(kind, copy=False) @ query), self.ids[first:last]
            some = ids != own
            if slack and (np.abs(self.points[first:last][some].astype(np.float64) @ query.astype(np.float64)) > 2.0**62).any():
                raise OverflowError(f"an inner product with row {own} may pass 64 bits")
            if len(best) == k:
                some &= scores <= best[-1][0]
            some = np.flatnonzero(some)
            some = some[np.lexsort((ids[some], scores[some]))[:k]]
            best = sorted(best + [(int(s), int(i)) for s, i in zip(scores[some], ids[some])])[:k]
        return best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return np.asarray(lists.flatten()).reshape(len(lists), -1)


def best_inner_products(vectors: DataFrame, queries: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``(query_id, rank, <key>, score)``: for each row for which ``queries`` holds, the k other rows with the highest inner products.

    ``vector`` is an array of integers.  Rows with a null key or vector, or a
    null component, take no part; vectors are compared with those of the same
    length.  Equal scores are ranked by smaller key.  An inner product beyond
    2^62 is an error.  Queries meet every shard
    in blocks, so a task holds one shard and one block, whatever the input.
    """
    usable = vectors.filter(F.col(key).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull())).select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"), queries.alias("asks"))
    total = usable.agg(F.count("*").alias("rows"), F.count_if("asks").alias("asks")).first()
    shards, blocks = -(-total.rows // SHARD_ROWS) or 1, -(-total.asks // QUERY_ROWS) or 1
    spread = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = ["width", "shard", "block"]
    points = usable.select("id", "vector", F.size("vector").alias("width"), spread(shards, 1).alias("shard"), each(blocks).alias("block"))
    asked = usable.filter("asks").select("id", "vector", F.size("vector").alias("width"), each(shards).alias("shard"), spread(blocks, 2).alias("block"))

    def search(key_: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if shard.num_rows and block.num_rows:
            tree = BoxTree(_matrix(shard.column("vector")), np.asarray(shard.column("id")))
            for own, query in zip(block.column("id").to_pylist(), _matrix(block.column("vector"))):
                found += [(own, i, -score) for score, i in tree.search(query, own, k)]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

    found = points.groupBy(place).cogroup(asked.groupBy(place)).applyInArrow(search, "query_id bigint, id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
