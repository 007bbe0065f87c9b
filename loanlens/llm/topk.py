"""Exact top-k inner-product search: a ball tree per shard, searched by branch and bound.

Vectors are dealt into shards of bounded size, queries into blocks of bounded
size, and every block meets every shard in a task of its own.  There a ball tree
bounds the inner product a query can reach inside a node; the nodes are visited in order
of that bound, and left out once the bound is below the query's current k-th
score.  The first shard is searched first, and the k-th scores found there are shared with
the search of all others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loanlens.llm.common import materialise

#: Most vectors and queries in one task.  Each query block meets each shard, so large ones save copies; both fit a few hundred MB.
SHARD_ROWS = 1 << 16
BLOCK_ROWS = 1 << 15
#: Vectors that are worth a shard of their own while tasks are free.
SPARE_ROWS = 8192
LEAF_ROWS = 256
_LOWEST = np.iinfo(np.int64).min


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or has null or non-finite components."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(wide, lambda x: F.floor(x * scale)))


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple[Node, Node] | None = None


def build(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """A ball over ``rows``, halved along its widest component down to leaves."""
    own = vectors[rows]
    centre = own.mean(axis=0)
    node = Node(rows, centre, float(np.sqrt(((own - centre) ** 2).sum(axis=1).max())))
    spread = np.ptp(own, axis=0) if own.shape[1] else np.zeros(1)
    if len(rows) > LEAF_ROWS and spread.max() > 0:
        half = len(rows) // 2
        order = np.argpartition(own[:, spread.argmax()], half)
        node.children = build(vectors, rows[order[:half]]), build(vectors, rows[order[half:]])
    return node


class Search:
    """The best ``k`` rows for every query; ``floor`` holds k-th scores known from elsewhere."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int):
        # Doubles are exact, and fast, up to 2**53; longer products stay integers.
        largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
        kind = np.float64 if largest < 2**53 else np.int64
        self.vectors, self.queries = vectors.astype(kind), queries.astype(kind)
        self.ids, self.own, self.k = ids, own, k
        self.norms = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        self.kth = floor.copy()
        self.scores = np.full((len(queries), k), _LOWEST)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(self, node: Node, who: np.ndarray) -> np.ndarray:
        """The most a query can score inside the node, with room for rounding."""
        reach = self.norms[who] * node.radius
        middle = self.queries[who].astype(float) @ node.centre
        return middle + reach + 1e-9 * (np.abs(middle) + reach) + 1e-6

    def visit(self, node: Node, who: np.ndarray) -> None:
        if node.children is None:
            return self.score(node.rows, who)
        left, right = node.children
        bounds = {id(child): self.bound(child, who) for child in node.children}
        left_first = bounds[id(left)] >= bounds[id(right)]
        for child, mine in ((left, left_first), (right, ~left_first), (right, left_first), (left, ~left_first)):
            still = mine & (bounds[id(child)] >= self.kth[who])
            if still.any():
                self.visit(child, who[still])

    def score(self, rows: np.ndarray, who: np.ndarray) -> None:
        scores = (self.queries[who] @ self.vectors[rows].T).astype(np.int64)
        ids = np.broadcast_to(self.ids[rows], scores.shape)
        other = ids != self.own[who, None]
        better = ((scores >= self.kth[who, None]) & other).any(axis=1)
        who, scores, ids, other = who[better], scores[better], ids[better], other[better]
        scores = np.hstack([self.scores[who], np.where(other, scores, _LOWEST)])
        ids = np.hstack([self.found[who], np.where(other, ids, np.iinfo(np.int64).max)])
        best = np.lexsort((ids, -scores.astype(float) if self.vectors.dtype == float else ~scores))[:, : self.k]
        self.scores[who] = np.take_along_axis(scores, best, axis=1)
        self.found[who] = np.take_along_axis(ids, best, axis=1)
        self.kth[who] = np.maximum(self.kth[who], self.scores[who, -1])


def _search_shards(candidates: DataFrame, queries: DataFrame, shards: Column, blocks: int, k: int) -> DataFrame:
    """(query_id, vec_id, score): the best k of every shard for every query."""
    at = ["size", "shard", "block"]
    rows = candidates.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        *at, "vec_id", "vector", F.lit(None).cast("long").alias("floor"), F.lit(False).alias("asks")
    )
    asked = queries.withColumn("shard", F.explode(shards)).select(
        *at, "vec_id", "vector", "floor", F.lit(True).alias("asks")
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy(bool)
        out = {"query_id": [], "vec_id": [], "score": []}
        if asks.any() and not asks.all():
            vectors = np.stack(group["vector"].to_numpy()).astype(np.int64)
            ids = group["vec_id"].to_numpy(np.int64)
            floor = group["floor"][asks].astype("Int64").fillna(_LOWEST).to_numpy(np.int64)
            job = Search(vectors[~asks], ids[~asks], vectors[asks], ids[asks], floor, k)
            job.visit(build(vectors[~asks].astype(float), np.arange((~asks).sum())), np.arange(asks.sum()))
            query, nth = np.nonzero(job.scores > _LOWEST)
            out = {"query_id": ids[asks][query], "vec_id": job.found[query, nth], "score": job.scores[query, nth]}
        return pd.DataFrame(out, dtype="int64")

    return rows.union(asked).groupBy(*at).applyInPandas(search, "query_id long, vec_id long, score long")


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of highest integer inner product for every query row, its own id left out.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id, and a
    query with fewer candidates gets all of them.  Components are scaled and
    rounded by :func:`quantised`.  Rows without an id, and vectors without a value
    there, take no part; vectors of different lengths do not meet.  A repeated
    candidate row counts each time; of several vectors under one query id the smallest is asked.
    Ids must be whole numbers; others raise an error.
    """
    if not isinstance(vectors.schema[vec_id].dataType, IntegralType):
        raise TypeError(f"{vec_id} must hold whole numbers; number the vectors first and join their ids to the result")
    rows = (
        vectors.select(F.col(vec_id).alias("vec_id"), quantised(F.col(vector)).alias("vector"), is_query.alias("asks"))
        .where("vec_id is not null and vector is not null")
        .withColumn("size", F.size("vector"))
    )
    rows = materialise(rows, "quantised")
    count = rows.count()
    spare = min(-(-count // SPARE_ROWS), vectors.sparkSession.sparkContext.defaultParallelism)
    shards = max(-(-count // SHARD_ROWS), spare, 1)
    asked = rows.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = materialise(asked.withColumn("size", F.size("vector")), "queries")
    blocks = -(-asked.count() // BLOCK_ROWS) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    candidates = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))

    nothing = F.lit(None).cast("long")
    first = materialise(
        _search_shards(candidates.where("shard = 0"), asked.withColumn("floor", nothing), F.array(F.lit(0)), blocks, k),
        "first-shard",
    )
    floors = (
        first.groupBy("query_id")
        .agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"))
        .withColumnRenamed("query_id", "vec_id")
    )
    found = first
    if shards > 1:
        others = F.sequence(F.lit(1), F.lit(shards - 1))
        found = found.union(
            _search_shards(candidates.where("shard > 0"), asked.join(floors, "vec_id", "left"), others, blocks, k)
        )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
