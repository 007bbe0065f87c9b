import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm import topk

SCHEMA = "vec_id long, embedding array<float>, score long"


def _expected(rows, k=5):
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in sorted({(i, tuple(v)) for i, v in whole if i % 50 == 0}):
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q and len(a) == len(b))
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def _rows(n, seed=0, size=12):
    rng = np.random.default_rng(seed)
    return [(i, (rng.normal(size=size) * (1 + i % 3)).tolist(), 0) for i in range(n)]


@pytest.mark.parametrize("shard,leaf,block", [(8192, 256, 4096), (100, 8, 4)])
def test_equals_brute_force(spark, monkeypatch, shard, leaf, block):
    for name, value in (("SHARD_ROWS", shard), ("LEAF_ROWS", leaf), ("BLOCK_ROWS", block)):
        monkeypatch.setattr(topk, name, value)
    same = [(1000 + i, [0.5] * 12, 0) for i in range(300)]
    odd = [(2000, None, 0), (2050, [1.0, None] * 6, 0), (2100, [float("nan")] * 12, 0), (2150, [float("inf")] * 12, 0),
           (2200, [1.0, 2.0], 0), (2250, [3.0, -1.0], 0), (None, [9.0] * 12, 0), (2300, [0.0] * 12, 0), (7, [2.0] * 12, 0)]
    rows = _rows(600) + same + odd
    got = topk.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == _expected(rows)


def test_large_components_stay_exact(spark):
    rows = [(i, [float(2**20 + i), float(2**21 - i * 3)], 0) for i in range(0, 200)]
    got = topk.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == _expected(rows)


def test_the_tree_leaves_nodes_out():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(16, 8)) * 100
    vectors = np.floor(np.repeat(centres, 300, axis=0) + rng.normal(size=(4800, 8))).astype(np.int64)
    job = topk.Search(vectors, np.arange(4800), vectors[:1], np.array([0]), np.full(1, topk._LOWEST), 5)
    seen = []
    job.score = lambda rows, who, score=job.score: (seen.append(len(rows)), score(rows, who))
    job.visit(topk.build(vectors.astype(float), np.arange(4800)), np.arange(1))
    assert sum(seen) < 2400


def test_empty_table(spark):
    assert topk.top_k(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0).count() == 0
