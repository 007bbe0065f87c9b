"""Tree contraction and the prefix tree of conversations, against plain recursion."""

import hashlib
import random

import pytest

from loanlens.llm import jobs, prefix_tree
from loanlens.llm.contraction import subtree_sums

TURNS = "conv_id long, turn long, role string, text string, prefix string, depth int"


def chain(n):
    return [(i, i - 1 if i else None) for i in range(n)]


def bushy(n, seed):
    rng = random.Random(seed)
    return [(i, None if i < 2 else rng.randrange(max(0, i - rng.choice([1, 2, 50])), i)) for i in range(n)]


@pytest.mark.parametrize(
    "edges", [[], [(1, None)], chain(300), [(0, None), *((i, 0) for i in range(1, 200))], bushy(400, 1), bushy(400, 2)]
)
def test_sums_over_subtrees(spark, edges):
    rows = [(i, above, i * i, None if i % 3 else 1) for i, above in edges]
    totals = {i: [square, one or 0] for i, _, square, one in rows}
    for i, above in sorted(edges, reverse=True):
        if above is not None:
            totals[above] = [a + b for a, b in zip(totals[above], totals[i])]
    tree = spark.createDataFrame(rows, "id long, parent long, square long, one long")
    assert {r.id: [r.square, r.one] for r in subtree_sums(tree, ["square", "one"]).collect()} == totals


def turns(spark, rows):
    return spark.createDataFrame([(*r, "given", 1) for r in rows], TURNS)


def test_shared_openings(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "hi"), (1, 1, "bot", "hello"), (2, 0, "user", "hi"), (2, 1, "bot", "héllo"), (3, None, "user", "hi"),
            (4, 5, "user", "hi"), (4, 7, "bot", "hello"), (5, 1, None, None), (6, 1, "", "")]
    ids = spark.createDataFrame([(c,) for c in (1, 7, 7)], "conv_id long")
    got = jobs.shared_openings(turns(spark, rows), ids)
    digest = {r.conv_id: r.ends_sha256 for r in got.where("depth = 2").collect()}
    assert len(set(digest.values())) == 2
    assert sorted(tuple(r)[:-1] for r in got.na.fill(0).collect()) == [
        (1, 0, 0, 7, 2, 3, 3 * 2 + 1 * 5),
        (1, 1, 1, 4, 2, 2, 3 * 2 + 1 * 5),
        (1, 2, 1, 2, 0, 1, 5),
        (2, 2, 1, 1, 0, 1, 0),
        (5, 1, 1, 2, 0, 1, 0),
    ]


def test_no_conversations(spark):
    assert jobs.shared_openings(turns(spark, [])).count() == 0


def test_many_copies_of_one_conversation(spark):
    ids = range(0, 30_000, 3)
    copies = turns(spark, [(c, t, "user", "same") for c in ids for t in range(2)])
    prefixes = prefix_tree.prefixes(copies)
    (row,) = prefix_tree.endings_digest(prefixes).collect()
    assert row.prefix.depth == 2
    assert row.ends_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
