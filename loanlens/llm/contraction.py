"""Sums over every subtree of a forest, by parallel tree contraction.

Each round first compresses: a chain of nodes with a single child is folded into the
node below it by pointer doubling, so a chain of any length takes a logarithmic number of
joins.  Then it rakes: leaves give their sums to their parents and go.  What is left
at least halves each round.  A last pass re-expands the rounds, newest first, to recover the
sums of the folded nodes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import materialise


def _plus(a: Column | str, b: Column | str) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def _folded_chains(shaped: DataFrame, values: Sequence[str]) -> DataFrame:
    """``id, parent, to, steps`` and sums for each node with one child: ``to`` is the first node below that is unlike it."""
    single = shaped.where("children = 1")
    below = single.select(F.col("id").alias("child"), F.lit(True).alias("more"))
    chains = materialise(
        single.join(below, "child", "left").select(
            "id", "parent", F.col("child").alias("to"), F.lit(1).alias("steps"), *values, F.coalesce("more", F.lit(False)).alias("more")
        ),
        "chains",
    )
    # A node with more to go has come exactly as far as every other such node, so no two meet at one ``to``.
    while not chains.where("more").isEmpty():
        ahead = chains.select(
            F.col("id").alias("to"), F.col("to").alias("_to"), F.col("steps").alias("_steps"), F.col("more").alias("_more"),
            *(F.col(v).alias(f"_{v}") for v in values),
        )
        jumped = chains.where("more").join(ahead, "to").select(
            "id", "parent", F.col("_to").alias("to"), (F.col("steps") + F.col("_steps")).alias("steps"),
            *((F.col(v) + F.col(f"_{v}")).alias(v) for v in values), F.col("_more").alias("more"),
        )
        chains = materialise(chains.where("not more").unionByName(jumped), "chains")
    return chains.drop("more")


def subtree_sums(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``id`` and, under the names of ``values``, their sums over the node and all below it.

    ``tree`` holds ``id`` (unique, not null), ``parent`` (null for a root) and the long columns ``values``, in which
    null counts as 0.  An empty tree gives no rows.
    """
    active = tree.select("id", "parent", *(F.coalesce(v, F.lit(0)).cast("long").alias(v) for v in values))
    rounds: list[tuple[DataFrame, DataFrame]] = []
    while True:
        families = active.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
            F.count(F.lit(1)).alias("children"), F.max("id").alias("child")
        )
        shaped = materialise(active.join(families, "id", "left"), "tree")
        chains = _folded_chains(shaped, values)
        rounds.append((shaped.where("children is null").select("id", *values), chains))
        if shaped.where("children > 1").isEmpty():
            break
        # The top of a chain has come the farthest; the node under the chain takes its place below its parent.
        tops = chains.groupBy(F.col("to").alias("id")).agg(
            F.max_by(F.struct(F.struct("parent").alias("above"), *values), "steps").alias("top")
        )
        rest = shaped.where("children is null or children > 1").join(tops, "id", "left")
        rest = rest.withColumn("parent", F.when(F.col("top").isNull(), F.col("parent")).otherwise(F.col("top.above.parent")))
        given = rest.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
            *(F.sum(_plus(f"top.{v}", F.when(F.col("children").isNull(), F.col(v)))).alias(f"_{v}") for v in values)
        )
        active = rest.where("children > 1").join(given, "id", "left").select(
            "id", "parent", *(_plus(v, f"_{v}").alias(v) for v in values)
        )
    sums: list[DataFrame] = []
    for leaves, chains in reversed(rounds):
        sums.append(leaves)
        ends = reduce(DataFrame.unionByName, sums).select(F.col("id").alias("to"), *(F.col(v).alias(f"_{v}") for v in values))
        folded = chains.join(ends, "to").select("id", *((F.col(v) + F.col(f"_{v}")).alias(v) for v in values))
        sums.append(materialise(folded, "subtree-sums"))
    return reduce(DataFrame.unionByName, sums)
