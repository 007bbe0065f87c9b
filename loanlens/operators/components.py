"""Connected components of a bipartite membership graph (members linked through shared groups).

Labels start as each member's own id.  Every round is a pointer jump (a member
adopts the label of its label's owner), which shortens long chains, and then a
step to the smallest label seen through any shared group (min-label
propagation).  The labels are checkpointed each round so the lineage, and any
recomputation after a lost executor, stays one round deep.  Members of groups
with a single member never enter the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.skew import heavy_keys, spread_left_join
from loanlens.session import checkpoint_root


def component_labels(
    memberships: DataFrame, member: str, group: str, max_rounds: int | None = None
) -> DataFrame:
    """One row per distinct member: ``member, component`` (the smallest member id in its component).

    Labels only ever decrease, so the loop ends after at most as many rounds
    as the longest path in any component; ``max_rounds`` optionally stops a
    job earlier with an error instead of a partial answer.
    """
    spark = memberships.sparkSession
    checkpoint_root(spark)
    edges = memberships.select(F.col(member).alias("m"), F.col(group).alias("g")).distinct()
    shared_groups = (
        edges.groupBy("g").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1).select("g")
    )
    links = edges.join(shared_groups, "g").checkpoint(eager=True)
    heavy_groups = heavy_keys(links, "g").checkpoint(eager=True)
    labels = links.select("m").distinct().withColumn("label", F.col("m")).checkpoint(eager=True)

    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        rounds += 1
        # Many members of a large component share a label, so this join splits such labels.
        owners = labels.where("label < m").select(F.col("m").alias("label"), F.col("label").alias("next"))
        jumped = spread_left_join(labels, owners, "label", "m", heavy_keys(labels, "label")).select(
            "m", F.coalesce("next", "label").alias("label")
        )
        group_min = links.join(jumped, "m").groupBy("g").agg(F.min("label").alias("gl"))
        proposed = spread_left_join(links, group_min, "g", "m", heavy_groups).groupBy("m").agg(F.min("gl").alias("pl"))
        stepped = jumped.join(proposed, "m", "left").select(
            "m", F.least("label", F.coalesce("pl", "label")).alias("label")
        )
        stepped = stepped.checkpoint(eager=True)
        changed = stepped.join(labels.withColumnRenamed("label", "old"), "m").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = stepped
        if changed == 0:
            break

    everyone = edges.select("m").distinct()
    return everyone.join(labels, "m", "left").select(
        F.col("m").alias(member), F.coalesce("label", "m").alias("component")
    )
