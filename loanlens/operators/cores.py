"""Core numbers of members linked through shared groups, without listing the pairs of a large group.

The core number is the largest k for which a member belongs to a set where everyone has k partners
within the set.  Every member starts without a bound.  In each round it takes the largest k for which k of its
partners still have a value of k or more; the values only fall, and where they stop they are the core numbers.
The first round gives the number of partners.

Partners in groups of up to ``WIDE`` members are kept as links, so a membership adds fewer than ``WIDE`` of them.
Members of wider groups are counted by value instead, once for each combination of wide groups that
occurs, and partners who meet in a wide group have no link of their own.  So everyone counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.skew import heavy_keys, spread_left_join
from loanlens.session import checkpoint_root

#: Groups with more members than this are counted by value instead of being linked pair by pair.
WIDE = 64
_UNBOUNDED = 2**62
_NO_VALUES = "cast(array() as array<struct<v: bigint, n: bigint>>)"

#: From the partners' values (``v``, held by ``n`` of them; the member itself is among them) to the member's next value.
_NEXT_VALUE = """
aggregate(
  sort_array(concat(near, far), false),
  named_struct('seen', 0L, 'best', 0L),
  (a, x) -> named_struct('seen', a.seen + x.n, 'best', greatest(a.best, least(x.v, a.seen + x.n - 1))),
  a -> least(a.best, value))
"""


def _counted(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Per key an array of its values and how many hold each."""
    counts = rows.groupBy(key, "v").agg(F.sum("n").alias("n"))
    return counts.groupBy(key).agg(F.collect_list(F.struct("v", "n")).alias(name))


def core_numbers(memberships: DataFrame, member: str, group: str, wide: int = WIDE) -> DataFrame:
    """One row per distinct member: ``partners`` and ``core_number``, both 0 for a member without partners.

    Repeated memberships count once, and so do partners who share several groups; rows
    without a member or a group are ignored.
    """
    checkpoint_root(memberships.sparkSession)
    everyone = memberships.select(F.col(member).alias("m"), F.col(group).alias("g")).where("m is not null")
    sizes = everyone.distinct().groupBy("g").agg(F.count(F.lit(1)).alias("size")).where("g is not null and size > 1")
    links = spread_left_join(everyone.distinct(), sizes, "g", "m", heavy_keys(everyone, "g")).where("size > 1")
    links = links.checkpoint()

    # ``halls``: the wide groups of a member, as one value.
    halls = links.where(F.col("size") > wide).groupBy("m").agg(F.sort_array(F.collect_list("g")).alias("halls"))
    members = links.select("m").distinct().join(halls, "m", "left").checkpoint()
    small = links.where(F.col("size") <= wide).join(members, "m").select("g", "m", "halls")
    other = small.select("g", F.col("m").alias("partner"), F.col("halls").alias("partner_halls"))
    apart = ~F.coalesce(F.arrays_overlap("halls", "partner_halls"), F.lit(False))
    near = small.join(other, "g").where((F.col("m") != F.col("partner")) & apart).select("m", "partner").distinct()
    near = near.checkpoint()
    combinations = members.where("halls is not null").select("halls").distinct()
    by_hall = combinations.select("halls", F.explode("halls").alias("g"))
    meeting = by_hall.join(by_hall.withColumnRenamed("halls", "others"), "g").select("halls", "others").distinct().checkpoint()

    busy_halls = heavy_keys(members, "halls").checkpoint()
    values = members.withColumn("value", F.lit(_UNBOUNDED)).checkpoint()
    partners = None
    while True:
        seen = near.join(values.select(F.col("m").alias("partner"), F.col("value").alias("v")), "partner")
        near_values = _counted(seen.withColumn("n", F.lit(1)), "m", "near")
        in_halls = values.where("halls is not null").groupBy(F.col("halls").alias("others"), F.col("value").alias("v"))
        far_values = _counted(meeting.join(in_halls.agg(F.count(F.lit(1)).alias("n")), "others"), "halls", "far")
        itself = F.array(F.struct(F.col("value").alias("v"), F.lit(1).cast("long").alias("n")))
        after = (
            spread_left_join(values.join(near_values, "m", "left"), far_values, "halls", "m", busy_halls)
            .withColumn("near", F.coalesce("near", F.expr(_NO_VALUES)))
            .withColumn("far", F.coalesce("far", itself))
            .select("m", "halls", F.expr(_NEXT_VALUE).alias("value"), (F.expr(_NEXT_VALUE) < F.col("value")).alias("fell"))
            .checkpoint()
        )
        values = after.drop("fell")
        if partners is None:
            partners = values.select("m", F.col("value").alias("partners"))
        elif after.where("fell").isEmpty():
            break
    return (
        everyone.select("m").distinct()
        .join(partners, "m", "left")
        .join(values.select("m", "value"), "m", "left")
        .select(
            F.col("m").alias(member),
            F.coalesce("partners", F.lit(0)).cast("long").alias("partners"),
            F.coalesce("value", F.lit(0)).cast("long").alias("core_number"),
        )
    )
