"""Periods of days, both ends included: joining those that touch, and finding where two sets overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days in one bucket of the overlap join.
BUCKET_DAYS = 366


def merged_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, from_day, to_day``: the periods of each key, joined where they overlap or follow each other without a gap."""
    in_order = Window.partitionBy(*keys).orderBy("from_day", "to_day")
    reached = F.max("to_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("from_day") > F.date_add(reached, 1), F.lit(True))
    numbered = periods.select(*keys, "from_day", "to_day", starts.cast("int").alias("starts"))
    numbered = numbered.withColumn("nth", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy(*keys, "nth").agg(F.min("from_day").alias("from_day"), F.max("to_day").alias("to_day"))
    return joined.drop("nth")


def _bucket(day: Column | str) -> Column:
    return F.floor(F.unix_date(day) / BUCKET_DAYS)


def overlapping(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Each pair of periods of one key that share a day, once, with the days they share as ``from_day, to_day``.

    Other columns of both sides stay.  Periods are dealt into buckets of time and meet in those that both
    reach; the pair counts in the bucket where its shared days begin.  So a key with many periods is no single group, and
    periods far apart never meet.
    """
    sides = [
        side.withColumn("bucket", F.explode(F.sequence(_bucket("from_day"), _bucket("to_day"))))
        .withColumnsRenamed({"from_day": f"{name}_from", "to_day": f"{name}_to"})
        for name, side in (("_left", left.where("from_day <= to_day")), ("_right", right.where("from_day <= to_day")))
    ]
    first, last = F.greatest("_left_from", "_right_from"), F.least("_left_to", "_right_to")
    return (
        sides[0]
        .join(sides[1], [key, "bucket"])
        .where((first <= last) & (_bucket(first) == F.col("bucket")))
        .withColumn("from_day", first)
        .withColumn("to_day", last)
        .drop("bucket", "_left_from", "_left_to", "_right_from", "_right_to")
    )
