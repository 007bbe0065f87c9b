"""Joining a large table to a lookup when a few keys hold much of the large table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy when it holds more than one in this many rows, so there are fewer heavy keys than this.
HEAVY_SHARE = 1000
#: Parts that the rows of a heavy key are dealt into.
PARTS = 64


def heavy_keys(rows: DataFrame, key: str) -> DataFrame:
    """The keys that hold more than one in ``HEAVY_SHARE`` of all rows."""
    limit = rows.count() / HEAVY_SHARE
    return rows.groupBy(key).count().where((F.col("count") > limit) & F.col(key).isNotNull()).select(key)


def spread_left_join(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, heavy: DataFrame) -> DataFrame:
    """``rows`` left-joined to ``lookup``, the rows of each heavy key dealt into parts by ``spread_by``.

    The lookup's rows of heavy keys are repeated for each part, all others
    stay single.  ``heavy`` comes from :func:`heavy_keys` and is small by definition.
    """
    marked = F.broadcast(heavy.select(key, F.lit(PARTS).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    left = rows.join(marked, key, "left").withColumn("_part", F.pmod(F.hash(spread_by), parts)).drop("_parts")
    right = lookup.join(marked, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return left.join(right.drop("_parts"), [key, "_part"], "left").drop("_part")
