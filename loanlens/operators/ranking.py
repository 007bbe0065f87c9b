"""Global ranks without a single-partition window.

``RANK() OVER (ORDER BY x DESC)`` with no partition sends every row to one
task.  Here the rank of a value v is 1 + (number of rows whose value is
strictly greater), computed in one distributed plan:

1. a histogram of distinct values (partial aggregation collapses hot values,
   so a value shared by a third of all rows is one row after the map side);
2. value buckets that are a fixed, order-preserving function of the value:
   its bit length and its leading 12 bits.  There are at most 64 x 4096
   buckets whatever the data, so the per-bucket totals and their running
   offsets form a small table of bounded size, and a recomputed task after
   an executor loss puts every value in the same bucket;
3. a window per bucket over its distinct values adds the rows of greater
   values inside the bucket.  A bucket spans at most 1/2048 of its values'
   magnitude, which bounds the distinct values it can hold.

The ranked histogram is joined back by value (NULL-safe: NULL ranks after
every non-NULL value, all NULLs sharing one rank).  Ties share a rank and
leave a gap, as ``RANK`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANTISSA_BITS = 12
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def value_bucket(name: str) -> Column:
    """Order-preserving bucket of an integral column: bit length and leading bits, signed; NULL stays NULL."""
    magnitude = f"abs(CAST(`{name}` AS BIGINT))"
    bits = f"(CASE WHEN {magnitude} = 0 THEN 0 ELSE length(bin({magnitude})) END)"
    lead = f"shiftright({magnitude}, greatest({bits} - {MANTISSA_BITS}, 0))"
    unsigned = f"(CAST({bits} AS BIGINT) * {1 << MANTISSA_BITS} + {lead})"
    return F.expr(f"CASE WHEN `{name}` < 0 THEN -{unsigned} - 1 ELSE {unsigned} END")


def rank_descending(df: DataFrame, value: str, rank_name: str) -> DataFrame:
    """Add ``rank_name`` (INT): 1 + number of rows with a strictly greater integral ``value``."""
    return ranks_descending(df, {value: rank_name})


def ranks_descending(df: DataFrame, ranks: dict[str, str]) -> DataFrame:
    """Add one independent descending rank per integral column, ``{value column: rank column}``.

    All ranks share one pass: each input row yields one (column, value) pair
    per ranked column, so a single scan and a single partially aggregated
    shuffle build the histograms of every column, tagged by column; their
    bucket totals, offsets and windows then run as single stages partitioned
    by (column, bucket).
    """
    for value in ranks:
        if not isinstance(df.schema[value].dataType, _INTEGRAL):
            raise TypeError(f"ranks need integral columns, {value} is {df.schema[value].dataType}")
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("_c"), F.col(v).cast("long").alias("_v")) for i, v in enumerate(ranks)])
        ).alias("_p")
    ).select("_p._c", "_p._v")
    stacked = pairs.groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_rows"))
    stacked = stacked.withColumn("_bucket", F.coalesce(value_bucket("_v"), F.lit(-(1 << 62))))

    totals = stacked.groupBy("_c", "_bucket").agg(F.sum("_rows").alias("_bucket_rows"))
    higher = Window.partitionBy("_c").orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_c", "_bucket", F.coalesce(F.sum("_bucket_rows").over(higher), F.lit(0)).alias("_offset")
    )
    within = (
        Window.partitionBy("_c", "_bucket")
        .orderBy(F.col("_v").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = stacked.join(F.broadcast(offsets), ["_c", "_bucket"]).select(
        "_c",
        "_v",
        (F.lit(1) + F.col("_offset") + F.coalesce(F.sum("_rows").over(within), F.lit(0))).cast("int").alias("_rank"),
    )
    out = df
    for i, (value, rank_name) in enumerate(ranks.items()):
        one = ranked.where(F.col("_c") == i).select("_v", F.col("_rank").alias(rank_name))
        out = out.join(one, out[value].cast("long").eqNullSafe(one["_v"])).drop("_v")
    return out
