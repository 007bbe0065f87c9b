"""Session snapshots: a query result materialised once and read back by name.

A plain or cached temp view is not a snapshot: it is re-evaluated (or
invalidated) when its sources change.  :func:`stage` writes the rows with a
reliable checkpoint into the shared checkpoint folder, so later changes to
the sources and lost executors leave the staged rows unchanged, and the
staged plan no longer carries the lineage of the query that made it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.session import checkpoint_root


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` and register it as the temp view ``name``; return the view."""
    spark = df.sparkSession
    checkpoint_root(spark)
    snapshot = df.checkpoint(eager=True)
    snapshot.createOrReplaceTempView(name)
    return spark.table(name)


def drop_staged(spark: SparkSession, name: str) -> bool:
    """Drop a staged name; dropping a name that does not exist is not an error."""
    return spark.catalog.dropTempView(name)
