"""Tables that consist of several folders, all switched together.

A small list names the folders in force.  It is written last, as the table's next
version, so a job that dies on the way changes nothing, and readers never see half a change.
Folders that are no longer named stay until their owner removes them; :func:`unused_folders` lists them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.sources.versions import newest_version, read_version, write_version

_LIST = "part string, folder string"

Parts = dict[str, list[str]]


def parts_in_force(spark: SparkSession, path: str) -> Parts:
    """The folders below ``path`` of each part, in the order they were added; no parts if there is no table."""
    parts: Parts = {}
    for row in read_version(spark, path, _LIST).collect():
        parts.setdefault(row["part"], []).append(row["folder"])
    return parts


def write_folder(rows: DataFrame, path: str) -> str:
    """Write ``rows`` to a new folder below ``path`` and return its name; no reader sees it yet."""
    folder = f"rows-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{path}/{folder}")
    return folder


def _names_below(spark: SparkSession, path: str) -> list[str]:
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(root)] if files.exists(root) else []


def write_folders_by(rows: DataFrame, path: str, key: str) -> list[str]:
    """Write ``rows`` in one pass, those of each date in ``key`` to a folder of their own.

    Returns the folders' names, the earliest date first.  Their files leave out ``key``.
    """
    spark, folder = rows.sparkSession, f"rows-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(key).parquet(f"{path}/{folder}")
    return sorted(f"{folder}/{name}" for name in _names_below(spark, f"{path}/{folder}") if name.startswith(f"{key}="))


def put_in_force(spark: SparkSession, path: str, parts: Parts) -> None:
    """From now on the table at ``path`` consists of these folders."""
    rows = [F.struct(F.lit(part).alias("part"), F.lit(f).alias("folder")) for part, folders in parts.items() for f in folders]
    write_version(spark.range(1, numPartitions=1).select(F.inline(F.array(*rows))), path)


def read_folders(spark: SparkSession, path: str, folders: list[str], schema) -> DataFrame:
    """All rows of the folders, or none if there are no folders."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/{folder}" for folder in folders))


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the folders that the table no longer needs, for its owner to remove.

    Only right while no job writes to the table and no query still reads an earlier state.
    """
    in_force = {folder for folders in parts_in_force(spark, path).values() for folder in folders}
    in_force.add((newest_version(spark, path) or "").rsplit("/", 1)[-1])
    return sorted(f"{path}/{name}" for name in _names_below(spark, path) if name.startswith(("rows-", "version-")) and name not in in_force)
