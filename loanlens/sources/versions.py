"""Tables that are replaced as a whole, safely: each version gets a folder of its own.

A reader takes the newest version that was written to its end, so a job that
dies while it writes loses nothing.  Nothing is overwritten or removed; old
versions are left for the owner of the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version-"


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all versions below ``path``, the newest first, finished or not."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(root)] if files.exists(root) else []
    return sorted((int(n.removeprefix(_PREFIX)) for n in names if n.startswith(_PREFIX)), reverse=True)


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished version; Spark marks the end of a write with a file."""
    folders = (f"{path}/{_PREFIX}{number}" for number in _numbers(spark, path))
    return next((f for f in folders if path_exists(spark, f"{f}/_SUCCESS")), None)


def read_version(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest finished version, or no rows if there is none."""
    folder = newest_version(spark, path)
    return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)


def write_version(rows: DataFrame, path: str) -> str:
    """Write ``rows`` as the next version and return its folder."""
    number = max(_numbers(rows.sparkSession, path), default=0) + 1
    folder = f"{path}/{_PREFIX}{number}"
    rows.write.parquet(folder)
    return folder
