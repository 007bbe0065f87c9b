"""CSV export of report results, and reading an export back with its schema.

Files carry a header line, NULL written as the token ``NULL``, ISO dates
and decimals at their fixed scale.  Fields holding the separator, quotes or
line breaks are quoted, with quotes doubled inside (RFC 4180), so text with
commas or quotes reads back intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NULL",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a CSV folder at ``path`` (which must not exist yet); return the path."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV folder written by :func:`export_csv` with a declared schema.

    Malformed lines fail the read instead of turning into NULLs.  Quoted
    fields may span lines, so each part file is parsed whole by one task;
    an export is written as many part files, which keeps the read parallel.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
