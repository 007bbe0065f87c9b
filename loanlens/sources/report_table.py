"""The refreshable card-expiry report table.

The table is declared with constraints: ``client_id`` and ``card_id`` NOT
NULL (``card_id`` defaulting to 0), ``A3`` NOT NULL and at most 15
characters.  Spark's file tables enforce the length and the default but not
NOT NULL, and an overwrite that fails part way leaves a Parquet table
empty.  Every refresh therefore writes the new rows to a folder of their own,
checks all constraints on them, and only then points the table to that folder.
A refresh that is rejected, or dies on the way, leaves the previous rows in place.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import checkpoint_root
from loanlens.sources.versions import write_version

REPORT_DDL = (
    "client_id BIGINT NOT NULL, card_id BIGINT NOT NULL DEFAULT 0, expiration_date DATE, "
    "A3 VARCHAR(15) NOT NULL, generated_for_date DATE"
)
REPORT_COLUMNS = ["client_id", "card_id", "expiration_date", "A3", "generated_for_date"]
REGION_LIMIT = 15
#: Table property that names the folder holding all versions of a report table.
_FOLDER = "report.folder"


class ConstraintViolation(ValueError):
    """New report rows break the report table's constraints; nothing was written."""


def create_report_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the empty report table at ``location`` (a shared file-system folder)."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({REPORT_DDL}) USING parquet LOCATION '{location}/empty' "
        f"TBLPROPERTIES ('{_FOLDER}' = '{location}')"
    )


def _folder(spark: SparkSession, name: str) -> str:
    return spark.sql(f"SHOW TBLPROPERTIES {name} ('{_FOLDER}')").first()["value"]


def _switch(rows: DataFrame, name: str, broken: Column | None = None) -> DataFrame:
    """Write ``rows`` as the table's next version and point the table to it, unless ``broken`` holds for a row."""
    spark = rows.sparkSession
    version = write_version(rows, _folder(spark, name))
    if broken is not None:
        found = spark.read.schema(rows.schema).parquet(version).where(broken.isNotNull())
        worst = found.agg(F.count(F.lit(1)).alias("n"), F.first(broken).alias("why")).first()
        if worst["n"]:
            raise ConstraintViolation(f"{worst['n']} report rows rejected, e.g. {worst['why']}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def violation() -> Column:
    """The first broken constraint of a report row as text, NULL for a valid row."""
    return (
        F.when(F.col("client_id").isNull(), F.lit("client_id is NULL"))
        .when(F.col("card_id").isNull(), F.lit("card_id is NULL"))
        .when(F.col("A3").isNull(), F.lit("A3 is NULL"))
        .when(F.char_length("A3") > REGION_LIMIT, F.lit(f"A3 longer than {REGION_LIMIT} characters"))
    )


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def replace_report(rows: DataFrame, name: str) -> DataFrame:
    """Replace the whole content of table ``name`` by ``rows`` (report columns, by position).

    Raises :class:`ConstraintViolation` and leaves the table unchanged when
    any row breaks a constraint.  An empty ``rows`` empties the table.
    """
    return _switch(rows.select(*REPORT_COLUMNS), name, violation())


def replace_report_keeping_valid(rows: DataFrame, name: str, quarantine_path: str) -> DataFrame:
    """Replace table ``name`` by the valid rows; append the rejected rows, with their reason, to a quarantine folder."""
    snapshot = materialise(rows.select(*REPORT_COLUMNS).withColumn("reason", violation()))
    snapshot.where(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine_path)
    return _switch(snapshot.where(F.col("reason").isNull()).select(*REPORT_COLUMNS), name)


def create_history_table(spark: SparkSession, name: str, location: str) -> None:
    """A report table split by ``generated_for_date``, with a folder of versions for each report date."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (client_id BIGINT, card_id BIGINT, expiration_date DATE, "
        f"client_region STRING, generated_for_date DATE) USING parquet "
        f"PARTITIONED BY (generated_for_date) LOCATION '{location}/empty' "
        f"TBLPROPERTIES ('{_FOLDER}' = '{location}')"
    )


def replace_report_date(rows: DataFrame, name: str, report_date: datetime.date) -> None:
    """Replace one report date's rows of a history table; other dates stay.

    The rows are written to a folder of their own before the table's date points
    to it, so a call that dies on the way leaves the date's previous rows in place.
    """
    spark = rows.sparkSession
    columns = rows.select("client_id", "card_id", "expiration_date", "client_region")
    version = write_version(columns, f"{_folder(spark, name)}/{report_date.isoformat()}")
    partition = f"PARTITION (generated_for_date = DATE'{report_date.isoformat()}')"
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} LOCATION '{version}'")
    spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION '{version}'")
    spark.catalog.refreshTable(name)
