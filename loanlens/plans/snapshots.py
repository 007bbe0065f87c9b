"""The current state of every loan from the re-sent loan feed, and merging later batches into it.

Loans are sent again with a later ``loaded_at`` when their status changes;
rows equal in ``loan_id`` and ``loaded_at`` are identical.  The newest row
per loan wins.  ``max_by`` is an ordinary aggregate, so each task keeps one
row per loan before the shuffle and repeats never cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.schema import LOAN
from loanlens.sources.parts import parts_in_force, put_in_force, read_folders, write_folder
from loanlens.sources.tables import BankTables

LOAN_COLUMNS = [f.name for f in LOAN.fields]
#: Batches that may lie side by side before they are merged into one folder.
MERGE_AFTER = 16
_PART = "loans"


def newest_per_loan(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per loan_id: the stored row with the greatest ``loaded_at``, values as stored.

    ``columns`` (default: every loan column) are the columns kept; naming
    fewer keeps the others out of the scan and the shuffle.
    """
    kept = columns or LOAN_COLUMNS
    newest = rows.groupBy("loan_id").agg(F.max_by(F.struct(*kept), F.col("loaded_at")).alias("r"))
    return newest.select(*[F.col(f"r.{c}").alias(c) for c in kept])


def merged_folders(spark: SparkSession, path: str, folders: list[str], schema=LOAN) -> list[str]:
    """The same folders, or once more than ``MERGE_AFTER`` have gathered, one that holds the newest row of each loan."""
    if len(folders) <= MERGE_AFTER:
        return folders
    return [write_folder(newest_per_loan(read_folders(spark, path, folders, schema), schema.names), path)]


def read_current_loans(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished state of the current-loan table at ``path``, one row per loan; empty if there is none."""
    folders = parts_in_force(spark, path).get(_PART, [])
    rows = read_folders(spark, path, folders, LOAN)
    return newest_per_loan(rows) if len(folders) > 1 else rows


def upsert_loans(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Upsert a batch of loan rows into the current-loan table at ``path``.

    A loan not in the table is inserted; a stored loan is replaced only by a
    row with a greater ``loaded_at``, so merging the same batch again changes
    nothing.  The batch goes to a folder of its own, so a small one writes only its own rows, and
    readers take the newest row of each loan.  Now and then all folders are merged into one.
    """
    folders = parts_in_force(spark, path).get(_PART, [])
    arrived = write_folder(newest_per_loan(batch), path)
    put_in_force(spark, path, {_PART: merged_folders(spark, path, [*folders, arrived])})


def merge_loans(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """:func:`upsert_loans`, then the table as it is now."""
    upsert_loans(spark, path, batch)
    return read_current_loans(spark, path)


def loan_current_snapshot(t: BankTables, path: str) -> DataFrame:
    """Write and return the current state of every loan."""
    return merge_loans(t.loan.sparkSession, path, t.loan)


LOAN_CURRENT_SNAPSHOT_SQL = """
SELECT loan_id, account_id, date, amount, payments, status, loaded_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC) AS rn FROM loan) WHERE rn = 1
"""


def loan_status_upsert(t: BankTables, path: str, cutoff: str = "1998-01-01 00:00:00") -> DataFrame:
    """Snapshot the rows loaded before ``cutoff``, then merge the later rows into it."""
    spark = t.loan.sparkSession
    boundary = F.lit(cutoff).cast("timestamp_ntz")
    merge_loans(spark, path, t.loan.where(F.col("loaded_at") < boundary))
    later = t.loan.where(F.col("loaded_at") >= boundary)
    return merge_loans(spark, path, later)


LOAN_STATUS_UPSERT_SQL = LOAN_CURRENT_SNAPSHOT_SQL
