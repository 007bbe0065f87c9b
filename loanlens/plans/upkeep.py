"""Loan trends kept up to date from changes alone.

The monthly totals live in a table beside the newest version of every loan.  A batch is turned into
changes: the new version of a loan counts in its month, and the version that it replaces is taken
out of the month where it counted.  Totals and loans are switched together, so a stopped run never counts a batch half,
and a batch that comes again finds nothing newer and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.plans.portfolio import month_of_grant, rolled_up_months
from loanlens.plans.snapshots import merged_folders, newest_per_loan
from loanlens.schema import LOAN
from loanlens.sources.parts import parts_in_force, put_in_force, read_folders, write_folder, write_folders_by
from loanlens.sources.tables import BankTables

#: What the totals need of a loan.
_VERSION = StructType([LOAN[c] for c in ("loan_id", "date", "amount", "loaded_at")])
_MONTHS = "loan_year int, loan_quarter int, loan_month int, n_loans long, amount_sum long, amounts long"
_KEYS = ["loan_year", "loan_quarter", "loan_month"]


def changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """``date, amount, sign``: 1 for each loan version that the batch brings, -1 for each that it replaces.

    ``batch`` holds a loan once.  Only versions of its own loans are looked up and moved.
    """
    known = stored.join(batch.select("loan_id"), "loan_id", "left_semi")
    version = F.struct("loaded_at", "date", "amount")
    both = known.withColumn("new", F.lit(False)).unionByName(batch.withColumn("new", F.lit(True)))
    latest = both.groupBy("loan_id").agg(
        F.max(F.when(~F.col("new"), version)).alias("old"), F.max(F.when(F.col("new"), version)).alias("new")
    )
    newer = latest.where("old is null or new.loaded_at > old.loaded_at")
    comes = F.struct("new.date", "new.amount", F.lit(1).alias("sign"))
    goes = F.when(F.col("old").isNotNull(), F.struct("old.date", "old.amount", F.lit(-1).alias("sign")))
    return newer.select(F.inline(F.array_compact(F.array(comes, goes))))


def apply_batch(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Bring the totals and loans at ``path`` up to date with a batch of loan rows; creates them if there are none."""
    parts = parts_in_force(spark, path)
    loans = parts.get("loans", [])
    arrived = write_folder(newest_per_loan(batch, _VERSION.names), path)
    moved = changes(read_folders(spark, path, loans, _VERSION), read_folders(spark, path, [arrived], _VERSION)).select(
        *month_of_grant(),
        F.col("sign").alias("n_loans"),
        (F.col("sign") * F.col("amount")).alias("amount_sum"),
        F.when(F.col("amount").isNotNull(), F.col("sign")).alias("amounts"),
    )
    before = read_folders(spark, path, parts.get("totals", []), _MONTHS)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_loans", "amount_sum", "amounts")]
    totals = before.unionByName(moved).groupBy(*_KEYS).agg(*sums).where("n_loans > 0")
    written = write_folder(totals.coalesce(1), path)
    put_in_force(spark, path, {"totals": [written], "loans": merged_folders(spark, path, [*loans, arrived], _VERSION)})


def read_trends(spark: SparkSession, path: str) -> DataFrame:
    """The loan trends with their subtotals as of the last batch."""
    months = read_folders(spark, path, parts_in_force(spark, path).get("totals", []), _MONTHS)
    return rolled_up_months(months.withColumn("amount_sum", F.when(F.col("amounts") > 0, F.col("amount_sum"))))


def loan_trends_upkeep(t: BankTables, path: str, cutoff: str = "1998-01-01 00:00:00") -> DataFrame:
    """Build the totals from the rows loaded before ``cutoff``, apply the later rows month by month, and return the trends.

    The later rows are dealt out to their months in one pass, so each batch reads only its own.
    """
    spark = t.loan.sparkSession
    later = F.col("loaded_at") >= F.lit(cutoff).cast("timestamp_ntz")
    apply_batch(spark, path, t.loan.where(~later))
    months = t.loan.where(later).select(*_VERSION.names, F.trunc("loaded_at", "month").alias("loaded_in"))
    for month in write_folders_by(months, path, "loaded_in"):
        apply_batch(spark, path, read_folders(spark, path, [month], _VERSION))
    return read_trends(spark, path)


LOAN_TRENDS_UPKEEP_SQL = """
WITH loans AS (
  SELECT year(date) AS y, quarter(date) AS q, month(date) AS m, loan_id, amount
  FROM (SELECT * FROM loan QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC) = 1)
)
SELECT count(loan_id) AS loan_count, CAST(sum(amount) AS BIGINT) AS loan_sum,
       CAST(CAST((20000 * sum(amount) + count(amount)) // (2 * count(amount)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(22,4)) AS avg_loan,
       CAST(y AS INTEGER) AS loan_year, CAST(q AS INTEGER) AS loan_quarter, CAST(m AS INTEGER) AS loan_month
FROM loans GROUP BY ROLLUP (y, q, m)
"""
