"""The nightly close of the loan book.

A close takes the days that have ended since the last one, usually a single one.  It sets faulty rows aside with
their reason, brings the book (the newest accepted version of each loan) up to date and adds a row of closing
totals per day.  All three are switched together, so a close that stops part way leaves no trace and the next one
starts at the same day.  Totals follow from the changes of each day; loans without news are not read again for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import as_date
from loanlens.plans.quality import classify_loans
from loanlens.plans.snapshots import LOAN_COLUMNS, MERGE_AFTER, merged_folders, newest_per_loan
from loanlens.schema import LOAN
from loanlens.sources.parts import parts_in_force, put_in_force, read_folders, write_folder
from loanlens.sources.tables import BankTables

_TOTALS = ["book_loans", "running_principal", "debt_principal"]
CLOSINGS = "book_day date, rows_received long, rejected_rows long, new_loans long, updated_loans long, " + ", ".join(
    f"{c} long" for c in _TOTALS
)
REJECTED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in LOAN.fields)}, reason string"


def _principal(version: str, *statuses: str):
    """The amount of a loan version that has one of the statuses, 0 for any other or none."""
    return F.when(F.col(f"{version}.status").isin(*statuses), F.col(f"{version}.amount")).otherwise(0)


def daily_changes(book: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per day of arrival: loans that are new or updated, and what they add to the book's totals.

    ``accepted`` has one row per loan and day, as :func:`newest_per_day` leaves it.
    """
    version = F.struct("amount", "status")
    arrived = accepted.select("loan_id", F.to_date("loaded_at").alias("book_day"), version.alias("now"))
    known = newest_per_loan(book.join(accepted.select("loan_id"), "loan_id", "left_semi"), ["loan_id", "amount", "status"])
    stored = known.select("loan_id", F.lit(None).cast("date").alias("book_day"), version.alias("now"))
    by_day = Window.partitionBy("loan_id").orderBy(F.asc_nulls_first("book_day"))
    steps = stored.union(arrived).withColumn("before", F.lag("now").over(by_day)).where("book_day is not null")
    return steps.groupBy("book_day").agg(
        F.count_if(F.col("before").isNull()).alias("new_loans"),
        F.count_if(F.col("before").isNotNull()).alias("updated_loans"),
        F.sum(_principal("now", "C", "D") - _principal("before", "C", "D")).alias("running_principal"),
        F.sum(_principal("now", "D") - _principal("before", "D")).alias("debt_principal"),
    )


def close_days(spark: SparkSession, path: str, t: BankTables, until=None) -> None:
    """Close every day after the last closed one, up to the day ``until`` (default: the latest in the loan table).

    Only call it for days that have ended: rows that reach the store for a closed day are not looked at again.
    """
    parts = parts_in_force(spark, path)
    closed = read_folders(spark, path, parts.get("closings", []), CLOSINGS)
    last = closed.orderBy(F.desc("book_day")).first()
    day = F.to_date("loaded_at")
    due = t.loan
    if last:
        due = due.where(day > F.lit(last["book_day"]))
    if until:
        due = due.where(day <= F.lit(as_date(until)))
    if due.isEmpty():
        return
    checked = classify_loans(BankTables.of(loan=due, account=t.account))
    set_aside = write_folder(checked.where("reason is not null"), path)
    arrived = write_folder(newest_per_day(checked.where("reason is null")), path)
    accepted = read_folders(spark, path, [arrived], LOAN)

    received = due.groupBy(day.alias("book_day")).agg(F.count(F.lit(1)).alias("rows_received"))
    rejected = read_folders(spark, path, [set_aside], REJECTED).groupBy(day.alias("book_day"))
    changes = daily_changes(read_folders(spark, path, parts.get("book", []), LOAN), accepted)
    days = received.join(rejected.agg(F.count(F.lit(1)).alias("rejected_rows")), "book_day", "left")
    days = days.join(changes, "book_day", "left").fillna(0).withColumn("book_loans", F.col("new_loans"))
    so_far = Window.orderBy("book_day")  # a row per day
    totals = [(F.sum(c).over(so_far) + (last[c] if last else 0)).alias(c) for c in _TOTALS]
    closings = days.select("book_day", "rows_received", "rejected_rows", "new_loans", "updated_loans", *totals)

    rejects = [*parts.get("rejected", []), set_aside]
    if len(rejects) > MERGE_AFTER:
        rejects = [write_folder(read_folders(spark, path, rejects, REJECTED), path)]
    put_in_force(
        spark,
        path,
        {
            "closings": [write_folder(closed.unionByName(closings).coalesce(1), path)],
            "book": merged_folders(spark, path, [*parts.get("book", []), arrived]),
            "rejected": rejects,
        },
    )


def newest_per_day(rows: DataFrame) -> DataFrame:
    """The last version of each loan on each day of arrival.

    Few loans arrive twice a day, so the rows are dealt out by loan as they are, not compared in each file first.
    """
    newest = rows.repartition("loan_id").groupBy("loan_id", F.to_date("loaded_at")).agg(F.max_by(F.struct(*LOAN_COLUMNS), "loaded_at").alias("r"))
    return newest.select("r.*")


def read_closings(spark: SparkSession, path: str) -> DataFrame:
    """One row per closed day."""
    return read_folders(spark, path, parts_in_force(spark, path).get("closings", []), CLOSINGS)


def read_book(spark: SparkSession, path: str) -> DataFrame:
    """The book as of the last close: one row per loan."""
    return newest_per_loan(read_folders(spark, path, parts_in_force(spark, path).get("book", []), LOAN))


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """Every row that a close set aside, with its reason."""
    return read_folders(spark, path, parts_in_force(spark, path).get("rejected", []), REJECTED)


def loan_book_daily_close(t: BankTables, path: str, first_until: str = "1997-12-31") -> DataFrame:
    """Close the days up to ``first_until`` at once, then all later ones on top of the stored book."""
    spark = t.loan.sparkSession
    close_days(spark, path, t, first_until)
    close_days(spark, path, t)
    return read_closings(spark, path)


LOAN_BOOK_DAILY_CLOSE_SQL = """
WITH checked AS (
  SELECT l.*, CAST(loaded_at AS DATE) AS day,
         coalesce(date IS NOT NULL AND amount > 0 AND payments IS NOT NULL AND status IN ('A', 'B', 'C', 'D')
                  AND account_id IN (SELECT account_id FROM bank_account), false) AS good
  FROM loan l
), days AS (
  SELECT day, count(*) AS received, count(*) FILTER (NOT good) AS rejected FROM checked GROUP BY day
), versions AS (
  SELECT loan_id, day, amount, status, lead(day) OVER w AS next_day, lag(day) OVER w AS last_day
  FROM (SELECT * FROM checked WHERE good
        QUALIFY row_number() OVER (PARTITION BY loan_id, day ORDER BY loaded_at DESC) = 1)
  WINDOW w AS (PARTITION BY loan_id ORDER BY day)
)
SELECT d.day, d.received, d.rejected,
       count(v.loan_id) FILTER (v.day = d.day AND v.last_day IS NULL),
       count(v.loan_id) FILTER (v.day = d.day AND v.last_day IS NOT NULL),
       count(v.loan_id),
       CAST(coalesce(sum(v.amount) FILTER (v.status IN ('C', 'D')), 0) AS BIGINT),
       CAST(coalesce(sum(v.amount) FILTER (v.status = 'D'), 0) AS BIGINT)
FROM days d LEFT JOIN versions v ON v.day <= d.day AND (v.next_day IS NULL OR v.next_day > d.day)
GROUP BY d.day, d.received, d.rejected
"""
