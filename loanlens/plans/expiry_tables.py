"""Card-expiry report tables: full refresh, refresh with quarantine, per-date history, backfill."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.dates import add_years, as_date, issue_range_for_expiry
from loanlens.operators.relations import card_holders
from loanlens.plans.cards import expiration_report
from loanlens.session import folder_exists
from loanlens.sources import report_table as rt
from loanlens.sources.tables import BankTables

REFRESH_DATES = ("2000-05-18", "2000-07-26")


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def report_rows(t: BankTables, input_date, days: int = 7, valid_years: int = 3) -> DataFrame:
    """The expiry report for one date in the report table's columns (region goes into A3)."""
    return expiration_report(t, input_date, days, valid_years).select(
        "client_id", "card_id", "expiration_date", F.col("client_region").alias("A3"), "generated_for_date"
    )


def refresh_expiration_report(t: BankTables, input_date, name: str, days: int = 7, valid_years: int = 3) -> DataFrame:
    """Replace the whole report table by the report for ``input_date``; reject rows breaking constraints."""
    return rt.replace_report(report_rows(t, input_date, days, valid_years), name)


def refresh_calls(
    spark: SparkSession, t: BankTables, location: str, dates=REFRESH_DATES, name: str | None = None
) -> DataFrame:
    """Create the report table empty and refresh it for each date in turn.

    A call rejected for broken constraints keeps the previous rows; the
    table after the last call is returned.
    """
    name = name or _table_name("cards_at_expiration")
    rt.create_report_table(spark, name, location)
    for d in dates:
        try:
            refresh_expiration_report(t, d, name)
        except rt.ConstraintViolation:
            continue
    spark.catalog.refreshTable(name)
    return spark.table(name)


def refresh_calls_with_quarantine(
    spark: SparkSession, t: BankTables, location: str, quarantine: str, dates=REFRESH_DATES
) -> DataFrame:
    """As :func:`refresh_calls`, but rows breaking constraints are set aside instead of failing the call."""
    name = _table_name("cards_at_expiration")
    rt.create_report_table(spark, name, location)
    for d in dates:
        rt.replace_report_keeping_valid(report_rows(t, d), name, quarantine)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def expiration_report_history(
    spark: SparkSession, t: BankTables, location: str, dates=("2000-05-18", "2000-07-26", "2000-05-18")
) -> DataFrame:
    """Keep every date's report in one table split by date; re-running a date replaces only it."""
    name = _table_name("expiration_history")
    rt.create_history_table(spark, name, location)
    for d in dates:
        rt.replace_report_date(expiration_report(t, d), name, as_date(d))
    return spark.table(name)


def expiry_report_range(
    t: BankTables, start: datetime.date, end: datetime.date, days: int = 7, valid_years: int = 3
) -> DataFrame:
    """The union of the expiry reports of every date in ``[start, end]``, in one pass.

    A card expiring on e appears in the report of each date d with
    e <= d <= e + days; each card row is expanded to those dates (clipped to
    the range) instead of running one query per date.
    """
    first, last = issue_range_for_expiry(start - datetime.timedelta(days=days), end, valid_years)
    card = t.card.where(F.col("issued").between(first, last))
    rows = card_holders(card, t.disp, t.client, t.district).select(
        "client_id", "card_id", add_years("issued", valid_years).alias("expiration_date"),
        F.col("A3").alias("client_region"),
    )
    lo = F.greatest(F.col("expiration_date"), F.lit(start))
    hi = F.least(F.date_add("expiration_date", days), F.lit(end))
    return rows.where(lo <= hi).withColumn("generated_for_date", F.explode(F.sequence(lo, hi)))


def _dates(start: datetime.date, end: datetime.date) -> list[datetime.date]:
    return [start + datetime.timedelta(days=n) for n in range((end - start).days + 1)]


def _missing_chunks(start: datetime.date, end: datetime.date, done: set, size: int) -> list[tuple]:
    """(first, last) of runs of at most ``size`` adjoining dates that are not done."""
    chunks: list[tuple[datetime.date, datetime.date]] = []
    for date in _dates(start, end):
        if date in done:
            continue
        if chunks and (date - chunks[-1][1]).days == 1 and (date - chunks[-1][0]).days < size:
            chunks[-1] = chunks[-1][0], date
        else:
            chunks.append((date, date))
    return chunks


def expiration_report_backfill(
    spark: SparkSession,
    t: BankTables,
    location: str,
    start="2000-01-01",
    end="2000-12-31",
    days: int = 7,
    valid_years: int = 3,
    chunk_days: int = 366,
) -> DataFrame:
    """Write the daily expiry reports of a date range into ``location``, split by report date.

    Dates already finished are skipped, whatever range or ``chunk_days`` they were written with.
    The others are written in chunks of up to ``chunk_days`` adjoining dates.  Each chunk
    overwrites exactly its own date folders (dynamic partition overwrite) and
    then records itself in ``<location>/_progress``; a later run skips the
    recorded chunks.  A run stopped at any point and started again therefore ends with every date present
    once: a chunk interrupted before its record is simply rewritten.  Rows
    are rebalanced by report date before the write, so each date folder gets
    few files and a busy date is split adaptively rather than sent to one task.
    """
    start_d, end_d = as_date(start), as_date(end)
    data_path = f"{location.rstrip('/')}/reports"
    progress_path = f"{location.rstrip('/')}/_progress"
    done = set()
    if folder_exists(spark, progress_path):
        for r in spark.read.parquet(progress_path).distinct().collect():
            done.update(_dates(r["chunk_start"], r["chunk_end"]))
    for chunk_start, chunk_end in _missing_chunks(start_d, end_d, done, chunk_days):
        (
            expiry_report_range(t, chunk_start, chunk_end, days, valid_years)
            .hint("rebalance", "generated_for_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("generated_for_date")
            .parquet(data_path)
        )
        spark.createDataFrame(
            [(chunk_start, chunk_end)], "chunk_start date, chunk_end date"
        ).coalesce(1).write.mode("append").parquet(progress_path)
    return read_backfill(spark, location)


def read_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Read a backfilled report folder back with its declared column types."""
    schema = "client_id BIGINT, card_id BIGINT, expiration_date DATE, client_region STRING, generated_for_date DATE"
    return spark.read.schema(schema).parquet(f"{location.rstrip('/')}/reports")
