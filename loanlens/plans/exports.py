"""Typed loads, CSV exports and the wide client portfolio table."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.relations import per_account, repaid
from loanlens.plans import cards, demographics, districts, portfolio, screening
from loanlens.schema import OWNER, REPAID_STATUSES, TABLE_SCHEMAS
from loanlens.sources.concurrent_writes import run_all
from loanlens.sources.csv_export import export_csv, read_csv
from loanlens.sources.tables import BankTables, read_table, table_path
from loanlens.sources.versions import write_version


def scan_loan_typed(spark: SparkSession, source: str) -> DataFrame:
    """The raw loan table read with its declared schema, every row kept as stored."""
    return read_table(spark, table_path(source, "loan"), "loan")


SCAN_LOAN_TYPED_SQL = "SELECT * FROM loan"


def load_bank_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Check the six raw tables against their schemas and write each as a typed Parquet table.

    Every table is checked before anything is written, so a bad file stops
    the job before any output exists.  The six writes run as concurrent jobs.
    Returns one row per table with the number of rows written, counted from
    the written files in one job.
    """
    frames = {name: read_table(spark, table_path(source, name), name) for name in TABLE_SCHEMAS}
    run_all(
        [
            (lambda df=df, name=name: df.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/{name}"))
            for name, df in frames.items()
        ]
    )
    counts = [
        spark.read.schema(TABLE_SCHEMAS[name])
        .parquet(f"{target.rstrip('/')}/{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLE_SCHEMAS
    ]
    return reduce(DataFrame.unionByName, counts)


LOAD_BANK_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {name}" for name in TABLE_SCHEMAS
)


def export_csv_roundtrip(t: BankTables, path: str) -> DataFrame:
    """Export the loan-trend report as CSV and read it back with the report's schema."""
    report = portfolio.loan_trends_rollup(t)
    export_csv(report, path)
    return read_csv(report.sparkSession, path, report.schema)


def published_reports(t: BankTables) -> dict[str, DataFrame]:
    """The nine published reports with default parameters."""
    return {
        "loan_trends_rollup": portfolio.loan_trends_rollup(t),
        "loan_status_counts": portfolio.loan_status_counts(t),
        "account_loan_ranking": portfolio.account_loan_ranking(t),
        "gender_age_profile": demographics.gender_age_profile(t),
        "district_loan_summary": districts.district_loan_summary(t),
        "district_loan_share": districts.district_loan_share(t),
        "client_balances": screening.client_balances(t),
        "card_expirations": cards.card_expirations(t),
        "cards_expiring_soon": cards.cards_expiring_soon(t),
    }


def report_csv_exports(t: BankTables, folder: str) -> DataFrame:
    """Write each published report to ``<folder>/<report>`` as CSV and count the rows written.

    Five reports start from the repaid loans summed per account.  These sums are kept on
    the executors' disks meanwhile, and Spark takes them from there wherever a report asks for
    them, instead of reading and summing the loans again.  The exports run as concurrent jobs.  The
    counts come from reading the written folders back with each report's schema, all nine in one job.
    """
    spark = t.loan.sparkSession
    reports = {name: (report, f"{folder.rstrip('/')}/{name}") for name, report in published_reports(t).items()}
    accounts = per_account(repaid(t.loan)).persist(StorageLevel.DISK_ONLY)
    try:
        accounts.count()  # else the concurrent exports would each begin to sum
        run_all([(lambda report=report, path=path: export_csv(report, path)) for report, path in reports.values()])
    finally:
        accounts.unpersist()
    counts = [
        read_csv(spark, path, report.schema)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("report"), "row_count")
        for name, (report, path) in reports.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def client_portfolio(t: BankTables, statuses=REPAID_STATUSES) -> DataFrame:
    """One wide row per client: home district, owned accounts, repaid loans and cards.

    Each measure is aggregated per client on its own and left-joined to the
    client table, so no loan or card row is multiplied by another.  Loans are
    summed per account before they meet the owner links.
    """
    owned = t.disp.where(F.col("type") == OWNER).select("client_id", "account_id").distinct()
    accounts = owned.groupBy("client_id").agg(F.count(F.lit(1)).alias("owned_accounts"))
    loans = (
        per_account(repaid(t.loan, statuses))
        .join(owned, "account_id")
        .groupBy("client_id")
        .agg(F.sum("rows").alias("repaid_loans"), F.sum("amount_sum").alias("repaid_sum"))
    )
    held_cards = (
        t.card.select("disp_id", "card_id")
        .join(t.disp.select("disp_id", "client_id"), "disp_id")
        .groupBy("client_id")
        .agg(F.count_distinct("card_id").alias("cards"))
    )
    district = t.district.select("district_id", F.col("A2").alias("district_name"), F.col("A3").alias("region"))
    return (
        t.client.join(district, "district_id", "left")
        .join(accounts, "client_id", "left")
        .join(loans, "client_id", "left")
        .join(held_cards, "client_id", "left")
        .select(
            "client_id",
            "gender",
            "birth_date",
            "district_name",
            "region",
            F.coalesce("owned_accounts", F.lit(0)).cast("long").alias("owned_accounts"),
            F.coalesce("repaid_loans", F.lit(0)).cast("long").alias("repaid_loans"),
            F.coalesce("repaid_sum", F.lit(0)).cast("long").alias("repaid_sum"),
            F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
        )
    )


def client_portfolio_table(t: BankTables, path: str) -> DataFrame:
    """Write the client portfolio as the next version of the table at ``path`` and read it back.

    Readers see the earlier version until the new one is complete.
    """
    return t.loan.sparkSession.read.parquet(write_version(client_portfolio(t), path))


CLIENT_PORTFOLIO_TABLE_SQL = """
WITH owned AS (SELECT DISTINCT client_id, account_id FROM disp WHERE type = 'OWNER'),
acc AS (SELECT client_id, COUNT(*) AS n FROM owned GROUP BY client_id),
lo AS (SELECT o.client_id, COUNT(*) AS n, SUM(l.amount) AS s FROM owned o JOIN loan l ON l.account_id = o.account_id
       WHERE l.status IN ('A', 'C') GROUP BY o.client_id),
ca AS (SELECT d.client_id, COUNT(DISTINCT k.card_id) AS n FROM card k JOIN disp d ON k.disp_id = d.disp_id
       GROUP BY d.client_id)
SELECT c.client_id, c.gender, c.birth_date, ds.A2 AS district_name, ds.A3 AS region,
       CAST(COALESCE(acc.n, 0) AS BIGINT) AS owned_accounts, CAST(COALESCE(lo.n, 0) AS BIGINT) AS repaid_loans,
       CAST(COALESCE(lo.s, 0) AS BIGINT) AS repaid_sum, CAST(COALESCE(ca.n, 0) AS BIGINT) AS cards
FROM bank_client c LEFT JOIN district ds ON c.district_id = ds.district_id
LEFT JOIN acc ON acc.client_id = c.client_id LEFT JOIN lo ON lo.client_id = c.client_id
LEFT JOIN ca ON ca.client_id = c.client_id
"""
