"""Data-quality checks on the raw bank feed: broken references, repeats, late and invalid rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.numeric import half_up_sql, mean_from_parts, ratio_half_up
from loanlens.operators.relations import without_copies
from loanlens.schema import KNOWN_STATUSES, LOAN, OWNER
from loanlens.sources.concurrent_writes import run_all
from loanlens.sources.tables import BankTables


def _count(df: DataFrame, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("bad_rows")).select(F.lit(check).alias("check_name"), "bad_rows")


def _repeats(df: DataFrame, keys: list[str], check: str) -> DataFrame:
    """Stored rows minus distinct rows; rows equal in ``keys`` are copies, so only these are read and moved."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("bad_rows")).select(
        F.lit(check).alias("check_name"), "bad_rows"
    )


def bank_integrity_report(t: BankTables) -> DataFrame:
    """Nine counts of broken references, ownership anomalies and repeated rows; zeros included.

    Each check is an anti-join or an aggregate; the nine one-row results are
    unioned into one plan, so the whole report runs as one job.  Loan rows
    are counted per account before their anti-join, so a pooled account with
    a large share of the rows is one row per task in the shuffle.
    """
    owners = t.disp.where(F.col("type") == OWNER).groupBy("account_id").agg(F.count(F.lit(1)).alias("owners"))
    loan_rows = t.loan.groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"))
    checks = [
        loan_rows.join(t.account.select("account_id"), "account_id", "left_anti")
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("bad_rows"))
        .select(F.lit("loan_unknown_account").alias("check_name"), "bad_rows"),
        _count(t.disp.join(t.client.select("client_id"), "client_id", "left_anti"), "disp_unknown_client"),
        _count(t.disp.join(t.account.select("account_id"), "account_id", "left_anti"), "disp_unknown_account"),
        _count(t.card.join(t.disp.select("disp_id"), "disp_id", "left_anti"), "card_unknown_disp"),
        _count(
            t.client.where(F.col("district_id").isNotNull()).join(
                t.district.select("district_id"), "district_id", "left_anti"
            ),
            "client_unknown_district",
        ),
        _count(t.account.join(owners, "account_id", "left_anti"), "account_without_owner"),
        _count(owners.where(F.col("owners") > 1), "account_with_several_owners"),
        _repeats(t.loan, ["loan_id", "loaded_at"], "loan_repeated_rows"),
        _repeats(t.card, ["card_id"], "card_repeated_rows"),
    ]
    return reduce(DataFrame.unionByName, checks).select("check_name", F.col("bad_rows").cast("long"))


BANK_INTEGRITY_REPORT_SQL = """
SELECT 'loan_unknown_account' AS check_name, CAST(COUNT(*) AS BIGINT) AS bad_rows FROM loan l
  WHERE NOT EXISTS (SELECT 1 FROM bank_account a WHERE a.account_id = l.account_id)
UNION ALL SELECT 'disp_unknown_client', CAST(COUNT(*) AS BIGINT) FROM disp d
  WHERE NOT EXISTS (SELECT 1 FROM bank_client c WHERE c.client_id = d.client_id)
UNION ALL SELECT 'disp_unknown_account', CAST(COUNT(*) AS BIGINT) FROM disp d
  WHERE NOT EXISTS (SELECT 1 FROM bank_account a WHERE a.account_id = d.account_id)
UNION ALL SELECT 'card_unknown_disp', CAST(COUNT(*) AS BIGINT) FROM card k
  WHERE NOT EXISTS (SELECT 1 FROM disp d WHERE d.disp_id = k.disp_id)
UNION ALL SELECT 'client_unknown_district', CAST(COUNT(*) AS BIGINT) FROM bank_client c
  WHERE c.district_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM district ds WHERE ds.district_id = c.district_id)
UNION ALL SELECT 'account_without_owner', CAST(COUNT(*) AS BIGINT) FROM bank_account a
  WHERE NOT EXISTS (SELECT 1 FROM disp d WHERE d.account_id = a.account_id AND d.type = 'OWNER')
UNION ALL SELECT 'account_with_several_owners', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT account_id FROM disp WHERE type = 'OWNER' GROUP BY account_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'loan_repeated_rows', CAST((SELECT COUNT(*) FROM loan) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM loan)) AS BIGINT)
UNION ALL SELECT 'card_repeated_rows', CAST((SELECT COUNT(*) FROM card) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM card)) AS BIGINT)
"""


def duplicate_loan_rows(t: BankTables) -> DataFrame:
    """Loan numbers stored in more than one row, with row and version counts and load-time range.

    Rows are first counted per (loan, load time), which collapses exact
    repeats map-side; the per-loan step then counts versions without a
    distinct aggregate.
    """
    versions = t.loan.groupBy("loan_id", "loaded_at").agg(F.count(F.lit(1)).alias("rows"))
    return (
        versions.groupBy("loan_id")
        .agg(
            F.sum("rows").cast("long").alias("row_count"),
            F.count(F.lit(1)).cast("long").alias("version_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("row_count") > 1)
    )


DUPLICATE_LOAN_ROWS_SQL = """
SELECT loan_id, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT loaded_at) AS BIGINT) AS version_count,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM loan GROUP BY loan_id HAVING COUNT(*) > 1
"""


def late_loan_rows(t: BankTables, days: int = 30) -> DataFrame:
    """Loan rows that reached the store at least ``days`` calendar days after their grant day."""
    delay = F.datediff(F.to_date("loaded_at"), F.col("date"))
    return t.loan.where(F.col("date").isNotNull() & (delay >= days)).select(
        "loan_id", "account_id", "date", "loaded_at", delay.cast("int").alias("delay_days")
    )


LATE_LOAN_ROWS_SQL = """
SELECT loan_id, account_id, date, loaded_at, CAST(CAST(loaded_at AS DATE) - date AS INTEGER) AS delay_days
FROM loan WHERE date IS NOT NULL AND CAST(loaded_at AS DATE) - date >= 30
"""


def loan_arrival_lag_by_month(t: BankTables, late_days: int = 30) -> DataFrame:
    """How long loan rows take to reach the store, per month of arrival.

    Per load month: stored rows, rows with a grant day, the mean, median,
    95th percentile and largest delay in calendar days between grant day and
    arrival, and the rows (and share of dated rows) at least ``late_days``
    late.  A percentile is the smallest delay that at least that fraction of
    the month's dated rows do not exceed.

    The percentiles are exact but never sort a month's rows: the plan first
    counts rows per (month, delay), which map-side partial aggregation turns
    into one small histogram per task, and then runs a running sum over each
    month's histogram.  Its size is bounded by the number of distinct delays,
    so a month that holds a large part of the feed costs no more than any
    other.
    """
    delay = F.datediff(F.to_date("loaded_at"), F.col("date"))
    hist = t.loan.groupBy(
        F.trunc(F.to_date("loaded_at"), "month").alias("load_month"), delay.alias("delay_days")
    ).agg(F.count(F.lit(1)).alias("n"))
    dated = F.col("delay_days").isNotNull()
    month = Window.partitionBy("load_month")
    running = month.orderBy(F.asc_nulls_last("delay_days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dated = F.when(F.col("delay_days").isNotNull(), F.col("n")).otherwise(0)
    ranked = hist.withColumn("dated", dated).select(
        "*", F.sum("dated").over(running).alias("covered"), F.sum("dated").over(month).alias("all_dated")
    )

    def percentile(pct: int) -> F.Column:
        return F.min(F.when(F.col("covered") * 100 >= F.col("all_dated") * pct, F.col("delay_days")))

    per_month = ranked.groupBy("load_month").agg(
        F.sum("n").alias("rows"),
        F.sum("dated").alias("dated_rows"),
        F.sum(F.col("delay_days").cast("decimal(38,0)") * F.col("n")).alias("delay_sum"),
        percentile(50).alias("median_delay_days"),
        percentile(95).alias("p95_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
        F.sum(F.when(F.col("delay_days") >= late_days, F.col("n")).otherwise(0)).alias("late_rows"),
    )
    return per_month.select(
        "load_month",
        "rows",
        "dated_rows",
        mean_from_parts(F.col("delay_sum"), F.col("dated_rows"), 2).alias("mean_delay_days"),
        "median_delay_days",
        "p95_delay_days",
        "max_delay_days",
        "late_rows",
        ratio_half_up("late_rows", "dated_rows").alias("late_share"),
    )


LOAN_ARRIVAL_LAG_BY_MONTH_SQL = f"""
WITH h AS (
  SELECT CAST(date_trunc('month', CAST(loaded_at AS DATE)) AS DATE) AS load_month,
         CAST(CAST(loaded_at AS DATE) - date AS INTEGER) AS delay_days
  FROM loan
), m AS (
  SELECT load_month, COUNT(*) AS rows, COUNT(delay_days) AS dated_rows, SUM(delay_days) AS delay_sum,
         MAX(delay_days) AS max_delay_days, COUNT(*) FILTER (WHERE delay_days >= 30) AS late_rows
  FROM h GROUP BY load_month
), q AS (
  SELECT load_month,
         MIN(delay_days) FILTER (WHERE 100 * rn >= 50 * cnt) AS median_delay_days,
         MIN(delay_days) FILTER (WHERE 100 * rn >= 95 * cnt) AS p95_delay_days
  FROM (SELECT load_month, delay_days, ROW_NUMBER() OVER (PARTITION BY load_month ORDER BY delay_days) AS rn,
               COUNT(*) OVER (PARTITION BY load_month) AS cnt
        FROM h WHERE delay_days IS NOT NULL)
  GROUP BY load_month
)
SELECT m.load_month, CAST(m.rows AS BIGINT) AS rows, CAST(m.dated_rows AS BIGINT) AS dated_rows,
       {half_up_sql("m.delay_sum", "m.dated_rows", 2, 22)} AS mean_delay_days,
       q.median_delay_days, q.p95_delay_days, m.max_delay_days, CAST(m.late_rows AS BIGINT) AS late_rows,
       {half_up_sql("m.late_rows", "m.dated_rows", 4, 38)} AS late_share
FROM m LEFT JOIN q ON m.load_month = q.load_month
"""


def accounts_without_owner(t: BankTables) -> DataFrame:
    """Accounts with no link typed exactly OWNER, with their number of links of any type."""
    owned = t.disp.where(F.col("type") == OWNER).select("account_id")
    links = t.disp.groupBy("account_id").agg(F.count(F.lit(1)).alias("holder_links"))
    return (
        t.account.join(owned, "account_id", "left_anti")
        .join(links, "account_id", "left")
        .select("account_id", "district_id", F.coalesce("holder_links", F.lit(0)).cast("long").alias("holder_links"))
    )


ACCOUNTS_WITHOUT_OWNER_SQL = """
SELECT a.account_id, a.district_id, CAST((SELECT COUNT(*) FROM disp d WHERE d.account_id = a.account_id) AS BIGINT)
       AS holder_links
FROM bank_account a
WHERE NOT EXISTS (SELECT 1 FROM disp d WHERE d.account_id = a.account_id AND d.type = 'OWNER')
"""

LOAN_COLUMNS = [f.name for f in LOAN.fields]


#: Up to this many account ids (some 50 MB) are sent to every task.
FEW_IDS = 1_000_000


def unknown_accounts(t: BankTables, few: int = FEW_IDS) -> DataFrame:
    """The ids in the loan table that the account table lacks, with ``_unknown`` true, ready to be joined to the loans.

    There are normally so few that every task gets them all and the loans stay
    where they are.  More than ``few`` are dealt out with the loans; each task
    then holds its part of the ids, but none of the loans.
    """
    named = t.loan.select("account_id").distinct()
    unknown = named.join(t.account.select("account_id"), "account_id", "left_anti").withColumn("_unknown", F.lit(True))
    return unknown.hint("broadcast" if unknown.count() <= few else "shuffle_hash")


def classify_loans(t: BankTables, few: int = FEW_IDS) -> DataFrame:
    """Every loan row with ``reason``: the first validation rule it breaks, NULL when valid.

    Rules in order: missing_date, missing_amount, bad_amount (0 or below),
    missing_payments, bad_status (not exactly A, B, C or D), unknown_account.
    The last looks for the account among :func:`unknown_accounts`, so a pooled
    account with a large share of the loans is never gathered in one task.
    """
    reason = (
        F.when(F.col("date").isNull(), "missing_date")
        .when(F.col("amount").isNull(), "missing_amount")
        .when(F.col("amount") <= 0, "bad_amount")
        .when(F.col("payments").isNull(), "missing_payments")
        .when(~F.coalesce(F.col("status").isin(*KNOWN_STATUSES), F.lit(False)), "bad_status")
        .when(F.col("account_id").isNull() | F.col("_unknown").isNotNull(), "unknown_account")
    )
    return t.loan.join(unknown_accounts(t, few), "account_id", "left").select(*LOAN_COLUMNS, reason.alias("reason"))


def loan_quarantine(t: BankTables, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid loan rows (exact repeats removed) to a clean table, invalid ones with a reason to quarantine.

    The invalid rows, a small part, are found and written by one pass.  The
    clean table is written by another, since its repeats have to be removed by a
    shuffle of their own; neither stores the whole loan table in between.
    Returns the quarantine table.
    """
    spark = t.loan.sparkSession
    classified = classify_loans(t)
    invalid = classified.where(F.col("reason").isNotNull())
    valid = without_copies(classified.where(F.col("reason").isNull()).select(*LOAN_COLUMNS), ["loan_id", "loaded_at"])
    run_all([lambda: invalid.write.parquet(quarantine_path), lambda: valid.write.parquet(clean_path)])
    return spark.read.parquet(quarantine_path)


LOAN_QUARANTINE_SQL = """
SELECT l.*, CASE
  WHEN l.date IS NULL THEN 'missing_date'
  WHEN l.amount IS NULL THEN 'missing_amount'
  WHEN l.amount <= 0 THEN 'bad_amount'
  WHEN l.payments IS NULL THEN 'missing_payments'
  WHEN l.status IS NULL OR l.status NOT IN ('A', 'B', 'C', 'D') THEN 'bad_status'
  ELSE 'unknown_account' END AS reason
FROM loan l
WHERE l.date IS NULL OR l.amount IS NULL OR l.amount <= 0 OR l.payments IS NULL
   OR l.status IS NULL OR l.status NOT IN ('A', 'B', 'C', 'D')
   OR NOT EXISTS (SELECT 1 FROM bank_account a WHERE a.account_id = l.account_id)
"""
