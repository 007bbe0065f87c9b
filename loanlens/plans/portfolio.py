"""Loan portfolio: volume over time, status mix, per-account totals and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.numeric import half_up_sql, mean_from_parts
from loanlens.operators.ranking import ranks_descending
from loanlens.operators.relations import holders, per_account, repaid
from loanlens.schema import REPAID_STATUSES
from loanlens.sources.tables import BankTables


# Mean of the non-NULL amounts, rounded half up to 4 decimals, in SQL.
MEAN4 = half_up_sql("SUM(amount)", "COUNT(amount)")


def month_of_grant() -> list[Column]:
    """Year, quarter and month of ``date``, the keys of the loan trends."""
    return [
        F.year("date").alias("loan_year"),
        F.quarter("date").alias("loan_quarter"),
        F.month("date").alias("loan_month"),
    ]


def loan_trends_rollup(t: BankTables) -> DataFrame:
    """Count, sum and mean of all loans per grant month, with quarter, year and grand totals.

    Every loan row counts, whatever its status.  Rolled-up levels show NULL
    keys; loans without a date form their own all-NULL detail group and
    subtotals, which are kept.  Loans are first summed per day-free
    (year, quarter, month) key, so the rollup's Expand works on a handful of
    monthly rows per task instead of multiplying every loan row.
    """
    months = t.loan.groupBy(*month_of_grant()).agg(
        F.count("loan_id").alias("n_loans"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amounts"),
    )
    return rolled_up_months(months)


def rolled_up_months(months: DataFrame) -> DataFrame:
    """The loan trends from one row per grant month: ``n_loans``, ``amount_sum`` and ``amounts`` (non-NULL ones)."""
    rolled = months.rollup("loan_year", "loan_quarter", "loan_month").agg(
        F.sum("n_loans").alias("loan_count"),
        F.sum("amount_sum").alias("loan_sum"),
        F.sum("amounts").alias("amounts"),
    )
    return rolled.select(
        F.col("loan_count").cast("long").alias("loan_count"),
        F.col("loan_sum").cast("long").alias("loan_sum"),
        mean_from_parts(F.col("loan_sum"), F.col("amounts")).alias("avg_loan"),
        "loan_year",
        "loan_quarter",
        "loan_month",
    ).orderBy(
        F.asc_nulls_first("loan_year"), F.asc_nulls_first("loan_quarter"), F.asc_nulls_first("loan_month")
    )


def loan_status_counts(t: BankTables) -> DataFrame:
    """Number of loan rows per status value exactly as stored (NULL is its own row)."""
    return t.loan.groupBy("status").agg(F.count(F.lit(1)).alias("loan_count"))


LOAN_STATUS_COUNTS_SQL = """
SELECT status, CAST(COUNT(*) AS BIGINT) AS loan_count FROM loan GROUP BY status
"""


def _account_summary(t: BankTables, statuses: Sequence[str]) -> DataFrame:
    return per_account(repaid(t.loan, statuses)).select(
        "account_id",
        F.col("loans").alias("loan_count"),
        F.col("amount_sum").alias("loan_sum"),
        mean_from_parts(F.col("amount_sum"), F.col("amounts")).alias("avg_loan"),
    )


def account_loan_summary(t: BankTables, statuses: Sequence[str] = REPAID_STATUSES) -> DataFrame:
    """Count, sum and mean of repaid loans per account, most active account first.

    Ordered by loan count and sum descending, then mean ascending and
    account id, so that the order is total.
    """
    return _account_summary(t, statuses).orderBy(
        F.desc("loan_count"), F.desc("loan_sum"), F.asc("avg_loan"), F.asc("account_id")
    )


def account_loan_ranking(t: BankTables, statuses: Sequence[str] = REPAID_STATUSES) -> DataFrame:
    """Per-account repaid totals with two independent global ranks, by sum and by count.

    Both ranks are descending; ties share a rank and leave a gap, and NULL
    sums rank last.  The ranks are computed by value buckets rather than a
    window over the whole table (see :mod:`loanlens.operators.ranking`).
    """
    summary = _account_summary(t, statuses)
    ranked = ranks_descending(summary, {"loan_sum": "rank_by_sum", "loan_count": "rank_by_count"})
    return ranked.select(
        "account_id", "loan_count", "loan_sum", "avg_loan", "rank_by_sum", "rank_by_count"
    )


def district_top_accounts(t: BankTables, k: int = 10, statuses: Sequence[str] = REPAID_STATUSES) -> DataFrame:
    """The k accounts with the largest repaid sum in each branch district, ties kept.

    ``rank <= k`` over a per-district window lets Spark insert a partial
    group limit before the shuffle, so at most k (plus ties) accounts per
    district leave each map task, however many accounts a district holds.
    """
    sums = (
        per_account(repaid(t.loan, statuses))
        .where(F.col("amount_sum").isNotNull())
        .select("account_id", F.col("amount_sum").alias("loan_sum"))
    )
    placed = sums.join(
        t.account.where(F.col("district_id").isNotNull()).select("account_id", "district_id"), "account_id"
    )
    w = Window.partitionBy("district_id").orderBy(F.desc("loan_sum"))
    return (
        placed.withColumn("rank_in_district", F.rank().over(w))
        .where(F.col("rank_in_district") <= k)
        .select("district_id", "account_id", "loan_sum", F.col("rank_in_district").cast("int"))
    )


DISTRICT_TOP_ACCOUNTS_SQL = """
WITH sums AS (
  SELECT account_id, SUM(amount) AS loan_sum FROM loan
  WHERE status IN ('A', 'C') GROUP BY account_id HAVING SUM(amount) IS NOT NULL),
placed AS (
  SELECT a.district_id, s.account_id, CAST(s.loan_sum AS BIGINT) AS loan_sum
  FROM sums s JOIN bank_account a ON s.account_id = a.account_id
  WHERE a.district_id IS NOT NULL),
ranked AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY district_id ORDER BY loan_sum DESC) AS INTEGER) AS rank_in_district
  FROM placed)
SELECT * FROM ranked WHERE rank_in_district <= 10
"""


def loan_trends_by_region_rollup(t: BankTables) -> DataFrame:
    """Loan count and amount by owner region, district and grant year, with subtotals.

    Every loan row counts (any status), once per owner link of its account.
    Levels: (region, district, year), (region, district), (region) and the
    grand total; a rolled-up key shows NULL.  Accounts are summed per district and
    year first, so only these sums are multiplied by the levels.
    """
    accounts = per_account(t.loan, [F.year("date").alias("loan_year")])
    owners = holders(t.disp, t.client, owners_only=True, client_cols=["district_id"])
    district = t.district.select("district_id", F.col("A3").alias("region"))
    years = accounts.join(owners, "account_id").groupBy("district_id", "loan_year").agg(
        F.sum("rows").alias("rows"), F.sum("amount_sum").alias("amount_sum")
    )
    return years.join(district, "district_id").rollup("region", "district_id", "loan_year").agg(
        F.sum("rows").cast("long").alias("loan_count"),
        F.sum("amount_sum").cast("long").alias("loan_sum"),
    )
