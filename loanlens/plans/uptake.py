"""Loan uptake by account opening cohort: how many accounts of each opening year borrow, and how soon.

An account borrows when it has at least one loan row (any status, any
version).  Its first loan is its earliest non-NULL grant date, and the wait is
counted in calendar months from the opening month to that month.  Accounts
are grouped by opening year and statement frequency (a NULL frequency is its
own group).  Loan rows of accounts missing from the account table have no
cohort and drop out.

The loan table is reduced to one row per account before the join (map-side
partial aggregation collapses a pooled account with a large share of the
rows), so the join pairs one account row with at most one loan-summary row
and no join key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numeric import half_up_sql, mean_half_up, ratio_half_up
from loanlens.sources.tables import BankTables


def _month_index(date: F.Column) -> F.Column:
    return F.year(date) * 12 + F.month(date)


def loan_uptake_by_opening_cohort(t: BankTables) -> DataFrame:
    """Per opening year and frequency: accounts, borrowing accounts, their share, and the mean wait for a first loan.

    Columns: ``opened_year INT, frequency STRING, accounts BIGINT,
    borrowing_accounts BIGINT, uptake DECIMAL(38,4)`` (borrowing share,
    rounded half up) and ``avg_months_to_first_loan DECIMAL(22,4)`` (over
    borrowing accounts with a dated loan; negative when a loan predates the
    account's opening; NULL when no such account).
    """
    first_loans = t.loan.groupBy("account_id").agg(
        F.lit(True).alias("borrows"), F.min("date").alias("first_loan")
    )
    accounts = t.account.select("account_id", "frequency", "opened")
    joined = accounts.join(first_loans, "account_id", "left").select(
        F.year("opened").alias("opened_year"),
        "frequency",
        F.coalesce("borrows", F.lit(False)).alias("borrows"),
        (_month_index(F.col("first_loan")) - _month_index(F.col("opened"))).alias("wait"),
    )
    per_cohort = joined.groupBy("opened_year", "frequency").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if("borrows").alias("borrowing_accounts"),
        mean_half_up("wait").alias("avg_months_to_first_loan"),
    )
    return per_cohort.select(
        F.col("opened_year").cast("int"),
        "frequency",
        F.col("accounts").cast("long"),
        F.col("borrowing_accounts").cast("long"),
        ratio_half_up("borrowing_accounts", "accounts").alias("uptake"),
        "avg_months_to_first_loan",
    )


LOAN_UPTAKE_BY_OPENING_COHORT_SQL = f"""
WITH first_loans AS (
  SELECT account_id, MIN(date) AS first_loan FROM loan GROUP BY account_id),
joined AS (
  SELECT CAST(EXTRACT(YEAR FROM a.opened) AS INTEGER) AS opened_year, a.frequency,
         f.account_id IS NOT NULL AS borrows,
         (EXTRACT(YEAR FROM f.first_loan) * 12 + EXTRACT(MONTH FROM f.first_loan))
           - (EXTRACT(YEAR FROM a.opened) * 12 + EXTRACT(MONTH FROM a.opened)) AS wait
  FROM bank_account a LEFT JOIN first_loans f ON a.account_id = f.account_id),
cohorts AS (
  SELECT opened_year, frequency, COUNT(*) AS accounts, COUNT(*) FILTER (WHERE borrows) AS borrowing_accounts,
         SUM(wait) AS wait_sum, COUNT(wait) AS waits
  FROM joined GROUP BY opened_year, frequency)
SELECT opened_year, frequency, CAST(accounts AS BIGINT) AS accounts,
       CAST(borrowing_accounts AS BIGINT) AS borrowing_accounts,
       {half_up_sql("borrowing_accounts", "accounts", 4, 38)} AS uptake,
       {half_up_sql("wait_sum", "waits", 4, 22)} AS avg_months_to_first_loan
FROM cohorts
"""
