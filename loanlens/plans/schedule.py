"""Scheduled instalment inflow: what the loan book is due to pay back, month by month.

Each current loan (newest row per loan number) with a known status, a grant
date, a positive amount and a positive instalment owes one instalment a month
for its implied term, starting in the month after the grant.  The report sums
those instalments per calendar month, and separately the part owed by loans
that are not being repaid (B or D), the inflow at risk.

A loan is never expanded into its instalments.  Each loan adds two delta rows,
+instalment in its first due month and -instalment in the month after its
last; deltas are summed per month with map-side partial aggregation (so a
busy account or month costs one row per task), and a running sum over the
months gives each month's totals, carried forward over months without a
delta.  The delta months are bounded by the span of grant dates plus the
longest term rather than by the number of loans, so the running window's
single partition holds a few hundred rows at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.relations import status_in
from loanlens.plans.rates import term_months
from loanlens.plans.snapshots import newest_per_loan
from loanlens.schema import KNOWN_STATUSES, NOT_REPAID_STATUSES
from loanlens.sources.tables import BankTables

_EPOCH = "1970-01-01"


def _month_index(date: F.Column) -> F.Column:
    """Months since January 1970 of a date's month."""
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def scheduled_loans(t: BankTables) -> DataFrame:
    """Current loans that carry a schedule: ``loan_id, first_due, end_due, instalment, at_risk``.

    ``first_due`` and ``end_due`` are month indexes; the instalments fall in
    ``[first_due, end_due)``.
    """
    current = newest_per_loan(t.loan, ["loan_id", "date", "amount", "payments", "status"]).where(
        status_in(KNOWN_STATUSES)
    )
    valid = (
        F.col("date").isNotNull()
        & (F.col("amount") > 0)
        & (F.col("payments") > 0)
    )
    rows = current.where(valid).select(
        "loan_id",
        (_month_index(F.col("date")) + 1).alias("first_due"),
        term_months().alias("term"),
        F.col("payments").alias("instalment"),
        F.col("status").isin(*NOT_REPAID_STATUSES).alias("at_risk"),
    )
    return rows.where(F.col("term") >= 1).select(
        "loan_id",
        "first_due",
        (F.col("first_due") + F.col("term")).alias("end_due"),
        "instalment",
        "at_risk",
    )


def scheduled_repayments_by_month(t: BankTables) -> DataFrame:
    """Per calendar month: loans with an instalment due, the instalments due, and those of loans not repaid.

    Columns: ``month_start DATE, loans_due BIGINT, scheduled_amount DECIMAL(22,2),
    at_risk_amount DECIMAL(22,2)``; months where no instalment is due are absent.
    """
    loans = scheduled_loans(t)
    zero = F.lit(0).cast("decimal(12,2)")
    risky = F.when(F.col("at_risk"), F.col("instalment")).otherwise(zero)
    deltas = loans.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("first_due").alias("m"),
                    F.lit(1).alias("d_loans"),
                    F.col("instalment").alias("d_amount"),
                    risky.alias("d_risk"),
                ),
                F.struct(
                    F.col("end_due").alias("m"),
                    F.lit(-1).alias("d_loans"),
                    (-F.col("instalment")).alias("d_amount"),
                    (-risky).alias("d_risk"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    per_month = deltas.groupBy("m").agg(
        F.sum("d_loans").alias("d_loans"),
        F.sum("d_amount").alias("d_amount"),
        F.sum("d_risk").alias("d_risk"),
    )
    months = Window.orderBy("m")
    upto = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_month.select(
        "m",
        F.lead("m").over(months).alias("next_m"),
        F.sum("d_loans").over(upto).alias("loans_due"),
        F.sum("d_amount").over(upto).alias("scheduled_amount"),
        F.sum("d_risk").over(upto).alias("at_risk_amount"),
    )
    filled = running.where(F.col("loans_due") > 0).select(
        F.explode(F.sequence("m", F.coalesce(F.col("next_m"), F.col("m") + 1) - 1)).alias("m"),
        "loans_due",
        "scheduled_amount",
        "at_risk_amount",
    )
    return filled.select(
        F.add_months(F.lit(_EPOCH).cast("date"), F.col("m").cast("int")).alias("month_start"),
        F.col("loans_due").cast("long").alias("loans_due"),
        F.col("scheduled_amount").cast("decimal(22,2)").alias("scheduled_amount"),
        F.col("at_risk_amount").cast("decimal(22,2)").alias("at_risk_amount"),
    )


SCHEDULED_REPAYMENTS_BY_MONTH_SQL = """
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC) AS rn FROM loan
  ) WHERE rn = 1
), scheduled AS (
  SELECT date, payments, status IN ('B', 'D') AS at_risk,
         CAST(round(CAST(amount AS DECIMAL(20,0)) / payments) AS INTEGER) AS term
  FROM current
  WHERE status IN ('A', 'B', 'C', 'D') AND date IS NOT NULL AND amount > 0 AND payments > 0
), instalments AS (
  SELECT date, payments, at_risk, unnest(range(1, term + 1)) AS k FROM scheduled WHERE term >= 1
)
SELECT CAST(date_trunc('month', date) + to_months(CAST(k AS INTEGER)) AS DATE) AS month_start,
       CAST(COUNT(*) AS BIGINT) AS loans_due,
       CAST(SUM(payments) AS DECIMAL(22,2)) AS scheduled_amount,
       CAST(SUM(CASE WHEN at_risk THEN payments ELSE 0 END) AS DECIMAL(22,2)) AS at_risk_amount
FROM instalments
GROUP BY 1
"""
