"""Loans over time: their status as periods, and what the borrowing account looked like at the grant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.relations import status_in
from loanlens.plans.ledger import counted_movements
from loanlens.plans.snapshots import newest_per_loan
from loanlens.schema import NOT_REPAID_STATUSES, REPAID_STATUSES
from loanlens.sources.tables import BankTables


def loan_status_history(t: BankTables) -> DataFrame:
    """One row per loan and period of unchanged status, without gaps; the last period has no end.

    A period starts when the first row with its status reached the store.
    Statuses are compared as stored, and a missing status is one of its own.
    """
    versions = t.loan.groupBy("loan_id", "loaded_at").agg(F.max("status").alias("status"))
    by_time = Window.partitionBy("loan_id").orderBy("loaded_at")
    same = F.col("status").eqNullSafe(F.lag("status").over(by_time)) & F.lag("loaded_at").over(by_time).isNotNull()
    return (
        versions.withColumn("same", same)
        .where(~F.col("same"))
        .select(
            "loan_id",
            "status",
            F.col("loaded_at").alias("valid_from"),
            F.lead("loaded_at").over(by_time).alias("valid_to"),
        )
    )


def account_history_at_grant(t: BankTables, transactions: DataFrame) -> DataFrame:
    """Per current loan: the account's age, balance and earlier loans on the day of the grant.

    Only what happened strictly before that day counts.  Loans and transactions
    are summed per account and day first, so the running sums see at most two
    rows a day of a busy account, and its loans meet them spread over the days.
    """
    loans = newest_per_loan(t.loan, ["loan_id", "account_id", "date", "amount", "status"]).where("date is not null")
    granted = loans.groupBy("account_id", "date").agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("principal"),
        F.lit(None).cast("decimal(22,2)").alias("moved"),
    )
    moved = counted_movements(transactions).groupBy("account_id", "date").agg(
        F.lit(0).cast("long").alias("loans"),
        F.lit(0).cast("long").alias("principal"),
        F.sum("moved").cast("decimal(22,2)").alias("moved"),
    )
    before = "OVER (PARTITION BY account_id ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)"
    history = (
        granted.union(moved)
        .select(
            "account_id",
            "date",
            "loans",
            F.expr(f"coalesce(sum(loans) {before}, 0)").alias("earlier_loans"),
            F.expr(f"coalesce(sum(principal) {before}, 0)").alias("earlier_principal"),
            F.expr(f"max(CASE WHEN loans > 0 THEN date END) {before}").alias("last_loan"),
            F.expr(f"sum(moved) {before}").cast("decimal(22,2)").alias("balance_before"),
        )
        .where("loans > 0")
        .join(t.account.select("account_id", "opened"), "account_id", "left")
        .drop("loans")
    )
    return loans.join(history, ["account_id", "date"]).select(
        "loan_id",
        "account_id",
        F.datediff("date", "opened").alias("account_age_days"),
        "earlier_loans",
        "earlier_principal",
        F.datediff("date", "last_loan").alias("days_since_last_loan"),
        "balance_before",
        F.when(status_in(NOT_REPAID_STATUSES), 1).when(status_in(REPAID_STATUSES), 0).alias("not_repaid"),
    )
