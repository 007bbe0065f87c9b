"""What each loan owes and has paid, and what each account held at every month's end."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import as_date
from loanlens.plans.rates import term_months
from loanlens.plans.snapshots import newest_per_loan
from loanlens.sources.tables import BankTables


def loans_with_term(t: BankTables) -> DataFrame:
    """Current loans that are paid in instalments, with their number of instalments (rounded half up)."""
    loans = newest_per_loan(t.loan, ["loan_id", "account_id", "date", "amount", "payments"])
    return (
        loans.where("date is not null and amount > 0 and payments > 0")
        .withColumn("term", term_months())
        .where("term >= 1")
    )


#: Rows that one task compares at a time; they take it some 150 MB.
COMPARED_PER_TASK = 500_000


def each_once(rows: DataFrame, stored: int, *together: str) -> DataFrame:
    """``rows`` without those repeating a ``trans_id``, all rows of each ``together`` in one task.

    Repeats agree in every column, so they meet there, and sums by ``together`` need not
    move the rows again.  ``stored`` is the most rows there can be.  It sets the number of
    tasks, since a task holds the numbers of all rows that it compares.
    """
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-stored // COMPARED_PER_TASK))
    return rows.repartition(tasks, *together).dropDuplicates([*together, "trans_id"]).drop("trans_id")


def counted_payments(transactions: DataFrame, last: datetime.date) -> DataFrame:
    """``loan_id, date, amount`` of the withdrawals dated by ``last`` that name a loan; rows repeating a ``trans_id`` count once."""
    paid = (
        transactions.where(F.col("loan_id").isNotNull() & (F.upper("type") == "WITHDRAWAL"))
        .where(F.col("amount").isNotNull() & (F.col("date") <= F.lit(last)))
        .select("trans_id", "loan_id", "date", "amount")
    )
    return each_once(paid, transactions.count(), "loan_id")


def loan_payment_schedule(t: BankTables) -> DataFrame:
    """One row per current loan and instalment, the first due in the month after the grant.

    The term is the amount over the instalment, rounded half up.  Loans without a
    date, or without a positive amount and instalment, have no rows.
    """
    return (
        loans_with_term(t)
        .withColumn("instalment_no", F.explode(F.sequence(F.lit(1), F.col("term"))))
        .select(
            "loan_id",
            "account_id",
            "instalment_no",
            F.add_months(F.trunc("date", "month"), F.col("instalment_no")).alias("due_month"),
            F.col("payments").alias("due_amount"),
        )
    )


def loan_arrears(t: BankTables, transactions: DataFrame, as_of="1999-12-31") -> DataFrame:
    """What every loan with an instalment due by ``as_of`` owed and paid until then.

    Payments are the withdrawals that name the loan; rows repeating a ``trans_id``
    count once.  They settle the oldest instalments first: ``instalments_behind``
    counts those not covered in full and ``unpaid_since`` is the month of the
    first of them.  All instalments of a loan are equal, so both follow by
    arithmetic and the schedule is never expanded.
    """
    last = F.lit(as_date(as_of))
    paid = (
        counted_payments(transactions, as_date(as_of))
        .groupBy("loan_id")
        .agg(F.sum("amount").cast("decimal(22,2)").alias("paid_sum"))
    )
    months = F.months_between(F.trunc(last, "month"), F.trunc("date", "month")).cast("int")
    covered = F.least(F.expr("paid_sum div payments"), F.col("due")).cast("int")
    return (
        loans_with_term(t)
        .withColumn("due", F.least("term", months))
        .where("due >= 1")
        .join(paid, "loan_id", "left")
        .withColumn("paid_sum", F.coalesce("paid_sum", F.lit(0).cast("decimal(22,2)")))
        .withColumn("covered", covered)
        .select(
            "loan_id",
            (F.col("due") * F.col("payments")).cast("decimal(22,2)").alias("due_sum"),
            "paid_sum",
            (F.col("due") - F.col("covered")).cast("long").alias("instalments_behind"),
            F.when(
                F.col("covered") < F.col("due"), F.add_months(F.trunc("date", "month"), F.col("covered") + 1)
            ).alias("unpaid_since"),
        )
    )


def _movements(transactions: DataFrame) -> DataFrame:
    """``trans_id, account_id, date, moved`` of every stored credit and withdrawal that has a date and an amount."""
    kind = F.upper("type")
    moved = F.when(kind == "CREDIT", F.col("amount")).when(kind == "WITHDRAWAL", -F.col("amount"))
    return transactions.select("trans_id", "account_id", "date", moved.alias("moved")).where(
        "date is not null and moved is not null"
    )


def counted_movements(transactions: DataFrame) -> DataFrame:
    """``account_id, date, moved`` of every credit (above 0) and withdrawal (below 0).

    Rows repeating a ``trans_id`` count once; rows of another type, or without date or
    amount, do not count.  All rows of an account and date are in one task.
    """
    return each_once(_movements(transactions), transactions.count(), "account_id", "date")


def account_balance_history(transactions: DataFrame) -> DataFrame:
    """Balance of every account at each month's end, months without a transaction included.

    Credits add to a balance that starts at 0 and withdrawals take from it.  Rows
    repeating a ``trans_id`` count once; rows of another type, or without date or
    amount, do not count.  Every account runs to the latest month of the table.  Rows are
    dealt out and summed per account and month first, so a busy account is spread over its
    months and reaches the running sum with one row for each.
    """
    monthly = transactions.withColumn("date", F.trunc("date", "month"))
    months = counted_movements(monthly).groupBy("account_id", F.col("date").alias("month")).agg(F.sum("moved").alias("moved"))
    latest = _movements(monthly).agg(F.max("date").alias("latest"))  # repeats do not change it
    so_far = Window.partitionBy("account_id").orderBy("month")
    following = F.coalesce(F.lead("month").over(so_far), F.add_months("latest", 1))
    return (
        months.join(F.broadcast(latest))
        .select("account_id", "month", F.sum("moved").over(so_far).alias("balance"), following.alias("following"))
        .withColumn("month", F.explode(F.expr("sequence(month, add_months(following, -1), interval 1 month)")))
        .select("account_id", F.last_day("month").alias("month_end"), F.col("balance").cast("decimal(22,2)").alias("balance"))
    )
