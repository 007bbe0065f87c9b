"""Client screening: owners whose repaid loans pass balance, count and birth tests.

The balance (``saldo_konta``) is the sum of repaid amounts minus the sum of
instalments; each sum skips NULLs and the difference is NULL when either sum
is.  All tests are strict.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.relations import holders, owned_repaid, per_account
from loanlens.schema import REPAID_STATUSES
from loanlens.sources.tables import BankTables


def _date(value: str | datetime.date) -> datetime.date:
    return value if isinstance(value, datetime.date) else datetime.date.fromisoformat(value)


def _client_balances(t: BankTables, statuses: Sequence[str], born_after=None) -> DataFrame:
    client = t.client
    if born_after is not None:
        client = client.where(F.col("birth_date") > F.lit(_date(born_after)))
    joined = owned_repaid(t.loan, t.disp, client, ["birth_date"], statuses)
    per_client = joined.groupBy("client_id").agg(
        F.first("birth_date").alias("birth_date"),
        F.sum("amount_sum").cast("long").alias("loan_amount"),
        F.sum("loans").cast("long").alias("loan_count"),
        F.sum("payments_sum").cast("decimal(22,2)").alias("payments_sum"),
    )
    return per_client.withColumn(
        "saldo_konta", (F.col("loan_amount") - F.col("payments_sum")).cast("decimal(23,2)")
    )


def client_screen(
    t: BankTables,
    born_after: str | datetime.date | None = "1990-12-31",
    balance_over: float | None = 1000,
    loans_over: int | None = 5,
    statuses: Sequence[str] = REPAID_STATUSES,
) -> DataFrame:
    """Owners born after a date whose repaid loans exceed a balance and a loan-count threshold.

    Passing None for a parameter switches its test off.  The birth test
    filters clients before the join, so it reaches the client scan.
    """
    balances = _client_balances(t, statuses, born_after)
    keep = F.lit(True)
    if balance_over is not None:
        keep = keep & (F.col("saldo_konta") > F.lit(balance_over))
    if loans_over is not None:
        keep = keep & (F.col("loan_count") > F.lit(loans_over))
    return balances.where(keep).select("client_id", "loan_amount", "loan_count", "saldo_konta")


def client_screen_relaxed(t: BankTables, balance_over: float = 1000, statuses: Sequence[str] = REPAID_STATUSES) -> DataFrame:
    """The screen with only the balance test: most loans first, then client id."""
    return client_screen(t, None, balance_over, None, statuses).orderBy(F.desc("loan_count"), F.asc("client_id"))


def clients_born_after(t: BankTables, born_after: str | datetime.date = "1990-12-31") -> DataFrame:
    """Clients born strictly after a date (unknown birth dates excluded)."""
    return t.client.where(F.col("birth_date") > F.lit(_date(born_after))).select("client_id")


CLIENTS_BORN_AFTER_SQL = "SELECT client_id FROM bank_client WHERE birth_date > DATE '1990-12-31'"


def loans_per_client(t: BankTables) -> DataFrame:
    """Loan rows of any status per owner client, most first; clients without loans absent."""
    accounts = per_account(t.loan)
    owners = holders(t.disp, t.client, owners_only=True)
    return (
        accounts.join(owners, "account_id")
        .groupBy("client_id")
        .agg(F.sum("rows").cast("long").alias("loan_count"))
        .orderBy(F.desc("loan_count"), F.asc("client_id"))
    )


def client_balances(t: BankTables, balance_over: float = 1000, statuses: Sequence[str] = REPAID_STATUSES) -> DataFrame:
    """Owners whose repaid amount minus instalments exceeds the threshold, with both terms."""
    return (
        _client_balances(t, statuses)
        .where(F.col("saldo_konta") > F.lit(balance_over))
        .select("client_id", "loan_amount", "payments_sum", "saldo_konta")
    )


def screen_condition_counts(
    t: BankTables,
    born_after: str | datetime.date = "1990-12-31",
    balance_over: float = 1000,
    loans_over: int = 5,
    statuses: Sequence[str] = REPAID_STATUSES,
) -> DataFrame:
    """Why a screen came back empty: owners passing each test alone, and all three at once.

    The population is every owner with a repaid loan row; NULL values fail a
    test.  One aggregation gives the four counts, unpivoted into rows.
    """
    b = _client_balances(t, statuses)
    born = F.coalesce(F.col("birth_date") > F.lit(_date(born_after)), F.lit(False))
    count = F.coalesce(F.col("loan_count") > F.lit(loans_over), F.lit(False))
    balance = F.coalesce(F.col("saldo_konta") > F.lit(balance_over), F.lit(False))
    counts = b.agg(
        F.count_if(born).alias("born_after"),
        F.count_if(count).alias("loans_over"),
        F.count_if(balance).alias("balance_over"),
        F.count_if(born & count & balance).alias("all"),
    )
    return counts.unpivot([], ["born_after", "loans_over", "balance_over", "all"], "screen_test", "clients").select(
        "screen_test", F.col("clients").cast("long")
    )
