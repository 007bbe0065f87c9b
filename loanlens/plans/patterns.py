"""Sequences of account movements before a loan, and how common each is among repaid and unpaid loans.

A movement is told by its kind and the number of digits of its amount, so there are at most 20 different
ones, and an account has at most one set of them a day.  A busy account is therefore no longer than the calendar
when its days are searched, in one walk from the oldest to the newest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.relations import status_in
from loanlens.plans.snapshots import newest_per_loan
from loanlens.schema import KNOWN_STATUSES, NOT_REPAID_STATUSES
from loanlens.sources.tables import BankTables

#: The amounts have up to ten digits before the point.
_DIGITS = 10
MOVEMENTS = [f"{kind} {digits}" for kind in ("CREDIT", "WITHDRAWAL") for digits in range(1, _DIGITS + 1)]
#: A pattern is numbered by its three movements in this base; 0 stands for none, and the pattern of none is any history.
_BASE = len(MOVEMENTS) + 1
_NEVER = -(10**9)


def patterns_shown(days: np.ndarray, movements: np.ndarray, grants: np.ndarray, span: int) -> np.ndarray:
    """Numbers of the patterns that occur within the ``span`` days before any of the ``grants``.

    ``days`` ascend, ``movements`` has a bit for each movement of the day, and ``grants`` ascend.
    ``start[a, b]`` is the latest day on which a movement ``a`` was followed by a later ``b``.
    """
    following = np.searchsorted(grants, days, side="right")
    near = following < len(grants)
    near[near] = days[near] >= grants[following[near]] - span
    days, movements, following = days[near], movements[near], following[near]
    shown = np.zeros((_BASE,) * 3, dtype=bool)
    shown[0, 0, 0] = len(days) > 0
    start = np.full((_BASE, _BASE), _NEVER)
    start[0, 0] = -_NEVER
    bits = (movements[:, None] >> np.arange(_BASE - 1)) & 1
    for day, has, grant in zip(days, bits, following):
        today = np.flatnonzero(has) + 1
        shown[:, :, today] |= (start >= grants[grant] - span)[:, :, None]
        start[1:, today] = np.maximum(start[1:, today], start[0, 1:, None])
        start[0, today] = day
    return np.flatnonzero(shown)


def _shown_before(span: int):
    @F.pandas_udf("array<int>")
    def shown(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for days, movements, grants in parts:
            yield pd.Series([patterns_shown(d, m, g, span) for d, m, g in zip(days, movements, grants)], dtype=object)

    return shown


def daily_movements(transactions: DataFrame) -> DataFrame:
    """Per account its days with credits or withdrawals, ascending, and a bit for each different movement of the day.

    Repeated rows add nothing to a day.  The accounts keep to the session's number of shuffle partitions: they are
    few bytes but long to search, and would otherwise be merged into a few tasks.
    """
    tasks = int(transactions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = F.upper("type")
    digits = F.length(F.floor(F.abs("amount")).cast("string"))
    bit = digits - 1 + F.when(kind == "WITHDRAWAL", _DIGITS).otherwise(0)
    days = (
        transactions.where(kind.isin("CREDIT", "WITHDRAWAL") & F.col("date").isNotNull() & F.col("amount").isNotNull())
        .select("account_id", F.unix_date("date").alias("day"), F.expr("1L").alias("one"), bit.alias("bit"))
        .groupBy("account_id", "day")
        .agg(F.bit_or(F.call_function("shiftleft", "one", "bit")).alias("movements"))
    )
    ordered = F.sort_array(F.collect_list(F.struct("day", "movements")))
    return days.repartition(tasks, "account_id").groupBy("account_id").agg(ordered.alias("d")).select("account_id", "d.day", "d.movements")


def transaction_patterns_by_outcome(
    t: BankTables, transactions: DataFrame, days: int = 365, min_share: float = 0.05
) -> DataFrame:
    """One row per pattern of one to three movements that at least ``min_share`` of the accounts show, by outcome.

    A loan's history is what its account did on the ``days`` days before the grant, and the movements of a
    pattern lie on different days.  Accounts count once per outcome however many loans they have; the
    shares are of accounts with any history before a loan of that outcome, NULL if there are none.
    """
    loans = newest_per_loan(t.loan, ["loan_id", "account_id", "date", "status"])
    grants = (
        loans.where(F.col("date").isNotNull() & status_in(KNOWN_STATUSES))
        .groupBy("account_id", status_in(NOT_REPAID_STATUSES).alias("lost"))
        .agg(F.sort_array(F.collect_set(F.unix_date("date"))).alias("grants"))
    )
    accounts = (
        grants.join(daily_movements(transactions), "account_id")
        .select("lost", F.explode(_shown_before(days)("day", "movements", "grants")).alias("number"))
        .groupBy("number")
        .agg(F.count_if(~F.col("lost")).alias("repaid_accounts"), F.count_if("lost").alias("not_repaid_accounts"))
    )
    everything = Window.partitionBy()  # at most one row per possible pattern

    def share(count: str):
        with_history = F.max(F.when(F.col("number") == 0, F.col(count))).over(everything)
        return F.when(with_history > 0, F.col(count) / with_history)

    names = F.array(*(F.lit(m) for m in MOVEMENTS))
    numbers = F.expr(f"filter(array(number div {_BASE * _BASE}, number div {_BASE} % {_BASE}, number % {_BASE}), x -> x > 0)")
    pattern = F.array_join(F.transform(numbers, lambda x: F.element_at(names, x.cast("int"))), " > ")
    return (
        accounts.select(
            "number",
            pattern.alias("pattern"),
            "repaid_accounts",
            share("repaid_accounts").alias("repaid_share"),
            "not_repaid_accounts",
            share("not_repaid_accounts").alias("not_repaid_share"),
        )
        .where((F.col("number") > 0) & (F.greatest("repaid_share", "not_repaid_share") >= min_share))
        .drop("number")
    )
