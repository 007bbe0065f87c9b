"""Patterns of movements before a loan against trying every sequence."""

import datetime
import itertools
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from loanlens.plans.patterns import transaction_patterns_by_outcome
from loanlens.schema import TRANS
from loanlens.sources.tables import load_tables

from .tables import D, loan, tables


def tried(loans, transactions, days, min_share):
    """The report from rows of (account, date, status) and (account, date, type, amount), sequence by sequence."""
    moves = defaultdict(lambda: defaultdict(set))
    for account, day, kind, amount in transactions:
        if day and amount is not None and kind and kind.upper() in ("CREDIT", "WITHDRAWAL"):
            moves[account][f"{kind.upper()} {len(str(int(amount)))}"].add(day)
    moves = {account: {event: sorted(on) for event, on in events.items()} for account, events in moves.items()}
    shown, having = defaultdict(lambda: (set(), set())), (set(), set())
    for account, granted, lost in {(a, d, s in ("B", "D")) for a, d, s in loans if d and s in ("A", "B", "C", "D")}:
        history = {}
        for event, on in moves.get(account, {}).items():
            within = on[bisect_left(on, granted - datetime.timedelta(days)) : bisect_left(on, granted)]
            if within:
                history[event] = within
                having[lost].add(account)
        for a, c in itertools.product(history, history):
            shown[a][lost].add(account)
            if history[a][0] < history[c][-1]:
                shown[f"{a} > {c}"][lost].add(account)
            for b, on in history.items():
                after = bisect_right(on, history[a][0])
                if after < len(on) and on[after] < history[c][-1]:
                    shown[f"{a} > {b} > {c}"][lost].add(account)
    rows = set()
    for pattern, accounts in shown.items():
        shares = [len(a) / len(h) if h else None for a, h in zip(accounts, having)]
        if any(s is not None and s >= min_share for s in shares):
            rows.add((pattern, len(accounts[0]), shares[0], len(accounts[1]), shares[1]))
    return rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equal_to_trying_every_sequence(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    bank, trans = load_tables(spark, source), spark.read.parquet(f"{source}/trans.parquet")
    loans = bank.loan.toPandas().sort_values("loaded_at").drop_duplicates("loan_id", keep="last")
    kept = [(r.account_id, r.date if isinstance(r.date, datetime.date) else None, r.status) for r in loans.itertuples()]
    moves = [tuple(r) for r in trans.select("account_id", "date", "type", "amount").collect()]
    got = transaction_patterns_by_outcome(bank, trans).collect()
    assert len(got) > 10
    assert {tuple(r) for r in got} == tried(kept, moves, 365, 0.05)


def test_days_and_order(spark):
    moves = [
        (1, 5, D(1999, 1, 1), "credit", 2500, None),
        (1, 5, D(1999, 1, 1), "credit", 2500, None),
        (2, 5, D(1999, 1, 1), "WITHDRAWAL", 0, None),
        (3, 5, D(1999, 1, 9), "WITHDRAWAL", 3, None),
        (4, 5, D(1999, 1, 10), "CREDIT", 9, None),
        (5, 5, None, "CREDIT", 9, None),
        (6, 5, D(1999, 1, 2), "OTHER", 9, None),
    ]
    bank = tables(spark, loans=[loan(1, 5, 10, "A", D(1999, 1, 10)), loan(2, 6, 10, "D", D(1999, 1, 10))])
    trans = spark.createDataFrame(moves, "trans_id long, account_id long, date date, type string, amount int, loan_id long")
    patterns = {r.pattern: tuple(r)[1:] for r in transaction_patterns_by_outcome(bank, trans, days=9).collect()}
    assert set(patterns) == {"CREDIT 4", "WITHDRAWAL 1", "CREDIT 4 > WITHDRAWAL 1", "WITHDRAWAL 1 > WITHDRAWAL 1"}
    assert set(patterns.values()) == {(1, 1.0, 0, None)}
    assert [r.pattern for r in transaction_patterns_by_outcome(bank, trans, days=8).collect()] == ["WITHDRAWAL 1"]


def test_no_transactions(spark):
    assert transaction_patterns_by_outcome(tables(spark), spark.createDataFrame([], TRANS)).count() == 0
