"""Scheduled instalments per month against a brute-force expansion of every instalment."""

import datetime
from collections import defaultdict
from decimal import Decimal

from loanlens.plans.schedule import scheduled_repayments_by_month

from .tables import D, T0, loan, tables

LATER = T0 + datetime.timedelta(days=30)


def _brute_force(loans):
    """Expand each current loan into its instalments and sum them per month."""
    newest = {}
    for row in loans:
        loan_id, loaded_at = row[0], row[6]
        if loan_id not in newest or loaded_at > newest[loan_id][6]:
            newest[loan_id] = row
    due = defaultdict(lambda: [0, Decimal("0.00"), Decimal("0.00")])
    for _, _, date, amount, payments, status, _ in newest.values():
        if status not in ("A", "B", "C", "D") or date is None or not amount or amount <= 0:
            continue
        if payments is None or payments <= 0:
            continue
        term = int((Decimal(amount) / payments).quantize(Decimal("1"), rounding="ROUND_HALF_UP"))
        for k in range(1, term + 1):
            index = date.year * 12 + date.month - 1 + k
            month = D(index // 12, index % 12 + 1, 1)
            due[month][0] += 1
            due[month][1] += payments
            if status in ("B", "D"):
                due[month][2] += payments
    return sorted((m, n, a, r) for m, (n, a, r) in due.items())


def test_schedule_matches_expanded_instalments(spark):
    loans = [
        loan(1, 10, 1200, "A", D(1995, 1, 15), 100),        # 12 months from February 1995
        loan(2, 10, 600, "D", D(1995, 6, 30), 50),          # overlaps loan 1, not repaid
        loan(3, 11, 240, "C", D(1999, 11, 2), 20),          # runs from December 1999 into 2000
        loan(3, 11, 240, "B", D(1999, 11, 2), 20, LATER),   # re-sent: the later row counts
        loan(4, 12, 1200, "A", D(1997, 3, 1), 100),         # after a gap with nothing due
        loan(4, 12, 1200, "A", D(1997, 3, 1), 100),         # exact repeat, counted once
        loan(5, 12, 500, "a", D(1996, 1, 1), 50),           # unknown status (lower case)
        loan(6, 12, 500, "A", None, 50),                    # no grant date
        loan(7, 12, 500, "A", D(1996, 1, 1), 0),            # no instalment
        loan(8, 12, 10, "A", D(1996, 1, 1), 500),           # implied term rounds to 0 months
        loan(9, 12, None, "C", D(1996, 1, 1), 50),          # no amount
    ]
    got = sorted(tuple(r) for r in scheduled_repayments_by_month(tables(spark, loans=loans)).collect())
    assert got == _brute_force(loans)
    months = [r[0] for r in got]
    assert D(1996, 6, 1) in months
    assert D(1996, 7, 1) not in months and D(1997, 3, 1) not in months
    assert D(1997, 4, 1) in months
    assert got[-1][0] == D(2000, 11, 1)


def test_schedule_of_no_loans_is_empty(spark):
    assert scheduled_repayments_by_month(tables(spark)).collect() == []
