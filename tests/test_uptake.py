"""Loan uptake by account opening cohort on hand-built accounts with known answers."""

from decimal import Decimal

from loanlens.plans.uptake import loan_uptake_by_opening_cohort

from .tables import D, loan, tables


def test_uptake_counts_borrowers_and_months_to_first_loan(spark):
    t = tables(
        spark,
        accounts=[
            (1, 5, "MONTHLY", D(1995, 3, 10)),
            (2, 5, "MONTHLY", D(1995, 7, 1)),
            (3, 5, "MONTHLY", D(1995, 12, 31)),
            (4, 5, None, D(1996, 2, 1)),
        ],
        loans=[
            # account 1: a repeated row and a later loan; the first loan is two months after opening
            loan(1, 1, 100, date=D(1995, 5, 20)),
            loan(1, 1, 100, date=D(1995, 5, 20)),
            loan(2, 1, 50, "B", date=D(1996, 1, 1)),
            # account 3 borrows, but its only loan has no grant date
            loan(3, 3, 70, date=None),
            # account 4's loan predates its opening month by one month
            loan(4, 4, 80, "D", date=D(1996, 1, 15)),
            # an account missing from the account table has no cohort
            loan(5, 99, 90, date=D(1995, 6, 1)),
        ],
    )
    got = sorted(
        (tuple(r) for r in loan_uptake_by_opening_cohort(t).collect()), key=lambda r: (r[0], r[1] or "")
    )
    assert got == [
        (1995, "MONTHLY", 3, 2, Decimal("0.6667"), Decimal("2.0000")),
        (1996, None, 1, 1, Decimal("1.0000"), Decimal("-1.0000")),
    ]


def test_uptake_without_loans(spark):
    t = tables(spark, accounts=[(1, 5, "WEEKLY", D(1997, 1, 1))])
    (row,) = loan_uptake_by_opening_cohort(t).collect()
    assert tuple(row) == (1997, "WEEKLY", 1, 0, Decimal("0.0000"), None)
