import datetime
import os
from decimal import Decimal

import pytest

from loanlens import jobs
from loanlens.plans import cards, history, ledger
from loanlens.schema import TRANS

from .conftest import duck_for, duck_rows, rows_of
from .tables import D, loan, tables


def at(day):
    return datetime.datetime(2000, 1, day)


def moves(spark, rows):
    return spark.createDataFrame([(i, a, d, k, None if x is None else Decimal(x), n) for i, a, d, k, x, n in rows], TRANS)


def test_arrears_settle_the_oldest_instalments_first(spark):
    loans = [loan(n, 5, 300, date=D(1999, 9, 30), payments="100") for n in (1, 2, 3)]
    loans += [loan(4, 5, 300, date=D(1999, 12, 1), payments="100"), loan(5, 5, 300, date=None, payments="100")]
    paid = [
        (1, 5, D(1999, 10, 9), "withdrawal", "150", 1), (1, 5, D(1999, 10, 9), "withdrawal", "150", 1),
        (2, 5, D(1999, 10, 9), "WITHDRAWAL", "900", 2), (3, 5, D(2000, 1, 1), "WITHDRAWAL", "900", 1),
        (4, 5, D(1999, 10, 9), "CREDIT", "300", 3), (5, 5, None, "WITHDRAWAL", "300", 3), (6, 5, D(1999, 1, 1), "WITHDRAWAL", "9", 99),
    ]
    got = {r.loan_id: tuple(r)[1:] for r in ledger.loan_arrears(tables(spark, loans=loans), moves(spark, paid)).collect()}
    assert got == {
        1: (Decimal(300), Decimal(150), 2, D(1999, 11, 1)),
        2: (Decimal(300), Decimal(900), 0, None),
        3: (Decimal(300), Decimal(0), 3, D(1999, 10, 1)),
    }


def test_history_counts_only_what_came_before_the_grant(spark):
    loans = [
        loan(1, 5, 100, "A", date=D(1995, 1, 1)), loan(2, 5, 200, "B", date=D(1995, 3, 1)),
        loan(3, 5, None, "a", date=D(1995, 3, 1)), loan(4, 5, 50, "D", date=D(1995, 3, 5)), loan(5, 6, 1, "C", date=D(1995, 1, 1)),
    ]
    bank = tables(spark, loans=loans, accounts=[(5, 1, "monthly", D(1995, 1, 11))])
    moved = moves(spark, [(1, 5, D(1995, 1, 1), "CREDIT", "70", None), (2, 5, D(1995, 3, 4), "withdrawal", "80", None)])
    got = sorted(tuple(r) for r in history.account_history_at_grant(bank, moved).collect())
    assert got == [
        (1, 5, -10, 0, 0, None, None, 0),
        (2, 5, 49, 1, 100, 59, Decimal(70), 1),
        (3, 5, 49, 1, 100, 59, Decimal(70), None),
        (4, 5, 53, 3, 300, 4, Decimal(-10), 1),
        (5, 6, None, 0, 0, None, None, 0),
    ]


def test_a_day_with_loans_and_movements_counts_only_for_later_days(spark):
    days = [D(1995, 3, 1), D(1995, 3, 1), D(1995, 3, 2), None]
    loans = [loan(n, 5, 100, date=date) for n, date in enumerate(days)] + [loan(9, None, 100, date=days[0])]
    paid = [(n, 5, date, "CREDIT", "10", None) for n, date in enumerate([days[0], days[0], days[2], None])]
    paid += [paid[0], (8, None, D(1995, 1, 1), "CREDIT", "10", None)]
    history_of = history.account_history_at_grant(tables(spark, loans=loans), moves(spark, paid))
    assert sorted(tuple(r) for r in history_of.collect()) == [
        (0, 5, None, 0, 0, None, None, 0), (1, 5, None, 0, 0, None, None, 0), (2, 5, None, 2, 200, 1, Decimal(20), 0)
    ]
    # The days go to the running sums as they are: one more sum by day would hold all of them in memory again.
    plan = history_of._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Window") : plan.index("Union")]


def test_equal_statuses_in_a_row_are_one_period(spark):
    steps = [(1, None), (2, None), (3, "C"), (4, "D"), (5, "D"), (6, "C"), (6, "C")]
    rows = [loan(1, 5, 100, status, loaded_at=at(day)) for day, status in reversed(steps)] + [loan(2, 5, 1, None, loaded_at=at(9))]
    got = sorted(history.loan_status_history(tables(spark, loans=rows)).collect(), key=lambda r: (r.loan_id, r.valid_from))
    assert [tuple(r) for r in got] == [
        (1, None, at(1), at(3)), (1, "C", at(3), at(4)), (1, "D", at(4), at(6)), (1, "C", at(6), None), (2, None, at(9), None),
    ]


def test_cards_of_one_day_share_their_next_card(spark):
    issued = [(1, 20, D(1996, 2, 29)), (2, 21, D(1996, 2, 29)), (4, 20, D(1999, 3, 1)), (3, 21, D(1999, 3, 1)), (3, 21, D(1999, 3, 1)), (5, 22, D(1997, 1, 1)), (6, 99, D(1998, 1, 1)), (7, 20, None)]
    bank = tables(spark, cards=[(c, d, "gold", day) for c, d, day in issued], disp=[(20, 10, 30, "OWNER"), (21, 10, 31, None), (22, 11, 32, "OWNER")])
    got = sorted((tuple(r) for r in cards.card_renewals(bank).collect()), key=lambda r: r[1])
    assert got == [
        (10, 1, D(1999, 2, 28), 3, D(1999, 3, 1), 1), (10, 2, D(1999, 2, 28), 3, D(1999, 3, 1), 1),
        (10, 3, D(2002, 3, 1), None, None, None), (10, 4, D(2002, 3, 1), None, None, None), (11, 5, D(2000, 1, 1), None, None, None),
    ]


#: The arrears worked out from the expanded schedule, instalment by instalment.
ARREARS_SQL = """
WITH due AS (SELECT loan_id, due_month, due_amount,
                    SUM(due_amount) OVER (PARTITION BY loan_id ORDER BY due_month) AS due_so_far
             FROM plan WHERE due_month <= DATE '1999-12-31'),
paid AS (SELECT loan_id, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM trans)
         WHERE upper(type) = 'WITHDRAWAL' AND date <= DATE '1999-12-31' AND loan_id IS NOT NULL GROUP BY loan_id)
SELECT d.loan_id, SUM(due_amount), COALESCE(MAX(paid), 0), COUNT(*) FILTER (WHERE due_so_far > COALESCE(paid, 0)),
       MIN(due_month) FILTER (WHERE due_so_far > COALESCE(paid, 0))
FROM due d LEFT JOIN paid p ON d.loan_id = p.loan_id GROUP BY d.loan_id
"""


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_arrears_equal_those_of_the_expanded_schedule(spark, data_root, size):
    source = os.path.join(data_root, size)
    con = duck_for(source)
    con.register("plan", jobs.loan_payment_schedule(spark, source).toArrow())
    con.execute(f"CREATE OR REPLACE VIEW trans AS SELECT * FROM read_parquet('{source}/trans.parquet')")
    got = rows_of(jobs.loan_arrears(spark, source))
    assert got and got == duck_rows(con, ARREARS_SQL)


def test_the_last_period_has_the_current_status(spark, data_root):
    source = os.path.join(data_root, "odd")
    last = jobs.loan_status_history(spark, source).where("valid_to is null").select("loan_id", "status")
    assert rows_of(last) == rows_of(jobs.loan_current_snapshot(spark, source).select("loan_id", "status"))
