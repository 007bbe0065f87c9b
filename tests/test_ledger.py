from decimal import Decimal

from pyspark.sql import functions as F

from loanlens.plans import ledger

from .tables import D, loan, tables


def test_schedule_of_current_loans(spark):
    rows = [loan(1, 5, 300, date=D(1996, 1, 31), payments="100"), loan(2, 5, 100, payments="0"), loan(3, 5, 100, date=None, payments="10")]
    got = sorted(map(tuple, ledger.loan_payment_schedule(tables(spark, loans=[*rows, rows[0]])).collect()))
    assert got == [(1, 5, n, D(1996, 1 + n, 1), Decimal("100.00")) for n in (1, 2, 3)]


def test_balances_carry_over_quiet_months(spark):
    rows = [
        (1, 7, D(1995, 1, 31), "CREDIT", 100), (1, 7, D(1995, 1, 31), "CREDIT", 100), (2, 7, D(1995, 3, 1), "withdrawal", 130),
        (3, 8, D(1995, 4, 2), "CREDIT", 5), (4, 7, None, "CREDIT", 9), (5, 7, D(1996, 1, 1), None, 9),
        (6, 7, D(1996, 1, 1), "CREDIT", None),
    ]
    schema = "trans_id long, account_id long, date date, type string, amount decimal(12,2)"
    got = sorted((r.account_id, r.month_end, int(r.balance)) for r in ledger.account_balance_history(spark.createDataFrame([(*r[:4], None if r[4] is None else Decimal(r[4])) for r in rows], schema)).collect())
    assert got == [
        (7, D(1995, 1, 31), 100), (7, D(1995, 2, 28), 100), (7, D(1995, 3, 31), -30), (7, D(1995, 4, 30), -30),
        (8, D(1995, 4, 30), 5),
    ]


def test_a_task_compares_a_bounded_number_of_transactions(spark, monkeypatch):
    monkeypatch.setattr(ledger, "COMPARED_PER_TASK", 50, raising=False)
    rows = spark.range(2000).selectExpr(
        "id as trans_id", "7L as account_id", "date_add(date'1995-01-01', cast(id as int)) as date", "'CREDIT' as type",
        "cast(1 as decimal(12,2)) as amount", "id % 900 as loan_id",
    )
    twice = rows.union(rows)
    for counted in (ledger.counted_movements(twice), ledger.counted_payments(twice.withColumn("type", F.lit("WITHDRAWAL")), D(2005, 1, 1))):
        sizes = [r["count"] for r in counted.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 2000 and max(sizes) < 200
