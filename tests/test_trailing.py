"""Trailing figures from stored sketches against exact ones."""

import datetime
import os

import pandas as pd
import pytest

from loanlens import jobs
from loanlens.plans import trailing

from .tables import D, loan, tables


def in_bounds(borrowers, median, accounts, amounts):
    """Borrowers within a tenth; the median is one of the amounts, near the middle rank."""
    below, upto = (amounts < median).sum(), (amounts <= median).sum()
    return (
        abs(borrowers - accounts.nunique()) <= 0.1 * accounts.nunique()
        and (amounts == median).any()
        and below <= 0.52 * len(amounts)
        and upto >= 0.48 * len(amounts)
    )


def test_every_trailing_year_is_within_its_error(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    loans = spark.read.parquet(f"{source}/loan.parquet").where("date is not null").select("account_id", "date", "amount").toPandas()
    month = pd.to_datetime(loans.date).dt.to_period("M")
    got = jobs.trailing_year_lending(spark, source).collect()
    assert len(got) == month.nunique()
    for row in got:
        end = pd.Period(row.month_end, "M")
        some = loans[(month <= end) & (month > end - 12)]
        assert row.loans == len(some)
        assert in_bounds(row.borrowers, row.median_amount, some.account_id, some.amount.dropna())


def test_summaries_answer_any_range(spark, tmp_path):
    loans = [loan(n, n % 7, n, date=D(1999, 1, 1) + datetime.timedelta(n % 40)) for n in range(400)]
    days = trailing.store_daily_summaries(tables(spark, loans=loans), str(tmp_path / "days"))
    (row,) = trailing.over_periods(days.where("date between '1999-01-05' and '1999-01-14'"), []).collect()
    amounts = pd.Series([n for n in range(400) if 4 <= n % 40 < 14])
    assert row.loans == 100
    assert in_bounds(row.borrowers, row.median_amount, amounts % 7, amounts)


@pytest.mark.parametrize("loans", [[], [loan(1, 5, None), loan(2, 5, 9, date=None)]])
def test_no_amounts(spark, tmp_path, loans):
    got = trailing.trailing_year_lending(tables(spark, loans=loans), str(tmp_path / "days")).collect()
    assert [tuple(r)[1:] for r in got] == [(1, 1, None)] * bool(loans)
