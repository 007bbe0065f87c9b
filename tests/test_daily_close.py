"""The nightly close of the loan book."""

import datetime
import os
import re

import pytest

from loanlens.plans import daily_close
from loanlens.sources.tables import load_tables

from .conftest import assert_same, duck_for, rows_of
from .tables import D, loan, tables


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_every_day_equals_the_book_worked_out_afresh(spark, data_root, tmp_path, folder):
    source = os.path.join(data_root, folder)
    got = daily_close.loan_book_daily_close(load_tables(spark, source), str(tmp_path / "book"))
    assert_same(got, duck_for(source), daily_close.LOAN_BOOK_DAILY_CLOSE_SQL)


def on(day, hour=9):
    return datetime.datetime(2000, 1, day, hour)


ROWS = [
    loan(1, 5, 100, "C", payments=10, loaded_at=on(1)),
    loan(1, 5, 100, "C", payments=10, loaded_at=on(1)),
    loan(2, 5, 40, "D", payments=10, loaded_at=on(1)),
    loan(3, 5, None, "C", payments=10, loaded_at=on(2)),
    loan(2, 5, 40, "B", payments=10, loaded_at=on(4)),
    loan(2, 5, 40, "A", payments=10, loaded_at=on(4, 8)),
    loan(4, 5, 7, "D", payments=7, loaded_at=on(4)),
]
CLOSINGS = [
    (D(2000, 1, 1), 3, 0, 2, 0, 2, 140, 40),
    (D(2000, 1, 2), 1, 1, 0, 0, 2, 140, 40),
    (D(2000, 1, 4), 3, 0, 1, 1, 3, 107, 7),
]


def bank(spark):
    return tables(spark, loans=ROWS, accounts=[(5, 1, "MONTHLY", D(1990, 1, 1))])


def test_day_by_day(spark, tmp_path):
    path = str(tmp_path / "book")
    for day in (1, 1, 2, 3, 4, 5):
        daily_close.close_days(spark, path, bank(spark), D(2000, 1, day))
        assert rows_of(daily_close.read_closings(spark, path)) == [c for c in CLOSINGS if c[0].day <= day]
    assert sorted((r.loan_id, r.status) for r in daily_close.read_book(spark, path).collect()) == [(1, "C"), (2, "B"), (4, "D")]
    assert [(r.loan_id, r.reason) for r in daily_close.read_rejected(spark, path).collect()] == [(3, "missing_amount")]


def test_a_close_that_stops_part_way_is_made_up_for(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "book")
    daily_close.close_days(spark, path, bank(spark), D(2000, 1, 1))

    def stop(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(daily_close, "put_in_force", stop)
        daily_close.close_days(spark, path, bank(spark))
    assert rows_of(daily_close.read_closings(spark, path)) == CLOSINGS[:1]
    daily_close.close_days(spark, path, bank(spark))
    assert rows_of(daily_close.read_closings(spark, path)) == CLOSINGS


def test_changes_move_loans_by_their_number_alone(spark):
    loans = daily_close.newest_per_day(bank(spark).loan)
    plan = daily_close.daily_changes(bank(spark).loan, loans)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert keys and all("," not in k for k in keys), keys


def test_no_loans(spark, tmp_path):
    assert daily_close.loan_book_daily_close(tables(spark), str(tmp_path / "book")).count() == 0
