"""Hand-written inputs with known answers: the corner cases of each report."""

import datetime
from decimal import Decimal

import pytest

from loanlens.plans import cards, districts, portfolio, screening
from loanlens.plans.expiry_tables import refresh_calls

from .tables import D, loan, tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def one(df):
    (row,) = df.collect()
    return tuple(row)


@pytest.fixture
def shared(spark):
    # One repaid loan of 100 on account 10: owner client 1 (F), second holder client 2 (M).
    return tables(
        spark,
        loans=[loan(1, 10, 100)],
        disp=[(101, 1, 10, "OWNER"), (102, 2, 10, "DISPONENT")],
        clients=[(1, "F", D(1980, 5, 1), 5), (2, "M", D(1970, 1, 1), 5)],
        districts=[(5, "Velmora", "North")],
    )


def test_rank_ties_leave_gaps_and_nulls_rank_last(spark):
    t = tables(
        spark,
        loans=[
            loan(1, 1, 300),
            loan(2, 2, 200),
            loan(3, 3, 200),
            loan(4, 4, 100),
            loan(5, 5, None),
            loan(6, 4, None),
        ],
    )
    ranked = {r["account_id"]: (r["rank_by_sum"], r["rank_by_count"]) for r in portfolio.account_loan_ranking(t).collect()}
    assert {a: s for a, (s, _) in ranked.items()} == {1: 1, 2: 2, 3: 2, 4: 4, 5: 5}
    assert {a: c for a, (_, c) in ranked.items()} == {4: 1, 1: 2, 2: 2, 3: 2, 5: 2}


def test_rank_handles_wide_and_negative_values(spark):
    values = [0, 1, -1, 2**40, 2**40 + 1, 2**40 - 1, 4095, 4096, 4097, -(2**33), 7, 7, None]
    t = tables(spark, loans=[loan(i, i, v) for i, v in enumerate(values)])
    got = {r["account_id"]: r["rank_by_sum"] for r in portfolio.account_loan_ranking(t).collect()}
    non_null = [v for v in values if v is not None]
    for i, v in enumerate(values):
        expected = len(non_null) + 1 if v is None else 1 + sum(1 for w in non_null if w > v)
        assert got[i] == expected, (v, got[i], expected)


def test_rollup_levels(spark):
    t = tables(spark, loans=[loan(1, 1, 10, date=D(1995, 1, 15)), loan(2, 1, 20, date=D(1995, 4, 15))])
    out = rows(portfolio.loan_trends_rollup(t))
    assert len(out) == 6
    assert out[0] == (2, 30, Decimal("15.0000"), None, None, None)
    assert out[1] == (2, 30, Decimal("15.0000"), 1995, None, None)


def test_rollup_with_missing_date_keeps_all_null_rows(spark):
    out = rows(portfolio.loan_trends_rollup(tables(spark, loans=[loan(1, 1, 10, date=None)])))
    assert len(out) == 4
    assert all(r[3:] == (None, None, None) for r in out)


def test_rollup_of_nothing_is_empty(spark):
    assert rows(portfolio.loan_trends_rollup(tables(spark))) == []


def test_mean_rounds_exact_halves_up(spark):
    t = tables(spark, loans=[loan(i, 1, 2 if i == 0 else 1) for i in range(32)])
    assert rows(portfolio.account_loan_summary(t))[0][3] == Decimal("1.0313")


def test_clients_counts_loan_rows_not_people(spark):
    t = tables(
        spark,
        loans=[loan(1, 10, 100), loan(2, 10, 50)],
        disp=[(101, 1, 10, "OWNER")],
        clients=[(1, "F", D(1980, 1, 1), 5)],
        districts=[(5, "Velmora", "North")],
    )
    assert rows(districts.district_loan_summary(t)) == [("Velmora", 2, 150, 2)]


def test_namesake_districts_stay_apart(spark):
    t = tables(
        spark,
        loans=[loan(1, 10, 100), loan(2, 11, 50)],
        disp=[(101, 1, 10, "OWNER"), (102, 2, 11, "OWNER")],
        clients=[(1, "F", D(1980, 1, 1), 5), (2, "M", D(1980, 1, 1), 6)],
        districts=[(5, "Velmora", "North"), (6, "Velmora", "South")],
    )
    assert sorted(rows(districts.district_loan_summary(t))) == [("Velmora", 1, 50, 1), ("Velmora", 1, 100, 1)]


def test_share_is_rounded_half_up_and_null_for_zero_total(spark):
    def make(a, b):
        return tables(
            spark,
            loans=[loan(1, 10, a), loan(2, 11, b)],
            disp=[(101, 1, 10, "OWNER"), (102, 2, 11, "OWNER")],
            clients=[(1, "F", D(1980, 1, 1), 5), (2, "M", D(1980, 1, 1), 6)],
            districts=[(5, "Aster", "North"), (6, "Brill", "South")],
        )

    shares = [r["percentage_of_total"] for r in districts.district_loan_share(make(1234496, 8765504)).collect()]
    assert shares == [Decimal("0.8766"), Decimal("0.1234")]
    assert [r["percentage_of_total"] for r in districts.district_loan_share(make(0, 0)).collect()] == [None, None]


def _screen_tables(spark, born, n_loans, balance_cents):
    """One owner with ``n_loans`` repaid loans whose amount minus instalments is ``balance_cents`` / 100."""
    per_loan = 1000
    payments_total = Decimal(per_loan * n_loans) - Decimal(balance_cents) / 100
    loans = [
        loan(i, 10, per_loan, payments=(payments_total if i == 0 else 0)) for i in range(n_loans)
    ]
    return tables(spark, loans=loans, disp=[(101, 1, 10, "OWNER")], clients=[(1, "F", born, 5)])


@pytest.mark.parametrize(
    "born,n_loans,balance_cents,kept",
    [
        (D(1990, 12, 31), 6, 100001, False),
        (D(1991, 1, 1), 6, 100001, True),
        (D(1991, 1, 1), 5, 100001, False),
        (D(1991, 1, 1), 6, 100000, False),
    ],
)
def test_screen_tests_are_strict(spark, born, n_loans, balance_cents, kept):
    t = _screen_tables(spark, born, n_loans, balance_cents)
    assert len(rows(screening.client_screen(t))) == (1 if kept else 0)


def test_balance_subtracts_sums_that_skip_nulls(spark):
    t = tables(
        spark,
        loans=[loan(1, 10, 2000, payments=None), loan(2, 10, 3000, payments=100)],
        disp=[(101, 1, 10, "OWNER")],
        clients=[(1, "F", D(1980, 1, 1), 5)],
    )
    assert rows(screening.client_balances(t)) == [(1, 5000, Decimal("100.00"), Decimal("4900.00"))]


def _card_tables(spark, issued_dates, region="North"):
    return tables(
        spark,
        disp=[(101, 1, 10, "OWNER")],
        clients=[(1, "F", D(1980, 1, 1), 5)],
        districts=[(5, "Velmora", region)],
        cards=[(i + 1, 101, "classic", d) for i, d in enumerate(issued_dates)],
    )


def test_windows_look_in_opposite_directions(spark):
    d = D(2000, 5, 18)
    offsets = [-8, -7, 0, 7, 8]
    issued = [(d + datetime.timedelta(days=o)).replace(year=1997) for o in offsets]
    t = _card_tables(spark, issued)
    ahead = sorted(r["expiration_date"] for r in cards.cards_expiring_soon(t, on=d).collect())
    behind = sorted(r["expiration_date"] for r in cards.expiration_report(t, input_date=d).collect())
    assert ahead == [d, d + datetime.timedelta(days=7)]
    assert behind == [d - datetime.timedelta(days=7), d]


def test_leap_day_cards_expire_on_28_february(spark):
    t = _card_tables(spark, [D(1996, 2, 28), D(1996, 2, 29)])
    assert {r["expiration_date"] for r in cards.card_expirations(t).collect()} == {D(1999, 2, 28)}
    assert len(rows(cards.expiration_report(t, input_date=D(1999, 2, 28)))) == 2
    assert len(rows(cards.cards_expiring_soon(t, on=D(1999, 2, 21)))) == 2


def test_refresh_replaces_and_a_rejected_call_keeps_rows(spark, tmp_path):
    t = tables(
        spark,
        disp=[(101, 1, 10, "OWNER"), (102, 2, 11, "OWNER")],
        clients=[(1, "F", D(1980, 1, 1), 5), (2, "M", D(1980, 1, 1), 6)],
        districts=[(5, "Velmora", "North"), (6, "Brill", "A region name over fifteen")],
        cards=[(1, 101, "gold", D(1997, 5, 18)), (2, 101, "gold", D(1997, 7, 26)), (3, 102, "gold", D(1997, 9, 1))],
    )
    got = refresh_calls(spark, t, str(tmp_path / "a"), dates=("2000-05-18", "2000-07-26"))
    assert [r["card_id"] for r in got.collect()] == [2]
    got = refresh_calls(spark, t, str(tmp_path / "b"), dates=("2000-07-26", "2000-09-01"))
    assert [r["card_id"] for r in got.collect()] == [2]
    got = refresh_calls(spark, t, str(tmp_path / "c"), dates=("2000-07-26", "2001-01-01"))
    assert rows(got) == []


def test_stage_is_a_snapshot(spark):
    from loanlens.schema import LOAN
    from loanlens.sources.staging import stage

    base = spark.createDataFrame([(1, 10, D(1995, 1, 1), 100, None, "A", datetime.datetime(2000, 1, 1))], LOAN)
    base.createOrReplaceTempView("loan_source")
    staged = stage(spark.table("loan_source").groupBy("status").count(), "staged_counts")
    spark.createDataFrame(
        [(2, 10, D(1995, 1, 1), 50, None, "A", datetime.datetime(2000, 1, 1))], LOAN
    ).unionByName(base).createOrReplaceTempView("loan_source")
    assert rows(spark.table("staged_counts")) == [("A", 1)]
    assert rows(staged) == [("A", 1)]


def test_integrity_counts_loan_rows_on_unknown_accounts(spark):
    from loanlens.plans.quality import bank_integrity_report

    t = tables(
        spark,
        accounts=[(10, 5, "MONTHLY", D(1994, 1, 1))],
        loans=[loan(1, 10, 100), loan(2, 99, 40), loan(2, 99, 40), loan(3, 98, 10)],
    )
    got = dict(rows(bank_integrity_report(t)))
    assert got["loan_unknown_account"] == 3
    assert got["loan_repeated_rows"] == 1
    empty = dict(rows(bank_integrity_report(tables(spark, accounts=[(10, 5, "MONTHLY", D(1994, 1, 1))]))))
    assert empty["loan_unknown_account"] == 0
