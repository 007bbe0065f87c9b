"""Survival, roll rates, overlapping periods and trend upkeep over small made-up banks."""

import datetime
import random
from decimal import Decimal

import pytest

from loanlens.operators.periods import merged_periods, overlapping
from loanlens.plans import card_blocks, limits, portfolio, roll_rates, snapshots, survival, upkeep
from loanlens.schema import LOAN, TRANS
from loanlens.sources.tables import BankTables

from .conftest import rows_of
from .tables import D, loan, tables


def day(n):
    return datetime.datetime(2000, 1, 1) + datetime.timedelta(days=n)


def payments(spark, rows):
    return spark.createDataFrame([(n, 5, d, "WITHDRAWAL", Decimal(x), i) for n, (i, d, x) in enumerate(rows)], TRANS)


def test_loans_default_in_the_first_month_too_far_behind(spark):
    loans = [loan(n, 5, 1200, date=D(1999, 1, 15), payments="100") for n in range(1, 7)] + [loan(7, 5, 1200, date=D(1999, 12, 1), payments="100")]
    paid = [
        *((1, D(1999, m, 20), 100) for m in range(2, 13)),  # always on time
        (2, D(1999, 2, 1), 100),  # stops after one: three behind in month 4
        (3, D(1999, 6, 1), 600),  # pays up, but only after month 3
        (4, D(1999, 1, 20), 250),  # early, two covered: three behind in month 5
        (5, D(1999, 2, 1), 200), (5, D(1999, 5, 31), 100),  # two behind in month 5, three in month 6
        (7, D(1999, 12, 2), 100),  # no month over yet
    ]
    got = survival.watched_months(tables(spark, loans=loans), payments(spark, paid)).drop("account_id", "term")
    assert rows_of(got) == [(1, 11, False), (2, 4, True), (3, 3, True), (4, 5, True), (5, 6, True)]


def test_survival_counts_running_loans_until_they_leave(spark):
    rows = [("a", 1, True, 1), ("a", 3, False, 2), ("a", 4, True, 1), ("b", 2, True, 5)]
    watched = spark.createDataFrame(rows, "g string, months int, defaulted boolean, loans long")
    assert rows_of(survival.survival_curves(watched, ["g"])) == [
        ("a", 1, 4, 1, 0.75), ("a", 2, 3, 0, 0.75), ("a", 3, 3, 0, 0.75), ("a", 4, 1, 1, 0.0), ("b", 1, 5, 0, 1.0), ("b", 2, 5, 5, 0.0)
    ]
    assert survival.survival_curves(watched.limit(0), ["g"]).count() == 0


def test_roll_rates_add_up_and_unused_statuses_stay(spark):
    steps = [(1, "C", 0), (1, "D", 40), (1, "D", 45), (1, "C", 130), (2, "C", 70), (3, "x", 300)]
    rows = [loan(i, 5, 1, status, loaded_at=day(n)) for i, status, n in steps]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in roll_rates.loan_roll_rates(tables(spark, loans=rows)).collect()}
    assert len(got) == 16
    # January C, February and March D, April D, May C; the second loan is C from March to May.
    assert [got[k][0] for k in (("C", "D"), ("D", "D"), ("D", "C"), ("C", "C"), ("A", "A"))] == [1, 2, 1, 2, 0]
    assert got["A", "A"][1:] == (1.0, 1.0)
    for start in "ABCD":
        for at in (1, 2):
            assert sum(got[start, to][at] for to in "ABCD") == pytest.approx(1)
    assert len(roll_rates.loan_roll_rates(tables(spark)).collect()) == 16


def test_periods_merge_and_overlap_like_sets_of_days(spark):
    rng = random.Random(4)
    start = D(1996, 1, 1)

    def periods(count):
        out = []
        for _ in range(count):
            first = rng.randrange(2500)
            out.append((rng.randrange(3), start + datetime.timedelta(first), start + datetime.timedelta(first + rng.randrange(-1, 900))))
        return out

    def days(rows, key):
        return {d for k, a, b in rows if k == key for d in range(a.toordinal(), b.toordinal() + 1)}

    left, right = periods(12), periods(9)
    schema = "k int, from_day date, to_day date"
    merged = [merged_periods(spark.createDataFrame([r for r in rows if r[1] <= r[2]], schema), ["k"]) for rows in (left, right)]
    shared = [tuple(r) for r in overlapping(*merged, "k").select("k", "from_day", "to_day").collect()]
    for k in range(3):
        assert days([tuple(r) for r in merged[0].collect()], k) == days(left, k)
        assert days(shared, k) == days(left, k) & days(right, k)
    assert sum((b - a).days + 1 for _, a, b in shared) == sum(len(days(shared, k)) for k in range(3))


def test_overlaps_need_no_cross_product(spark, data_root):
    from loanlens import jobs

    plan = jobs.debt_while_card_valid(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan


def test_touching_cards_do_not_split_a_debt(spark):
    loans = [loan(1, 5, 1, "D", loaded_at=day(0)), loan(1, 5, 1, "C", loaded_at=day(10)), loan(1, 5, 1, "D", loaded_at=day(2000))]
    cards = [(1, 8, "gold", D(1997, 1, 4)), (2, 9, "gold", D(2000, 1, 5)), (2, 9, "gold", D(2000, 1, 5)), (3, 9, "gold", None)]
    disp = [(8, 70, 5, "OWNER"), (9, 70, 5, "DISPONENT"), (10, 71, 5, "OWNER")]
    got = card_blocks.debt_while_card_valid(tables(spark, loans=loans, cards=cards, disp=disp))
    assert [tuple(r) for r in got.collect()] == [(70, 1, D(2000, 1, 1), D(2000, 1, 10))]


def test_the_highest_limit_refuses_nothing(spark):
    loans = [loan(1, 5, 10_000, "B", payments="1000"), loan(2, 5, 10_001, "A", payments="1000"), loan(3, 5, 25_000, "D", payments="2500")]
    assert rows_of(limits.lending_limit_backtest(tables(spark, loans=loans))) == [
        (10, 10_000, 1, 1, 10_001, 25_000, Decimal(1)),
        (10, 20_000, 0, 1, 0, 25_000, Decimal("0.5")),
        (10, 30_000, 0, 0, 0, 0, Decimal("0.6667")),
    ]


def test_trends_follow_every_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "MERGE_AFTER", 2)
    rng, path, seen = random.Random(8), str(tmp_path / "trends"), []
    for n in range(4):
        rows = [
            loan(rng.randrange(12), 5, rng.choice([None, 10, 20]), date=rng.choice([None, D(1999, 1, 1), D(1999, 5, 1)]), loaded_at=day(rng.randrange(50) + 20 * n))
            for _ in range(8)
        ]
        # Rows of one loan and moment are copies.
        rows = list({(r[0], r[-1]): r for r in [*rows, *seen]}.values())[:8]
        seen = list({(r[0], r[-1]): r for r in [*rows, *seen]}.values())
        for _ in range(1 + n % 2):
            upkeep.apply_batch(spark, path, spark.createDataFrame(rows, LOAN))
        current = snapshots.newest_per_loan(spark.createDataFrame(seen, LOAN))
        want = [r for r in rows_of(portfolio.loan_trends_rollup(tables(spark, loans=current.collect())))]
        assert rows_of(upkeep.read_trends(spark, path)) == want


def test_the_feed_is_not_read_again_for_every_month(spark, tmp_path, monkeypatch):
    days_on = [-800, -731, -1, 0, 30, 31, 59, 60, 400]  # ends and starts of months, and one month without rows between
    rows = [loan(n % 5, 5, 10 * n, date=D(1999, 1 + n, 1), loaded_at=day(at)) for n, at in enumerate(days_on)]
    rows += [rows[-1], loan(8, 5, None, date=None, loaded_at=day(31)), loan(9, 5, 7, loaded_at=None)]
    spark.createDataFrame(rows, LOAN).write.parquet(str(tmp_path / "feed"))
    feed, batches, apply_batch = spark.read.parquet(str(tmp_path / "feed")), [], upkeep.apply_batch

    def noted(session, path, batch):
        batches.append((any("/feed/" in f for f in batch.inputFiles()), sorted(r.loaded_at for r in batch.collect())))
        apply_batch(session, path, batch)

    monkeypatch.setattr(upkeep, "apply_batch", noted)
    got = upkeep.loan_trends_upkeep(BankTables.of(loan=feed), str(tmp_path / "trends"))
    months = [[-800, -731], [-1], [0, 30], [31, 31, 59], [60], [400, 400]]
    assert batches == [(n == 0, [day(at) for at in month]) for n, month in enumerate(months)]
    current = snapshots.newest_per_loan(feed.where("loaded_at is not null"))
    assert rows_of(got) == rows_of(portfolio.loan_trends_rollup(BankTables.of(loan=current)))


def test_upkeep_without_later_loans(spark, tmp_path):
    early = tables(spark, loans=[loan(1, 5, 10, loaded_at=day(-800))])
    got = upkeep.loan_trends_upkeep(early, str(tmp_path / "trends"))
    assert rows_of(got) == rows_of(portfolio.loan_trends_rollup(early))
    assert rows_of(upkeep.loan_trends_upkeep(tables(spark), str(tmp_path / "none"))) == rows_of(portfolio.loan_trends_rollup(tables(spark)))
