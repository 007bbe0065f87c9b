"""Totals that must agree across reports, the sort orders the reports promise, and plan shapes."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.plans import cards, portfolio, screening
from loanlens.sources.tables import load_tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "odd"))


def test_every_rollup_level_adds_up_to_the_grand_total(odd):
    rows = portfolio.loan_trends_rollup(odd).collect()
    grand = max((r for r in rows if r["loan_year"] is None and r["loan_quarter"] is None), key=lambda r: r["loan_count"])
    assert grand["loan_count"] == odd.loan.count()
    levels = {}
    for r in rows:
        if r["loan_month"] is not None:
            key = "month"
        elif r["loan_quarter"] is not None:
            key = "quarter"
        elif r["loan_year"] is not None:
            key = "year"
        else:
            continue
        c, s = levels.get(key, (0, 0))
        levels[key] = (c + r["loan_count"], s + (r["loan_sum"] or 0))
    null_date = odd.loan.where(F.col("date").isNull()).agg(F.count("loan_id"), F.sum("amount")).first()
    for c, s in levels.values():
        assert c + null_date[0] == grand["loan_count"]
        assert s + (null_date[1] or 0) == grand["loan_sum"]


def test_screen_subsets(odd):
    strict = {r["client_id"] for r in screening.client_screen(odd).collect()}
    relaxed = {r["client_id"] for r in screening.client_screen_relaxed(odd).collect()}
    balances = {r["client_id"] for r in screening.client_balances(odd).collect()}
    assert strict <= relaxed and relaxed == balances


def _is_sorted(keys):
    return all(a <= b for a, b in zip(keys, keys[1:]))


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_no_python_udfs_in_reports(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    for name in ["account_loan_ranking", "district_loan_share", "client_balances", "card_expirations", "bank_integrity_report"]:
        plan = _plan(getattr(jobs, name)(spark, source))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_account_rank_has_no_window_over_all_accounts(odd):
    plan = _plan(portfolio.account_loan_ranking(odd))
    assert "rank(" not in plan


def test_expiry_windows_push_an_issue_range_to_the_scan(odd):
    for df in (cards.cards_expiring_soon(odd), cards.expiration_report(odd)):
        plan = _plan(df)
        assert "GreaterThanOrEqual(issued" in plan and "LessThanOrEqual(issued" in plan


def test_top_accounts_limit_before_the_shuffle(odd):
    plan = _plan(portfolio.district_top_accounts(odd))
    assert "WindowGroupLimit" in plan
