"""Approximate summaries within their error bounds, and households against a brute-force union-find."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens.operators.components import component_labels
from loanlens.plans import districts, households, rates
from loanlens.sources.tables import load_tables

from .tables import D, loan, tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "odd"))


def test_approx_distinct_borrowers_within_ten_percent(odd):
    exact = {r["district_id"]: r["borrowers"] for r in districts.district_distinct_borrowers(odd).collect()}
    approx = {r["district_id"]: r["borrowers"] for r in districts.approx_distinct_borrowers_by_district(odd).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_approx_quantiles_have_small_rank_error(odd):
    loans = odd.loan.where(F.col("date").isNotNull() & F.col("amount").isNotNull()).select(
        F.year("date").alias("y"), "amount"
    ).toPandas()
    for r in rates.approx_loan_amount_quantiles(odd).collect():
        amounts = loans.loc[loans.y == r["loan_year"], "amount"]
        n = len(amounts)
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert v in set(amounts)
            share = (amounts <= v).sum()
            assert (q - 0.01) * n <= share <= (q + 0.01) * n + 1


def test_heavy_accounts_are_exactly_those_over_the_share(odd):
    counts = odd.loan.groupBy("account_id").count().toPandas()
    n = counts["count"].sum()
    got = {r["account_id"]: r["est_rows"] for r in rates.approx_heavy_accounts(odd, 0.01).collect()}
    want = {int(a): int(c) for a, c in zip(counts.account_id, counts["count"]) if c >= 0.01 * n}
    assert got == want and 977 in got


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for member, _ in pairs:
        parent.setdefault(member, member)
    by_group = {}
    for member, group in pairs:
        by_group.setdefault(group, []).append(member)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {m: find(m) for m in parent}


def test_households_follow_long_chains(spark):
    # A chain of 30 clients where client i and i+1 share account 1000+i, plus loners and a repeated link.
    disp = [(i * 2, i, 1000 + i, "OWNER") for i in range(30)]
    disp += [(i * 2 + 1, i + 1, 1000 + i, "DISPONENT") for i in range(30)]
    disp += [(500, 77, 2000, "OWNER"), (501, 78, 2001, None), (502, 78, 2001, "owner")]
    t = tables(spark, disp=disp)
    got = {r["client_id"]: (r["household_id"], r["household_size"]) for r in households.shared_account_households(t).collect()}
    assert got[30] == (0, 31) and got[0] == (0, 31)
    assert got[77] == (77, 1) and got[78] == (78, 1)


def test_components_stop_with_an_error_at_an_explicit_round_limit(spark):
    # A chain of 8 clients needs more than one round to settle.
    rows = [(i, 1000 + i) for i in range(8)] + [(i + 1, 1000 + i) for i in range(8)]
    df = spark.createDataFrame(rows, "client_id BIGINT, account_id BIGINT")
    with pytest.raises(RuntimeError, match="did not converge"):
        component_labels(df, "client_id", "account_id", max_rounds=1).collect()
    got = {r["client_id"]: r["component"] for r in component_labels(df, "client_id", "account_id").collect()}
    assert set(got.values()) == {0} and len(got) == 9


def test_components_match_union_find_on_stored_links(spark, data_root):
    disp = pd.read_parquet(os.path.join(data_root, "odd", "disp.parquet"))
    want = _union_find(list(zip(disp.client_id, disp.account_id)))
    df = spark.read.parquet(os.path.join(data_root, "odd", "disp.parquet"))
    got = {r["client_id"]: r["component"] for r in component_labels(df, "client_id", "account_id").collect()}
    assert got == want
