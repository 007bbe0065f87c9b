"""Nobody stands alone in the client extract, and no group is larger than it has to be."""

import os
from collections import Counter

import pandas as pd
import pytest

from loanlens.plans.anonymous import anonymous_client_extract, anonymous_groups
from loanlens.sources.tables import load_tables

from .tables import D, loan, tables


def can_be_cut(group, k):
    """Whether any cut of the group leaves at least k clients on both sides; ``group`` has a row per client."""
    for trait in ("birth_year", "district_id"):
        upto = group[trait].value_counts().sort_index().cumsum()
        if ((upto >= k) & (len(group) - upto >= k)).any():
            return True
    genders = group.gender.value_counts()
    return bool(((genders >= k) & (len(group) - genders >= k)).any())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_groups_are_large_enough_and_cannot_be_cut(spark, data_root, folder):
    bank = load_tables(spark, os.path.join(data_root, folder))
    clients = bank.client.selectExpr("client_id", "year(birth_date) birth_year", "district_id", "upper(gender) gender").dropna()
    rows = clients.join(anonymous_groups(clients, 10), ["birth_year", "district_id", "gender"]).toPandas()
    assert len(rows) == clients.count()
    for _, group in rows.groupby("part"):
        assert len(group) >= 10 and not can_be_cut(group, 10)

    extract = anonymous_client_extract(bank).toPandas()
    boxes = rows.groupby("part").agg(
        a=("birth_year", "min"), b=("birth_year", "max"), c=("district_id", "min"), d=("district_id", "max"), n=("gender", "size")
    )
    ranges = ["birth_year_from", "birth_year_to", "district_from", "district_to"]
    assert Counter(map(tuple, extract[ranges].values)) == sum((Counter({(r.a, r.b, r.c, r.d): r.n}) for r in boxes.itertuples()), Counter())
    assert extract.groupby([*ranges, "gender"], dropna=False).size().min() >= 10

    loans = bank.loan.toPandas().sort_values("loaded_at").drop_duplicates("loan_id", keep="last")
    owned = bank.disp.where("type = 'OWNER'").select("client_id", "account_id").distinct().toPandas()
    held = pd.merge(pd.merge(owned, rows, on="client_id"), loans, on="account_id")
    assert extract.loans.sum() == len(held)
    assert extract.not_repaid.sum() == held.status.isin(["B", "D"]).sum()


def client(n, gender="F", year=1950, district=1):
    return (n, gender, D(year, 1, 1), district)


def test_a_cut_by_gender_and_what_a_client_owns(spark):
    clients = [client(n, "fM"[n % 2]) for n in range(6)] + [(9, None, D(1950, 1, 1), 1)]
    disp = [(1, 0, 70, "OWNER"), (2, 0, 70, "OWNER"), (3, 1, 70, "DISPONENT")]
    loans = [loan(1, 70, 5, "D"), loan(1, 70, 5, "D"), loan(2, 70, 5, "A")]
    got = anonymous_client_extract(tables(spark, clients=clients, disp=disp, loans=loans), k=3).collect()
    assert Counter(map(tuple, got)) == {
        (1950, 1950, "F", 1, 1, 2, 1): 1, (1950, 1950, "F", 1, 1, 0, 0): 2, (1950, 1950, "M", 1, 1, 0, 0): 3
    }


@pytest.mark.parametrize("count, rows", [(0, 0), (9, 0), (10, 10)])
def test_too_few_clients_give_no_rows(spark, count, rows):
    assert anonymous_client_extract(tables(spark, clients=[client(n, year=1950 + n) for n in range(count)])).count() == rows
