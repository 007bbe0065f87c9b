"""Arrival-lag percentiles and the district risk profile on small hand-built rows.

Percentiles are checked against a brute-force nearest-rank computation over
the same rows; the profile against counts worked out by hand.
"""

import datetime
import math
import random
from decimal import Decimal

from loanlens.plans import quality, rates

from .tables import D, loan, tables


def _at(day, hour=9):
    return datetime.datetime(day.year, day.month, day.day, hour, 0, 0)


def _nearest_rank(values, pct):
    ordered = sorted(values)
    return ordered[math.ceil(len(ordered) * pct / 100) - 1]


def test_arrival_lag_percentiles_match_brute_force(spark):
    rng = random.Random(7)
    rows, delays = [], {}
    for i in range(400):
        grant = D(1999, 1, 1) + datetime.timedelta(days=rng.randrange(300))
        delay = rng.choice([0, 0, 1, 2, 3, 3, 5, 40, 400]) if i % 37 else -2
        arrived = grant + datetime.timedelta(days=delay)
        month = arrived.replace(day=1)
        rows.append(loan(i, 1, 1000, date=grant, loaded_at=_at(arrived, hour=i % 24)))
        delays.setdefault(month, []).append(delay)
    # Undated rows count as stored rows but not in the delay figures.
    rows.append(loan(900, 1, 1000, date=None, loaded_at=_at(D(1999, 3, 5))))
    rows.append(loan(901, 1, 1000, date=None, loaded_at=_at(D(2003, 6, 1))))
    out = {r["load_month"]: r for r in quality.loan_arrival_lag_by_month(tables(spark, loans=rows)).collect()}
    assert set(out) == set(delays) | {D(2003, 6, 1)}
    for month, values in delays.items():
        r = out[month]
        assert r["rows"] == len(values) + (1 if month == D(1999, 3, 1) else 0)
        assert r["dated_rows"] == len(values)
        assert r["median_delay_days"] == _nearest_rank(values, 50)
        assert r["p95_delay_days"] == _nearest_rank(values, 95)
        assert r["max_delay_days"] == max(values)
        assert r["late_rows"] == sum(v >= 30 for v in values)
    undated = out[D(2003, 6, 1)]
    assert (undated["rows"], undated["dated_rows"], undated["late_rows"]) == (1, 0, 0)
    assert undated["median_delay_days"] is None and undated["mean_delay_days"] is None
    assert undated["late_share"] is None


def test_arrival_lag_even_count_median_takes_lower_middle(spark):
    grant = D(2000, 5, 1)
    rows = [
        loan(i, 1, 1000, date=grant, loaded_at=_at(grant + datetime.timedelta(days=d)))
        for i, d in enumerate([1, 2, 3, 4])
    ]
    (r,) = quality.loan_arrival_lag_by_month(tables(spark, loans=rows)).collect()
    assert (r["median_delay_days"], r["p95_delay_days"], r["max_delay_days"]) == (2, 4, 4)
    assert r["mean_delay_days"] == Decimal("2.50")


def test_district_profile_keeps_every_district_and_counts_by_hand(spark):
    districts = [(1, "Capital", "central"), (2, "Quiet", "east"), (3, "Empty", None)]
    clients = [
        (10, "F", D(1960, 1, 1), 1),
        (11, "m", D(1971, 1, 1), 1),
        (12, None, None, 1),
        (13, "M", D(1980, 6, 1), 2),
        (14, "F", D(1990, 1, 1), 99),  # home district missing from the district table
    ]
    accounts = [(100, 1, "MONTHLY", D(1994, 1, 1)), (101, 2, "MONTHLY", D(1994, 1, 1)), (102, None, None, D(1994, 1, 1))]
    disp = [(1, 10, 100, "OWNER"), (2, 11, 100, "DISPONENT"), (3, 13, 101, "OWNER"), (4, 14, 102, "OWNER")]
    loans = [
        loan(1, 100, 1000, "A"),
        loan(2, 100, 3001, "B"),
        loan(3, 100, None, "D"),
        loan(4, 100, 500, "X"),  # unknown status: left out
        loan(5, 101, 2000, "C"),
        loan(6, 102, 7000, "B"),
    ]
    t = tables(spark, loans=loans, disp=disp, clients=clients, districts=districts, accounts=accounts)
    out = {r["district_id"]: r for r in rates.district_risk_profile(t).collect()}
    assert set(out) == {1, 2, 3}
    cap, quiet, empty = out[1], out[2], out[3]
    assert (cap["clients"], cap["accounts"], cap["loans"], cap["not_repaid"]) == (3, 1, 3, 2)
    assert cap["female_share"] == Decimal("0.5000")
    assert cap["mean_birth_year"] == Decimal("1965.50")
    assert cap["not_repaid_rate"] == Decimal("0.6667")
    assert cap["mean_loan_amount"] == Decimal("2000.50")
    assert (quiet["clients"], quiet["accounts"], quiet["loans"], quiet["not_repaid"]) == (1, 1, 1, 0)
    assert quiet["female_share"] == Decimal("0.0000") and quiet["not_repaid_rate"] == Decimal("0.0000")
    assert (empty["clients"], empty["accounts"], empty["loans"], empty["not_repaid"]) == (0, 0, 0, 0)
    assert empty["region"] is None
    assert all(empty[c] is None for c in ("female_share", "mean_birth_year", "not_repaid_rate", "mean_loan_amount"))


def test_exposure_uses_current_versions_and_counts_an_account_once(spark):
    from loanlens.plans import exposure

    t1 = datetime.datetime(1998, 1, 1, 8, 0, 0)
    t2 = datetime.datetime(1999, 1, 1, 8, 0, 0)
    clients = [(10, "F", D(1960, 1, 1), 1), (11, "M", D(1970, 1, 1), 1), (12, "M", D(1980, 1, 1), 1)]
    disp = [
        (1, 10, 100, "OWNER"),
        (2, 10, 100, "DISPONENT"),  # second link of the same client to the same account
        (3, 11, 100, "DISPONENT"),
        (4, 11, 101, "OWNER"),
        (5, 12, 102, "OWNER"),
        (6, 99, 100, "OWNER"),  # client missing from the client table
    ]
    loans = [
        loan(1, 100, 1000, "C", payments=100, loaded_at=t1),
        loan(1, 100, 1000, "A", payments=100, loaded_at=t2),  # repaid since: no longer running
        loan(2, 100, 4000, "D", payments=250, loaded_at=t1),
        loan(2, 100, 4000, "D", payments=250, loaded_at=t1),  # stored copy
        loan(3, 101, None, "C", payments=50, loaded_at=t1),
        loan(4, 102, 3000, "B", payments=100, loaded_at=t1),
    ]
    t = tables(spark, loans=loans, disp=disp, clients=clients)
    out = {r["client_id"]: r for r in exposure.client_credit_exposure(t).collect()}
    assert set(out) == {10, 11}
    a, b = out[10], out[11]
    assert (a["accounts"], a["running_loans"], a["total_exposure"], a["owned_exposure"]) == (1, 1, 4000, 4000)
    assert (a["in_debt_exposure"], a["monthly_instalments"]) == (4000, Decimal("250.00"))
    assert (b["accounts"], b["running_loans"], b["total_exposure"], b["owned_exposure"]) == (2, 2, 4000, 0)
    assert (b["in_debt_exposure"], b["monthly_instalments"]) == (4000, Decimal("300.00"))
