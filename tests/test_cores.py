"""Core numbers against peeling the graph one member at a time."""

import itertools
import os
import random
import time
from collections import defaultdict

import pytest

from loanlens.operators.cores import core_numbers
from loanlens.plans.households import co_holder_cores
from loanlens.sources.tables import load_tables


def peeled(links):
    """``{member: (partners, core number)}`` by always taking away the member with the fewest partners left."""
    groups, near = defaultdict(set), {m: set() for m, _ in links}
    for m, g in links:
        if g is not None:
            groups[g].add(m)
    for members in groups.values():
        for a, b in itertools.permutations(members, 2):
            near[a].add(b)
    partners = {m: len(n) for m, n in near.items()}
    cores, k = {}, 0
    while near:
        m = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[m]))
        cores[m] = k
        for other in near.pop(m):
            near[other].discard(m)
    return {m: (partners[m], cores[m]) for m in partners}


def found(spark, links, wide):
    rows = core_numbers(spark.createDataFrame(links, "m long, g long"), "m", "g", wide).collect()
    assert len(rows) == len({r.m for r in rows})
    return {r.m: (r.partners, r.core_number) for r in rows}


@pytest.mark.parametrize("wide", [3, 64])
def test_equal_to_peeling(spark, wide):
    """With a low limit most groups are counted by value; the result is the same."""
    rng = random.Random(5)
    links = [(rng.randrange(40), rng.randrange(25)) for _ in range(90)]
    links += [(m, 100) for m in range(30, 60)] + [(m, 101) for m in range(50, 75)]
    links += links[:20] + [(200, None), (201, 300), (202, 301), (201, 301)]
    assert found(spark, links, wide) == peeled(links)


def test_one_account_with_thousands_of_holders(spark):
    links = [(m, 0) for m in range(20_000)] + [(m, 1 + m // 2) for m in range(4_000)]
    started = time.monotonic()
    assert set(found(spark, links, 64).values()) == {(19_999, 19_999)}
    assert time.monotonic() - started < 120  # listing the pairs would take 400 million rows


def test_no_links(spark):
    assert found(spark, [], 64) == {}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_clients_of_the_bank(spark, data_root, folder):
    bank = load_tables(spark, os.path.join(data_root, folder))
    links = [tuple(r) for r in bank.disp.select("client_id", "account_id").collect()]
    assert {r.client_id: (r.co_holders, r.core_number) for r in co_holder_cores(bank).collect()} == peeled(links)
