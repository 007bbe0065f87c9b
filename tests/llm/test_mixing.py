import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from loanlens.llm import mixing

from .rows import TEXTS, documents


@pytest.mark.parametrize("seed", range(8))
def test_every_prefix_of_the_schedule_is_less_than_one_block_off_its_target(seed):
    rng = random.Random(seed)
    targets = [rng.random() ** 3 + 1e-6 for _ in range(rng.randint(1, 40))]
    length = 20_000
    total = sum(map(Fraction, targets))
    exact = [Fraction(w) / total for w in targets]
    owner = {slot: s for s, _, slot in mixing.schedule(targets, [int(w * length) + 1 for w in exact])}
    assert len(owner) == sum(int(w * length) + 1 for w in exact)
    served = Counter()
    for slot in range(length - 1):
        served[owner.get(slot)] += 1
        if slot % 50 == 0 or slot > length - 50:
            assert all(abs(served[s] - w * (slot + 1)) < 1 for s, w in enumerate(exact))


def test_sources_that_last_keep_their_times_when_others_run_out():
    targets, served = [0.5, 0.3, 0.2], Counter()
    owner = {slot: s for s, _, slot in mixing.schedule(targets, [5000, 10, 2000])}
    for slot in range(9990):
        served[owner.get(slot)] += 1
        assert abs(served[0] - 0.5 * (slot + 1)) < 1.001 and abs(served[2] - 0.2 * (slot + 1)) < 1.001


def test_the_mix_keeps_each_source_within_one_block_and_all_rows(spark):
    rows = [(i, f"text {i}", "abc"[min(2, i % 7)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {"a": 0.5, "b": 0.3, "c": 0.2}
    mixed = mixing.in_mix_order(mixing.mix(docs, targets, block=5)).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(3000))
    served, on_target = Counter(), [r for r in mixed if r.on_target]
    assert len(on_target) > 500
    by_slot = Counter((r.source, r.mix_slot) for r in on_target)
    for slot in range(max(r.mix_slot for r in on_target) + 1):
        for s, target in targets.items():
            served[s] += by_slot[s, slot]
            assert abs(served[s] / 5 - target * (slot + 1)) < 1 + 1e-9


def test_each_of_many_sources_keeps_to_its_own_target(spark):
    names = [f"s{i}" for i in range(300) for _ in range(1 + i // 20)] + ["large"] * 2000
    docs = spark.createDataFrame([(i, f"text {i}", s) for i, s in enumerate(names)], "doc_id long, text string, source string")
    targets = mixing.tempered(mixing.source_volumes(docs))
    assert targets == {s: n**0.5 for s, n in Counter(names).items()}
    total, served = sum(targets.values()), Counter()
    for row in mixing.in_mix_order(mixing.mix(docs, targets, block=1)).collect():
        due = served[row.source] * total / targets[row.source]
        assert due - 1 - 1e-6 < row.mix_slot < due + total / targets[row.source] + 1e-6
        served[row.source] += 1
    assert served == Counter(names)


def test_odd_rows_and_clashing_columns(spark):
    docs = documents(spark, extra="mix_slot,stream,share,slots,chunk")
    size = F.char_length(F.coalesce("text", F.lit("")))
    volumes = mixing.source_volumes(docs, size=size)
    assert sum(volumes.values()) == sum(len(t or "") for _, t in TEXTS)
    mixed = mixing.mix(docs, mixing.tempered(volumes), 100, size=size)
    assert mixed.columns[-3:] == ["mix_slot", "mix_start", "on_target"]
    got = sorted(str((r.doc_id, r.text, r.chunk)) for r in mixed.collect())
    assert got == sorted(str((i, t, "given")) for i, t in TEXTS)
    assert mixed.where("mix_slot is null or mix_start is null").count() == 0


def test_a_source_without_target_is_kept(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", None)], "doc_id long, text string, source string")
    assert mixing.mix(docs, {"x": 1.0}, 1).count() == 3


def test_empty_table(spark):
    docs = documents(spark, [])
    assert mixing.mix(docs, mixing.tempered(mixing.source_volumes(docs)), 10).count() == 0
