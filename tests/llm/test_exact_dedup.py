import hashlib
import re
from collections import defaultdict

import pytest

from loanlens.llm import exact_dedup
from loanlens.llm.exact_dedup import exact_duplicates

from .rows import LONG_LINE, TEXTS, documents


def _expected(texts):
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((len(text or ""), doc_id))
    seen = set()
    for doc_id, text in texts:
        normal = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        best = max(groups[normal], key=lambda x: (x[0], x[1] is not None, -(x[1] or 0)))
        kept = (len(text or ""), doc_id) == best and (normal, doc_id) not in seen
        seen.add((normal, doc_id))
        yield doc_id, best[1], len(groups[normal]), kept, hashlib.sha256(normal.encode()).hexdigest()


@pytest.mark.parametrize("heavy_groups", [1, 5, 1000])  # no group is heavy, some are, all are
def test_groups_equal_a_plain_grouping(spark, monkeypatch, heavy_groups):
    monkeypatch.setattr(exact_dedup, "HEAVY_GROUPS", heavy_groups)
    got = exact_duplicates(documents(spark, extra="kept,length,bucket"), digest_all=True)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, _expected(TEXTS)))


def test_texts_equal_in_length_and_prefix_only_stay_apart(spark):
    same_start = LONG_LINE * 10
    got = exact_duplicates(documents(spark, [(1, same_start + "a"), (2, same_start + "b"), (3, same_start + "a")]))
    assert sorted(map(tuple, got.select("doc_id", "keep_id", "group_size", "kept").collect())) == [
        (1, 1, 2, True), (2, 2, 1, True), (3, 1, 2, False),
    ]


def test_unique_documents_are_not_hashed_in_full(spark):
    got = exact_duplicates(documents(spark, [(1, "alone"), (2, "pair"), (3, "pa ir")]))
    assert {r.doc_id: r.text_sha256 is None for r in got.collect()} == {1: True, 2: False, 3: False}


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_text_ids_and_repeated_rows(spark):
    rows = [("b", "same text"), ("a", "same  text"), ("a", "same  text"), ("c", "same text"), (None, "same  text"), ("d", "other"), ("d", "other")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id or "", r.keep_id, r.group_size) for r in got) == [
        ("", "a", 5), ("a", "a", 5), ("a", "a", 5), ("b", "a", 5), ("c", "a", 5), ("d", "d", 2), ("d", "d", 2)
    ]
    assert sorted(r.doc_id for r in got if r.kept) == ["a", "d"]
