from collections import defaultdict

import pytest

from loanlens.llm import line_dedup

from .rows import LONG_LINE, TEXTS, documents

SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(texts):
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(-1 if doc_id is None else doc_id)
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        own = -1 if doc_id is None else doc_id
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == own]
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("heavy_lines", [1000, 1])
def test_lines_equal_a_plain_count(spark, monkeypatch, heavy_lines):
    """With a low bar the shared line is heavy and takes the other way to the same result."""
    monkeypatch.setattr(line_dedup, "HEAVY_LINES", 1e9 if heavy_lines == 1 else heavy_lines)
    got = line_dedup.drop_common_lines(documents(spark, TEXTS, extra="n_lines,words,version"))
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "words", "version", "n_lines", "n_dropped"]
    rows = got.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, _expected(TEXTS)))


def test_bitmaps_cover_lines_beyond_one_word(spark):
    many = "\n".join(f"{LONG_LINE} number {i}" if i % 3 else "short" for i in range(300))
    texts = [(1, many), (2, many + "\nown last line of the second"), (3, many), (4, f"{LONG_LINE} number 70")]
    rows = line_dedup.drop_common_lines(documents(spark, texts)).select("doc_id", "text", "n_lines", "n_dropped")
    assert sorted(map(str, map(tuple, rows.collect()))) == sorted(map(str, _expected(texts)))


def test_two_documents_may_share_a_line(spark):
    got = line_dedup.keep_bitmaps(documents(spark, [(1, LONG_LINE), (2, LONG_LINE)]))
    assert got.count() == 0


def test_empty_table(spark):
    assert line_dedup.drop_common_lines(documents(spark, [])).count() == 0
