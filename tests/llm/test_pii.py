"""Every name, address and number here is made up for the tests."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm import pii

from .rows import TEXTS, documents


def _plain(text):
    """The patterns as plainly as they can be written."""
    digits = lambda s: re.sub(r"\D", "", s)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and pii.luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [(k, *m.span()) for k, (pattern, fits) in checks.items() for m in re.finditer(pattern, text) if fits(m[0])]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "Z9", "@", ".", "-", "+", "12", "255", "4111 1111 1111 1111", " ", "(", "é", "\n", "0", "%"]), max_size=25))
def test_patterns_equal_their_plain_form(parts):
    text = "".join(parts)
    assert pii.pattern_spans(text) == _plain(text)


def test_luhn():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_spans_found_by_the_model_alone():
    model = pii.SpanModel(pii.trained())
    snippets = list(pii.training_snippets(400, seed=99))
    assert sum(model.find(text, 0, len(text)) == spans for text, spans in snippets) > 370
    text = "please call (212) 555-0100 or 212-555-0101"
    assert [text[a:b] for _, a, b, _ in pii.find_spans(text, model)] == ["(212) 555-0100", "212-555-0101"]


@pytest.mark.parametrize("address", ["10[.]0[.]0[.]1", "8[.]8[.]8[.]8", "192[.]168[.]10[.]12"])
def test_addresses_of_any_length_are_found(address):
    text = f"the server {address} is down"
    assert pii.find_spans(text, pii.SpanModel(pii.trained())) == [("ip", 11, 11 + len(address), False)]


@pytest.mark.parametrize("address", [
    "jane at example.com", "jane (at) example.org", "jane(at)" + "longname" * 9 + ".example", "jane" * 30 + " at example.com",
])
def test_spelled_out_addresses_are_found_whole(address):
    text = f"please write to {address} before the end of the month, and " + "wait for an answer " * 5
    assert [text[a:b] for _, a, b, _ in pii.find_spans(text, pii.SpanModel(pii.trained()))] == [address]


@pytest.mark.parametrize("text", ["1.2.3." + "0" * 5000, "1.2.3." + "0" * 5000 + "7", "9" * 60_000, "1.2.3." + "4" * 5000, "x" * 60_000 + "@ 1"])
def test_long_runs_of_digits_and_letters(text):
    spans = pii.find_spans(text, pii.SpanModel(pii.trained()))
    assert [s for s in spans if s[0] == "ip" and s[3]] == ([("ip", 0, len(text), True)] if "000" in text else [])


def _every_split(segments, at, end):
    if at == end:
        yield 0.0, []
    for i, j, label, score, _ in segments:
        if i == at:
            for rest, spans in _every_split(segments, j, end):
                yield rest + score - bool(label), [(label, i, j)] * bool(label) + spans


@pytest.mark.parametrize("text", ["call 212-555-0101 now", "jane (at) a.org ok", "at 10 . 0 . 0 . 1 x", "1 2 3 4 5 6 7 8", "fax: 0212/5550101"])
def test_the_best_segmentation_is_the_best_of_all(text):
    model = pii.SpanModel(pii.trained())
    tokens = [m.span() for m in pii._TOKEN.finditer(text)]
    segments = model._scored(pii._segments(text, tokens))
    _, best = max(_every_split(segments, 0, len(tokens)), key=lambda s: s[0])
    assert model.find(text, 0, len(text)) == [(pii.KINDS[label - 1], tokens[i][0], tokens[j - 1][1]) for label, i, j in best]


@pytest.mark.parametrize("text", [
    "published under version 3. of 2007-06-29", 'token = "e248f2835d7c551a9069b34d0e10eaa6c54bc621"',
    "the price rose from 1,250,000.50 to 1,300,000.75", "we met at noon at the market",
])
def test_clean_text_has_no_spans(text):
    assert pii.find_spans(text, pii.SpanModel(pii.trained())) == []


def test_pattern_spans_stay_beside_the_model(spark):
    text = "mail a.b@c.example or +1 (212) 555-0100, 10.0.0.1, (212) 555-0102"
    row = pii.personal_data(documents(spark, [(1, text)], extra="spans,kind")).first()
    fixed = [(s.kind, s.start, s.end) for s in row.spans if s.by_pattern]
    assert fixed == _plain(text)
    assert [text[s.start : s.end] for s in row.spans if not s.by_pattern] == ["(212) 555-0102"]


def test_odd_rows_and_long_texts(spark):
    texts = [*TEXTS, (20, "1" * 200_000), (21, "a@" * 50_000), (22, "1." * 50_000), (23, "12 " * 5_000)]
    got = pii.personal_data(documents(spark, texts))
    assert sorted(str(r.doc_id) for r in got.collect()) == sorted(str(i) for i, _ in texts)
    assert pii.personal_data(documents(spark, [])).count() == 0
