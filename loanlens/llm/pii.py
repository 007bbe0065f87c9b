"""Personal data in text: fixed patterns first, then a semi-Markov conditional random field.

The patterns find addresses and numbers in their usual spelling.  People also
write them in other ways ("(212) 555-0100", "jane at example dot com"); for these
a semi-Markov model scores whole candidate spans (their shape, digit
count, checksum and the word before) and a dynamic program over spans of
bounded length picks the best boundaries and types together.  Its training
snippets come from a small generator, so no real personal data is needed.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import body, map_lists

KINDS = ("email", "ip", "card", "phone")
#: Tokens of the longest span that the model considers, and characters of context around a hint.
MAX_TOKENS = 16
CONTEXT = 40

_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^\sA-Za-z0-9]")
_SPACE = re.compile(r"\s")
_HINT = re.compile(r"[0-9]+|@|[\[({]at[\])}]|\bat(?=\s+[a-z0-9-]+\.[a-z])|\bdot\b", re.I)
_AT = re.compile(r"@|\bat\b", re.I)
#: Four groups of one to three digits with marks or spaces between them, as in an IP address.
_BYTES = re.compile(r"[0-9]{1,3}(?:[^0-9A-Za-z]+[0-9]{1,3}){3}")

Span = tuple[str, int, int]
#: First token, token after the last, and the names of the features.
Segment = tuple[int, int, list[str]]


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) of the fixed patterns, leftmost and not overlapping within a kind."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL_END.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            spans.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_digits(match[0])) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def _segments(text: str, tokens: list[tuple[int, int]]) -> Iterator[Segment]:
    """Every single token, and every span that could be an entity."""
    words = [text[a:b] for a, b in tokens]
    for i, word in enumerate(words):
        kind = "digits" if word.isdigit() else "word" if word.isalpha() else "mark"
        yield i, i + 1, ["outside", f"outside {kind}"]
        if kind == "mark" and word not in "+(":
            continue
        digits, marked = 0, False
        for j in range(i + 1, min(i + MAX_TOKENS, len(words)) + 1):
            last = words[j - 1]
            digits += len(last) if last.isdigit() else 0
            marked |= bool(_AT.fullmatch(last))
            if not last.isalnum():
                continue
            span = text[tokens[i][0] : tokens[j - 1][1]]
            if not (marked and j - i > 3 or 7 <= digits <= 19 or 4 <= digits < 7 and _BYTES.fullmatch(span)):
                continue
            shape = re.sub(r"[A-Za-z]+", lambda m: m[0].lower() if m[0].lower() in ("at", "dot") else "a", span)
            groups = [len(g) for g in re.findall(r"[0-9]+", span)]
            yield i, j, [
                "entity",
                "shape " + re.sub(r"[0-9]+", "9", shape)[:40],
                "marks " + "".join(sorted(set(re.sub(r"[A-Za-z0-9]", "", span)))),
                f"digits {digits} {'letters' if re.search('[A-Za-z]', span) else ''}",
                "groups " + "-".join(map(str, groups[:6])),
                f"checksum {13 <= digits <= 19 and luhn(_digits(span))}",
                f"bytes {len(groups) == 4 and all(g <= 3 for g in groups)}",
                "after " + (words[i - 1].lower() if i else ""),
                f"touches {i > 0 and tokens[i - 1][1] == tokens[i][0]} "
                f"{j < len(tokens) and tokens[j][0] == tokens[j - 1][1] and words[j] not in '.,;:!?)'}",
            ]


class SpanModel:
    """Semi-Markov conditional random field: label 0 is outside (one token), the others are ``KINDS``."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None) -> None:
        self.weights = weights or {}

    def _scored(self, segments: Iterable[Segment]) -> list[tuple[int, int, int, float, list[str]]]:
        out, nothing = [], np.zeros(len(KINDS) + 1)
        for i, j, names in segments:
            total = sum((self.weights.get(n, nothing) for n in names), nothing)
            labels = (0,) if names[0] == "outside" else range(1, len(KINDS) + 1)
            out += [(i, j, y, float(total[y]), names) for y in labels]
        return out

    def learn(self, tokens: list[tuple[int, int]], possible: list[Segment], gold: list[Span], rate: float) -> None:
        """One step up the conditional likelihood of the gold spans among the possible segments."""
        segments = self._scored(possible)
        ends, starts = defaultdict(list), defaultdict(list)
        for s in segments:
            ends[s[1]].append(s)
            starts[s[0]].append(s)
        before, after = [0.0] * (len(tokens) + 1), [0.0] * (len(tokens) + 1)
        for j in range(1, len(tokens) + 1):
            before[j] = float(np.logaddexp.reduce([before[i] + score for i, _, _, score, _ in ends[j]]))
        for i in range(len(tokens) - 1, -1, -1):
            after[i] = float(np.logaddexp.reduce([after[j] + score for _, j, _, score, _ in starts[i]]))
        wanted = {(a, b): KINDS.index(kind) + 1 for kind, a, b in gold}
        for i, j, label, score, names in segments:
            a, b = tokens[i][0], tokens[j - 1][1]
            inside = any(x <= a and b <= y for x, y in wanted)
            right = wanted.get((a, b)) == label if label else not inside
            gap = right - math.exp(before[i] + score + after[j] - before[-1])
            if abs(gap) > 1e-4:
                for name in names:
                    self.weights.setdefault(name, np.zeros(len(KINDS) + 1))[label] += rate * gap

    def find(self, text: str, start: int, end: int, caution: float = 1.0) -> list[Span]:
        """Best segmentation of text[start:end]; ``caution`` is what an entity must score above no entity."""
        tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
        best = [(0.0, 0, 0)] + [(-math.inf, 0, 0)] * len(tokens)
        for i, j, label, score, _ in self._scored(_segments(text, tokens)):
            total = best[i][0] + score - (caution if label else 0)
            if total > best[j][0]:
                best[j] = total, i, label
        spans, j = [], len(tokens)
        while j:
            _, i, label = best[j]
            if label:
                spans.append((KINDS[label - 1], tokens[i][0], tokens[j - 1][1]))
            j = i
        return spans[::-1]


def training_snippets(count: int, seed: int = 7) -> Iterator[tuple[str, list[Span]]]:
    """Made-up sentences with personal data in many spellings, and with numbers that are none."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("aeioulnrstdmkp") for _ in range(rng.randint(2, 9)))

    def card(size: int) -> str:
        start = rng.choice("3456") + number(size - 2)
        return next(start + d for d in "0123456789" if luhn(start + d))

    def email() -> str:
        spelled = [("@", "."), (" at ", " dot "), ("(at)", "."), (" [at] ", " [dot] "), ("[at]", "[dot]"), (" @ ", "."), (" (at) ", ".")]
        # A plain "at" says the least, so it takes the most examples.
        at, dot = (" at ", ".") if rng.random() < 0.3 else rng.choice(spelled)
        return f"{word()}{rng.choice(['', dot + word(), number(2)])}{at}{word()}{dot}{rng.choice(['com', 'org', 'net', 'de'])}"

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"+1 ({a}) {b}-{c}", f"1-{a}-{b}-{c}",
                           f"00{number(2)} {a} {number(7)}", f"0{a}/{number(7)}", f"+{number(2)} {a} {number(7)}"])

    def grouped() -> str:
        digits, mark = card(16), rng.choice([" ", "-", ".", "  ", "/", ""])
        return mark.join(digits[i : i + 4] for i in range(0, 16, 4)) if rng.random() < 0.8 else f"{(d := card(15))[:4]} {d[4:10]} {d[10:]}"

    address = lambda: rng.choice([".", ".", "[.]", " . "]).join(str(rng.randint(0, 255)) for _ in range(4))
    other = [
        lambda: f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}",
        lambda: f"{rng.randint(10, 28)}.{rng.randint(10, 12)}.{rng.randint(1900, 2030)} {rng.randint(10, 23)}:{number(2)}",
        lambda: f"{rng.randint(1, 9)},{number(3)},{number(3)}.{number(2)}",
        lambda: f"version {rng.randint(1, 9)}.{rng.randint(0, 20)}.{number(2)}",
        lambda: number(rng.randint(7, 20)),
        lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40)),
        lambda: f"978-{number(1)}-{number(2)}-{number(6)}-{number(1)}",
        lambda: f"{number(2)}.{number(6)}, {number(2)}.{number(6)}",
        lambda: f"@{word()} and {word()} at {word()}",
        lambda: f"{rng.randint(1900, 1999)}-{rng.randint(2000, 2030)}",
        lambda: " ".join(number(rng.randint(1, 5)) for _ in range(rng.randint(4, 12))),
        lambda: f"{word()} at the dot of {word()}",
    ]
    makers = {"email": (email, "mail contact write"), "ip": (address, "host from server"),
              "card": (grouped, "card visa pay"), "phone": (phone, "call phone tel fax")}
    for n in range(count):
        text, spans = " ".join(word() for _ in range(rng.randint(0, 4))), []
        for _ in range(rng.randint(1, 2)):
            if n % 2:
                text += f" {rng.choice(other)()}"
            else:
                kind = rng.choice(KINDS)
                make, cues = makers[kind]
                text += f" {rng.choice([word(), rng.choice(cues.split())])}{rng.choice(['', '', ' to', ' me on', ' is'])}{rng.choice([' ', ': '])}"
                value = make()
                spans.append((kind, len(text), len(text) + len(value)))
                text += value
            text += rng.choice([" ", ". ", ", "]) + " ".join(word() for _ in range(rng.randint(1, 4)))
        yield text, spans


@lru_cache(maxsize=1)
def trained(count: int = 1500, rounds: int = 4) -> dict[str, np.ndarray]:
    """Weights of the span model, learned in a few seconds and always the same."""
    model, prepared = SpanModel(), []
    for text, spans in training_snippets(count):
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        prepared.append((tokens, list(_segments(text, tokens)), spans))
    for n in range(rounds):
        for snippet in prepared:
            model.learn(*snippet, rate=0.3 / (1 + n))
    return model.weights


def _gaps(size: int, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """What the spans leave free of a text."""
    at = 0
    for start, end in sorted((a, b) for _, a, b in taken):
        if start > at:
            yield at, start
        at = max(at, end)
    if at < size:
        yield at, size


def _windows(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Stretches of text around digits and address signs, outside the spans already taken.

    They begin and end between words, however long a word is, so none cuts an address.
    """
    for low, high in _gaps(len(text), taken):
        start = end = None
        for hint in _HINT.finditer(text, low, high):
            if end is None or hint.start() - CONTEXT > end:
                if end is not None:
                    yield start, end
                    low = end
                start, end = max(hint.start() - CONTEXT, low), low
                for _ in range(2):  # the word at the edge, and the one before it for context
                    while start > low and text[start - 1].isspace():
                        start -= 1
                    while start > low and not text[start - 1].isspace():
                        start -= 1
            if hint.end() + CONTEXT > end:
                space = _SPACE.search(text, min(hint.end() + CONTEXT, high), high)
                end = space.start() if space else high
        if end is not None:
            yield start, end


def find_spans(text: str, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, by pattern) by kind and start; the model only adds spans that overlap no pattern's."""
    fixed = pattern_spans(text)
    added = []
    for start, end in _windows(text, fixed):
        window = text[start:end]
        if sum(map(window.count, "0123456789")) >= 7 or _AT.search(window) or _BYTES.search(window):
            added += model.find(text, start, end)
    spans = [(*s, True) for s in fixed] + [(*s, False) for s in added]
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, spans`` of every row: an array of (kind, start, end, by_pattern), ends exclusive, in characters.

    A null or empty text has no spans.  Repeated rows and ids each get a row.  Of segmentations that score the same,
    the first found stays, so a result never changes between runs.
    """
    model = SpanModel(trained())

    def of(ids: list, texts: list[str]) -> tuple[list, list]:
        names = ("kind", "start", "end", "by_pattern")
        return ids, [[dict(zip(names, s)) for s in find_spans(t, model)] for t in texts]

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), body(text).alias("text"))
    spans = "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"
    return map_lists(rows, of, f"doc_id {kind}, spans {spans}")
