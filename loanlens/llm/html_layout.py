"""Web pages as sequences of text blocks, and made-up pages to learn from.

:func:`blocks` cuts a page into its leaf blocks.  :func:`training_pages` builds
pages from the parts that real ones have (menus, headers, adverts, comments,
forms and an article), under the many names that sites give them.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

#: Bits of the hashed tag path.
PATH_BITS = 160
#: Elements whose content is not text of the page.
HIDDEN = "script style title noscript template textarea select svg iframe object".split()
#: Elements that start and end a block; all others run on inside one.
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())

_TAG = re.compile(r"""<(/?)([A-Za-z][A-Za-z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
#: For a tag whose quotes never close: it ends at the next ">".
_LOOSE_TAG = re.compile(r"<(/?)([A-Za-z][A-Za-z0-9:-]*+)([^>]*+)>")
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@dataclass
class Block:
    text: str
    path: int  # bit set of the hashed names of all elements around it
    linked: float  # share of the text inside links


@lru_cache(maxsize=4096)
def _path_bits(tag: str, attributes: str) -> int:
    names = {tag}
    for value in _NAMES.findall(attributes):
        names.update("." + part for part in re.findall(r"[a-z]+", value.lower()))
    bits = 0
    for name in names:
        bits |= 1 << zlib.crc32(name.encode()) % PATH_BITS
    return bits


def blocks(page: str) -> list[Block]:
    """Leaf blocks in page order: references decoded, white space runs as one space, trimmed, none empty.

    Broken markup never fails: unclosed elements end with what holds them, stray
    end tags are ignored, and an unclosed comment or script hides the rest.
    """
    found: list[Block] = []
    parts: list[str] = []
    linked = 0
    stack: list[tuple[str, int]] = [("", 0)]
    opened: Counter[str] = Counter()

    def finish() -> None:
        nonlocal linked
        if parts and (text := " ".join("".join(parts).split())):
            found.append(Block(text, stack[-1][1], min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def close(tag: str) -> None:
        while True:
            top = stack.pop()[0]
            opened[top] -= 1
            if top == tag:
                return

    at, last_end = 0, page.rfind(">")
    while at < len(page):
        start = page.find("<", at)
        if start != at:
            text = html.unescape(page[at : start if start >= 0 else len(page)])
            parts.append(text)
            linked += len(text) if opened["a"] else 0
            if start < 0:
                break
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = len(page) if end < 0 else end + 3
            continue
        match = (_TAG.match(page, start) or _LOOSE_TAG.match(page, start)) if start < last_end else None
        if not match:
            if page.startswith(("<!", "<?"), start):
                end = page.find(">", start)
                at = len(page) if end < 0 else end + 1
            else:
                parts.append("<")
                at = start + 1
            continue
        at, tag = match.end(), match[2].lower()
        if tag in HIDDEN:
            if not match[1] and not match[3].endswith("/"):
                end = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in BLOCKS:
            finish()
        elif tag == "br":
            parts.append(" ")
        if match[1]:
            if opened[tag]:
                close(tag)
            continue
        if tag in BLOCKS and opened["p"]:
            close("p")
        if tag == "li" and stack[-1][0] == "li":
            close("li")
        if tag not in EMPTY:
            stack.append((tag, stack[-1][1] | _path_bits(tag, match[3])))
            opened[tag] += 1
    finish()
    return found


#: What sites call the parts around an article, and words found in them.
PARTS = {
    "nav": ("menu navigation navbar breadcrumb links topics", "home about contact news shop login archive"),
    "header": ("header masthead top banner logo branding", "welcome to the official site search menu"),
    "footer": ("footer bottom copyright legal colophon credits", "copyright all rights reserved privacy terms imprint"),
    "aside": ("sidebar side related widget recommended popular trending rail", "related popular more read also latest"),
    "notice": ("notice cookie consent alert message gdpr banner popup warning", "we use cookies accept to continue settings"),
    "advert": ("ad ads advert advertisement sponsored promo sponsor adsense", "sponsored buy now offer sale free shipping"),
    "form": ("form newsletter subscribe signup login search feedback", "email subscribe send name password submit"),
    "comments": ("comments comment replies discussion responses disqus readers", "reply posted by says agree thanks great"),
    "share": ("share social follow tools buttons meta byline tags", "share tweet like follow print save"),
}
ARTICLE = "content post entry story text body article main page"


def training_pages(count: int, seed: int = 3) -> Iterator[tuple[str, list[bool]]]:
    """(page, for each block whether it belongs to the article); texts are made up."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeiounrstlhdcm") for _ in range(rng.randint(1, 9)))

    def text(low: int, high: int, cues: str = "") -> str:
        pool = cues.split()
        words = [rng.choice(pool) if pool and rng.random() < 0.4 else word() for _ in range(rng.randint(low, high))]
        return " ".join(words).capitalize() + rng.choice(["", ".", "!"] if cues else [".", ".", "!!", ""])

    def wrap(tag: str, names: str, inner: str) -> str:
        """The element under its own tag, or a plain one that only its class or id tells apart."""
        own = tag in ("nav", "header", "footer", "aside", "form", "article", "main")
        name = rng.choice(["", "site-", "page-", "main-", ""]) + rng.choice(names.split()) + rng.choice(["", "-box", "-inner", "s"])
        if own and rng.random() < 0.5:
            return f"<{tag}>{inner}</{tag}>"
        plain = rng.choice(["div", "section", "div", tag if own else "div"])
        return f'<{plain} {rng.choice(["class", "class", "id"])}="{name}">{inner}</{plain}>'

    def around(kind: str) -> tuple[str, list[bool]]:
        names, cues = PARTS[kind]
        many = rng.randint(1, 8)
        long = kind in ("comments", "advert", "notice", "aside", "footer") and rng.random() < 0.6
        items = [text(5, 40, cues) if long else text(1, 4, cues) for _ in range(many)]
        if kind == "nav" or rng.random() < 0.3:
            inner = "<ul>" + "".join(f'<li><a href="/{i}">{t}</a></li>' for i, t in enumerate(items)) + "</ul>"
        elif rng.random() < 0.4:
            items = items[:1]
            inner = items[0]
        else:
            inner = "".join(f"<{t}>{x}</{t}>" for x in items for t in [rng.choice(["p", "div", "p", "h3"])])
        return wrap(kind, names, inner), [False] * len(items)

    def article() -> tuple[str, list[bool]]:
        inner, labels = "", []
        if rng.random() < 0.8:
            inner, labels = f"<h1>{text(2, 9)}</h1>", [True]
        for _ in range(rng.choice([0, 1, 3, 8, 20])):
            tag = rng.choice(["p"] * 8 + ["h2", "blockquote", "pre"])
            inner += f"<{tag}>{rng.choice(['', '', '<b>'])}{text(1, rng.choice([3, 20, 60]))}</{tag}>"
            labels.append(True)
            if rng.random() < 0.06:
                extra, own = around(rng.choice(["advert", "aside", "share", "form"]))
                inner, labels = inner + extra, labels + own
        if rng.random() < 0.2:
            extra, own = around("comments")
            inner, labels = inner + extra, labels + own
        return wrap(rng.choice(["article", "article", "main"]), ARTICLE, inner), labels

    for _ in range(count):
        kinds = list(PARTS)
        before = [around(k) for k in ("header", "nav", "notice", "advert", "share") if rng.random() < 0.5]
        after = [around(k) for k in rng.sample(kinds, rng.randint(0, 4))] + ([around("footer")] if rng.random() < 0.8 else [])
        rng.shuffle(before)
        pieces = [*before, article(), *after]
        page = "<html><head><title>x</title></head><body>" + "".join(p for p, _ in pieces) + "</body></html>"
        yield page, [label for _, labels in pieces for label in labels]

