"""Periodic runs in word sequences: stretches that repeat themselves at once, as menus, logs and model loops do.

Every run has a Lyndon root: the longest Lyndon word at some position, under
the order of the words or its reverse.  So the candidates are those words, and
each is extended in both directions by longest common extensions.  An extension is
the depth of a lowest common ancestor in the suffix tree of the text or of its
reversal, read in constant time off an Euler tour.

A word inside a long run recurs there once a period.  Words too rare for that
therefore cut the text into stretches, again and again until nothing changes;
ordinary prose dissolves, and only stretches that may hold a run get a tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import body, map_lists

#: Words that a run must have at least, and whole periods.
SHORTEST = 24
PERIODS = 3

Run = tuple[int, int, int]


class SuffixTree:
    """Suffix tree of a sequence of integers from 1 up, built from left to right by Ukkonen's method."""

    def __init__(self, sequence: list[int]) -> None:
        self.text = [*sequence, 0]
        self.letters = max(self.text) + 1
        #: First position of the edge above each node, and the position after its last; node 0 is the root.
        self.start, self.end = [0], [0]
        #: Suffix that ends at each leaf, -1 for inner nodes.
        self.suffix = [-1]
        self.child: dict[int, int] = {}
        self._build()
        order = self._tour(1)
        depth_above = np.array([above for _, above in order])
        self.entered = self._leaf_places([node for node, _ in order])
        # Row k holds the least depth among 2 ** k neighbours of the tour.
        self.least = [depth_above]
        while 2 ** len(self.least) <= len(order):
            row, half = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(row[:-half], row[half:]))

    def _node(self, start: int, end: int, suffix: int = -1) -> int:
        self.start.append(start)
        self.end.append(end)
        self.suffix.append(suffix)
        return len(self.start) - 1

    def _build(self) -> None:
        text, letters, child, start, end = self.text, self.letters, self.child, self.start, self.end
        link: dict[int, int] = {}
        size = len(text)
        node = first = length = waiting = 0  # the place reached: ``length`` words down the edge starting with text[first]
        for at, word in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    first = at
                key = node * letters + text[first]
                below = child.get(key)
                if below is None:
                    child[key] = self._node(at, size, at - waiting + 1)
                    linked = node
                else:
                    edge = end[below] - start[below]
                    if length >= edge:
                        node, first, length = below, first + edge, length - edge
                        continue
                    middle = start[below] + length
                    if text[middle] == word:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    linked = self._node(start[below], middle)
                    child[key] = linked
                    child[linked * letters + word] = self._node(at, size, at - waiting + 1)
                    start[below] = middle
                    child[linked * letters + text[middle]] = below
                if unlinked:
                    link[unlinked] = linked
                unlinked = linked if below is not None else 0
                waiting -= 1
                if node:
                    node = link.get(node, 0)
                elif length:
                    length -= 1
                    first = at - waiting + 1

    def _tour(self, direction: int) -> list[tuple[int, int]]:
        """(node, depth of its parent in words) in the order of first visits.

        Children go by their first word, ascending or (direction -1) descending; the text's end is always first.
        """
        keys = np.fromiter(self.child, np.int64, len(self.child))
        nodes = np.fromiter(self.child.values(), np.int64, len(self.child))
        parent, word = np.divmod(keys, self.letters)
        # Taken from a stack, so the last child pushed is visited first.
        order = np.lexsort((-direction * word * (word > 0) + (word == 0) * self.letters, parent))
        children = nodes[order].tolist()
        bounds = np.searchsorted(parent[order], np.arange(len(self.start) + 1)).tolist()
        start, end = self.start, self.end
        tour, stack = [], [(0, 0)]
        while stack:
            node, above = stack.pop()
            tour.append((node, above))
            low, high = bounds[node], bounds[node + 1]
            if low < high:
                depth = above + end[node] - start[node]
                stack += [(c, depth) for c in children[low:high]]
        return tour

    def _leaf_places(self, tour: list[int]) -> np.ndarray:
        """Place in the tour of each suffix's leaf."""
        suffix = np.array(self.suffix)[tour]
        places = np.empty(len(self.text), np.int64)
        places[suffix[suffix >= 0]] = np.flatnonzero(suffix >= 0)
        return places

    def ranks(self, direction: int) -> np.ndarray:
        """Places that order the suffixes, an end of text before every word."""
        return self.entered if direction > 0 else self._leaf_places([node for node, _ in self._tour(direction)])

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of each pair of (different) suffixes."""
        a, b = self.entered[left], self.entered[right]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        power = np.frexp(high - low)[1] - 1
        out = np.empty(len(left), np.int64)
        for k in np.unique(power):
            some = power == k
            out[some] = np.minimum(self.least[k][low[some]], self.least[k][high[some] - 2**k])
        return out


def _lyndon_ends(ranks: list[int]) -> list[int]:
    """End of the longest Lyndon word at each position: the next position whose suffix is smaller."""
    ends, stack = [0] * (len(ranks) - 1), [len(ranks) - 1]
    for at in range(len(ranks) - 2, -1, -1):
        while ranks[stack[-1]] > ranks[at]:
            stack.pop()
        ends[at] = stack[-1]
        stack.append(at)
    return ends


def tree_runs(sequence: list[int]) -> set[Run]:
    """Every run (start, length, smallest period) of at least two periods; the integers count from 1."""
    size = len(sequence)
    tree, mirrored = SuffixTree(sequence), SuffixTree(sequence[::-1])
    found = set()
    starts = np.arange(size)
    for direction in (1, -1):
        ends = np.array(_lyndon_ends(tree.ranks(direction).tolist()))
        period = ends - starts
        before = mirrored.common(size - starts, size - ends)
        length = before + period + tree.common(starts, ends)
        runs = np.flatnonzero(length >= 2 * period)
        found.update(zip((runs - before[runs]).tolist(), length[runs].tolist(), period[runs].tolist()))
    return found


def _stretches(words: np.ndarray, shortest: int, periods: int) -> Iterator[tuple[int, np.ndarray]]:
    """(start, words numbered from 1) of the stretches in which every word occurs at least ``periods`` times."""
    todo = [(0, words)]
    while todo:
        start, part = todo.pop()
        if len(part) < shortest:
            continue
        _, numbers, counts = np.unique(part, return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[numbers] < periods)
        if not len(rare):
            yield start, numbers + 1
            continue
        edges = np.concatenate(([-1], rare, [len(part)]))
        long = np.flatnonzero(np.diff(edges) > shortest)
        todo += [(start + a + 1, part[a + 1 : b]) for a, b in zip(edges[long].tolist(), edges[long + 1].tolist())]


def find_runs(words: list, shortest: int = SHORTEST, periods: int = PERIODS) -> list[Run]:
    """(start, length, period) of every run of at least ``shortest`` words and ``periods`` periods, in order.

    A run is a stretch with a smallest period that no neighbouring word continues.
    """
    known: dict = {}
    numbers = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    return sorted(
        (start + at, length, period)
        for start, part in _stretches(numbers, shortest, periods)
        for at, length, period in tree_runs(part.tolist())
        if length >= max(shortest, periods * period)
    )


def without_repeats(words: list, runs: list[Run]) -> list:
    """The words without those that a run holds after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return list(compress(words, keep.tolist()))


def collapse_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shortest: int = SHORTEST, periods: int = PERIODS
) -> DataFrame:
    """Find the periodic runs of every text and keep one period of each.

    One row per row of ``docs``, repeated rows and ids included: ``doc_id``, ``n_words``, ``runs``
    (start, length and period in words, by start and then period) and ``text``, the
    words that stay with one space between them.  Words are what ASCII white space
    separates.  A null text is like an empty one: no words, no runs.  Other columns
    are not read.  A stretch that may hold a run takes about one kilobyte of memory a word.
    """
    names = ("start", "length", "period")

    def of(ids: list, texts: list[bytes]) -> tuple[list, ...]:
        counts, runs, kept = [], [], []
        for content in texts:
            words = content.split()
            found = find_runs(words, shortest, periods)
            counts.append(len(words))
            runs.append([dict(zip(names, run)) for run in found])
            kept.append(b" ".join(without_repeats(words, found)).decode())
        return ids, counts, runs, kept

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), body(text).cast("binary").alias("text"))
    runs = "array<struct<start:long,length:long,period:long>>"
    return map_lists(rows, of, f"doc_id {kind}, n_words long, runs {runs}, text string")
