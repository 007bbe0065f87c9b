"""Main text of web pages: a recurrent network labels every block with the whole page in view.

A bidirectional LSTM in numpy reads the sequence of a page's leaf blocks.  Each
block is a vector of its hashed tag path, its hashed words and a few measures.  The
network says which blocks belong to the article.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import body, map_lists
from loanlens.llm.html_layout import PATH_BITS, Block, blocks, training_pages

WORD_BITS = 32
HIDDEN = 16
_WIDTH = PATH_BITS + WORD_BITS + 4
#: Blocks that go through the network at once, padding included.
_BATCH_BLOCKS = 20_000
#: Steps of a page whose inputs are multiplied at once.
_STEPS_AT_ONCE = 1024


@lru_cache(maxsize=1 << 16)
def _word_slot(word: str) -> int:
    return zlib.crc32(word.encode()) % WORD_BITS


def vectors(page: list[Block]) -> np.ndarray:
    """One row per block."""
    out = np.zeros((len(page), _WIDTH), np.float32)
    paths = b"".join(b.path.to_bytes(PATH_BITS // 8, "little") for b in page)
    out[:, :PATH_BITS] = np.unpackbits(np.frombuffer(paths, np.uint8).reshape(len(page), -1), axis=1)
    for row, block in zip(out, page):
        words = block.text.lower().split()
        counts = np.bincount([_word_slot(w) for w in words], minlength=WORD_BITS)
        row[PATH_BITS : PATH_BITS + WORD_BITS] = counts / len(words)
        row[-4:] = block.linked, np.log1p(len(words)) / 4, block.text[-1] in ".!?", 1.0
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Lstm:
    """One direction over (step, page, feature); steps beyond a page's end leave its state as it is."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.inner = (rng.normal(size=(_WIDTH, 4 * HIDDEN)) * 0.1).astype(np.float32)
        self.again = (rng.normal(size=(HIDDEN, 4 * HIDDEN)) * 0.1).astype(np.float32)

    def forward(self, x: np.ndarray, real: np.ndarray, learning: bool = False) -> np.ndarray:
        """The output of every step; the states of all steps are kept only for :meth:`backward`."""
        hidden = np.zeros((x.shape[1], HIDDEN), np.float32)
        cell = np.zeros_like(hidden)
        self.saved, out = [], np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            if t % _STEPS_AT_ONCE == 0:
                moved = x[t : t + _STEPS_AT_ONCE] @ self.inner
            gates = moved[t % _STEPS_AT_ONCE] + hidden @ self.again
            take, keep, show = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN :])
            cell_now = np.where(real[t], keep * cell + take * new, cell)
            shown = np.tanh(cell_now)
            if learning:
                self.saved.append((hidden, cell, take, keep, show, new, shown))
            hidden, cell = np.where(real[t], show * shown, hidden), cell_now
            out[t] = hidden
        return out

    def backward(self, x: np.ndarray, real: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of ``inner`` and ``again`` from those of the outputs."""
        gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        again = np.zeros_like(self.again)
        from_hidden = np.zeros((x.shape[1], HIDDEN), np.float32)
        from_cell = np.zeros_like(from_hidden)
        for t in range(len(x) - 1, -1, -1):
            hidden, cell, take, keep, show, new, shown = self.saved[t]
            from_hidden = from_hidden + slope[t]
            mine = np.where(real[t], from_hidden, 0)
            inside = np.where(real[t], from_cell, 0) + mine * show * (1 - shown**2)
            gates[t] = np.hstack([
                inside * new * take * (1 - take),
                inside * cell * keep * (1 - keep),
                mine * shown * show * (1 - show),
                inside * take * (1 - new**2),
            ])
            again += hidden.T @ gates[t]
            from_hidden = np.where(real[t], gates[t] @ self.again.T, from_hidden)
            from_cell = np.where(real[t], inside * keep, from_cell)
        return [np.tensordot(x, gates, axes=([0, 1], [0, 1])), again]


class Labeller:
    """Both directions and a logistic output."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Lstm(rng), Lstm(rng)
        self.out = np.zeros(2 * HIDDEN + 1, np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.ahead.inner, self.ahead.again, self.back.inner, self.back.again, self.out]

    def forward(self, x: np.ndarray, real: np.ndarray, learning: bool = False) -> np.ndarray:
        both = [self.ahead.forward(x, real, learning), self.back.forward(x[::-1], real[::-1], learning)[::-1]]
        self.states = np.concatenate([*both, np.ones((*x.shape[:2], 1), np.float32)], axis=2)
        return _sigmoid(self.states @ self.out)

    def gradients(self, x: np.ndarray, real: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over real blocks, in the order of :meth:`weights`."""
        gap = np.where(real[..., 0], self.forward(x, real, learning=True) - wanted, 0) / real.sum()
        slope = gap[..., None] * self.out[:-1]
        ahead = self.ahead.backward(x, real, slope[..., :HIDDEN])
        back = self.back.backward(x[::-1], real[::-1], slope[::-1, :, HIDDEN:])
        return [*ahead, *back, np.tensordot(gap, self.states, axes=([0, 1], [0, 1]))]

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article."""
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            some = order[-max(1, _BATCH_BLOCKS // longest) :]
            del order[-len(some) :]
            rates = self.forward(*padded([pages[i] for i in some]))
            for n, i in enumerate(some):
                found[i] = rates[: len(pages[i]), n] > 0.5
        return found


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(step, page, feature) and which steps are real."""
    x = np.zeros((max(map(len, pages)), len(pages), _WIDTH), np.float32)
    real = np.zeros((*x.shape[:2], 1), bool)
    for n, page in enumerate(pages):
        x[: len(page), n], real[: len(page), n] = page, True
    return x, real


@lru_cache(maxsize=1)
def trained(count: int = 1200, rounds: int = 8, batch: int = 32, rate: float = 0.01) -> Labeller:
    """The network fitted to made-up pages by Adam: a few seconds, and always the same."""
    model, rng = Labeller(), np.random.default_rng(1)
    examples = [(vectors(blocks(page)), np.array(labels)) for page, labels in training_pages(count)]
    examples.sort(key=lambda e: len(e[0]))
    groups = [examples[i : i + batch] for i in range(0, count, batch)]
    mean = [np.zeros_like(w) for w in model.weights()]
    square = [np.zeros_like(w) for w in model.weights()]
    step = 0
    for _ in range(rounds):
        for g in rng.permutation(len(groups)):
            x, real = padded([page for page, _ in groups[g]])
            wanted = np.zeros(real.shape[:2], np.float32)
            for n, (_, labels) in enumerate(groups[g]):
                wanted[: len(labels), n] = labels
            step += 1
            for w, m, s, slope in zip(model.weights(), mean, square, model.gradients(x, real, wanted)):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope**2 - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    model.ahead.saved = model.back.saved = model.states = None
    return model


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, url, text, n_blocks``: the article of every page, its blocks joined by an empty line.

    ``n_blocks`` counts all blocks of the page.  A page that is null, empty or has no article gives an empty text.
    """
    model = trained()

    def of(ids: list, urls: list, sources: list[str]) -> tuple[list, ...]:
        cut = [blocks(s) for s in sources]
        kept = model.label([vectors(c) if c else np.zeros((0, _WIDTH)) for c in cut])
        texts = ["\n\n".join(b.text for b, keep in zip(c, k) if keep) for c, k in zip(cut, kept)]
        return ids, urls, texts, [len(c) for c in cut]

    kind = pages.schema[page_id].dataType.simpleString()
    rows = pages.select(
        F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"), body(html).alias("html")
    )
    return map_lists(rows, of, f"page_id {kind}, url string, text string, n_blocks long")
