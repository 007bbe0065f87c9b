"""Byte-level BPE with a rank queue: encode texts to token ids and decode them again.

Merging a piece keeps its parts in a linked list and every mergeable pair in
the bucket of its rank.  A hierarchical bitmap over the buckets finds the
lowest rank by find-first-set at each level, so a merge costs the same in a piece
of any length.  An entry whose pair has changed since is stale and skipped.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import body, map_lists

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces in each of two generations whose encoding a Python worker remembers, and their longest length.
CACHED_PIECES = 350_000
CACHED_CHARS = 40


class RankQueue:
    """Positions by rank, lowest rank first and leftmost first within a rank.

    Two levels of bitmaps: a set bit of ``top`` marks a word with set bits, and
    a set bit of a word marks a rank with positions.  Python's integers have no
    fixed width, so words of 256 bits make two levels enough for 65,536 ranks,
    and more ranks only widen the top.
    """

    def __init__(self) -> None:
        self.top = 0
        self.words: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        if bucket := self.buckets.get(rank):
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        word = rank >> 8
        self.words[word] = self.words.get(word, 0) | 1 << (rank & 255)
        self.top |= 1 << word

    def pop(self) -> tuple[int, int] | None:
        """(rank, position), or None when empty."""
        if not (top := self.top):
            return None
        word = (top & -top).bit_length() - 1
        bits = self.words[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        self.words[word] = bits = bits & (bits - 1)
        if not bits:
            self.top = top & (top - 1)
        return rank, bucket.pop()


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the pair of lowest rank, leftmost first, is merged until none is left."""
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    size = len(piece)
    rank_of, queue = ranks.get, RankQueue()
    push, pop = queue.push, queue.pop
    after = list(range(1, size + 2))  # start of the next part
    before = list(range(-1, size))
    pair = [rank_of(piece[at : at + 2]) for at in range(size)]  # rank of the part at a position with the next
    pair[-1] = None
    for at, rank in enumerate(pair):
        if rank is not None:
            push(rank, at)
    while (entry := pop()) is not None:
        rank, at = entry
        if pair[at] != rank:
            continue
        gone = after[at]
        pair[gone] = None
        after[at] = right = after[gone]
        before[right] = at
        pair[at] = rank = rank_of(piece[at : after[right]]) if right < size else None
        if rank is not None:
            push(rank, at)
        if (left := before[at]) >= 0:
            pair[left] = rank = rank_of(piece[left:right])
            if rank is not None:
                push(rank, left)
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class Codec(dict):
    """Maps a piece of text to its packed ids, remembering short pieces."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(pattern)

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or np.array(merge_piece(piece.encode(), self.ranks), "<u4").tobytes()
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(rank_file: bytes, pattern: str = PATTERN) -> Codec:
    """One codec per worker, kept between tasks."""
    return Codec(rank_file, pattern)


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file (lines of base64 token and rank); by default byte_bpe_50k in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids``: each text's token ids, packed as little-endian unsigned 32-bit integers.

    ``ranks`` is a rank file's content; it travels to the executors, which need no file of
    their own.  A null or empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def of(keys: list, texts: Iterable[str]) -> tuple[list, list]:
        return keys, [codec(shared.value).encode(t) for t in texts]

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), body(text).alias("text"))
    return map_lists(rows, of, f"doc_id {kind}, ids binary")


def round_trip(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids, decoded``: :func:`encode` and :func:`decode` in one pass, so that a task needs one Python worker."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def of(keys: list, texts: list[str]) -> tuple[list, list, list]:
        known = codec(shared.value)
        ids = [known.encode(t) for t in texts]
        return keys, ids, [known.decode(i) for i in ids]

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), body(text).alias("text"))
    return map_lists(rows, of, f"doc_id {kind}, ids binary, decoded binary", rows=64)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, ids, decoded``: the bytes that the packed ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def of(keys: list, ids: list) -> tuple[list, list, list]:
        return keys, ids, [codec(shared.value).decode(i) for i in ids]

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_lists(encoded.select("doc_id", "ids"), of, f"doc_id {kind}, ids binary, decoded binary")
