"""Near copies by SimHash fingerprints, found by exact tiled comparison.

Distinct fingerprints are spread over cells so that any two within the radius
meet in at least one: cut into more blocks than the radius, such a pair agrees
in some blocks, and each cell holds fingerprints agreeing in one choice of
blocks.  Inside a cell numpy compares tile against tile by exclusive-or and bit
count.  Tiles are sorted by population count, and a pair of tiles whose counts
differ beyond the radius is skipped.  A cell reports a spanning forest of what
it links, not every pair, so a large group of near copies stays linear.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import body, map_lists, materialise
from loanlens.operators.components import component_labels
from loanlens.operators.skew import heavy_keys, spread_left_join

WORDS = 4
RADIUS = 4
BITS = 64
#: Fingerprints a cell should hold, and those in one tile of its comparison.
CELL_ROWS = 2048
TILE_ROWS = 1024
_SEED = 42
_VOTES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """SimHash of the text's word shingles (A-Z lower-cased, ASCII white space between words); 0 without words.

    A text with fewer words than a shingle is one shingle.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends]
    joined = b" ".join(parts)
    spans = zip(starts, ends[words - 1 :] or ends[-1:])
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a : b - 1], _SEED) for a, b in spans), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _VOTES_AT_ONCE):
        some = hashes[at : at + _VOTES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed integer) of every row; a null text counts as empty."""

    def of(ids: list, texts: list) -> tuple[list, list]:
        prints = np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)
        return ids, prints.tolist()

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), body(text).cast("binary").alias("text"))
    return map_lists(rows, of, f"doc_id {kind}, fingerprint long")


def _block_masks(count: int, radius: int) -> list[int]:
    """Masks of which any two fingerprints within the radius agree in at least one.

    More blocks make more selective cells but more copies of each fingerprint;
    the fewest are taken whose cells stay near ``CELL_ROWS`` for ``count`` fingerprints.
    """
    for blocks in range(radius + 1, 2 * radius + 1):
        if 2 ** (BITS * (blocks - radius) // blocks) * CELL_ROWS >= count:
            break
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [reduce(int.__or__, chosen) for chosen in combinations(parts, blocks - radius)]


def _merge(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the trees of each pair; ``root`` maps every row to the smallest row of its tree."""
    while True:
        a, b = root[left], root[right]
        if (a == b).all():
            return root
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (above := root[root])).any():
            root = above


def linked(prints: np.ndarray, tile: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, root) of a spanning forest over all pairs within the radius.

    ``tile`` is 0 or 1 for each fingerprint; if both occur, only pairs across them are compared.
    """
    order = np.lexsort((np.bitwise_count(prints), tile))
    prints, tile = prints[order], tile[order]
    ones, split = np.bitwise_count(prints).astype(int), int((tile == tile[0]).sum())
    root = np.arange(len(prints))
    across = split < len(prints)
    for i in range(0, split, TILE_ROWS):
        i_end = min(i + TILE_ROWS, split)
        for j in range(split if across else i, len(prints), TILE_ROWS):
            j_end = min(j + TILE_ROWS, len(prints))
            if ones[j] - ones[i_end - 1] > radius or ones[i] - ones[j_end - 1] > radius:
                continue
            close = np.bitwise_count(prints[i:i_end, None] ^ prints[None, j:j_end]) <= radius
            left, right = np.nonzero(close)
            root = _merge(root, left + i, right + j)
    child = np.flatnonzero(root != np.arange(len(root)))
    return prints[child], prints[root[child]]


def links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``fingerprint, root``: links that connect all distinct fingerprints within the radius."""
    count = distinct.count()
    masks = _block_masks(count, radius)
    cells = max(1, count // CELL_ROWS)
    at = [
        F.struct(F.lit(i).alias("mask"), F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(m)), F.lit(cells)).alias("cell"))
        for i, m in enumerate(m - (1 << BITS) if m >> (BITS - 1) else m for m in masks)
    ]
    placed = distinct.select("fingerprint", F.explode(F.array(*at)).alias("at")).select("fingerprint", "at.*")
    # A crowded cell is cut into parts that meet pairwise, each pair of parts in a task of its own.
    parts = placed.groupBy("mask", "cell").count().select(
        "mask", "cell", F.ceil(F.col("count") / (2 * CELL_ROWS)).cast("int").alias("parts")
    )
    part = F.pmod(F.hash("fingerprint"), F.col("parts"))
    spread = (
        placed.join(parts, ["mask", "cell"])
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "mask",
            "cell",
            F.least("part", "other").alias("low"),
            F.greatest("part", "other").alias("high"),
            (F.col("part") > F.col("other")).cast("int").alias("tile"),
            "fingerprint",
        )
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        child, root = linked(prints, rows["tile"].to_numpy(), radius)
        return pd.DataFrame({"fingerprint": child.view(np.int64), "root": root.view(np.int64)})

    return spread.groupBy("mask", "cell", "low", "high").applyInPandas(compare, "fingerprint long, root long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, radius: int = RADIUS
) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``radius`` differing bits.

    One row per row of ``docs``: ``doc_id, fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id in the group; null ids are passed over for it.
    Texts without words share the fingerprint zero and are linked like any others.
    """
    prints = materialise(fingerprints(docs, doc_id, text, words), "fingerprints")
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    found = materialise(links(distinct.select("fingerprint"), radius).distinct(), "links")
    members = found.select("fingerprint", "root").union(found.select("root", "root"))
    labels = component_labels(members.toDF("fingerprint", "root"), "fingerprint", "root")
    named = distinct.join(labels, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # A third of all documents may share a fingerprint, and a third of all fingerprints a component.
    ids = spread_left_join(named, smallest, "component", "fingerprint", heavy_keys(named, "component"))
    ids = ids.select("fingerprint", "component_id")
    return spread_left_join(prints, ids, "fingerprint", "doc_id", heavy_keys(prints, "fingerprint")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, radius: int = RADIUS
) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the document with the smallest id stays.

    A row without an id stays only if no other row of its group has one; of repeated rows one stays.
    """
    key = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.xxhash64(body(text)).alias("version"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), F.col(text).alias("text"))
    groups = near_duplicates(rows, "key", "text", words, radius)
    staying = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    repeats = Window.partitionBy("key").orderBy("key")
    return (
        rows.drop("text")
        .join(staying, "key")
        .withColumn("nth", F.row_number().over(repeats))
        .where("nth = 1")
        .select(*(F.col(f"row.`{c}`") for c in docs.columns))
    )
