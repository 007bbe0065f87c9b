"""Exact copies by progressive refinement: equal length, then equal prefix, then equal full hash.

A first read notes two small numbers per document: the length of its
normalised text and a hash of its first characters.  Documents alone in their
length, or alone in their length and prefix, are unique.  A second read hashes
in full only the documents still in a shared group.  What tells that read which
groups are shared is a bitmap of fixed size, so it can always be broadcast and
the texts themselves never move between machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import ASCII_SPACE, body, materialise

PREFIX_CHARS = 256
#: Bits of the shared-group bitmap as a power of two: 2**26 bits are 8 MB at most.
BITMAP_POWER = 26
#: A group is heavy when it holds more than one in this many documents, so fewer than this are heavy.
HEAVY_GROUPS = 1000


def without_space(text: Column) -> Column:
    """The text with every ASCII white-space character deleted."""
    for char in ASCII_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def _shared_groups(sketch: DataFrame) -> DataFrame:
    """Bitmap rows (bucket, bits) of the groups equal in length and prefix that hold several documents."""
    # Counting by prefix first folds copies inside each task, so that a length shared by very many is no hot key.
    counted = sketch.groupBy("length", "prefix").agg(F.count(F.lit(1)).alias("n"))
    lengths = counted.groupBy("length").agg(F.sum("n").alias("n")).where("n > 1").select("length")
    groups = (
        counted.join(lengths, "length", "left_semi")
        .where("n > 1")
        .select(_slot(F.col("length"), F.col("prefix")).alias("slot"))
    )
    return groups.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )


def _slot(length: Column, prefix: Column) -> Column:
    return F.pmod(F.xxhash64(length, prefix), F.lit(1 << BITMAP_POWER))


def _bit_is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.getbit(byte.cast("int"), (position % 8).cast("int")) == 1


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest_all: bool = False
) -> DataFrame:
    """Find documents whose texts are equal once white space is deleted.

    Returns one row per row of ``docs``: ``doc_id, keep_id, group_size, kept``
    and ``text_sha256``.  Of a group, the longest original text stays, then the
    smallest id.  The hash is null for documents found unique before the full
    hash, unless ``digest_all`` asks for it.  Ids may be of any type that can be ordered.  A null text
    counts as empty; a null id never beats another id; of rows that repeat an id and a text, one is
    kept.  Other columns of ``docs`` are not read.
    """
    normal = without_space(body(text))
    read = docs.select(
        F.col(doc_id).alias("doc_id"), F.char_length(body(text)).alias("n_chars"), normal.alias("normal")
    ).select(
        "*",
        F.char_length("normal").alias("length"),
        F.xxhash64(F.substring("normal", 1, PREFIX_CHARS)).alias("prefix"),
    )
    shared = _shared_groups(materialise(read.select("length", "prefix"), "length-prefix"))

    slot = _slot(F.col("length"), F.col("prefix"))
    in_group = F.col("bits").isNotNull() & _bit_is_set(F.col("bits"), F.bitmap_bit_position(slot))
    full = F.sha2("normal", 256)
    hashed = materialise(
        read.withColumn("bucket", F.bitmap_bucket_number(slot))
        .join(F.broadcast(shared), "bucket", "left")
        .select(
            "doc_id",
            "n_chars",
            F.monotonically_increasing_id().alias("row"),
            F.coalesce(in_group, F.lit(False)).alias("in_group"),
            (full if digest_all else F.when(in_group, full)).alias("text_sha256"),
        ),
        "full-hash",
    )
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = materialise(
        hashed.where("in_group")
        .groupBy("text_sha256")
        .agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
        .where("group_size > 1")
        .select(F.col("text_sha256").alias("group_hash"), "group_size", "best"),
        "groups",
    )
    # A unique document gets a key of its own, so that such rows do not meet in one task.
    key = F.when(F.col("in_group"), F.col("text_sha256")).otherwise(F.col("doc_id").cast("string"))
    rows, same = hashed.withColumn("key", key), F.col("key") == F.col("group_hash")
    # Rows of a heavy group stay where they are; all others meet their group by its hash.
    heavy = F.broadcast(groups.where(F.col("group_size") > hashed.count() / HEAVY_GROUPS))
    grouped = rows.join(heavy, same).union(rows.join(heavy, same, "left_anti").join(groups, same, "left"))
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id"))
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("best.row"))).alias("kept"),
        "text_sha256",
    )
