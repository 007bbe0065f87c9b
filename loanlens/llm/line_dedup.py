"""Drop lines that many documents share, keeping each in one document.

Lines become hashes.  The hashes are range-partitioned and sorted by document
and position, so that a window streams over each line's occurrences, the one
that stays first.  Lines so common that they would fill a task (at most
``HEAVY_LINES`` of them can exist) are counted by partial aggregation and
broadcast instead.  The result is a sparse bitmap per document; texts are not
moved until a caller applies it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import ASCII_SPACE, ascii_lower, body, materialise

MIN_CHARS = 20
MIN_DOCS = 3
#: A line is heavy when it makes up more than one in this many of all occurrences.
HEAVY_LINES = 1000


def _occurrences(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """(h1, h2, doc_id, version, position) of every line long enough; 128 hash bits tell lines apart."""
    lines = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(body(text)).alias("version"),
        F.posexplode(F.split(ascii_lower(body(text)), "\n", -1)).alias("position", "line"),
    )
    key = F.btrim("line", F.lit(ASCII_SPACE))
    return (
        lines.select("doc_id", "version", "position", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(
            F.xxhash64("key").alias("h1"),
            F.xxhash64(F.lit(1), "key").alias("h2"),
            "doc_id",
            "version",
            "position",
        )
    )


def keep_bitmaps(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Bitmaps of the lines to drop: ``doc_id, version, words``, for documents that lose lines.

    A line's key is the line without surrounding white space, A-Z in lower
    case.  Keys of ``min_chars`` characters or more, found in ``min_docs``
    documents or more, stay only in the document with the largest id.  ``words``
    holds (index, bits): each set bit drops one of 64 consecutive lines; lines
    of an absent word stay.  ``version`` is the text's hash and tells rows that
    share an id apart; they count as one document.  A null id counts as the smallest.
    """
    seen = materialise(_occurrences(docs, doc_id, text, min_chars), "lines")
    limit = seen.count() / HEAVY_LINES + min_docs
    heavy = seen.groupBy("h1", "h2").count().where(F.col("count") > limit).select("h1", "h2")
    heavy = materialise(heavy, "heavy-lines")

    last = Window.partitionBy("h1", "h2").orderBy(F.desc("doc_id"))
    whole = Window.partitionBy("h1", "h2")
    light = (
        seen.join(F.broadcast(heavy), ["h1", "h2"], "left_anti")
        .repartitionByRange("h1", "h2")
        .sortWithinPartitions("h1", "h2", F.desc("doc_id"), "position")
        .withColumn("nth", F.dense_rank().over(last))
        .withColumn("n_docs", F.max("nth").over(whole))
        .where((F.col("n_docs") >= min_docs) & (F.col("nth") > 1))
    )
    common = seen.join(F.broadcast(heavy), ["h1", "h2"])
    owners = (
        common.select("h1", "h2", "doc_id")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("owner"))
        .where(F.col("n_docs") >= min_docs)
    )
    common = common.join(F.broadcast(owners), ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("owner")))

    where = ["doc_id", "version", "position"]
    bit = F.expr("shiftleft(1L, cast(position % 64 as int))")
    return (
        light.select(where)
        .union(common.select(where))
        .repartition("doc_id", "version")
        .groupBy("doc_id", "version", F.floor(F.col("position") / 64).cast("int").alias("index"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("index", "bits")).alias("words"))
    )


def _dropped_positions(words: Column) -> Column:
    bits = F.sequence(F.lit(0), F.lit(63))
    of_word = lambda w: F.transform(
        F.filter(bits, lambda b: F.getbit(w["bits"], b) == 1), lambda b: w["index"] * 64 + b
    )
    return F.flatten(F.transform(words, of_word))


def drop_common_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Apply :func:`keep_bitmaps`: every row of ``docs`` with its remaining lines as text.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; input columns of these
    names are replaced.  A null or empty text is one empty line.
    """
    bitmaps = keep_bitmaps(docs, doc_id, text, min_chars, min_docs)
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*others).alias("row"))
    mine = F.col(f"row.{doc_id}").eqNullSafe(bitmaps["doc_id"]) & (
        F.xxhash64(body(f"row.{text}")) == bitmaps["version"]
    )
    lines = F.split(body(f"row.{text}"), "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    remaining = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    joined = rows.join(bitmaps, mine, "left").select(
        "row", lines.alias("lines"), _dropped_positions(F.col("words")).alias("dropped")
    )
    changed = F.when(F.col("dropped").isNull(), body(f"row.{text}")).otherwise(remaining)
    return joined.select(
        *(changed.alias(c) if c == text else F.col(f"row.{c}") for c in others),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )
