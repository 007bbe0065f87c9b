"""The prefix tree of conversations: which openings they share, and what storing each opening once would save.

A node is a distinct sequence of first turns.  It is known by a fingerprint of two
64-bit numbers: the exclusive-or of hashes of its turns, each taken with its place.
So one running window gives every prefix of a conversation, and texts never
move.  Totals over subtrees come from parallel tree contraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import materialise
from loanlens.llm.contraction import subtree_sums
from loanlens.operators.skew import heavy_keys, spread_left_join

#: Ids that are joined to one text before the rest of their node's list.
_IDS_AT_ONCE = 4096


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and number of first turns: ``conv_id, prefix, above, bytes, ends``.

    ``prefix`` identifies the sequence of turns, ``above`` the one without its last turn (null for none),
    ``bytes`` is the UTF-8 length of the last text, and ``ends`` marks the whole conversation.
    """
    filled = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    content = filled.select(
        "conv_id", "turn", "role",
        F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b"), F.octet_length("text").alias("bytes"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "a", "b")
    placed = content.select(
        "conv_id", "bytes", "a", "b", F.row_number().over(in_order).alias("depth"),
        F.lead(F.lit(False), 1, True).over(in_order).alias("ends"), "turn", "role",
    ).withColumn("a_here", F.xxhash64("depth", "a")).withColumn("b_here", F.xxhash64("depth", "b"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    running = placed.withColumn("a_all", F.bit_xor("a_here").over(so_far)).withColumn("b_all", F.bit_xor("b_here").over(so_far))
    deeper = running.select(
        "conv_id",
        F.struct("depth", F.col("a_all").alias("a"), F.col("b_all").alias("b")).alias("prefix"),
        F.struct(
            (F.col("depth") - 1).alias("depth"),
            F.col("a_all").bitwiseXOR(F.col("a_here")).alias("a"),
            F.col("b_all").bitwiseXOR(F.col("b_here")).alias("b"),
        ).alias("above"),
        "bytes",
        "ends",
    )
    root = F.struct(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    seen = filled.select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        seen = seen.union(conversations.select("conv_id", F.lit(True)))
    whole = seen.groupBy("conv_id").agg(F.min("ends").alias("ends"))
    roots = whole.select("conv_id", root.alias("prefix"), F.lit(None).cast(deeper.schema["above"].dataType).alias("above"), F.lit(0).alias("bytes"), "ends")
    return roots.unionByName(deeper)


def prefix_tree(of_conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix in the rows of :func:`prefixes`.

    ``prefix`` and ``conv_id``, the smallest id among the conversations that start with it; ``depth`` in turns;
    ``parent_conv_id``, the ``conv_id`` of the prefix one turn shorter; ``n_convs`` and ``n_children``;
    ``n_leaves`` and ``saved_bytes`` add up over the prefixes that continue it, itself included: those without a continuation, and the
    bytes of last texts that would be saved by storing each once.
    """
    nodes = materialise(
        of_conversations.groupBy("prefix").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("above").alias("above"), F.max("bytes").alias("bytes")
        ),
        "prefixes",
    )
    children = nodes.where("above is not null").groupBy(F.col("above").alias("prefix")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = nodes.join(children, "prefix", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    parents = nodes.select(F.col("prefix").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    related = materialise(
        spread_left_join(counted, parents, "above", "prefix", heavy_keys(counted, "above")), "related-prefixes"
    )
    totals = subtree_sums(
        related.select(
            F.col("prefix").alias("id"),
            F.col("above").alias("parent"),
            (F.col("n_children") == 0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"),
        ),
        ["n_leaves", "saved_bytes"],
    )
    return related.join(totals.withColumnRenamed("id", "prefix"), "prefix").select(
        "prefix", "conv_id", F.col("prefix.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"
    )


def endings_digest(of_conversations: DataFrame) -> DataFrame:
    """``prefix, ends_sha256``: SHA-256 of the ids (whole numbers) of the conversations that end at the prefix.

    The ids ascend and are joined by commas.  Neighbouring ids become pieces of text first;
    a node's pieces then pass through one digest in order, so a conversation with any number of copies takes little memory.
    """
    pieces = (
        of_conversations.where("ends")
        .groupBy("prefix", F.expr(f"conv_id div {_IDS_AT_ONCE}").alias("piece"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
        .repartition("prefix")
        .sortWithinPartitions("prefix", "piece")
        .select("prefix.*", "ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["depth", "a", "b", "ends_sha256"]
        open_key, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key == open_key:
                    state.update(b"," + ids.encode())
                    continue
                if open_key:
                    done.append((*open_key, state.hexdigest()))
                open_key, state = key, hashlib.sha256(ids.encode())
            yield _rows(done, names)
        if open_key:
            yield _rows([(*open_key, state.hexdigest())], names)

    return pieces.mapInArrow(digest, "depth int, a long, b long, ends_sha256 string").select(
        F.struct("depth", "a", "b").alias("prefix"), "ends_sha256"
    )


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
