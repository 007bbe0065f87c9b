"""Interleave sources at target weights by proportionate-fair (Pfair) scheduling.

Each source is cut into blocks of equal volume.  A source of weight w should
deliver its k-th block no earlier than k/w and no later than (k+1)/w slots into
the mix; serving, slot by slot, the released block with the earliest deadline
keeps every source less than one block (and one document, as none is cut) from its share, however long the mix.
Only blocks are scheduled one after the other, never documents: each document
finds its slot by the number of its block.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.common import materialise
from loanlens.session import scratch_path

#: Name of the target that rows without a source, and those of sources without a target, share.
REST = None
#: Share of the rest if it has no target.
REST_SHARE = 0.001
#: Scheduled blocks that are written at a time.
PIECE = 1_000_000


def whole_weights(weights: Sequence[float]) -> list[int]:
    """Whole numbers in exactly the proportions of ``weights``."""
    exact = [Fraction(w) for w in weights]
    scale = max((w.denominator for w in exact), default=1)  # all are powers of two
    return [int(w * scale) for w in exact]


def schedule(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """(source, block, slot) of every block, by slot: earliest deadline first among the released blocks.

    ``blocks`` has each source's number of blocks.  The slots of a source that has
    run out stay empty unless a released block can use them, so the others keep
    their times.
    """
    whole = whole_weights(weights)
    total = sum(whole)
    waiting = [(0, source, 0) for source, n in enumerate(blocks) if n]
    ready: list[tuple[int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // whole[source]), source, block))
        _, source, block = heapq.heappop(ready)
        yield source, block, slot
        slot += 1
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, ((block + 1) * total // whole[source], source, block + 1))


def source_volumes(
    docs: DataFrame, source: str = "source", size: Column | None = None
) -> dict[str | None, int]:
    """Volume of every source, and of the rows without a source under None."""
    sizes = docs.select(F.col(source).alias("source"), (F.lit(1) if size is None else size).alias("size"))
    totals = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("volume")).toArrow()
    return dict(zip(totals["source"].to_pylist(), totals["volume"].to_pylist()))


def tempered(volumes: Mapping[str | None, int], exponent: float = 0.5) -> dict[str | None, float]:
    """Target weights that grow with a power below one of the volume, which lifts small sources."""
    return {source: volume**exponent for source, volume in volumes.items() if volume}


def _write_schedule(
    spark: SparkSession, weights: Sequence[float], volumes: Mapping[int, int], block: int
) -> tuple[DataFrame, int]:
    """(stream, nth, slot) of every block, and the slot in which the first stream runs out."""
    # The block after the full ones is cut short or empty: the stream runs out in its slot.
    blocks = [volumes[i] // block + 1 if i in volumes else 0 for i in range(len(weights))]
    kind = pa.schema([("stream", pa.int64()), ("nth", pa.int64()), ("slot", pa.int64())])
    path = scratch_path(spark, "mix-schedule")
    served, first_gap = schedule(weights, blocks), None
    while (piece := list(islice(served, PIECE))) or first_gap is None:
        if first_gap is None:
            first_gap = next((slot for stream, nth, slot in piece if nth + 1 == blocks[stream]), None if piece else 0)
        columns = [pa.array(c, pa.int64()) for c in (zip(*piece) if piece else ([], [], []))]
        spark.createDataFrame(pa.table(columns, schema=kind)).write.mode("append").parquet(path)
    return spark.read.schema("stream long, nth long, slot long").parquet(path), first_gap


def mix(
    docs: DataFrame,
    targets: Mapping[str | None, float],
    block: int,
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
    size: Column | None = None,
) -> DataFrame:
    """Give every row of ``docs`` its place in the mix; none is dropped or repeated.

    ``size`` is a row's volume (1 if not given) and ``block`` the volume of one slot.
    Adds ``mix_slot``, the slot whose block the row starts in, and ``mix_start``,
    the volume of its source before it; order by both to read the mix.  ``on_target``
    is false from the slot on where the first source has run out; from there
    the others keep their proportions.  Columns of these names are replaced.

    Inside a source, rows come in the order of a hash.  Rows without a source, and
    those of sources without a target, form one source with the target named
    None, or ``REST_SHARE`` of the others' targets.
    """
    spark = docs.sparkSession
    added = ("mix_slot", "mix_start", "on_target")
    kept = [c for c in docs.columns if c not in added]
    known = {str(s): w for s, w in targets.items() if w > 0 and s is not REST}
    streams = pa.table({"name": pa.array(known, pa.string()), "stream": pa.array(range(len(known)), pa.int64())})

    # Chunks of about sqrt(n) rows: neither a window over one nor over all of them grows large.
    chunks = math.isqrt(docs.count()) + 1
    order = F.xxhash64(F.col(doc_id), F.col(text))
    rows = (
        docs.select(
            F.struct(*kept).alias("row"),
            F.col(source).cast("string").alias("name"),
            F.coalesce(F.lit(1) if size is None else size, F.lit(0)).cast("long").alias("size"),
            order.alias("order"),
        )
        .join(F.broadcast(spark.createDataFrame(streams)), "name", "left")
        .withColumn("stream", F.coalesce("stream", F.lit(len(known))))
        .withColumn("chunk", F.pmod("order", F.lit(chunks)))
        .drop("name")
    )
    totals = materialise(rows.groupBy("stream", "chunk").agg(F.sum("size").alias("volume")), "chunk-volumes")
    volumes = {r["stream"]: r["volume"] for r in totals.groupBy("stream").agg(F.sum("volume").alias("volume")).collect()}
    weights = list(known.values())
    if targets.get(REST) or len(known) in volumes:
        weights.append(targets.get(REST) or sum(weights) * REST_SHARE or 1.0)
    slots, first_gap = _write_schedule(spark, weights, volumes, block)

    earlier = Window.partitionBy("stream").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    first, last = F.floor(F.col("offset") / block), F.floor((F.col("offset") + F.col("volume")) / block)
    offsets = (
        totals.withColumn("offset", F.coalesce(F.sum("volume").over(earlier), F.lit(0)))
        .select("stream", "chunk", "offset", F.explode(F.sequence(first, last)).alias("nth"))
        .join(slots, ["stream", "nth"])
        .groupBy("stream", "chunk", "offset")
        .agg(F.array_sort(F.collect_list(F.struct("nth", "slot"))).alias("slots"))
    )
    before = Window.partitionBy("stream", "chunk").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    slot = F.get("slots.slot", (F.floor(F.col("start") / block) - first).cast("int"))
    return (
        rows.withColumn("within", F.sum("size").over(before) - F.col("size"))
        .join(materialise(offsets, "chunk-slots"), ["stream", "chunk"])
        .withColumn("start", F.col("offset") + F.col("within"))
        .select(
            *(F.col(f"row.`{c}`") for c in kept),
            slot.alias("mix_slot"),
            F.col("start").alias("mix_start"),
            (slot < first_gap).alias("on_target"),
        )
    )


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """Sort rows into the order of the mix, so that files written from them can be read in turn."""
    return mixed.orderBy("mix_slot", "mix_start")
