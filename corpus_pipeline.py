"""From raw documents to training tokens.

Low-quality documents go, then lines that many documents share, then near copies.
What stays is put into the order of a balanced mix of its sources and encoded
as token ids.  Each stage's result is written before the next one reads it, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import bpe, line_dedup, mixing, quality, simhash
from loanlens.llm.common import body, materialise
from loanlens.llm.jobs import MIX_BLOCK


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted to the labels beside them, rejects."""
    weights = quality.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.classify(docs, weights).where("is_good").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line that many documents share in one of them; ``n_chars`` follows the new text."""
    shorter = line_dedup.drop_common_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return shorter.select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def _placed_in_mix(docs: DataFrame) -> DataFrame:
    """All documents with their place in a mix in which small sources are lifted."""
    size = F.char_length(body())
    targets = mixing.tempered(mixing.source_volumes(docs, size=size))
    return mixing.mix(docs, targets, MIX_BLOCK, size=size)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents into an order in which small sources are lifted."""
    return mixing.in_mix_order(_placed_in_mix(docs)).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, its place in the mix, and the digest of the text they decode to.

    Files need not be read back in the order they were written in, so the place is
    worked out again from the documents; order by ``mix_slot`` and ``mix_start`` to read the mix.
    """
    placed = _placed_in_mix(docs).select(F.struct("doc_id", "mix_slot", "mix_start").alias("place"), "text")
    return bpe.round_trip(placed, bpe.read_ranks(), doc_id="place").select(
        "doc_id.doc_id",
        "ids",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "doc_id.mix_slot",
        "doc_id.mix_start",
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
