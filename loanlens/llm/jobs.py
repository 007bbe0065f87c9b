"""Ready-made jobs: each reads one table below ``source`` and applies an operator to all of it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import (
    bpe,
    exact_dedup,
    html_extract,
    language,
    line_dedup,
    mixing,
    pii,
    prefix_tree,
    quality,
    repeats,
    simhash,
    topk,
    url_filter,
)
from loanlens.llm.common import body, materialise

#: Characters that one slot of the mix delivers.
MIX_BLOCK = 100_000
#: Hosts and paths that are wanted or not, whatever their words; the longest that fits an address decides.
URL_RULES = (
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Per document: the copy that stays in its group of equal texts, and the text's digest."""
    return exact_dedup.exact_duplicates(_table(spark, source, "documents"), digest_all=True)


def common_lines_dropped(spark: SparkSession, source: str) -> DataFrame:
    """Per document: how many lines it loses to other documents, and the digest of what stays."""
    return line_dedup.drop_common_lines(_table(spark, source, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id among its near copies."""
    return simhash.near_duplicates(_table(spark, source, "documents"))


def tokens(spark: SparkSession, source: str) -> DataFrame:
    """Per document: number of byte-level BPE tokens, digest of the ids, and of the text decoded from them."""
    return bpe.round_trip(_table(spark, source, "documents"), bpe.read_ranks()).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its place in a mix of the sources in which small sources are lifted."""
    docs = _table(spark, source, "documents")
    size = F.char_length(body())
    targets = mixing.tempered(mixing.source_volumes(docs, size=size))
    return mixing.mix(docs, targets, MIX_BLOCK, size=size).select(
        "doc_id", "source", "mix_slot", "mix_start", "on_target"
    )


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Per document: the predicted language, learned from the documents that are not held out."""
    docs = _table(spark, source, "documents")
    profiles = language.learn_profiles(docs.where(~language.held_out()))
    found = language.identify(docs, profiles)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The five nearest vectors, by integer inner product, of every fiftieth vector."""
    return topk.top_k(_table(spark, source, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Per document: how likely it is good, from its text and its site, and whether it stays."""
    docs = _table(spark, source, "documents")
    weights = quality.learn(docs, _table(spark, source, "labels"))
    return quality.classify(docs, weights, columns=["doc_id", "source", "lang"])


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Per web page: its main text."""
    found = html_extract.main_text(_table(spark, source, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def _only(kind: str) -> Callable[[Column], Column]:
    return lambda span: F.when(span["kind"] == kind, 1)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Per document: spans of personal data; counts and digest are of those found by fixed patterns."""
    found = pii.personal_data(_table(spark, source, "documents"))
    fixed = F.filter("spans", lambda s: s["by_pattern"])
    counts = [
        F.size(F.array_compact(F.transform("fixed", _only(kind)))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS
    ]
    return found.select("doc_id", "spans", fixed.alias("fixed")).select(
        "doc_id", *counts, F.sha2(_listed(F.col("fixed")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the most often repeated of them, and digests of all runs and of the text without them."""
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))))
    strongest = F.reduce(
        "runs", F.get("runs", F.lit(0)), lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)
    )
    return repeats.collapse_repeats(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), strongest.alias("top"), listed.alias("runs"), "text"
    ).select(
        "doc_id",
        "n_runs",
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2("runs", 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per distinct opening of the conversations: who shares it, how it goes on, and what storing it once would save.

    ``conversations`` (``conv_id``) adds those that may have no turns at all.
    """
    prefixes = materialise(prefix_tree.prefixes(turns, conversations), "conversation-prefixes")
    tree = prefix_tree.prefix_tree(prefixes).join(prefix_tree.endings_digest(prefixes), "prefix", "left")
    return tree.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def judged_urls(spark: SparkSession, source: str) -> DataFrame:
    """Per web page: whether its address is allowed or blocked, by a rule or by its words."""
    pages = _table(spark, source, "pages")
    texts = pages.select(F.regexp_replace("html", "<[^>]*>", " ").alias("text"))
    return url_filter.judge(pages, URL_RULES, *url_filter.word_costs(texts))
