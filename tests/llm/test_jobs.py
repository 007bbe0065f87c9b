"""The ready-made jobs over whole tables, the one with odd rows included."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from loanlens.llm import jobs, pii

COLUMNS = {
    "source_mix": ["doc_id", "source", "mix_slot", "mix_start", "on_target"],
    "page_texts": ["page_id", "url", "text", "n_chars"],
    "document_quality": ["doc_id", "source", "lang", "quality_score", "is_good"],
    "common_lines_dropped": ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
    "nearest_vectors": ["query_id", "rank", "vec_id", "score"],
    "languages": ["doc_id", "held_out", "lang_pred", "score"],
    "near_duplicates": ["doc_id", "fingerprint", "component_id"],
    "tokens": ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    "exact_duplicates": ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    "personal_data": ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
}


@pytest.mark.parametrize("name", COLUMNS)
def test_every_row_has_a_result(spark, data_root, name):
    source = os.path.join(data_root, "odd")
    got = getattr(jobs, name)(spark, source)
    assert got.columns == COLUMNS[name]
    table = "pages" if name == "page_texts" else "documents"
    if name != "nearest_vectors":
        assert got.count() == spark.read.parquet(f"{source}/{table}.parquet").count()


def test_span_lists_and_counts(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    rows = jobs.personal_data(spark, source).where(F.col("spans") != "").collect()
    assert rows
    for row in rows:
        spans = sorted(pii.pattern_spans(texts[row.doc_id]), key=lambda s: (pii.KINDS.index(s[0]), s[1]))
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert hashlib.sha256(listed.encode()).hexdigest() == row.base_sha256
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in pii.KINDS]
