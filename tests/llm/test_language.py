import os
import zlib

from pyspark.sql import functions as F

from loanlens.llm import language

from .rows import TEXTS, documents

#: Made-up sentences.
KNOWN = {
    "en": "the river runs through the old town and the people walk along the water with their dogs",
    "de": "der Fluss fließt durch die alte Stadt und die Leute gehen mit ihren Hunden am Wasser entlang",
}


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    profiles = language.learn_profiles(docs.where(~language.held_out()))
    truth = docs.where(language.held_out()).select("doc_id", "lang", F.size(F.split("text", " ")).alias("words"))
    found = language.identify(docs, profiles).join(truth, "doc_id").toPandas()
    right = found.lang_pred == found.lang
    assert len(found) > 200
    assert right.mean() > 0.95
    assert right[found.words > 20].mean() > 0.99


def test_odd_rows(spark):
    docs = documents(spark, extra="lang_pred,score,gram")
    profiles = language.learn_profiles(spark.createDataFrame(list(KNOWN.items()), "lang string, text string"))
    got = language.identify(docs, profiles)
    assert got.columns == ["doc_id", "lang_pred", "score"]
    rows = got.collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(i) for i, _ in TEXTS)
    by_id = {r.doc_id: r for r in rows}
    assert [by_id[i].lang_pred for i in (1, 4, 5, 6)] == ["en", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in rows)
    odd = language.identify(documents(spark, [(1, "123 -- ½ 456"), (2, "Die Hunde gehen durch die Stadt")]), profiles)
    assert {r.doc_id: r.lang_pred for r in odd.collect()} == {1: "und", 2: "de"}


def test_counts_equal_a_plain_count():
    grams, counts = language.ngrams("Ab  ab1")
    got = {"".join(chr(int(g) >> s & 0x1FFFFF) for s in (42, 21, 0) if int(g) >> s): int(c) for g, c in zip(grams, counts)}
    assert got == {"a": 2, "b": 2, " a": 2, "ab": 2, "b ": 2, " ab": 2, "ab ": 2}


def test_the_fold_is_the_checksum_of_the_id(spark):
    rows = spark.range(500).withColumnRenamed("id", "doc_id").select("doc_id", language.held_out().alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)


def test_nothing_learned_and_empty_table(spark):
    empty = documents(spark, [])
    assert language.learn_profiles(empty) == {}
    assert language.identify(empty, {}).count() == 0
    assert language.identify(documents(spark, [(1, "text")]), {}).first().lang_pred == "und"
