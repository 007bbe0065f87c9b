import os

import corpus_pipeline
from loanlens.llm import simhash
from loanlens.llm.common import materialise

from .rows import TEXTS, documents


def test_stages_keep_the_columns_and_hand_on_their_decisions(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] == counts[4] > 0
    assert corpus_pipeline.run(spark, source).count() == counts[-1]


def test_tokens_keep_the_mix_over_several_files(spark):
    texts = [(i, f"{i} " + "word " * (3000 + 10 * i)) for i in range(90)]
    mixed = corpus_pipeline.mix_sources(spark, documents(spark, texts), "")
    order = [r.doc_id for r in mixed.collect()]
    files = materialise(mixed.repartition(7), "shuffled")
    assert len(files.inputFiles()) == 7 and [r.doc_id for r in files.collect()] != order
    tokens = materialise(corpus_pipeline.encode_tokens(spark, files, ""), "tokens")
    assert [r.doc_id for r in tokens.orderBy("mix_slot", "mix_start").collect()] == order


def test_one_of_each_group_stays(spark):
    got = simhash.drop_near_duplicates(documents(spark, extra="key,row,nth"))
    groups = simhash.near_duplicates(documents(spark)).select("component_id").distinct().collect()
    rows = got.collect()
    # Two different texts share the id 12, so that id stands for two groups.
    assert sorted(str(r.doc_id) for r in rows) == sorted(["12", *(str(r.component_id) for r in groups)])
    assert {(r.doc_id, r.text) for r in rows} <= set(TEXTS)


def test_odd_documents_pass_all_stages(spark, data_root):
    docs = documents(spark)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, os.path.join(data_root, "odd"))
    assert docs.count() > 0
