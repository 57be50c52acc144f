from __future__ import annotations

import os

import corpus_pipeline
from spendcast.llm.language_id import identify_languages


def test_each_stage_takes_effect(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # A row without letters, and a copy; the address is made up for the test.
    first = docs.orderBy("doc_id").first().asDict()
    extra = [first | {"doc_id": 10**9, "text": "12 34 !"}, first | {"doc_id": 10**9 + 1}, first | {"doc_id": 10**9 + 2, "text": "the answer of that is for me@example.com and this was it"}]
    docs, kept = docs.union(spark.createDataFrame([tuple(r[c] for c in docs.columns) for r in extra], docs.schema)), []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        if name != "packing":
            assert out.columns == docs.columns
        out.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept.append({r["doc_id"]: r for r in docs.collect()})
    language, clean, single, private, packed = kept
    assert len(language) == 1002 and 10**9 not in language
    assert 0.85 * len(language) < len(clean) < len(language)
    assert 10**9 + 1 not in single and len(single) < len(clean)
    assert private.keys() == single.keys() == packed.keys()
    assert "[email]" in private[10**9 + 2]["text"]


def test_the_network_decides_which_texts_stay(spark, tables_root, monkeypatch):
    docs = spark.read.parquet(os.path.join(tables_root, "sf0.01", "documents.parquet")).where("length(text) > 200")
    assert corpus_pipeline.known_language(spark, docs, "").count() >= 0.999 * docs.count()
    # Every text has letters; at a higher limit, those that the network is less sure of go.
    monkeypatch.setattr(corpus_pipeline, "LEAST_CHANCE", 0.95)
    sure = {r["doc_id"] for r in identify_languages(docs).where("score >= 0.95").collect()}
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == sure
    assert 0.8 * docs.count() < len(sure) < docs.count()


def test_texts_stay_if_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34 !", None), (3, None, None), (4, "日本語", None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}
