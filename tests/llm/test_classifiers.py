from __future__ import annotations

import os

import numpy as np

from spendcast.llm import gru
from spendcast.llm.grammar import CLAUSES
from spendcast.llm.language_id import document_languages, identify_languages
from spendcast.llm.toxicity import document_toxicity, score_toxicity


def test_gradient_matches_finite_differences():
    net, rng = gru.ByteGru.new(3, 4, seed=1), np.random.default_rng(0)
    net = gru.ByteGru(*(p.astype(np.float64) for p in net.parameters()))
    windows, labels = rng.integers(0, 256, (10, 6)).astype(np.uint8), rng.integers(0, 3, 6)
    weight = np.ones(windows.shape)
    _, gradients = net.gradients(windows, labels, weight)
    for p, g in zip(net.parameters(), gradients, strict=True):
        place = np.unravel_index(np.abs(g).argmax(), g.shape)
        before, losses = p[place], []
        for step in (1e-3, -1e-3):
            p[place] = before + step
            losses.append(net.gradients(windows, labels, weight)[0])
        p[place] = before
        assert np.isclose(g[place], (losses[0] - losses[1]) / 2e-3, rtol=1e-3, atol=1e-6)


def test_pooling_covers_each_text_whole():
    net, texts = gru.ByteGru.new(3, 4, seed=2), [b"a", b"xyz" * 50, b"q" * 64]
    for text, chance in zip(texts, gru.pooled(net, texts, at_once=2), strict=True):
        parts = [text[k : k + gru.STEPS] for k in range(0, len(text), gru.STEPS)]
        each = [net.probabilities(np.frombuffer(p.ljust(gru.STEPS), np.uint8)[:, None])[: len(p), :, 0] for p in parts]
        assert np.allclose(chance, np.concatenate(each).mean(axis=0), atol=1e-5)


def test_held_out_languages(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_languages(spark, folder).collect()
    assert len(rows) == len(truth)
    held = [r for r in rows if r["held_out"]]
    assert np.mean([truth[r["doc_id"]] == r["lang_pred"] for r in held]) > 0.97


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame(
        [(k, ("the of and " if k % 2 else "der die und ") * 30, "en" if k % 2 else "de", 1.0) for k in range(60)]
        + [(100, None, "en", 0.0), (101, "123 !?", "en", 0.0), (102, "der und die " * 9000, None, 0.0), (None, "of the and", None, 0.0)],
        "doc_id long, text string, lang string, score double",
    )
    rows = {r["doc_id"]: r for r in identify_languages(docs).collect()}
    assert len(rows) == 64
    assert (rows[100]["lang_pred"], rows[101]["lang_pred"], rows[102]["lang_pred"], rows[None]["lang_pred"]) == ("und", "und", "de", "en")
    assert identify_languages(docs.limit(0)).count() == 0
    assert {r["lang_pred"] for r in identify_languages(docs.where("lang is null")).collect()} == {"und"}


def test_clauses_tell_uses_apart():
    # i insult, h threat, t target, n negation, s reported speech
    assert CLAUSES.run("i") == "I"
    assert CLAUSES.run("ti,i") == "tA,I"
    assert CLAUSES.run("nii") == "nNI"
    assert CLAUSES.run("n.i") == "n.I"
    assert CLAUSES.run("si,h.i") == "sR,Q.I"
    assert CLAUSES.run("tnh") == "tnM"


def test_held_out_toxicity(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.1")
    truth = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in document_toxicity(spark, folder).collect() if r["held_out"] and r["doc_id"] in truth]
    toxic = [r for r in rows if truth[r["doc_id"]]]
    assert np.mean([r["predicted"] for r in toxic]) > 0.75
    assert np.mean([r["predicted"] for r in rows if not truth[r["doc_id"]]]) < 0.01


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(k, ("you blarg, " if k % 3 == 0 else "fine words ") * 4, 7) for k in range(90)] + [(200, None, 7), (201, "", 7), (202, "quiet " * 50_000 + "blarg", 7)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(90)] + [(200, None), (5, 0)], "doc_id long, toxic int")
    rows = {r["doc_id"]: r for r in score_toxicity(docs, labels).collect()}
    assert len(rows) == 93
    assert rows[0]["predicted"] == 1 and rows[1]["predicted"] == 0
    assert rows[202]["score"] > rows[200]["score"] == rows[201]["score"]
    assert score_toxicity(docs.limit(0), labels).count() == 0
    assert {r["predicted"] for r in score_toxicity(docs, labels.limit(0)).collect()} == {0}
