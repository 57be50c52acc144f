from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from spendcast.llm import lexical_search
from spendcast.llm.lexical_search import benchmark_matches, search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _every_score(docs, items, best):
    """The ranking by scoring every document for every item."""
    held = [(d, Counter(_terms(t))) for d, t in docs]
    held = [(d, c) for d, c in held if c]
    n, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in held:
            m = 75 + 25 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text) if t in c)
            if score > 0:
                scores.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def test_ranking_equals_scoring_everything(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    docs, items = (sorted(map(tuple, spark.read.parquet(f"{folder}/{t}.parquet").select(*c).collect())) for t, c in (("documents", ("doc_id", "text")), ("benchmark", ("item_id", "text"))))
    assert sorted(map(tuple, benchmark_matches(spark, folder).collect())) == _every_score(docs, items, 20)


@pytest.mark.parametrize("size", [2, 4096])
def test_odd_rows_in_many_blocks_and_bundles(spark, monkeypatch, size):
    monkeypatch.setattr(lexical_search, "BLOCK", size)
    monkeypatch.setattr(lexical_search, "BUNDLE", size)
    texts = [None, "", " ...", "Über über ÜBER\x1cred", "red red blue", "red", "red", "green　blue 7", "word " * 30_000 + "red", *[f"n{k} red blue" for k in range(9)]]
    docs = [(100 - k, t) for k, t in enumerate(texts)]
    items = [(1, "Red, red blue!"), (2, None), (3, "nowhere"), (4, "über 7 n3 n4 green　blue"), (-5, "red")]
    found = search(spark.createDataFrame([(*d, 0) for d in [*docs, (None, "red")]], "doc_id long, text string, item_id int").repartition(3),
                   spark.createDataFrame([(*i, 0) for i in [*items, items[0], (None, "red")]], "item_id long, text string, doc_id int"), best=3)
    assert sorted(map(tuple, found.collect())) == _every_score(docs, items, 3)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "red")], "doc_id long, text string"), spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
