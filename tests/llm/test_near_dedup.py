from __future__ import annotations

import os
import random

import numpy as np
import pytest

from spendcast.llm.components import components
from spendcast.llm.near_dedup import document_near_duplicates, near_duplicates


def _sets(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _expected(texts, percent=85):
    """Smallest doc_id reachable, by comparing all documents that share a shingle."""
    sets, root, where = {d: _sets(t) for d, t in texts.items()}, {d: d for d in texts}, {}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for d, s in sorted(sets.items()):
        for other in {o for x in s for o in where.get(x, ())}:
            common = len(s & sets[other])
            if 100 * common >= percent * (len(s) + len(sets[other]) - common):
                a, b = sorted((find(d), find(other)))
                root[b] = a
        for x in s:
            where.setdefault(x, []).append(d)
    return {d: (len(sets[d]), find(d), find(d) == d) for d in texts}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    rows = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert rows == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)}


def test_groups_equal_brute_force(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = {r["doc_id"]: tuple(r)[1:] for r in document_near_duplicates(spark, folder).collect()}
    assert rows == _expected(texts)


@pytest.mark.parametrize("percent", [80, 85])
def test_a_large_group_of_edited_copies(spark, percent):
    rng = random.Random(4)
    base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    texts = {}
    for d in range(900):  # up to five words changed: from almost equal to under the limit
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(200)] = f"x{rng.randrange(10**6)}"
        texts[d] = " ".join(words)
    rows = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), percent).collect()}
    expected = {d: e[1] for d, e in _expected(texts, percent).items()}
    assert np.mean([rows[d] == expected[d] for d in texts]) > 0.995


@pytest.mark.parametrize("size", [200, 1200])
def test_close_pairs_among_many_looser_relatives(spark, size):
    rng = random.Random(size)
    base, texts = [f"w{k}" for k in range(400)], {}

    def edited(words, times):  # each edit changes five shingles
        words = list(words)
        for k in rng.sample(range(0, 400, 8), times):
            words[k] = f"x{rng.randrange(10**9)}"
        return words

    for d in range(0, size, 2):  # relatives share about 0.82 of their shingles, under the limit of 0.85
        one = edited(base, 4)
        texts[d], texts[d + 1] = " ".join(one), " ".join(edited(one, 5) if d % 20 == 0 else edited(base, 4))
    rows = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 85).collect()}
    expected = {d: e[1] for d, e in _expected(texts).items()}
    assert len(set(expected.values())) < size
    assert rows == expected


def test_odd_rows(spark):
    rows = [(4, None, 1), (3, "", 1), (9, "Two words", 1), (8, "two\twords", 1), (7, "two words more", 1), (None, "two words", 1), (None, "alone", 1), (11, "long text " * 40_000, 1), (12, "long text " * 40_001, 1), (12, "long text " * 40_001, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name int")
    out = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert out == sorted([(4, 0, 4, True), (3, 0, 3, True), (9, 1, 8, False), (8, 1, 8, True), (7, 1, 7, True), (None, 1, 8, False), (None, 1, None, True), (11, 2, 11, True), (12, 2, 11, False), (12, 2, 11, False)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0
