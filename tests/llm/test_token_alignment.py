from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from spendcast.llm.token_alignment import align_tokens, common_ends, document_alignment

ODD = [None, "", " ", "a", "▁ sign", "  two  spaces \n\n\t end ", "Ünïcode 中文字符 😀👩‍👩‍👧 ñ", "<|endoftext|> and </s> stay text", "x" * 3000, "ha" * 900 + "é", "same text", "same text", "a\0b\x1c c"]


def _tokens(texts):
    """Ids with the bytes that each stands for, of both libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    left, right = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    left.encode_special_tokens = True
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    assert ByteLevel().decode(["Ġa"]) == " a"
    for text in texts:
        a = [(i, bytes(byte[c] for c in left.id_to_token(i))) for i in left.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [(i, bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()) for i in right.encode(text or "")]
        yield (a, b) if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode() else ([], [])


def _ends(tokens):
    return np.cumsum([len(x) for _, x in tokens]).tolist()


def _one_by_one(texts):
    """The figures of each text by walking its bytes and listing every link."""
    linked, documents, rows = [], Counter(), []
    for a, b in _tokens(texts):
        cuts = sorted({*_ends(a)} & {*_ends(b)})
        groups = defaultdict(lambda: ([], []))
        for side, tokens in enumerate((a, b)):
            for (i, _), end in zip(tokens, _ends(tokens), strict=True):
                groups[next(c for c in cuts if c >= end)][side].append(i)
        links = [(x, y) for g in groups.values() for x in g[0] for y in g[1]]
        written = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for _, g in sorted(groups.items()))
        rows.append([len(a), len(b), len(cuts), len(links), hashlib.sha256(written.encode()).hexdigest() if a else ""])
        linked.append(links)
        documents.update(set(links))
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    return [(*r, sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links)) for r, links in zip(rows, linked, strict=True)], documents


def test_documents_equal_listing_every_link(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    docs = sorted(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()))
    rows = sorted(map(tuple, document_alignment(spark, folder).collect()))
    assert rows == [(d, *r) for (d, _), r in zip(docs, _one_by_one([t for _, t in docs])[0], strict=True)]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(ODD)], "doc_id long, text string, n_a int").repartition(3)
    figures, pairs = align_tokens(docs)
    expected, documents = _one_by_one(ODD)
    assert sorted(map(tuple, figures.collect())) == [(k, *r) for k, r in enumerate(expected)]
    assert {(r["a"], r["b"]): r["count"] for r in pairs.collect()} == documents
    assert align_tokens(docs.limit(0))[0].count() == 0


def test_common_ends_near_and_far_from_the_middle():
    rng = random.Random(1)
    for share in (0.001, 0.05, 0.5, 1):
        a = np.cumsum([rng.randint(1, 4) for _ in range(4000)])
        lasts = np.array([1, 2, 700, 4000])
        b = np.array(sorted({int(x) for x in a if rng.random() < share} | {int(x) + 1 for x in a[:-1:3]} | {int(a[k - 1]) for k in lasts}))
        assert np.array_equal(common_ends(a, b, np.array([0, 1, 2, 700]), lasts), np.isin(a, b))
