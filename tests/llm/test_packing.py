from __future__ import annotations

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from spendcast.llm.packing import Limits, Packer, pack_documents, packed_documents


def _check(rows, ids_of, limits):
    """Every id lies in one piece; rows are gapless and within their limits."""
    by_doc, by_row = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_row[r["sequence_id"]].append(r)
    assert set(by_doc) == set(ids_of)
    for doc, pieces in by_doc.items():
        ids, at = np.array(ids_of[doc], "<u4"), 0
        for p in sorted(pieces, key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            assert p["ids_crc32"] == crc32(ids[at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
    for pieces in by_row.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p["offset"]):
            assert p["offset"] == at and p["length"] > 0
            at += p["length"]
        assert at <= limits.tokens and len(pieces) <= limits.segments
        assert sum(p["loss_tokens"] for p in pieces) <= limits.loss_tokens
    return by_row


def test_documents_are_packed_whole_with_little_padding(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    ids = {d["doc_id"]: [*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, 1] for d in docs}
    rows = _check(packed_documents(spark, folder).collect(), ids, Limits())
    assert len(rows) * 2048 < 1.01 * sum(map(len, ids.values())) + 2 * 2048


def test_odd_rows(spark):
    text = "x " * 5000
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "<|endoftext|> a  b\n c", 5), (4, text, 5)], "doc_id long, text string, offset int")
    rows = pack_documents(docs).collect()
    assert {r["doc_id"]: r["doc_tokens"] for r in rows}[1] == 1
    assert sum(r["length"] for r in rows) == sum({r["doc_id"]: r["doc_tokens"] for r in rows}.values())
    assert pack_documents(docs.limit(0)).count() == 0


def test_only_learned_parts_count_as_loss_bearing(spark):
    # Questions and answers are made up for the test.
    question, answer = "Frage: wie heißt das? 😀", " It is called a café <|endoftext|> table."
    parts = [{"start": len(question), "end": len(question) + len(answer)}]
    rows = [(k, question + answer, parts) for k in range(40)] + [(40, question, []), (41, answer, None), (42, None, []), (43, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, answers array<struct<start:int,end:int>>").coalesce(1)
    tokenizer, limits = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), Limits(tokens=512, loss_tokens=60)
    ids = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t, _ in rows}
    out = pack_documents(docs, limits, learned="answers").collect()
    _check(out, ids, limits)
    loss = defaultdict(int)
    for r in out:
        loss[r["doc_id"]] += r["loss_tokens"]
    offsets = tokenizer.encode(question + answer, add_special_tokens=False).offsets
    expected = sum(begin >= len(question) for begin, _ in offsets) + 1
    assert {loss[k] for k in range(40)} == {expected}
    assert (loss[40], loss[41], loss[42], loss[43]) == (0, len(ids[41]), 1, 1)


def test_loss_bearing_and_segment_limits_hold():
    rng, limits = np.random.default_rng(3), Limits(tokens=128, segments=5, loss_tokens=40, least=4)
    packer, out, ids_of = Packer(limits, 0, window=50), [], {}
    for doc in range(400):
        n = int(rng.integers(1, 400 if doc % 7 == 0 else 60))
        ids_of[doc] = rng.integers(0, 50_000, n).tolist()
        out += packer.add(doc, np.array(ids_of[doc], "<u4").tobytes(), rng.random(n) < rng.random())
    out += packer.finish()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens"]
    _check([dict(zip(names, r, strict=True)) for r in out], ids_of, limits)
