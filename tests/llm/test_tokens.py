from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendcast.llm.chunks import ChunkEncoder, tokenizer_path
from spendcast.llm.token_counts import common_pretokens, count_tokens, document_token_counts
from spendcast.llm.token_files import decode_ids, document_token_files, encode_ids, read_token_files, write_token_files

ODD = [(5, None, 1), (3, "", 1), (3, "", 1), (9, "Don't \x1c stop<|endoftext|>　Ünï", 1), (1, "word " * 30_000, 1)]
ODD_SCHEMA = "doc_id long, text string, n int"


def _library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize(("name", "keep_space"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_chunked_ids_equal_the_library(name, keep_space):
    rng, encoder = random.Random(1), ChunkEncoder(tokenizer_path(name), keep_space, max_chunks=2000)
    parts = [*"aAbé 'st19.,\n\t \x1c\x85\xa0ΣσñΩ½中😀-_\r​́İ", "'ll", "<|endoftext|>", "   ", "word", " Word"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    assert encoder.encode(texts) == encoder.encode_whole(texts)


def test_known_chunks_are_bounded_and_go_at_the_end():
    encoder = ChunkEncoder(tokenizer_path("byte_bpe_50k.json"), True, max_chunks=100)
    texts = [" ".join(f"w{chr(97 + k % 26)}{chr(97 + k // 26)}x{mark}" for k in range(600)) for mark in ("", ",", "\nend")]
    assert encoder.encode(texts) == encoder.encode_whole(texts)
    assert 0 < len(encoder.after_space) <= 102 and len(encoder.known) <= 102
    encoder.forget()
    assert not encoder.known and not encoder.after_space


def test_counts_equal_the_library(spark, tables_root):
    folder, library = os.path.join(tables_root, "sf0.01"), _library()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_token_counts(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids)
        assert (r["n_tokens"], r["over_limit"]) == (n, n > 2048)


def test_counts_of_odd_rows(spark):
    docs, library = spark.createDataFrame(ODD, ODD_SCHEMA), _library()
    for common in (1, 100):
        rows = sorted(map(tuple, count_tokens(docs, common=common).collect()))
        expected = [(d, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for d, t, _ in ODD]
        assert [r[:3] for r in rows] == sorted(expected)
    assert count_tokens(docs.limit(0)).count() == 0


def test_common_pretokens_stay_within_their_bounds(spark):
    rows = [(f"w{k}", 10_000 // (k + 1) + 1, 1) for k in range(3000)]
    pretokens = spark.createDataFrame(rows, "pretoken string, n long, pieces long").repartition(40)
    for most, size in ((0, 1 << 20), (10, 1 << 20), (700, 1 << 20), (700, 100), (5000, 1 << 20)):
        held = {r["pretoken"]: r["n"] for r in common_pretokens(pretokens, most, size).collect()}
        assert len(held) <= most and sum(map(len, held)) <= size
        assert all(n < min(held.values(), default=1 << 60) for word, n, _ in rows if word not in held)
    assert len(held) == 3000
    assert common_pretokens(pretokens.limit(0), 10).count() == 0


@pytest.mark.parametrize("top", [2, 50, 5000, 1 << 33, 1 << 63])
def test_word_aligned_coding_round_trip(top):
    rng = np.random.default_rng(top % 1000)
    for n in (0, 1, 59, 1023, 1024, 1025, 5000):
        ids = rng.integers(0, top, n, np.uint64) >> rng.integers(0, 8, n).astype(np.uint64)
        if top > 1 << 60 and n:
            ids[-1] = np.uint64(2**64 - 1)
        words, run_words, escaped = encode_ids(ids)
        assert np.array_equal(decode_ids(words, run_words, escaped, n), ids)
        assert len(words) <= n


def test_token_files_hold_every_document_in_order(spark, tables_root):
    folder, library = os.path.join(tables_root, "sf0.01"), _library()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    at, rows = 0, {r["doc_id"]: r for r in document_token_files(spark, folder).collect()}
    assert len(rows) == len(texts)
    for doc_id in sorted(texts):
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(rows[doc_id]) == (doc_id, at, len(ids), crc32(ids.tobytes()))
        at += len(ids)


def test_token_files_of_odd_rows(spark, scratch):
    docs = spark.createDataFrame(ODD, ODD_SCHEMA)
    write_token_files(docs, f"{scratch}/a", end_id=2)
    rows = sorted(read_token_files(spark, f"{scratch}/a").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [1, 3, 3, 5, 9]
    assert bytes(rows[1]["ids"]) == b"\x02\0\0\0"
    write_token_files(docs.limit(0), f"{scratch}/b", end_id=2)
    assert read_token_files(spark, f"{scratch}/b").count() == 0
