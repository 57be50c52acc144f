from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from spendcast.llm.piece_matching import PieceEncoder, document_pieces, encode_pieces, parts_by_size, stretch_pattern, suffix_array

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_suffix_array_is_sorted():
    text = "".join(random.Random(1).choice("ab") for _ in range(500))
    order = suffix_array(np.array([*map(ord, text)]), 16)
    begins = [text[k : k + 16] for k in order]
    assert begins == sorted(begins) and sorted(order) == list(range(500))


def test_ids_equal_the_library():
    library, encoder, rng = SentencePieceProcessor(model_file=PATH), PieceEncoder(PATH, most=3000), random.Random(2)
    parts = [*"aaabbe thesn  \n\t▁é😀中\x01.,0ﬁ́", "the", "ing", " of", "    ", "tion", "<s>", "</s>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(4000)]
    for begin in range(0, len(texts), 1000):
        for text, ids in zip(texts[begin : begin + 1000], encoder.encode(texts[begin : begin + 1000]), strict=True):
            assert ids == _packed(library.encode(text)), text
            assert encoder.decode(ids) == text.replace("▁", " ")


def test_stretches_end_where_no_piece_reaches_across():
    assert stretch_pattern(["▁a", "ab", ".b"]).findall("▁ab,a▁▁b.\na▁") == ["▁ab", ",a", "▁▁b", ".", "\n", "a", "▁"]
    assert stretch_pattern(["a,", "b\n"]).findall("▁a,b\nc!") == ["▁a,b\nc!"]


def test_batches_are_cut_by_size_of_text():
    texts = ["aaaa", None, "b" * 25, "", "ccc", "dddd"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(texts)], ["doc_id", "text"])
    parts = [p.column(1).to_pylist() for p in parts_by_size(batch, most=10)]
    assert parts == [["aaaa", None], ["b" * 25, ""], ["ccc", "dddd"]]
    assert list(parts_by_size(batch.slice(0, 0))) == []


def test_documents_round_trip(spark, tables_root):
    folder, library = os.path.join(tables_root, "sf0.01"), SentencePieceProcessor(model_file=PATH)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_pieces(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text, ids = texts[r["doc_id"]], library.encode(texts[r["doc_id"]])
        assert tuple(r)[1:] == (len(ids), crc32(_packed(ids)), len(text), crc32(text.encode()))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, b""), (2, "", b""), (2, "", b""), (None, "a b", b""), (3, "x" * 50_000, b"")], "doc_id long, text string, ids binary")
    rows = sorted(((r["doc_id"] or 0, len(r["decoded"])) for r in encode_pieces(docs).collect()))
    assert rows == [(0, 3), (1, 0), (2, 0), (2, 0), (3, 50_000)]
    assert encode_pieces(docs.limit(0)).count() == 0
