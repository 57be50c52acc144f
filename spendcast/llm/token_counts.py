"""Token counts of documents without token ids.

A text is a sequence of pre-tokens, and a pre-token always has the same number
of pieces. So each distinct pre-token of the corpus is tokenized once, and a
document's count is the sum of its pre-tokens' frequencies times their pieces.
The most frequent pre-tokens, a bounded number, are sent to every task; the
long tail is joined, and holds no hot key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.chunks import chunk_encoder, split_words, tokenizer_path
from spendcast.session import fresh_dir

HELD = 500_000  # distinct pre-tokens that a task holds before it sends their counts on


def pretoken_pieces(docs: DataFrame, path: str) -> DataFrame:
    """Every distinct pre-token of ``docs.text`` with its frequency and its number of pieces."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(split_words(text.as_py() or ""))
                if len(seen) > HELD:
                    yield _columns({"pretoken": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield _columns({"pretoken": pa.array(list(seen), pa.string()), "n": pa.array(list(seen.values()), pa.int64())})

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(path, False)
        for batch in batches:
            sizes = [len(ids) // 4 for ids in encoder.encode_chunks(batch.column(0).to_pylist())]
            yield _columns({"pretoken": batch.column(0), "n": batch.column(1), "pieces": pa.array(sizes, pa.int64())})

    distinct = docs.select("text").mapInArrow(count, "pretoken string, n long").groupBy("pretoken").agg(F.sum("n").alias("n"))
    return distinct.mapInArrow(pieces, "pretoken string, n long, pieces long")


def common_pretokens(pretokens: DataFrame, most: int, most_bytes: int = 32 << 20) -> DataFrame:
    """The most frequent pre-tokens, at most ``most`` of them with at most ``most_bytes`` bytes in all.

    Counts of pre-tokens by grade of frequency, at most a thousand rows, show
    down to which grade they fit; a grade is taken whole or not at all.
    """
    grade = F.floor(16 * F.log2("n"))
    grades = pretokens.groupBy(grade.alias("grade")).agg(F.count("*").alias("n"), F.sum(F.octet_length("pretoken")).alias("bytes"))
    least, n, size = None, 0, 0
    for row in sorted(grades.collect(), reverse=True):
        n, size = n + row["n"], size + row["bytes"]
        if n > most or size > most_bytes:
            break
        least = row["grade"]
    return pretokens.where(F.lit(False) if least is None else grade >= least)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 2048, common: int = 100_000) -> DataFrame:
    """Bytes and tokens of each row of ``docs`` (doc_id, text), one row for each.

    A null text counts as empty and has no tokens; repeated rows each give
    their own row; other columns are not read. ``common`` bounds how many
    pre-tokens are sent to every task. Texts that hold a special string of the
    tokenizer are counted by the tokenizer whole.
    """
    spark, path = docs.sparkSession, tokenizer_path("word_bpe_49k.json", tokenizer)
    folder = fresh_dir(spark, "pretokens")
    pretoken_pieces(docs, path).write.parquet(folder)
    pretokens = spark.read.parquet(folder)
    known = spark.sparkContext.broadcast({r[0]: r[1] for r in common_pretokens(pretokens, common).select("pretoken", "pieces").collect()})

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces, row = chunk_encoder(path, False), known.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            out: dict[str, list] = {"row": [], "doc_id": [], "n_bytes": [], "known": [], "pretoken": [], "n": []}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text, row = text.as_py() or "", row + 1
                special = any(s in text for s in encoder.special)
                chunks = [] if special else split_words(text)
                total = len(encoder.encode_text(text)) // 4 if special else sum(pieces.get(c, 0) for c in chunks)
                # A text without rare pre-tokens still gives a row; its key spreads such rows and counts for nothing.
                rare = Counter(c for c in chunks if c not in pieces) or {str(row): 0}
                out["row"] += [row] * len(rare)
                out["doc_id"] += [doc_id] * len(rare)
                out["n_bytes"] += [len(text.encode())] * len(rare)
                out["known"] += [total] + [0] * (len(rare) - 1)
                out["pretoken"] += rare.keys()
                out["n"] += rare.values()
            yield _columns({k: pa.array(v, pa.string() if k == "pretoken" else pa.int64()) for k, v in out.items()})

    rows = docs.select("doc_id", "text").mapInArrow(frequencies, "row long, doc_id long, n_bytes long, known long, pretoken string, n long")
    tokens = F.sum(F.col("known") + F.col("n") * F.coalesce("pieces", F.lit(0)))
    return (
        rows.join(pretokens.select("pretoken", "pieces"), "pretoken", "left")
        .groupBy("row")
        .agg(F.first("doc_id").alias("doc_id"), F.first("n_bytes").alias("n_bytes"), tokens.alias("n_tokens"))
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


def _columns(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2,048 tokens."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"))
