"""Token ids in compact binary blocks: Simple-8b words with offsets.

A 64-bit word begins with a 4-bit selector that says how many ids follow and
how wide each is, so small ids share a word. An id too large for any width is
escaped: its word points into a list of whole ids. Ids are cut into runs of
1,024 that begin at a new word, and the file keeps each run's first word, so
runs are encoded side by side, read alone, or decoded all at once.

A token file is a Parquet file whose rows are blocks of whole documents in
ascending doc_id order; file after file, the ids form one long sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.chunks import chunk_encoder, tokenizer_path
from spendcast.session import fresh_dir

RUN = 1024
# Ids in a word, by selector; each gets 60 // count bits. Selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BLOCK_IDS = 1 << 19
BLOCKS = "shard long, first_id long, doc_ids array<long>, lengths array<long>, words binary, run_words binary, escaped binary"


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each run, and escaped ids, of unsigned 64-bit ``ids``."""
    runs, widest = -(-len(ids) // RUN), int(COUNTS.max())
    grid = np.zeros((runs, RUN + widest), np.uint64)  # behind each run, room for a word's unused places
    padded = np.zeros(runs * RUN, np.uint64)
    padded[: len(ids)] = ids
    grid[:, :RUN] = padded.reshape(runs, RUN)
    escape = grid >= np.uint64(1 << 60)
    escaped = grid[escape]
    grid[escape] = np.arange(len(escaped), dtype=np.uint64)

    # How many selectors are too narrow for each id, then the most over 1, 2, 4, ... ids from each place on.
    narrow = np.zeros(grid.shape, np.uint8)
    for count in COUNTS[1:]:
        narrow += grid >= np.uint64(1 << (60 // int(count)))
    narrow[escape] = len(COUNTS)
    most = {1: narrow}
    while 2 * (span := max(most)) <= widest:
        most[2 * span] = most[span].copy()
        np.maximum(most[span][:, :-span], most[span][:, span:], out=most[2 * span][:, :-span])
    # For each place, the selector that takes the most ids from there on.
    selector = np.zeros((runs, RUN), np.uint8)
    for s in range(len(COUNTS) - 1, 0, -1):
        span = 1 << (int(COUNTS[s]).bit_length() - 1)
        rest = COUNTS[s] - span
        selector[np.maximum(most[span][:, :RUN], most[span][:, rest : rest + RUN]) < s] = s

    # Walk all runs at once, word by word.
    at, row, steps = np.zeros(runs, np.int64), np.arange(runs), []
    left = np.minimum(RUN, len(ids) - row * RUN)
    while len(row):
        chosen = selector[row, at]
        steps.append((row, at, chosen))
        at = at + COUNTS[chosen]
        more = at < left[row]
        row, at = row[more], at[more]
    if not steps:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32), escaped
    rows, places, chosen = (np.concatenate(x) for x in zip(*steps, strict=True))
    order = np.argsort(rows, kind="stable")
    rows, places, chosen = rows[order], places[order], chosen[order]
    words, flat = chosen.astype(np.uint64) << np.uint64(60), grid.reshape(-1)
    for s, count in enumerate(COUNTS):
        where = np.flatnonzero(chosen == s)
        begin = rows[where] * grid.shape[1] + places[where]
        for k in range(count):
            words[where] |= flat[begin + k] << np.uint64(k * (60 // count))
    return words, np.searchsorted(rows, np.arange(runs)).astype(np.uint32), escaped


def decode_ids(words: np.ndarray, run_words: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``encode_ids`` was given."""
    selector = (words >> np.uint64(60)).astype(np.uint8)
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    run = np.repeat(np.arange(len(run_words)), np.diff(run_words.astype(np.int64), append=len(words)))
    width = RUN + int(COUNTS.max())
    begin = before - before[run_words][run] + run * width if len(words) else before
    out = np.zeros(len(run_words) * width, np.uint64)
    for s, count in enumerate(COUNTS):
        where = np.flatnonzero(selector == s)
        bits = 60 // count
        for k in range(count):
            out[begin[where] + k] = words[where] >> np.uint64(k * bits) & np.uint64((1 << bits) - 1)
        if s == 0 and len(where):
            out[begin[where]] = escaped[out[begin[where]].astype(np.int64)]
    return out.reshape(-1, width)[:, :RUN].reshape(-1)[:n]


def write_token_files(docs: DataFrame, folder: str, end_id: int, tokenizer: str | None = None) -> None:
    """Encode ``docs`` (doc_id, text) and write token files to ``folder``, which must be new.

    Null text counts as empty, so its document is the end id alone. Rows with
    an equal doc_id follow each other by text. Other columns are not read.
    """
    path, end = tokenizer_path("word_bpe_49k.json", tokenizer), int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, first = chunk_encoder(path, False), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        parts: list[bytes] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                parts.append((encoder.encode_text(text) if text else b"") + end)
                doc_ids.append(doc_id)
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield _block(shard, first, doc_ids, parts)
                    first, held, doc_ids, parts = first + held, 0, [], []
        encoder.forget()
        if parts:
            yield _block(shard, first, doc_ids, parts)

    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, BLOCKS).write.parquet(folder)


def _block(shard: int, first: int, doc_ids: list[int | None], parts: list[bytes]) -> pa.RecordBatch:
    binary = [x.tobytes() for x in encode_ids(np.frombuffer(b"".join(parts), "<u4").astype(np.uint64))]
    values = [shard, first, doc_ids, [len(p) // 4 for p in parts], *binary]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], [c.split()[0] for c in BLOCKS.split(", ")])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the token files: doc_id, its place in the whole sequence, and its ids as packed unsigned 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = row["lengths"]
                words, run_words, escaped = (np.frombuffer(row[c], t) for c, t in (("words", np.uint64), ("run_words", np.uint32), ("escaped", np.uint64)))
                ids = decode_ids(words, run_words, escaped, sum(lengths)).astype("<u4").tobytes()
                ends = list(accumulate(lengths, initial=0))
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([row["shard"]] * len(lengths), pa.int64()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array([row["first_id"] + e for e in ends[:-1]], pa.int64()),
                    "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(ends, ends[1:], strict=False)], pa.binary()),
                })

    blocks = spark.read.schema(BLOCKS).parquet(folder)
    # One total for each file written, so a short list.
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")).orderBy("shard").collect()
    begins = spark.createDataFrame(list(zip([t["shard"] for t in totals], accumulate((t["n"] for t in totals), initial=0), strict=False)), "shard long, begin long")
    return (
        blocks.mapInArrow(decode, "shard long, doc_id long, start long, ids binary")
        .join(F.broadcast(begins), "shard")
        .select("doc_id", (F.col("start") + F.col("begin")).alias("start"), "ids")
    )


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to token files, then read from them where each document lies and a checksum of its ids."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
