"""Alignment of two tokenizers' ids over the same texts.

Where tokens of both end at the same byte, a text can be cut. The cuts are
found by divide and conquer: in each interval, beginning with whole texts, a
common end near the middle is looked up by bisection, and both halves are
searched in turn; an interval without a common end inside becomes a group. The
intervals of all texts of a block are halved side by side.

Ids that share a group are linked, and a pair of ids counts in how many
documents of the corpus it is linked. Every block adds its counts once for
each pair, so frequent pairs are summed before they move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.chunks import _BYTE_SYMBOLS, ChunkEncoder, tokenizer_path
from spendcast.session import fresh_dir

BLOCK_DOCS, BLOCK_BYTES = 4096, 2_000_000
STEPS = 8  # places tried on each side of the middle before all of an interval are
DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
# Of each pair: in how many of the block's documents it is linked; behind each other, the places of these and their links.
BLOCKS = f"block long, documents array<struct<{DOCUMENT}>>, pairs array<long>, held array<long>, places binary, links binary"
RESULT = f"{DOCUMENT}, n_best long, count_sum long"


def common_ends(a: np.ndarray, b: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of the ends ``a`` are also in ``b``, both ascending; the last of each interval [begin, end) of ``a`` is known to be."""

    def shared(places: np.ndarray) -> np.ndarray:
        return b[np.minimum(np.searchsorted(b, a[places]), len(b) - 1)] == a[places]

    cuts = np.zeros(len(a), bool)
    cuts[end - 1] = True
    begin, end = begin[end - begin > 1], end[end - begin > 1]
    while len(begin):
        middle, cut, open_ = (begin + end - 2) // 2, np.full(len(begin), -1), np.arange(len(begin))
        for step in range(STEPS):
            for place in (middle[open_] + step, middle[open_] - step):
                inside = (place >= begin[open_]) & (place < end[open_] - 1)
                hit = np.flatnonzero(inside)[shared(place[inside])]
                cut[open_[hit]] = place[hit]
            open_ = open_[(cut[open_] < 0) & (middle[open_] + step < end[open_] - 1)]
            if not len(open_):
                break
        for k in open_:
            places = np.arange(begin[k], end[k] - 1)
            places = places[shared(places)]
            if len(places):
                cut[k] = places[np.abs(places - middle[k]).argmin()]
        parted = cut >= 0
        begin, end, cut = begin[parted], end[parted], cut[parted]
        cuts[cut] = True
        begin, end = (np.column_stack(halves).ravel() for halves in ((begin, cut + 1), (cut + 1, end)))
        begin, end = begin[end - begin > 1], end[end - begin > 1]
    return cuts


def _repeated(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group, in order of groups, and how often each occurs."""
    keys, times = np.unique(groups << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def linked_pairs(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair (both ids in one number), document and number of links of every pair linked in a document; ``document`` is that of each group."""
    (group_a, a, times_a), (group_b, b, times_b) = _repeated(group_a, a), _repeated(group_b, b)
    sizes = np.bincount(group_b, minlength=len(document))
    partners = sizes[group_a]
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + (np.cumsum(sizes) - sizes)[group_a[left]]
    pair, place, links = a[left] << 32 | b[right], document[group_a[left]], times_a[left] * times_b[right]
    order = np.lexsort((place, pair))
    pair, place, links = pair[order], place[order], links[order]
    first = np.flatnonzero(np.diff(pair, prepend=-1) | np.diff(place, prepend=-1))
    return pair[first], place[first], np.add.reduceat(links, first) if len(first) else links


class Aligner:
    """Encodes texts with both tokenizers and aligns their ids."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor

        self.a = ChunkEncoder(byte_level, keep_space=True, max_chunks=500_000)
        self.a.tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        self.a.special = []
        symbols = {ord(s): b for b, s in _BYTE_SYMBOLS.items()}
        names = {i: p for p, i in self.a.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.raw_a = [bytes(symbols.get(ord(c), ord(c) & 0xFF) for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.b = SentencePieceProcessor(model_file=pieces)
        ids = range(self.b.get_piece_size())
        self.raw_b = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.size_a, self.size_b = (np.array([len(r) for r in raw]) for raw in (self.raw_a, self.raw_b))
        # An id with what follows it in a written group: another id of its side, or the other side or group.
        self.written = [f"{i}{mark}" for marks, n in ((",|", len(self.raw_a)), (",;", len(self.raw_b))) for i in range(n) for mark in marks]

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Both tokenizers' ids of each text; None where a text is null or empty or its tokens don't spell it."""
        return [self._encode_text(text) if text else None for text in texts]

    def _encode_text(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        # The encoder is faster where a letter comes before the first space; its id goes again.
        a, b = memoryview(self.a.encode_text(f"x {text}")).cast("I")[1:], self.b.encode(text)
        if not b"".join(map(self.raw_b.__getitem__, b)) == b"".join(map(self.raw_a.__getitem__, a)) == f" {text}".encode():
            return None
        return np.frombuffer(a, np.uint32).astype(np.int64), np.array(b, np.int64)

    def align(self, doc_ids: list[int | None], texts: list[str | None]) -> dict:
        """One row of ``BLOCKS``, but for its block."""
        encoded = self.encode(texts)
        rows = [dict.fromkeys((c.split()[0] for c in DOCUMENT.split(", ")), 0) | {"doc_id": d, "groups_sha256": ""} for d in doc_ids]
        places = np.array([k for k, e in enumerate(encoded) if e], np.int64)
        if not len(places):
            return {"documents": rows, "pairs": [], "held": [], "places": b"", "links": b""}
        a, b = (np.concatenate([encoded[k][side] for k in places]) for side in (0, 1))
        counts_a, counts_b = (np.array([len(encoded[k][side]) for k in places]) for side in (0, 1))
        ends_a, ends_b, last = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]), np.cumsum(counts_a)
        cuts = common_ends(ends_a, ends_b, last - counts_a, last)
        group_a, group_b = np.cumsum(cuts) - cuts, np.searchsorted(ends_a[cuts], ends_b)
        document = np.searchsorted(last, np.flatnonzero(cuts), side="right")  # of each group, among those with tokens
        links = np.bincount(group_a) * np.bincount(group_b)
        pair, place, times = linked_pairs(group_a, a, group_b, b, places[document])
        first = np.flatnonzero(np.diff(pair, prepend=-1))

        n_groups, n_links = np.bincount(document), np.add.reduceat(links, np.searchsorted(document, np.arange(len(places))))
        ends = [np.diff(g, append=-1) != 0 for g in (group_a, group_b)]
        codes = np.concatenate([2 * a + ends[0], 2 * (b + len(self.raw_a)) + ends[1]])
        codes = codes[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")].tolist()
        end = 0
        for k, na, nb, ng, nl in zip(places.tolist(), counts_a.tolist(), counts_b.tolist(), n_groups.tolist(), n_links.tolist(), strict=True):
            begin, end = end, end + na + nb
            written = "".join(map(self.written.__getitem__, codes[begin:end]))[:-1]
            rows[k] |= {"n_a": na, "n_b": nb, "n_groups": ng, "n_links": nl, "groups_sha256": hashlib.sha256(written.encode()).hexdigest()}
        return {"documents": rows, "pairs": pair[first], "held": np.diff(first, append=len(pair)), "places": place.astype(np.uint16).tobytes(), "links": times.astype(np.int64).tobytes()}


@cache
def aligner(byte_level: str, pieces: str) -> Aligner:
    """The worker process's aligner; it stays between tasks."""
    return Aligner(byte_level, pieces)


def _with_counts(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """Add to a block's documents what the corpus-wide counts of their pairs tell."""
    [row] = blocks.select(["documents", "held", "places", "links"]).to_pylist()
    order = np.argsort(counts["pair"].to_numpy())  # as the block has them
    count, best = counts["count"].to_numpy()[order], counts["best"].to_numpy()[order]
    places, links = np.frombuffer(row["places"], np.uint16), np.frombuffer(row["links"], np.int64)
    n_best, count_sum = np.zeros((2, len(row["documents"])), np.int64)
    held = np.array(row["held"], np.int64)
    np.add.at(n_best, places, links * np.repeat(best, held))
    np.add.at(count_sum, places, links * np.repeat(count, held))
    columns = {c: pa.array([d[c] for d in row["documents"]], pa.string() if c == "groups_sha256" else pa.int64()) for c in (x.split()[0] for x in DOCUMENT.split(", "))}
    return pa.table(columns | {"n_best": n_best, "count_sum": count_sum})


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> tuple[DataFrame, DataFrame]:
    """How the ids of two tokenizers meet in ``docs`` (doc_id, text): each document's figures, and the pairs of ids.

    ``byte_level`` is a byte-level BPE file of the tokenizers library, which
    gets the text behind a space; ``pieces`` is a SentencePiece model. The
    first table has ``RESULT`` columns for every row: numbers of ids, groups
    and links, a checksum of the groups, links whose pair is the most
    frequent of its first id, and the sum of the links' counts. The second has
    the ids ``a`` and ``b``, the ``count`` of documents that link them, and
    whether that is the ``best`` for ``a``. A text that is null, empty, or not
    spelt by the ids has no tokens. Repeated rows each count. Other columns
    are not read.
    """
    paths = tokenizer_path("byte_bpe_50k.json", byte_level), tokenizer_path("piece_bpe_32k.model", pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0

        def finish() -> pa.RecordBatch:
            row = {"block": block} | aligner(*paths).align(ids, texts)
            return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                held += len(texts[-1] or "")
                if held >= BLOCK_BYTES or len(ids) == BLOCK_DOCS:
                    yield finish()
                    block, ids, texts, held = block + 1, [], [], 0
        if ids:
            yield finish()

    document = pa.struct([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in DOCUMENT.split(", ")])
    schema = pa.schema([("block", pa.int64()), ("documents", pa.list_(document)), ("pairs", pa.list_(pa.int64())), ("held", pa.list_(pa.int64())), ("places", pa.binary()), ("links", pa.binary())])
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "token-groups")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCKS).write.parquet(folder)
    blocks, both = (spark.read.schema(BLOCKS).parquet(folder) for _ in range(2))
    rows = both.select("block", F.explode(F.arrays_zip("pairs", "held")).alias("row")).select("block", F.col("row.pairs").alias("pair"), F.col("row.held").alias("held"))
    a = F.shiftright("pair", 32)
    counts = rows.groupBy("pair").agg(F.sum("held").alias("count"))
    counts = counts.withColumn("best", (F.col("count") == F.max("count").over(Window.partitionBy(a))).cast("long"))
    known = rows.select("block", "pair").join(counts, "pair")
    figures = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_with_counts, RESULT)
    return figures, counts.select(a.alias("a"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b"), "count", F.col("best").cast("boolean").alias("best"))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer meet in each document."""
    return align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"))[0]
