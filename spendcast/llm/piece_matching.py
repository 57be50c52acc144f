"""SentencePiece encoding and decoding by suffix-array matching.

The stretches of text between spaces that are new to a task are joined into
one string. Its suffix array, sorted as deep as the longest piece, turns the
search for all pieces into binary searches: every piece gets a range of
suffixes, and each suffix in it an edge from where the piece begins to where it
ends. Sorted by position, the edges are relaxed from left to right: the piece
that ends a prefix's encoding is the one that merging would leave whole beside
the piece before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from string import punctuation
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.chunks import tokenizer_path


def stretch_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a text where no piece reaches across, so that its stretches repeat often.

    Pieces hold the space sign only at their beginning, or are made of it. A
    text is also cut around line ends, and between a letter and a punctuation
    mark, as far as the vocabulary has no piece with these.
    """
    listed = "\0".join(pieces)
    alone = "▁" if "\n" in listed else "\n"
    marks = "".join(re.escape(m) for m in punctuation if not re.search(r"[^\W\d_]" + re.escape(m), listed))
    return re.compile(rf"▁*[^\W\d_]++(?=[{alone}{marks}])|▁*[^▁{alone}]+|▁+|{alone}")


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Begins of all suffixes of ``codes``, sorted by their first ``depth`` values at least."""
    rank, span = np.unique(codes, return_inverse=True)[1].astype(np.int64) + 1, 1
    while True:
        after = np.zeros_like(rank)
        after[:-span] = rank[span:]
        key = rank * (int(rank.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        span *= 2
        if span >= depth:
            return order
        rank = np.empty_like(key)
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)


def piece_ranges(codes: np.ndarray, order: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last+1 place in ``order`` of the suffixes that begin with each row of ``pieces`` (padded with -1)."""
    low, high = np.zeros(len(pieces), np.int64), np.full(len(pieces), len(order))
    padded = np.append(codes, np.full(pieces.shape[1], -1))
    for k in range(pieces.shape[1]):
        open_ = np.flatnonzero((pieces[:, k] >= 0) & (low < high))
        wanted, bounds = pieces[open_, k], []
        for above in (0, 1):
            a, b = low[open_], high[open_]
            while (a < b).any():
                middle = (a + b) // 2
                less = (padded[order[np.minimum(middle, len(order) - 1)] + k] < wanted + above) & (a < b)
                a, b = np.where(less, middle + 1, a), np.where(less | (a >= b), b, middle)
            bounds.append(a)
        low[open_], high[open_] = bounds
    return low, high


class PieceEncoder:
    """Encodes and decodes with a SentencePiece BPE model; remembers a bounded number of stretches."""

    def __init__(self, path: str, most: int = 400_000):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.plain = {self.model.id_to_piece(i): i for i in ids if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        self.bytes_ = {int(self.model.id_to_piece(i)[1:-1], 16): i for i in ids if self.model.is_byte(i)}
        self.stretch = stretch_pattern(self.plain)
        self.names = {i: p for p, i in self.plain.items()}
        self.score = {p: self.model.get_score(i) for p, i in self.plain.items()}
        self.raw = {i: p.replace("▁", " ").encode() for p, i in self.plain.items()} | {i: bytes([b]) for b, i in self.bytes_.items()}
        long = [p for p in self.plain if len(p) > 1]
        self.long_ids, self.lengths = np.array([self.plain[p] for p in long]), np.array([len(p) for p in long])
        self.depth = int(self.lengths.max())
        self.codes = np.array([[*map(ord, p), *[-1] * (self.depth - len(p))] for p in long])
        self.known: dict[str, bytes] = {}
        self.beside: dict[int, bool] = {}  # by both ids in one number
        self.most = most

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        split = [self.stretch.findall(self.model.normalize(t)) if t else [] for t in texts]
        if len(self.known) > self.most:
            self.known.clear()
        new = sorted({s for stretches in split for s in stretches}.difference(self.known))
        begin, size = 0, 0
        for k, stretch in enumerate(new):  # so many characters at a time
            size += len(stretch) + 1
            if size > 1_000_000 or k == len(new) - 1:
                self._relax(new[begin : k + 1])
                begin, size = k + 1, 0
        return [b"".join(map(self.known.__getitem__, stretches)) for stretches in split]

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.raw.__getitem__, memoryview(ids).cast("I"))).decode(errors="replace")
        return text.removeprefix(" ")

    def _relax(self, stretches: list[str]) -> None:
        """Store the ids of new stretches."""
        joined = "\n".join(stretches)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
        codes[np.cumsum([len(s) + 1 for s in stretches[:-1]], dtype=np.int64) - 1] = 0x110000  # no character, so no piece crosses it
        order = suffix_array(codes, self.depth)
        low, high = piece_ranges(codes, order, self.codes)
        counts = high - low
        piece = np.repeat(np.arange(len(low)), counts)
        begins = order[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(piece))]
        ends = begins + self.lengths[piece]
        by_end = np.lexsort((begins, ends))  # of edges to one place, the longest first
        ends, begins, ids = ends[by_end], begins[by_end].tolist(), self.long_ids[piece[by_end]].tolist()
        first = np.searchsorted(ends, np.arange(len(codes) + 2)).tolist()
        at, beside, plain = 0, self.beside, self.plain
        if len(beside) > 1_000_000:
            beside.clear()
        for stretch in stretches:
            last, back = [0] * (len(stretch) + 1), [0] * (len(stretch) + 1)
            for end in range(1, len(stretch) + 1):
                for edge in range(first[at + end], first[at + end + 1]):
                    start, right = begins[edge] - at, ids[edge]
                    if start > 0:
                        pair = (last[start] << 32) + right
                        whole = beside.get(pair)
                        if whole is None:
                            whole = beside[pair] = self._stay_apart(last[start], right)
                        if not whole:
                            continue
                    last[end], back[end] = right, start
                    break
                else:
                    last[end], back[end] = plain.get(stretch[end - 1], -1), end - 1
            out, end = [], len(stretch)
            while end:
                out += [last[end]] if last[end] >= 0 else [self.bytes_[b] for b in reversed(stretch[end - 1].encode())]
                end = back[end]
            self.known[stretch] = pack(f"<{len(out)}I", *reversed(out))
            at += len(stretch) + 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces gives just these two."""
        if left < 0:
            return True
        parts = [*self.names[left], *self.names[right]]
        while len(parts) > 1:
            best, k = max((self.score.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if best == -np.inf:
                break
            parts[-k : 2 - k] = [parts[-k] + parts[1 - k]]
        return parts == [self.names[left], self.names[right]]


def parts_by_size(batch: pa.RecordBatch, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts in its second column hold about ``most`` bytes together, or are one long text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()) // most
    begins = np.unique(size, return_index=True)[1].tolist()
    for begin, end in zip(begins, [*begins[1:], batch.num_rows], strict=False):
        yield batch.slice(begin, end - begin)


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """The worker process's encoder; it stays between tasks."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, ids (packed unsigned 32-bit integers) and the text decoded from them, for each row of ``docs`` (doc_id, text).

    Null and empty texts have no ids and decode to an empty text. Repeated
    rows each give a row; other columns are not read.
    """
    path = tokenizer_path("piece_bpe_32k.model", model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in batches:
            for part in parts_by_size(batch):
                ids = encoder.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every document: their number, a checksum of their ids, and the length and checksum of the text decoded from them."""
    pieces = encode_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pieces.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), F.length("decoded").cast("long").alias("decoded_chars"), F.crc32(F.encode("decoded", "UTF-8")).alias("decoded_crc32"))
