"""Packing token sequences into fixed-length training rows.

Vector bin packing: every open row has room left for tokens, segments and
loss-bearing tokens, every piece needs some of each, and the piece whose need
points most nearly along what is left (largest dot product) goes in next. Where
nothing fits whole, a piece is cut to fill the row, so rows end nearly full.
Documents longer than a row first give whole rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from spendcast.llm.chunks import chunk_encoder, tokenizer_path

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, loss_tokens long"


@dataclass(frozen=True)
class Limits:
    """What one row may hold. Rows are at most ``tokens`` long; a cut never leaves a piece under ``least`` tokens."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    least: int = 16


def _needs(ids: bytes, loss: np.ndarray | None) -> tuple[int, int, int]:
    n = len(ids) // 4
    return n, 1, n if loss is None else int(loss.sum())


def _cut_for(loss: np.ndarray | None, most_tokens: int, most_loss: int) -> int:
    """Longest beginning with at most so many tokens and loss-bearing tokens."""
    if loss is None:
        return min(most_tokens, most_loss)
    return int(min(most_tokens, np.searchsorted(np.cumsum(loss), most_loss, side="right")))


class Packer:
    """Packs one stream of documents; holds at most ``window`` waiting pieces.

    ``add`` and ``finish`` give finished pieces as tuples in the order of
    ``PIECES``. Rows are numbered from ``first_row``.
    """

    def __init__(self, limits: Limits, first_row: int, window: int = 1024):
        self.limits, self.row, self.window = limits, first_row, window
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.int64)
        self.waiting: list[tuple[int, int, bytes, np.ndarray | None, int]] = []

    def add(self, doc_id: int, ids: bytes, loss: np.ndarray | None = None) -> Iterator[tuple]:
        """``loss``: a flag for each id that the model learns to predict; None means all of them."""
        total, at = len(ids) // 4, 0
        while total - at >= self.limits.tokens:
            cut = _cut_for(None if loss is None else loss[at:], self.limits.tokens, self.limits.loss_tokens)
            yield self._placed((doc_id, at, ids[4 * at : 4 * (at + cut)], None if loss is None else loss[at : at + cut], total), 0)
            self.row, at = self.row + 1, at + cut
        while at < total:  # one piece, unless it alone has too many loss-bearing tokens
            cut = _cut_for(None if loss is None else loss[at:], total - at, self.limits.loss_tokens)
            self.waiting.append((doc_id, at, ids[4 * at : 4 * (at + cut)], None if loss is None else loss[at : at + cut], total))
            at += cut
        if len(self.waiting) >= self.window:
            yield from self._pack(keep=self.window // 4)

    def finish(self) -> Iterator[tuple]:
        yield from self._pack(keep=0)

    def _placed(self, piece: tuple, offset: int) -> tuple:
        doc_id, start, ids, loss, total = piece
        tokens, _, loss_tokens = _needs(ids, loss)
        return doc_id, start, tokens, crc32(ids), total, self.row, offset, loss_tokens

    def _pack(self, keep: int) -> Iterator[tuple]:
        """Fill rows until at most ``keep`` pieces wait."""
        pieces = self.waiting
        need = np.array([_needs(p[2], p[3]) for p in pieces], np.int64).reshape(-1, 3)
        scale = self.most * np.maximum((need / self.most).mean(axis=0), 1e-9) if len(pieces) else self.most
        weighted = need / scale
        open_ = np.ones(len(pieces), bool)
        left = len(pieces)
        while left > keep:
            room, offset = self.most.copy(), 0
            while left:
                fits = open_ & (need <= room).all(axis=1)
                if fits.any():
                    best = int(np.where(fits, weighted @ (room / self.most), -1).argmax())
                    yield self._placed(pieces[best], offset)
                    offset, room = offset + int(need[best, 0]), room - need[best]
                    open_[best], left = False, left - 1
                    continue
                if room[0] < self.limits.least or room[1] < 1:
                    break
                # Nothing fits whole: cut the longest piece, if both parts keep the least length.
                best = int(np.where(open_, need[:, 0], -1).argmax())
                doc_id, start, ids, loss, total = pieces[best]
                cut = _cut_for(loss, min(int(room[0]), int(need[best, 0]) - self.limits.least), int(room[2]))
                if cut < self.limits.least:
                    break
                yield self._placed((doc_id, start, ids[: 4 * cut], None if loss is None else loss[:cut], total), offset)
                pieces[best] = (doc_id, start + cut, ids[4 * cut :], None if loss is None else loss[cut:], total)
                need[best] = _needs(*pieces[best][2:4])
                weighted[best] = need[best] / scale
                break
            self.row += 1
        self.waiting = [p for p, o in zip(pieces, open_, strict=True) if o]


@cache
def token_sizes(path: str) -> np.ndarray:
    """How many bytes of text each id of a byte-level tokenizer stands for."""
    tokenizer = chunk_encoder(path, True).tokenizer
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, k in tokenizer.get_vocab(with_added_tokens=False).items():
        sizes[k] = len(token)  # one symbol a byte
    for k, token in tokenizer.get_added_tokens_decoder().items():
        sizes[k] = len(token.content.encode())
    return sizes


def learned_ids(text: str, sizes: np.ndarray, ranges: list[dict] | None) -> np.ndarray | None:
    """A flag for each id, by the ``sizes`` of the ids of ``text``, and one for the end id behind them.

    An id is learned if it begins in one of ``ranges`` (start, end), in
    characters; the end id, if the last id is. Null ranges mean all ids.
    """
    if ranges is None:
        return None
    characters = np.zeros(len(text), bool)
    for r in ranges:
        characters[r["start"] : r["end"]] = True
    begins = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    flags = characters[np.cumsum(begins)[np.cumsum(sizes) - sizes] - 1]
    return np.append(flags, flags[-1:] if len(flags) else True)


def pack_documents(docs: DataFrame, limits: Limits = Limits(), end_id: int = 1, tokenizer: str | None = None, learned: str | None = None) -> DataFrame:
    """Pieces of every document of ``docs`` (doc_id, text) and the rows they lie in.

    A null text counts as empty, so its document is the end id alone. Repeated
    rows are packed as often as they occur; other columns are not read. An
    empty table gives no rows. Each task packs its own documents, without a
    shuffle, and numbers its rows from its partition number times 2^40; only
    its last row may be far from full.

    ``learned`` names a column with the parts of each text that the model
    learns to predict, such as the answers of a conversation, as an array of
    structs (start, end) in characters; only their ids count against
    ``limits.loss_tokens``. Without it, or where it is null, all ids do.
    """
    path, end = tokenizer_path("byte_bpe_50k.json", tokenizer), int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(path, True)
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        for batch in batches:
            out: list[tuple] = []
            for k, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1), strict=True)):
                text = text.as_py()
                ids = encoder.encode_text(text) if text else b""
                loss = learned_ids(text or "", token_sizes(path)[np.frombuffer(ids, "<u4")], batch.column(2)[k].as_py()) if learned else None
                out.extend(packer.add(doc_id, ids + end, loss))
            yield _batch(out)
        encoder.forget()
        yield _batch(list(packer.finish()))

    return docs.select("doc_id", "text", *[learned] * bool(learned)).mapInArrow(pack, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(len(names))], names)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into pieces and packed into rows of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
