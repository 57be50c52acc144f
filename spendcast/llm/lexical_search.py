"""Ranked lexical search: the best documents for many query texts, by a pipeline over the owners of terms.

Documents are cut into blocks, and what a block holds of a term is one row.
Terms belong to owners, rare ones to the first and very common ones to the
last. The items of a bundle visit the owners one after another; for each block
they carry the scores of the documents found so far, and every owner adds
whole-number contributions for its terms. On the way, a document is left out
only when all later owners together could no longer lift it among the block's
best, so the result is exact. Behind the last owner the best documents of the
blocks are ranked against each other.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.session import checkpointed, fresh_dir

BLOCK, BUNDLE = 4096, 256  # documents and items that meet in one group
SLOTS = 1 << 20
OWNERS = (256, 32, 4)  # a term in more than 1/256 of all documents passes to the second owner, and so on
MOST = 1_000_000  # what a term with weight 1 can add at most
# The row of a block without a term holds the ids and lengths of its documents as places and times.
POSTINGS = "block long, term binary, documents long, words long, places binary, times binary"
BUNDLES = "bundle long, block long, items array<long>, later array<array<long>>, ids binary, lengths binary, found binary, scores binary"
_LONGS = pa.list_(pa.int64())
BUNDLE_SCHEMA = pa.schema([("bundle", pa.int64()), ("block", pa.int64()), ("items", _LONGS), ("later", pa.list_(_LONGS)), *((c, pa.binary()) for c in ("ids", "lengths", "found", "scores"))])
_LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters, with A to Z in lower case, as UTF-8."""
    return (text or "").encode().translate(_LETTERS).split()


def query_terms(queries: DataFrame) -> DataFrame:
    """item_id, term and how often the item holds it, for each row of ``queries`` (item_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, t, n) for i, text in zip(*(c.to_pylist() for c in batch.columns), strict=True) for t, n in Counter(terms(text)).items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.binary(), pa.int64()))], ["item_id", "term", "times"])

    rows = queries.select(F.col("item_id").cast("long"), "text").where("item_id is not null").distinct()
    return rows.mapInArrow(run, "item_id long, term binary, times long").groupBy("item_id", "term").agg(F.sum("times").alias("times"))


def block_postings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """What each block of ``docs`` (doc_id, text) holds of the terms in ``wanted`` (term).

    The tasks know the wanted terms by a table of ``SLOTS`` bits whatever their
    number, so some others pass too; they match no item later.
    """
    slots = bytearray(SLOTS)
    for row in wanted.select((F.crc32("term") % SLOTS).alias("slot")).distinct().collect():  # at most SLOTS numbers
        slots[row["slot"]] = 1
    shared = docs.sparkSession.sparkContext.broadcast(bytes(slots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, block = shared.value, TaskContext.get().partitionId() << 32
        ids, lengths, found = array("q"), array("q"), {}
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = terms(text.as_py())
                if not words:
                    continue
                for term, times in Counter(words).items():
                    if slots[crc32(term) % SLOTS]:
                        if term not in found:
                            found[term] = array("H"), array("I")
                        found[term][0].append(len(ids))
                        found[term][1].append(times)
                ids.append(doc_id)
                lengths.append(len(words))
                if len(ids) == BLOCK:
                    yield _posting_rows(block, ids, lengths, found)
                    ids, lengths, found, block = array("q"), array("q"), {}, block + 1
        if ids:
            yield _posting_rows(block, ids, lengths, found)

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(run, POSTINGS)


def _posting_rows(block: int, ids: array, lengths: array, found: dict[bytes, tuple[array, array]]) -> pa.RecordBatch:
    rows = [(None, ids, lengths), *((term, *held) for term, held in found.items())]
    values = [[block] * len(rows), [r[0] for r in rows], [len(r[1]) for r in rows], [sum(r[2]) for r in rows], [r[1].tobytes() for r in rows], [r[2].tobytes() for r in rows]]
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], [c.split()[0] for c in POSTINGS.split(", ")])


def visit_owner(owner: int, documents: int, words: int, best: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One owner's turn for a bundle in a block; behind the last owner, the block's ``best`` documents of each item."""

    def visit(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        [row] = bundle.to_pylist()
        items, ids, lengths = np.array(row["items"]), np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lengths"], np.int64)
        norm = np.array([12 * (75 + 25 * n * documents // words) for n in lengths.tolist()])
        board = np.zeros((len(items), len(ids)), np.int64)
        if row["found"]:
            board.reshape(-1)[np.frombuffer(row["found"], np.uint32)] = np.frombuffer(row["scores"], np.int64)
        for term in postings.to_pylist():
            places, times = np.frombuffer(term["places"], np.uint16), np.frombuffer(term["times"], np.uint32).astype(np.int64)
            adds = term["weight"] * (1_000_000_000 * times // (1000 * times + norm[places]))
            for item in term["items"]:
                board[np.searchsorted(items, item["item_id"]), places] += item["times"] * adds
        later = np.array(row["later"])[:, owner, None]
        if len(ids) > best:
            board[board + later < np.partition(board, -best, axis=1)[:, -best, None]] = 0
        if owner < len(OWNERS):
            found = np.flatnonzero(board).astype(np.uint32)
            row |= {"found": found.tobytes(), "scores": board.reshape(-1)[found].tobytes()}
            return pa.Table.from_pylist([row], BUNDLE_SCHEMA)
        item, place = np.nonzero(board)
        scores = board[item, place]
        order = np.lexsort((ids[place], -scores, item))
        rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        order = order[rank < best]
        return pa.table({"item_id": items[item[order]], "doc_id": ids[place[order]], "score": scores[order]})

    return visit


def search(docs: DataFrame, queries: DataFrame, best: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of the ``best`` documents of ``docs`` (doc_id, text) for each item of ``queries`` (item_id, text).

    Rarer terms weigh more, repeats of a term add less and less, and long
    documents need more of them. Equal scores go by doc_id. Texts that are null
    or without a term find nothing and are not found. Rows without an id take
    no part. Rows of ``docs`` that repeat a doc_id are ranked each; repeated
    rows of ``queries`` count once, and rows that share an item_id but not the
    text are one item. Other columns are not read.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "postings")
    wanted = checkpointed(query_terms(queries))
    block_postings(docs, wanted).write.parquet(folder)
    blocks, postings = (spark.read.schema(POSTINGS).parquet(folder).where(f"term is {which}") for which in ("null", "not null"))
    documents, words = blocks.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(1))).first()
    bundles = -(-wanted.select("item_id").distinct().count() // BUNDLE) or 1

    held = postings.groupBy("term").agg(F.sum("documents").alias("held"))
    weight = F.floor(1000 * F.log((F.lit(2.0 * documents) + 2) / (2 * F.col("held") + 1)))
    owner = reduce(lambda a, b: a + b, [(F.col("held") * part > documents).cast("int") for part in OWNERS])
    weighed = checkpointed(wanted.join(held, "term").select("item_id", "term", "times", weight.alias("weight"), owner.alias("owner"), F.pmod(F.xxhash64("item_id"), F.lit(bundles)).alias("bundle")))
    later = [F.sum(F.when(F.col("owner") > k, F.col("weight") * F.col("times") * MOST).otherwise(0)) for k in range(len(OWNERS) + 1)]
    items = weighed.groupBy("bundle", "item_id").agg(F.array(*later).alias("later")).groupBy("bundle").agg(F.sort_array(F.collect_list(F.struct("item_id", "later"))).alias("items"))
    owned = weighed.groupBy("bundle", "owner", "term", "weight").agg(F.collect_list(F.struct("item_id", "times")).alias("items"))

    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1).cast("long")))
    nothing = F.lit(None).cast("binary")
    state = blocks.withColumn("bundle", every).join(items, "bundle").select(
        "bundle", "block", F.col("items.item_id").alias("items"), F.col("items.later").alias("later"), F.col("places").alias("ids"), F.col("times").alias("lengths"), nothing.alias("found"), nothing.alias("scores"))
    for k in range(len(OWNERS) + 1):
        own = postings.join(owned.where(F.col("owner") == k), "term").select("bundle", "block", "weight", "items", "places", "times")
        schema = BUNDLES if k < len(OWNERS) else "item_id long, doc_id long, score long"
        state = state.groupBy("bundle", "block").cogroup(own.groupBy("bundle", "block")).applyInArrow(visit_owner(k, documents, words, best), schema)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return state.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents nearest in words to each benchmark item."""
    return search(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
