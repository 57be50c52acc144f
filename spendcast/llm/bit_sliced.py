"""Exact top-k search by inner product over a bit-sliced index.

Components are whole numbers. The index keeps, for each component and each
binary digit, one bitmap with a bit for every vector. A query's score is a sum
of these bitmaps at their digits' weights, added with bitwise operations for
64 vectors at a time. The best rows are then selected from the score's highest
digit downwards; rows that tie at the boundary are taken by vec_id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.vectors import usable


class BitSlicedIndex:
    """Bitmaps of ``rows`` (vectors, components), whole numbers, in their order."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.low = int(rows.min())
        self.digits = max(1, int(rows.max() - self.low).bit_length())
        words = -(-len(rows) // 64)
        self.slices = np.zeros((rows.shape[1], self.digits, words * 8), np.uint8)
        for digit in range(self.digits):
            packed = np.packbits(((rows - self.low) >> digit & 1).astype(np.uint8).T, axis=1, bitorder="little")
            self.slices[:, digit, : packed.shape[1]] = packed
        self.slices = self.slices.view(np.uint64)
        self.all = np.packbits(np.ones(len(rows), np.uint8), bitorder="little")
        self.all = np.frombuffer(self.all.tobytes().ljust(words * 8, b"\0"), np.uint64)

    def score_slices(self, query: np.ndarray) -> list[np.ndarray]:
        """The scores' binary digits, lowest first, up to a constant that all rows share."""
        columns: dict[int, list[np.ndarray]] = {}
        size, falls = np.abs(query), query < 0
        for shift in range(int(size.max()).bit_length()):
            has = size >> shift & 1 == 1
            for digit in range(self.digits):
                # A negative factor adds the complement instead, which differs by a constant.
                columns.setdefault(shift + digit, []).extend([self.slices[has & ~falls, digit], ~self.slices[has & falls, digit]])
        out, weight = [], 0
        while weight in columns or weight <= max(columns, default=-1):
            bits = np.concatenate(columns.pop(weight, [self.slices[:0, 0]]))
            while len(bits) > 1:  # three bitmaps of one weight make one of it and one of the next
                third = max(1, len(bits) // 3)
                a, b = bits[:third], bits[third : 2 * third]
                c, rest = (bits[2 * third : 3 * third], bits[3 * third :]) if len(bits) > 2 else (np.zeros_like(a), bits[2:])
                half = a ^ b
                columns.setdefault(weight + 1, []).append(a & b | c & half)
                bits = np.concatenate([half ^ c, rest])
            out.append(bits[0] if len(bits) else np.zeros_like(self.all))
            weight += 1
        return out

    def top(self, query: np.ndarray, k: int, without: int | None = None) -> np.ndarray:
        """Places of the ``k`` best rows, of equal ones the first; ``without`` is left out."""
        maybe = self.all.copy()
        if without is not None:
            maybe[without // 64] &= ~np.uint64(1 << (without % 64))
        chosen = np.zeros_like(maybe)
        for digit in reversed(self.score_slices(query)):
            high = maybe & digit
            if int(np.bitwise_count(chosen | high).sum()) > k:
                maybe = high
            else:
                chosen |= high
                maybe &= ~digit
        places = lambda bits: np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
        sure = places(chosen)
        return np.concatenate([sure, places(maybe)[: k - len(sure)]])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, index_rows: int = 16_384, query_rows: int = 4096) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best rows of ``vectors`` for each of ``queries`` (both vec_id, embedding).

    Components become floor(scale * x); a query never finds its own vec_id.
    Vectors that are null, empty, or hold null or non-finite components take
    no part, and only vectors of equal length are compared. Fewer than ``k``
    rows are returned if there are no more. Repeated rows count once, and a
    vec_id with several vectors is found once, at its best score. Other columns
    are not read.
    Blocks of queries meet blocks of the index, each of bounded size.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("whole")
    clean = lambda table: table.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), whole).distinct().withColumn("size", F.size("whole"))
    rows, asked = clean(vectors), clean(queries)
    index_blocks, query_blocks = max(1, -(-rows.count() // index_rows)), max(1, -(-asked.count() // query_rows))
    # Both sides number the blocks in one type: equal numbers of two types may lie in different partitions.
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias
    left = rows.select("vec_id", "whole", "size", place(index_blocks)("block"), every(query_blocks)("part"))
    right = asked.select("vec_id", "whole", "size", place(query_blocks)("part"), every(index_blocks)("block"))

    def search(found: pa.Table, sought: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int]] = []
        if found.num_rows and sought.num_rows:
            found = found.sort_by("vec_id")
            ids = found["vec_id"].to_numpy()
            matrix = lambda t: t["whole"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            index = BitSlicedIndex(matrix(found))
            most = int(np.unique(ids, return_counts=True)[1].max())  # so many rows may stand for one vec_id
            for vec_id, query in zip(sought["vec_id"].to_pylist(), matrix(sought), strict=True):
                own = np.flatnonzero(ids == vec_id)
                best = index.top(query, k * most + max(0, len(own) - 1), int(own[0]) if len(own) else None)
                out += [(vec_id, int(ids[b]), int(index.rows[b] @ query)) for b in best if ids[b] != vec_id]
        return pa.Table.from_arrays([pa.array([r[c] for r in out], pa.int64()) for c in range(3)], ["query_id", "vec_id", "score"])

    keys = ["size", "block", "part"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best rows for every embedding whose vec_id is divisible by 50."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
