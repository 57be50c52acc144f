"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Along a random direction, two vectors at distance d lie apart by a normal
deviate of that size. So near ones fall into each other's window on almost
every direction, others on about half of them. The number of collisions that a
pair needs is set from the binomial distribution such that a pair just at the
limit is missed once in ten thousand; pairs that reach it are compared exactly.

The order along the first direction deals the vectors into blocks, and blocks
meet only where their stretches come within reach of each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.components import components
from spendcast.llm.vectors import usable
from spendcast.session import fresh_dir

PROJECTIONS, WINDOW, MISSED = 32, 2.0, 1e-4
STEPS = 8  # quantised places in half a window


def least_collisions(projections: int = PROJECTIONS, window: float = WINDOW, missed: float = MISSED) -> int:
    """Collisions that a pair at the limit reaches but for a share of ``missed``; ``window`` in standard deviations."""
    p, below = math.erf(window / math.sqrt(2)), 0.0
    for n in range(projections + 1):
        below += math.comb(projections, n) * p**n * (1 - p) ** (projections - n)
        if below > missed:
            return n
    return projections


def units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def project(unit: np.ndarray) -> np.ndarray:
    return unit @ np.random.default_rng(unit.shape[1]).normal(size=(unit.shape[1], PROJECTIONS))


def linked_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``a`` and ``b`` (unit vectors) of pairs with at least this cosine, some rows of ``a`` at a time."""
    step, needed = WINDOW * math.sqrt(2 - 2 * cosine) / STEPS, least_collisions()
    # One byte each: places that differ by a multiple of 256 collide too, and are then told apart exactly.
    left, right = (np.floor(project(x) / step).astype(np.int64).astype(np.uint8).T.copy() for x in (a, b))
    for begin in range(0, len(a), 256):
        count = np.zeros((min(256, len(a) - begin), len(b)), np.uint8)
        for x, y in zip(left[:, begin : begin + 256], right, strict=True):
            apart = (x + np.uint8(STEPS + 1))[:, None] - y
            count += apart <= 2 * (STEPS + 1)
        i, j = np.nonzero(count >= needed)
        i += begin
        near = np.concatenate([np.einsum("ij,ij->i", a[i[k : k + 65_536]], b[j[k : k + 65_536]]) >= cosine for k in range(0, len(i), 65_536)] or [np.zeros(0, bool)])
        yield i[near], j[near]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, block_rows: int = 8192) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id, embedding).

    Rows whose cosine is at least ``cosine`` are linked; equal vectors are
    compared once and count as often as they occur. Vectors that are null,
    empty, zero, or hold null or non-finite components are linked with nothing
    and kept, and so are rows without vec_id. Only vectors of equal length are
    compared. Other columns are not read.
    """
    spark, folder = vectors.sparkSession, fresh_dir(vectors.sparkSession, "vectors")
    good = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    as_double = F.when(good, F.col("embedding").cast("array<double>"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, leads = [], []
            for row in batch.column(1):
                values = None if not row.is_valid else row.values.to_numpy() + 0.0  # no negative zero
                names.append(None if values is None else xxhash.xxh3_128_digest(values.tobytes()))
                leads.append(None if values is None else float(project(units(values[None]))[0, 0]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.binary()), pa.array(leads, pa.float64())], ["vec_id", "embedding", "name", "lead"])

    vectors.select(F.col("vec_id").cast("long"), as_double.alias("embedding")).mapInArrow(sketch, "vec_id long, embedding array<double>, name binary, lead double").write.parquet(folder)
    rows = spark.read.parquet(folder)
    classes = rows.where("name is not null").groupBy("name").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"), F.first("lead").alias("lead"))
    blocks = max(1, -(-classes.count() // block_rows))
    cuts = rows.approxQuantile("lead", [k / blocks for k in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    edges, reach = [-math.inf, *cuts, math.inf], 4 * math.sqrt(2 - 2 * cosine)
    meets = [[F.lit(f"{min(a, b)}-{max(a, b)}") for b in range(blocks) if max(edges[a], edges[b]) - min(edges[a + 1], edges[b + 1]) <= reach] for a in range(blocks)]
    block = sum((F.col("lead") >= c).cast("int") for c in cuts) if cuts else F.lit(0)
    dealt = classes.select("id", "copies", "embedding", F.size("embedding").alias("size"), block.alias("block"))
    dealt = dealt.withColumn("pair", F.explode(F.get(F.array(*[F.array(*m) for m in meets]), F.col("block"))))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        first, last = map(int, key[1].split("-"))
        a, b = group[group["block"] == first], group[group["block"] == last]
        if a.empty or b.empty:
            return pd.DataFrame({"id": [], "other": [], "links": []})
        ids = np.concatenate([a["id"], b["id"]])
        names, place = np.unique(ids, return_inverse=True)
        copies = np.concatenate([a["copies"], b["copies"]])
        links, root = np.zeros(len(names), np.int64), np.arange(len(names))
        for i, j in linked_pairs(units(np.stack(a["embedding"])), units(np.stack(b["embedding"])), cosine):
            i, j = i, j + len(a)
            other = place[i] != place[j]
            i, j = i[other], j[other]
            np.add.at(links, place[i], copies[j])
            if first != last:
                np.add.at(links, place[j], copies[i])
            x, y = place[i], place[j]
            while len(x) and (root[x] != root[y]).any():  # join the roots of linked rows, then shorten the paths
                low = np.minimum(root[x], root[y])
                for side in (root[x], root[y]):
                    np.minimum.at(root, side, low)
                root = root[root]
                root[x], root[y] = root[root[x]], root[root[y]]
        return pd.DataFrame({"id": names, "other": names[root], "links": links})[links > 0]

    found = fresh_dir(spark, "vector-links")
    dealt.groupBy("size", "pair").applyInPandas(compare, "id long, other long, links long").write.parquet(found)
    links = spark.read.schema("id long, other long, links long").parquet(found)
    groups = components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    named = classes.select("name", "id", "copies").join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    named = named.select("name", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "name").join(named, "name", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more, whatever their labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
