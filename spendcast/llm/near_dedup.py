"""Near-duplicate documents by an LSH forest.

Every distinct set of five-word shingles gets a MinHash signature. The forest
is the signatures sorted in several orders, one for each tree: rows that share
a long prefix lie together. A region of rows with a common prefix is searched
as a whole if it is small, else it is cut where the next signature value
changes, so its depth adapts to how many documents it holds. All pairs of a
region whose estimated likeness comes near the limit become candidates; they
are confirmed on the full texts, and confirmed links form the groups.

Where very many documents are alike, pairs would grow with the square of their
number. There only the strongest likenesses that tie a region together become
candidates at first. Documents of such regions that are still in different
groups are then joined exactly: two sets that share enough must have one of
their rarest shingles in common. So copies of one text are not compared each
with each, and a close pair among many looser relatives is still found.

The order is range-partitioned down to the whole prefix and the document where
a region is large, so a group that holds a third of all rows is spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.components import components
from spendcast.session import fresh_dir

WORDS = 5
TREES, DEPTH, SHALLOW = 16, 8, 4
REGION, HUBS = 256, 8
ALL_PAIRS = 8  # candidates for each row up to which a region gives all of them
BUCKET_BITS, PARTS = 18, 16
_DRAW = np.random.default_rng(20_240_601)
_FLIP, _TIMES = _DRAW.integers(0, 1 << 32, (2, TREES * DEPTH, 1), np.uint32)
_TIMES |= np.uint32(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles, or of all its words if there are fewer.

    Words lie between ASCII white space; A to Z are lower-cased, other letters stay.
    """
    words = np.fromiter(map(xxhash.xxh64_intdigest, (text or "").encode().lower().split()), np.uint64)
    if not len(words):
        return words
    size = min(WORDS, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(out)]
    return np.unique(out)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    low, least = (hashes >> np.uint64(32)).astype(np.uint32), np.full(len(_FLIP), 0xFFFFFFFF, np.uint32)
    for begin in range(0, len(low), 4096):
        least = np.minimum(least, ((low[begin : begin + 4096] ^ _FLIP) * _TIMES).min(axis=1))
    return least


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit name of the set, and its signature; both null for texts without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py()) for t in batch.column(1)]
            names = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            signatures = [signature(s).astype(">u4").tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(names, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "name", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, name binary, signature binary")


def strongest_links(alike: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Edges of the maximum spanning forest of a likeness matrix, without those under ``least``."""
    best, link = alike[0].copy(), np.zeros(len(alike), int)
    best[0], out = -1, []
    for _ in range(len(alike) - 1):
        k = int(best.argmax())
        if best[k] >= least:
            out.append((int(link[k]), k))
        closer = (alike[k] > best) & (best >= 0)
        best[closer], link[closer] = alike[k][closer], k
        best[k] = -1
    return out


def _region_pairs(ids: np.ndarray, signatures: np.ndarray, least: float) -> tuple[list[tuple[int, int]], np.ndarray, bool]:
    """Candidates of one region, its most central rows, and whether the candidates are all there are."""
    alike = np.zeros((len(ids), len(ids)), np.int16)
    for column in signatures.T:
        alike += column[:, None] == column
    hubs = np.argsort(-alike.sum(axis=1), kind="stable")[:HUBS]
    alike, out = alike / signatures.shape[1], []
    np.fill_diagonal(alike, 0)
    near = np.argwhere(np.triu(alike >= least))
    if len(near) <= ALL_PAIRS * len(ids):
        return [(int(ids[a]), int(ids[b])) for a, b in near], hubs, True
    # Estimates err, so beside its best link each row meets the rows nearest to all, and then its next best link.
    for hub in hubs[:3]:
        out += [(int(ids[hub]), int(ids[k])) for k in np.flatnonzero(alike[hub] >= least)]
    for _ in range(2):
        links = strongest_links(alike, least)
        out += [(int(ids[a]), int(ids[b])) for a, b in links]
        for a, b in links:
            alike[a, b] = alike[b, a] = 0
    return out, hubs, False


def _pieces(prefixes: np.ndarray, begin: int, end: int, depth: int) -> Iterator[tuple[int, int]]:
    """Cut sorted rows into regions of at most REGION rows, going deeper only where there are more."""
    if end - begin <= REGION:
        yield begin, end
    elif depth == prefixes.shape[1]:
        yield from ((k, min(k + REGION, end)) for k in range(begin, end, REGION))
    else:
        cuts = begin + 1 + np.flatnonzero(np.diff(prefixes[begin:end, depth]))
        for a, b in zip([begin, *cuts], [*cuts, end], strict=True):
            yield from _pieces(prefixes, int(a), int(b), depth + 1)


def candidates(sets: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of ``sets`` (id, signature) worth comparing; ``least``: their estimated likeness.

    A row paired with itself lies in a region that gave only some of its pairs.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    prefix = lambda n: F.substring("signature", F.col("tree") * 4 * DEPTH + 1, F.lit(4 * n))
    shallow = sets.select("id", "signature", tree).select("id", "tree", F.xxhash64("tree", prefix(SHALLOW)).alias("prefix"))
    shared = shallow.groupBy("prefix").count().where("count > 1").select("prefix", (F.col("count") > REGION).alias("many"))
    rows = shallow.join(shared, "prefix").select("id", "tree", "many").join(sets.select("id", "signature"), "id")

    def start(row: tuple) -> tuple[int, bytes]:
        return row[1], row[2][4 * DEPTH * row[1] :][: 4 * SHALLOW]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[int, int, bytes, bool]] = []
        hubs: tuple = (None, np.zeros(0, np.int64), np.zeros((0, TREES * DEPTH), np.uint32))

        def finish(upto: int) -> pa.RecordBatch:
            nonlocal hubs
            ids, trees = np.array([r[0] for r in kept[:upto]], np.int64), np.array([r[1] for r in kept[:upto]], np.int64)
            signatures = np.frombuffer(b"".join(r[2] for r in kept[:upto]), ">u4").astype(np.uint32).reshape(-1, TREES * DEPTH)
            columns = trees[:, None] * DEPTH + np.arange(DEPTH)
            prefixes = np.column_stack([trees, np.take_along_axis(signatures, columns, axis=1)])
            cuts = 1 + np.flatnonzero((np.diff(prefixes[:, : SHALLOW + 1], axis=0) != 0).any(axis=1))
            found: set[tuple[int, int]] = set()
            for a, b in zip([0, *cuts], [*cuts, upto], strict=True):
                if kept[a][3]:
                    found.update((int(k), int(k)) for k in ids[a:b])
                for begin, end in _pieces(prefixes, int(a), int(b), SHALLOW + 1):
                    region = prefixes[begin, : SHALLOW + 1].tobytes()
                    if region != hubs[0]:
                        hubs = region, ids[:0], signatures[:0]
                    members, likes = np.concatenate([hubs[1], ids[begin:end]]), np.concatenate([hubs[2], signatures[begin:end]])
                    if len(members) > 1:
                        pairs, central, complete = _region_pairs(members, likes, least)
                        found.update((min(p), max(p)) for p in pairs)
                        if not complete:
                            found.update((int(k), int(k)) for k in members)
                        hubs = region, members[central], likes[central]
                    else:
                        hubs = region, members, likes
            del kept[:upto]
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            kept += zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True)
            if len(kept) > 8192:  # the last region may go on: a small one waits, what is cut off a large one meets the hubs
                upto = len(kept) - 1
                while not kept[upto][3] and start(kept[upto - 1]) == start(kept[upto]):
                    upto -= 1
                yield finish(upto)
        if kept:
            yield finish(len(kept))

    spread = [F.when(F.col("many"), F.col(c)) for c in ("prefix", "id")]  # only large regions are cut between tasks
    ordered = rows.withColumn("prefix", prefix(DEPTH)).repartitionByRange("tree", prefix(SHALLOW), *spread).sortWithinPartitions("tree", "prefix", "id")
    return ordered.select("id", "tree", "signature", "many").mapInArrow(search, "a long, b long").distinct()


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) whose doc_id is in ``ids`` (doc_id, ...), with the other columns of ``ids``.

    A table of 2^26 bits, 8 MB at most, marks the ids. It is sent to the
    documents, so that most texts that nobody asks for are not shuffled.
    """
    slot = 1 + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 26))
    marks = ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("marks"))
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    rows = rows.select("*", F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("bit")).join(F.broadcast(marks), "part")
    byte = F.conv(F.hex(F.substring("marks", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select("doc_id", "text").join(ids, "doc_id")


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets share at least ``percent`` of their union."""
    spark = docs.sparkSession
    wanted, folder = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), fresh_dir(spark, "near-texts")
    with_ids(docs, wanted).write.parquet(folder)
    texts = spark.read.parquet(folder).dropDuplicates(["doc_id"])
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = shingles(x.as_py()), shingles(y.as_py())
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of ``texts`` (text) fall into each bucket of hashes, a measure of how common they are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, _bucket(shingles(text.as_py())), 1)
        if total.any():
            parts = [x.tobytes() for x in np.split(total, PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in part["counts"])
        return pa.table({"part": part["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    parts = texts.select("text").mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(parts)] or [np.zeros(1 << BUCKET_BITS, np.int64)])


def pairs_between_groups(texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``texts`` (doc_id, text, component) in different components that can share ``percent`` of their union.

    With its shingles in one order for all, rarest first, a set can only share
    that much with another if they meet within a short beginning of both. Most
    rows with a shingle are in one component, so only the others meet all.
    """
    counts = texts.sparkSession.sparkContext.broadcast(shingle_counts(texts))

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, component in zip(*batch.columns, strict=True):
                hashes = shingles(text.as_py())
                n = len(hashes)
                first = np.argsort(counts.value[_bucket(hashes)], kind="stable")[: n + 1 + -percent * n // 100]
                # Of two sets, the smaller one meets the other within these.
                short = np.arange(len(first)) < n + 1 + -2 * percent * n // (100 + percent)
                same = [np.full(len(first), x.as_py(), np.int64) for x in (doc_id, component)]
                columns = [*same, hashes[first].view(np.int64), np.full(len(first), n), n - np.arange(len(first)), short]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "component", "shingle", "n", "rest", "short"])

    folder = fresh_dir(texts.sparkSession, "rare-shingles")
    texts.select("doc_id", "text", "component").mapInArrow(beginnings, "id long, component long, shingle long, n long, rest long, short boolean").write.parquet(folder)
    rows = texts.sparkSession.read.parquet(folder)
    sizes = rows.groupBy("shingle", "component").count()
    shared = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    rows = rows.join(shared.select("shingle", "main"), "shingle")
    main, other = F.col("component") == F.col("main"), F.col("component") != F.col("main")
    enough = f"x.component <> y.component and x.n <= y.n and {100 + percent} * least(x.rest, y.rest) >= {percent} * (x.n + y.n)"
    meet = lambda x, y: x.alias("x").join(y.alias("y"), F.col("x.shingle") == F.col("y.shingle")).where(enough).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    return meet(rows.where(F.col("short") & other), rows).union(meet(rows.where(F.col("short") & main), rows.where(other))).distinct()


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    Documents are linked if their shingle sets share at least ``percent`` of
    their union; ``component_id`` is the smallest doc_id that links reach, and
    only that document is kept. A text that is null or has no words is linked
    with nothing and kept. Rows that repeat a doc_id count as one document. A
    row without doc_id takes its copies' group, and is kept if it has none.
    Other columns are not read.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "shingle-sets")
    sketch(docs).write.parquet(folder)
    rows = spark.read.parquet(folder)
    sets = rows.where("name is not null").groupBy("name").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    pairs, crowd = fresh_dir(spark, "near-pairs"), fresh_dir(spark, "crowded-texts")
    candidates(sets.where("id is not null"), least=percent / 100 - 0.15).write.parquet(pairs)
    found = spark.read.parquet(pairs)
    groups = components(confirmed(found.where("a <> b"), docs, percent))
    crowded = found.where("a = b").select(F.col("a").alias("doc_id")).join(groups, F.col("doc_id") == F.col("node"), "left")
    crowded = crowded.select("doc_id", F.coalesce("component", "doc_id").alias("component"))
    with_ids(docs, crowded).dropDuplicates(["doc_id"]).write.parquet(crowd)
    texts = spark.read.parquet(crowd)
    more = confirmed(pairs_between_groups(texts, percent), texts, percent)
    groups = components(more.union(groups.select("node", "component")))
    names = sets.select("name", "id").join(groups, F.col("id") == F.col("node"), "left").select("name", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return rows.select("doc_id", "n_shingles", "name").join(names, "name", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id, once.

    Rows without doc_id stay.
    """
    dropped = near_duplicates(docs, percent).where("not kept and doc_id is not null").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), percent=85)
