"""Language of whole documents by a recurrent network over their bytes.

The network labels every byte with a language, reading it in both directions,
and a document's probabilities are the mean over all its bytes. It is trained
on a bounded sample of labelled documents and sent to the tasks, which read
every document to its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendcast.llm import gru

UNKNOWN = "und"


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def sample_labelled(docs: DataFrame, per_language: int, excerpt: int) -> list[tuple[str, str]]:
    """About ``per_language`` excerpts of each language as (lang, text), from places spread over whole documents."""
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0) & ~held_out(F.coalesce(F.col("doc_id"), F.lit(0))))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    begin = 1 + F.pmod(F.xxhash64("doc_id", F.lit("begin")), F.greatest(F.length("text") - excerpt, F.lit(1)))
    chosen = labelled.where(draw < share[F.col("lang")]).select("lang", F.col("text").substr(begin.cast("int"), F.lit(excerpt)))
    return sorted(map(tuple, chosen.limit(2 * per_language * len(sizes)).collect()))


def identify_languages(docs: DataFrame, labelled: DataFrame | None = None, per_language: int = 500, excerpt: int = 1500, hidden: int = 8, carry: bool = False) -> DataFrame:
    """doc_id, held_out, lang_pred and score for each row of ``docs`` (doc_id, text).

    ``labelled`` (doc_id, text, lang; by default ``docs`` itself) gives the
    languages and the training sample of about ``per_language`` excerpts each.
    A text that is null or has no letter gets ``und`` and score 0, and so does
    every text if no labelled row exists. Repeated rows each give a row; a row
    without doc_id is scored too; other columns are not read, but ``carry`` adds each whole row as ``row``.
    """
    sample = sample_labelled(docs if labelled is None else labelled, per_language, excerpt)
    languages = sorted({lang for lang, _ in sample})
    labels = np.array([languages.index(lang) for lang, _ in sample])
    net = gru.train([_bytes(text) for _, text in sample], labels, len(languages), hidden) if sample else None
    model = docs.sparkSession.sparkContext.broadcast(net)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter = regex.compile(r"\p{L}")
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                texts = read_texts(part).to_pylist()
                known = [k for k, t in enumerate(texts) if t and model.value is not None and letter.search(t)]
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if known:
                    chances = gru.pooled(model.value, [_bytes(texts[k]) for k in known])
                    for k, chance in zip(known, chances, strict=True):
                        names[k], scores[k] = languages[int(chance.argmax())], min(1.0, float(chance.max()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), *([part.column(1)] if carry else [])], schema.names)

    rows = docs.select(F.col("doc_id").cast("long"), text_or_row(carry))
    schema = StructType([*StructType.fromDDL("doc_id long, lang_pred string, score double"), *(rows.schema[1:] if carry else [])])
    return rows.mapInArrow(predict, schema).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *schema.names[1:])


def text_or_row(carry: bool) -> Column:
    """What a task gets beside the doc_id: the text, or the whole row if it is to be carried along."""
    return F.struct("*").alias("row") if carry else F.col("text")


def read_texts(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch made with ``text_or_row``."""
    column = batch.column(1)
    return column.field("text") if pa.types.is_struct(column.type) else column


def _bytes(text: str) -> bytes:
    return text.lower().encode()


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled two thirds."""
    return identify_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
