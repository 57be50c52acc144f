"""Toxicity of whole documents by matched clauses.

Insulting words and word beginnings are learned from labelled documents: those
whose share of toxic documents no chance can explain. A composed transducer
(see ``grammar``) then tells aimed, bare, negated and reported uses apart, and
a logistic model, fitted to the same labelled documents, weighs them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendcast.llm.grammar import CLAUSE, CLAUSES, INSULT, NOT, OUTCOMES, SAID, SENTENCE, TARGET, THREAT
from spendcast.llm.language_id import held_out, read_texts, text_or_row

# Function words in English, French, German and Spanish.
WORDS = {
    THREAT: "kill hurt destroy burn tuer frapper détruire töten schlagen vernichten matar golpear destruir",
    TARGET: "you your he she they him her them tu vous toi il elle ils elles du ihr dich euch er sie ihn tú usted ustedes ellos ellas",
    NOT: "not never no none ne pas jamais aucun nicht nie kein keine nunca ningún",
    SAID: "said says wrote called quoted dit disait écrit appelé sagte sagt schrieb nannte dijo dice escribió llamó",
}
SYMBOLS = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
LETTERS = re.compile(r"[^\W\d_]+")
BEGINNINGS = range(3, 7)


def word_forms(word: str) -> list[str]:
    """What an entry of the lexicon may match: the whole word (marked by its end) or its first letters."""
    return [word + "$", *(word[:k] for k in BEGINNINGS if len(word) > k)]


@dataclass
class ToxicityModel:
    """``lexicon``: forms of insulting words; ``weights``: one for each outcome, then the constant."""

    lexicon: set[str]
    weights: np.ndarray


class ClauseReader:
    """Turns texts into totals of each outcome; remembers a bounded number of words."""

    def __init__(self, lexicon: set[str], max_words: int = 500_000):
        self.lexicon, self.max_words = lexicon, max_words
        self.known: dict[str, str] = {}

    def _symbols(self, chunk: str) -> str:
        out = ""
        for word in LETTERS.findall(chunk.lower()):
            out += INSULT if any(f in self.lexicon for f in word_forms(word)) else SYMBOLS.get(word, "")
        return out + (SENTENCE if chunk[-1] in ".!?" else CLAUSE if chunk[-1] in ",;:" else "")

    def totals(self, text: str | None) -> list[float]:
        """log(1 + matches) for each outcome."""
        chunks = (text or "").split()
        try:
            symbols = "".join(map(self.known.__getitem__, chunks))
        except KeyError:
            if len(self.known) > self.max_words:
                self.known.clear()
            self.known.update((c, self._symbols(c)) for c in set(chunks).difference(self.known))
            symbols = "".join(map(self.known.__getitem__, chunks))
        if INSULT not in symbols and THREAT not in symbols:
            return [0.0] * len(OUTCOMES)
        found = Counter(CLAUSES.run(symbols))
        return [math.log1p(found[o]) for o in OUTCOMES]


def learn_lexicon(labelled: DataFrame, most: int = 5000, surprise: float = 14.0) -> set[str]:
    """Word forms whose documents are toxic far beyond chance, from ``labelled`` (text, toxic).

    ``surprise`` is the least log-likelihood ratio, high enough that none of a
    million forms should reach it by luck; at least nine in ten of a form's
    documents must be toxic. ``most`` bounds the lexicon.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = set(LETTERS.findall((text.as_py() or "").lower()))
                seen[toxic].update({f for w in words for f in word_forms(w)})
                if len(seen[0]) > 500_000:
                    yield _counts(seen)
                    seen = Counter(), Counter()
        yield _counts(seen)

    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return set()
    rate = toxic / (clean + toxic)
    both = F.col("toxic") + F.col("clean")
    part = lambda n, share: F.when(n > 0, n * F.log(n / (both * share))).otherwise(0.0)
    forms = (
        labelled.select("text", "toxic").mapInArrow(count, "form string, clean long, toxic long")
        .groupBy("form").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= 9 * F.col("clean"))
        .withColumn("surprise", part(F.col("toxic"), rate) + part(F.col("clean"), 1 - rate))
        .where(F.col("surprise") > surprise)
    )
    return {r["form"] for r in forms.orderBy(F.desc("surprise"), "form").limit(most).collect()}


def _counts(seen: tuple[Counter, Counter]) -> pa.RecordBatch:
    forms = list(seen[0].keys() | seen[1].keys())
    columns = [pa.array(forms, pa.string()), *(pa.array([c[f] for f in forms], pa.int64()) for c in seen)]
    return pa.RecordBatch.from_arrays(columns, ["form", "clean", "toxic"])


def fit_weights(totals: np.ndarray, toxic: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; without both classes, a constant that scores low."""
    x = np.column_stack([totals, np.ones(len(totals))])
    w = np.zeros(x.shape[1])
    if len(set(toxic.tolist())) < 2:
        w[-1] = -3.0
        return w
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty * np.eye(len(w)), x.T @ (p - toxic) + penalty * w)
    return w


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 20_000) -> ToxicityModel:
    """Learn from about ``most_documents`` labelled rows of ``docs`` at most, drawn by doc_id.

    The drawn labels are few enough to be sent to the documents, so no text is shuffled.
    """
    labels = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
    share = most_documents / max(labels.count(), 1)
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * most_documents)
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    lexicon = learn_lexicon(labelled)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(lexicon)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([reader.totals(t.as_py()) for t in batch.column(0)], pa.list_(pa.float64()))], ["toxic", "totals"])

    rows = labelled.select("text", "toxic").mapInArrow(totals, "toxic int, totals array<double>").collect()
    return ToxicityModel(lexicon, fit_weights(np.array([r["totals"] for r in rows]).reshape(-1, len(OUTCOMES)), np.array([r["toxic"] for r in rows])))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, carry: bool = False) -> DataFrame:
    """doc_id, held_out, score and predicted for each row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic) marks some documents; the held-out third is
    never learned from. Null and empty texts match nothing and get the lowest
    usual score, and so does every text if no usable label exists. Repeated
    rows each give a row; other columns are not read, but ``carry`` adds each
    whole row as ``row``.
    """
    model = train(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(model.lexicon)
        for batch in batches:
            totals = np.array([reader.totals(t.as_py()) for t in read_texts(batch)]).reshape(-1, len(OUTCOMES))
            scores = 1 / (1 + np.exp(-np.clip(totals @ model.weights[:-1] + model.weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), *([batch.column(1)] if carry else [])], schema.names)

    rows = docs.select(F.col("doc_id").cast("long"), text_or_row(carry))
    schema = StructType([*StructType.fromDDL("doc_id long, score double"), *(rows.schema[1:] if carry else [])])
    scored = rows.mapInArrow(score, schema)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted, *schema.names[2:])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled two thirds."""
    return score_toxicity(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
