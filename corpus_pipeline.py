"""A training corpus from raw documents, in stages that each write their result.

``run`` applies the stages in order; each one works on all that its
predecessor kept, written as Parquet and read again, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm import disclosure, language_id, near_dedup, packing, toxicity
from spendcast.session import fresh_dir


# The network's best language must reach this chance. Of four languages, a guess
# has 0.25; of 51,000 documents in a known one, fewer than 1 in 5,000 stay below.
LEAST_CHANCE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the network takes for one of the labelled languages; others and texts without a letter go.

    Without labelled rows no language is known, and every text with a letter stays.
    """
    no_network = (F.col("lang_pred") == language_id.UNKNOWN) & F.col("row.text").rlike(r"\p{L}")
    return language_id.identify_languages(docs, carry=True).where((F.col("score") >= LEAST_CHANCE) | no_network).select("row.*")


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; it learns from ``labels``."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.score_toxicity(docs, labels, carry=True).where("predicted = 0").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.without_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return disclosure.sanitised(disclosure.find_personal_data(docs))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2,048."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each),
    ("personal-data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed corpus of ``documents`` in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
