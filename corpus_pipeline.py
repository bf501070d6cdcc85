"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes the session, the documents that the stage before kept, and the folder of all tables.  All stages but the
last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import decontamination, language, near_duplicates, personal_data, segmentation
from tradeflow.sources.tables import run_dir, table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, by statistics of the documents themselves."""
    return language.drop_undetermined(docs, language.fit_language_model(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the words that disclose it; ``n_chars`` follows the text."""
    return personal_data.sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of two sampled segmentations of every document: ``doc_id``, ``source``, ``lang`` and ``samples``."""
    pieces = segmentation.Pieces.load(segmentation.piece_model())
    return segmentation.with_samples(docs.select("doc_id", "source", "lang", "text"), pieces).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("segmentation", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again by the next."""
    docs, folder = table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
