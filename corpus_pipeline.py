"""Prepare the documents table as training text.

Each stage reads what the one before it has written: documents in a known language,
without toxic ones, one of each group of near-duplicates, without benchmark passages,
encoded as tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.llm import benchmark_overlap, bpe, language_id, near_duplicates, toxicity
from vigia.session import output_dir


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text resembles a language that the table labels."""
    return language_id.keep_identified(docs)


def civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return benchmark_overlap.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with its language and source."""
    encoded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), bpe.default_tokenizer())
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language", identified),
    ("toxicity", civil),
    ("near duplicates", distinct_texts),
    ("benchmark passages", uncontaminated),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the job's output folder and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
