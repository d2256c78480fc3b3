"""From raw documents to training shards: each stage reads what the one before it kept.

Toxic documents go, one document of each group of near-duplicates stays, texts
that hold benchmark questions go, the rest is mixed to target weights, and the
result is tokenized, put into training order and written as shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderweave.llm.common import materialize, read_corpus
from orderweave.llm.decontamination import drop_leaks
from orderweave.llm.mixing import mix, repeat_documents
from orderweave.llm.simhash import drop_near_duplicates
from orderweave.llm.toxicity import drop_toxic
from orderweave.llm.training_order import rank_file, stored_order


def without_toxic_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, read_corpus(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_benchmark_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repeat_documents(mix(docs)).select(*docs.columns)


def in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stored_order(docs, rank_file())


STAGES = [
    ("toxicity", without_toxic_text),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_questions),
    ("source mixing", mixed_to_weights),
    ("training order", in_training_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every result but the last is written once and read again."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
