"""Prepares a document set for language-model training, stage by stage.

Documents that fail the quality rules go, repeated line runs are cut to their
first copy, one document of every near-duplicate group stays, personal data gets
pseudonyms, and what is left is packed into training sequences. Every stage is
stored as Parquet and read again, so a run that is started again with the same state
folder after a stop repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.llm.common import documents
from sparkmart.llm.line_dedup import without_repeated_runs
from sparkmart.llm.packing import pack_documents
from sparkmart.llm.pseudonyms import without_personal_data
from sparkmart.llm.quality_rules import keep_good_documents
from sparkmart.llm.simhash_dedup import keep_one_per_group
from sparkmart.session import fresh_path, path_exists


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without later copies of repeated line runs."""
    return without_repeated_runs(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return keep_one_per_group(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return without_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, placed in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, state: str | None = None) -> DataFrame:
    """All stages over the documents table under ``sf_dir``. ``state`` is the folder of
    the stages' results; those that it holds already are not computed again."""
    state = state or fresh_path(spark, "corpus")
    docs = documents(spark, sf_dir)
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{state}/{number}-{name.replace(' ', '-')}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
