"""A training corpus from raw documents, in five stages.

Documents without a recognised language go, then exact and near copies; the sources are
mixed to their target weights, and the texts encoded as token ids.  Every stage but the last
returns the columns of ``documents``.  ``run`` writes each stage's result as a table in the
shared job folder and starts the next one from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialflow.llm import byte_pairs, exact_duplicates, languages, mixing, near_duplicates, queries
from trialflow.llm.tables import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents are written in."""
    return languages.drop_undetermined(docs, languages.learn_languages(docs.where(~queries.held_out())))


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixing.mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, token ``ids`` and their number for every document."""
    return byte_pairs.encode_documents(docs, queries.rank_file()).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_exact_duplicates),
    ("near deduplication", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus made from the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
