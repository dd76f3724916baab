"""Runnable jobs of this package: each reads the tables of a folder and returns one result.

``source`` is a folder of Parquet tables (``documents``, ``labels``, ``pages``, ``embeddings``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialflow.llm import (
    byte_pairs, exact_duplicates, languages, licenses, mixing, near_duplicates, phrases, quality, secret_scan, toxicity,
    url_filter, vector_codes, vector_search,
)

#: Scores from here on count as good quality.
GOOD_QUALITY = 0.3
#: Scores from here on count as toxic.
TOXIC = 0.3
#: Fixed-point scales of embedding components, for searches and for codes.
EMBEDDING_SCALE = 64.0
CODE_SCALE = 4096.0
#: How many collocations each language lists.
TOP_COLLOCATIONS = 2000
#: Of the vectors, every so many-th is a query.
QUERY_STEP = 20
#: Listed hosts and path prefixes with their verdicts.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept out of all learning: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones that are not held out."""
    docs = _table(spark, source, "documents")
    model = quality.learn_quality(docs, _table(spark, source, "labels").where(~held_out()))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    )


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Licence notices in every document, literal and misspelt."""
    return licenses.license_labels(licenses.find_licenses(_table(spark, source, "documents")))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Groups of nearly equal documents, with the one that stays."""
    return near_duplicates.near_duplicates(_table(spark, source, "documents"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, learnt from the ``lang`` of those that are not held out."""
    docs = _table(spark, source, "documents")
    found = languages.identify_languages(docs, languages.learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Where credentials stand in every document."""
    return secret_scan.secret_digests(secret_scan.find_secrets(_table(spark, source, "documents")))


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents with equal texts, with the one that stays."""
    return exact_duplicates.exact_duplicates(_table(spark, source, "documents"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    return mixing.words_taken(mixing.document_copies(_table(spark, source, "documents")))


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(_table(spark, source, "pages"), rules)


def rank_file() -> str:
    """The byte-level BPE rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of what they decode to."""
    return byte_pairs.token_digests(byte_pairs.encode_documents(_table(spark, source, "documents"), rank_file()))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The best matches of every twentieth embedding among all others."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * EMBEDDING_SCALE)
    whole = F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**62, F.floor(x).cast("double")).otherwise(x))
    vectors = _table(spark, source, "embeddings").select("vec_id", whole.alias("vector"))
    return vector_search.top_inner_products(vectors, F.col("vec_id") % QUERY_STEP == 0)


def vector_code_table(spark: SparkSession, source: str) -> DataFrame:
    """Every embedding as a short code, with its error and that of all embeddings of its label."""
    vectors = _table(spark, source, "embeddings").withColumnRenamed("embedding", "vector")
    return vector_codes.code_digests(*vector_codes.fit_codes(vectors, CODE_SCALE))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones outside a held-out quarter."""
    docs = _table(spark, source, "documents")
    aside = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.learn_toxicity(docs, _table(spark, source, "labels").where(~aside))
    return toxicity.find_toxic_clauses(docs, model).select(
        "doc_id", aside.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "clauses"
    )


def language_collocations(spark: SparkSession, source: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.collocations(_table(spark, source, "documents"), TOP_COLLOCATIONS)
