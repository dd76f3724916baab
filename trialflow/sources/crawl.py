"""Crawl order of landed search responses.

A crawl starts with a successful call without page token.  Its next response is the first
later one that was asked for with the token it got, whatever calls of other crawls lie
between, so crawls may overlap.  A crawl ends at a missing token, a token that no later
response carries, or an empty page.

The token chain is a linked list, so positions are found by pointer doubling: after round
``k`` every response within ``2^k`` steps of a crawl's start is placed, using a jump table
that doubles its reach each round.  That is ``log2`` of the crawl length in rounds of
distributed joins over call metadata, never a walk of the list on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialflow.session import accept_repeated_keys, checkpoint_root
from trialflow.sources.pages import unwrap_responses


def call_metadata(responses: DataFrame) -> DataFrame:
    """Per successful call: id, time, token sent, total announced, number of studies and next token."""
    accept_repeated_keys(responses.sparkSession)
    body = F.try_parse_json(F.col("body"))
    studies = F.try_variant_get(body, "$.studies", "array<variant>")
    return responses.select(
        "response_id",
        "requested_at",
        "page_token",
        F.coalesce(F.try_variant_get(body, "$.totalCount", "bigint"), F.lit(0).cast("bigint")).alias("announced"),
        F.size(studies).alias("n_studies"),
        F.try_variant_get(body, "$.nextPageToken", "string").alias("next_token"),
    ).filter("n_studies >= 0")


def next_responses(calls: DataFrame) -> DataFrame:
    """``(response_id, target)``: the first later response to the token each response names.

    Responses that name a token and those that were asked for with it are sorted together per
    token, so the next one is a single look ahead.
    """
    at = ["requested_at", "response_id"]
    named = calls.filter((F.col("n_studies") > 0) & F.col("next_token").isNotNull())
    events = named.select(*at, F.col("next_token").alias("token"), F.lit(None).cast("bigint").alias("answer")).unionByName(
        calls.filter(F.col("page_token").isNotNull()).select(
            *at, F.col("page_token").alias("token"), F.col("response_id").alias("answer")
        )
    )
    ahead = Window.partitionBy("token").orderBy(*at, F.col("answer").isNull()).rowsBetween(1, Window.unboundedFollowing)
    return (
        events.withColumn("target", F.first("answer", ignorenulls=True).over(ahead))
        .filter(F.col("answer").isNull() & F.col("target").isNotNull())
        .select("response_id", "target")
    )


def crawl_positions(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """``(response_id, crawl_no, crawl_pos)`` for every response of every crawl.

    Crawls are numbered from 1 in the order of their first calls.  A response that two crawls
    reach has a row for each.
    """
    checkpoint_root(spark)
    calls = call_metadata(responses).checkpoint()
    # One row per crawl, so a single window partition holds them.
    order = Window.orderBy("requested_at", "response_id")
    placed = (
        calls.filter(F.col("page_token").isNull())
        .select("response_id", F.row_number().over(order).cast("bigint").alias("crawl_no"),
                F.lit(0).cast("bigint").alias("crawl_pos"))
        .checkpoint()
    )
    jump, step = next_responses(calls).checkpoint(), 1
    while not jump.isEmpty():
        reached = placed.join(jump, "response_id").select(
            F.col("target").alias("response_id"), "crawl_no", (F.col("crawl_pos") + step).alias("crawl_pos")
        )
        placed = placed.unionByName(reached).checkpoint()
        onward = jump.select(F.col("response_id").alias("target"), F.col("target").alias("beyond"))
        jump = jump.join(onward, "target").select("response_id", F.col("beyond").alias("target")).checkpoint()
        step *= 2
    return placed


def crawl_studies(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """The studies of every crawl in crawl order, with ``crawl_key`` and ``study_pos``.

    ``crawl_key`` is ``crawl_no * 2^32 + crawl_pos``, a sortable page-level key.
    """
    positions = crawl_positions(spark, responses)
    studies = unwrap_responses(responses).drop("total_count", "next_page_token")
    return studies.join(positions, "response_id").select(
        (F.col("crawl_no").cast("bigint") * F.lit(2**32) + F.col("crawl_pos")).alias("crawl_key"),
        "response_id",
        "study_pos",
        "nct_id",
        "study_json",
        "study",
    )


def crawl_completeness(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """One row per crawl: what the search announced, what came in, and whether the crawl ran to its end.

    A crawl is incomplete when its last response has studies and names a next page, which then
    never landed.  ``studies`` counts every array element, ``distinct_ids`` the different
    non-empty registry ids among them.
    """
    positions = crawl_positions(spark, responses)
    calls = positions.join(call_metadata(responses), "response_id")
    last = F.max_by(F.struct("n_studies", "next_token"), "crawl_pos")
    crawls = calls.groupBy("crawl_no").agg(
        F.min_by(F.struct("response_id", "requested_at", "announced"), "crawl_pos").alias("first"),
        F.count(F.lit(1)).alias("responses"),
        F.sum("n_studies").alias("studies"),
        ((last["n_studies"] == 0) | last["next_token"].isNull()).alias("complete"),
    )
    ids = (
        unwrap_responses(responses).where(F.length("nct_id") > 0).select("response_id", "nct_id")
        .join(positions, "response_id").select("crawl_no", "nct_id").distinct()
        .groupBy("crawl_no").agg(F.count(F.lit(1)).alias("distinct_ids"))
    )
    return crawls.join(ids, "crawl_no", "left").select(
        F.col("first.response_id").alias("first_response_id"), F.col("first.requested_at").alias("started_at"),
        "responses", F.col("first.announced").alias("announced"), "studies",
        F.coalesce("distinct_ids", F.lit(0).cast("bigint")).alias("distinct_ids"), "complete",
    )
