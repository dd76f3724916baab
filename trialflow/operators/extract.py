"""Projections of typed studies into trial rows and child mentions.

Input is a DataFrame of typed studies with ``page_file``, ``study_pos``, ``nct_id``,
``protocol`` (the protocol-section struct) and ``has_results``.  Each function is
one narrow ``select`` or ``posexplode``; none shuffles.  Children are exploded
separately, never in one row set, so their counts add instead of multiplying.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.functions.scalars import clean_sponsor_name, highest_phase, parse_partial_date

ORDER = ["page_file", "study_pos"]


def flatten_trials(studies: DataFrame, order: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One trial row per study: the fourteen trial columns after the encounter key.

    ``order`` names the key columns put first (the page position by default) and
    ``keep`` further columns carried through unchanged at the end.
    """
    order = ORDER if order is None else order
    ps = F.col("protocol")
    ident, status, design = ps["identificationModule"], ps["statusModule"], ps["designModule"]
    first_iv = F.get(ps["armsInterventionsModule"]["interventions"], 0)
    return studies.select(
        *order,
        F.col("nct_id"),
        ident["briefTitle"].alias("brief_title"),
        ident["officialTitle"].alias("official_title"),
        status["overallStatus"].alias("overall_status"),
        highest_phase(design["phases"]).alias("phase"),
        design["studyType"].alias("study_type"),
        design["enrollmentInfo"]["count"].alias("enrollment_count"),
        parse_partial_date(status["startDateStruct"]["date"]).alias("start_date"),
        parse_partial_date(status["completionDateStruct"]["date"]).alias("completion_date"),
        parse_partial_date(status["primaryCompletionDateStruct"]["date"]).alias("primary_completion_date"),
        status["whyStopped"].alias("why_stopped"),
        F.col("has_results"),
        first_iv["type"].alias("primary_intervention_type"),
        first_iv["name"].alias("primary_intervention_name"),
        *keep,
    )


def sponsor_mentions(studies: DataFrame) -> DataFrame:
    """Every sponsor mention, lead at position 0 then collaborators, with the raw name.

    Mentions whose raw name is null or empty are dropped; others are kept even when
    the cleaned name is empty (the dimension build drops those).
    """
    sc = F.col("protocol")["sponsorCollaboratorsModule"]
    lead = sc["leadSponsor"]
    collaborators = F.coalesce(sc["collaborators"], F.array().cast("array<struct<name:string,class:string>>"))
    mentions = F.concat(
        F.array(F.struct(F.lit(0).alias("pos"), lead["name"].alias("name"), lead["class"].alias("class"),
                         F.lit("LEAD").alias("role"))),
        F.transform(
            collaborators,
            lambda c, i: F.struct((i + 1).alias("pos"), c["name"].alias("name"), c["class"].alias("class"),
                                  F.lit("COLLABORATOR").alias("role")),
        ),
    )
    return (
        studies.select(*ORDER, "nct_id", F.inline(mentions))
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
        .select(
            *ORDER,
            F.col("pos").cast("int").alias("mention_pos"),
            "nct_id",
            clean_sponsor_name(F.col("name")).alias("sponsor_name"),
            F.col("class").alias("sponsor_class"),
            F.col("role").alias("lead_or_collaborator"),
            F.col("name").alias("raw_name"),
        )
    )


def explode_sponsors(studies: DataFrame) -> DataFrame:
    """Every kept sponsor mention with cleaned name, raw class and role."""
    return sponsor_mentions(studies).drop("raw_name")


def explode_conditions(studies: DataFrame) -> DataFrame:
    """One row per condition array element, verbatim (nulls, empties and repeats kept)."""
    return studies.select(
        *ORDER, "nct_id", F.posexplode(F.col("protocol")["conditionsModule"]["conditions"]).alias("cond_pos", "condition_name")
    ).select(*ORDER, F.col("cond_pos").cast("int").alias("cond_pos"), "nct_id", "condition_name")


def explode_locations(studies: DataFrame) -> DataFrame:
    """One row per site; all-null sites and null elements are kept as all-null rows."""
    return studies.select(
        *ORDER, "nct_id", F.posexplode(F.col("protocol")["contactsLocationsModule"]["locations"]).alias("site_pos", "site")
    ).select(
        *ORDER,
        F.col("site_pos").cast("int").alias("site_pos"),
        "nct_id",
        F.col("site")["facility"].alias("facility_name"),
        F.col("site")["city"].alias("city"),
        F.col("site")["state"].alias("state"),
        F.col("site")["country"].alias("country"),
        F.col("site")["status"].alias("status"),
    )


def profile_studies(studies: DataFrame) -> DataFrame:
    """One wide inspection row per study with raw (uncleaned, unparsed) values."""
    ps = F.col("protocol")
    sc = ps["sponsorCollaboratorsModule"]
    sites = ps["contactsLocationsModule"]["locations"]
    first_site = F.get(sites, 0)
    return studies.select(
        *ORDER,
        "nct_id",
        ps["identificationModule"]["briefTitle"].alias("brief_title"),
        ps["statusModule"]["overallStatus"].alias("overall_status"),
        ps["designModule"]["phases"].alias("phases"),
        ps["designModule"]["enrollmentInfo"]["count"].alias("enrollment_count"),
        ps["statusModule"]["startDateStruct"]["date"].alias("start_date_text"),
        sc["leadSponsor"]["name"].alias("lead_sponsor_name"),
        sc["leadSponsor"]["class"].alias("lead_sponsor_class"),
        F.coalesce(F.transform(sc["collaborators"], lambda c: c["name"]), F.array().cast("array<string>")).alias(
            "collaborator_names"
        ),
        ps["conditionsModule"]["conditions"].alias("conditions"),
        F.when(sites.isNull(), F.lit(0)).otherwise(F.size(sites)).cast("int").alias("site_count"),
        first_site["facility"].alias("first_site_facility"),
        first_site["city"].alias("first_site_city"),
        first_site["country"].alias("first_site_country"),
    )
