"""Cohort selection, inspection rows, review listings and the risk model over made-up studies."""

import datetime as dt
import json

from conftest import pages_df, study
from trialflow.operators import extract, validate
from trialflow.operators.cohort import select_cohort
from trialflow.operators.normalize import RegistryTables
from trialflow.plans import jobs, registry
from trialflow.sources.pages import parse_pages, unwrap_responses


def test_studies_without_an_id_go_and_others_are_profiled(spark):
    pages = pages_df(spark, {"page_0001.json": [
        study("T1", "COMPLETED", ["PHASE2"], "2010-1", None, 7, None, ("Acme.", "INDUSTRY"), [("Uni", None)], ["Lung"],
              [("France", None), ("Spain", None)]),
        study(None), study(""), study(" T2"), 5,
    ]})
    kept = validate.require_id(parse_pages(pages)).collect()
    assert sorted((r.study_pos, r.nct_id) for r in kept) == [(0, "T1"), (3, " T2")]
    profile = extract.profile_studies(validate.valid_studies(registry.load_pages(pages).validated))
    assert [tuple(r) for r in profile.orderBy("study_pos").collect()] == [
        ("page_0001.json", 0, "T1", "Title T1", "COMPLETED", ["PHASE2"], 7, "2010-1", "Acme.", "INDUSTRY", ["Uni"], ["Lung"],
         2, "Site 0", None, "France"),
        ("page_0001.json", 3, " T2", "Title  T2", None, None, None, None, None, None, [], None, 0, None, None, None),
    ]


def test_cohort_of_a_crawl(spark, scratch):
    a = study("A", "RECRUITING", ["PHASE2"], conditions=["Lung cancer"])
    b = study("B", "RECRUITING", ["PHASE1"], conditions=["Lung cancer"])
    c = study("C", "COMPLETED", ["PHASE3"], conditions=["Flu", None])
    d = study("D", "COMPLETED", ["PHASE1", "PHASE3"], conditions=["Flu", "Breast CANCER"])
    bodies = [(None, {"studies": [a, b], "nextPageToken": "t1"}), ("t1", {"studies": [c, d, a]}), ("t9", {"studies": [a]})]
    calls = [(i, dt.datetime(2024, 1, 1, 0, i), token, "cancer", json.dumps(body)) for i, (token, body) in enumerate(bodies)]
    responses = spark.createDataFrame(
        calls, "response_id bigint, requested_at timestamp, page_token string, query_term string, body string"
    )
    responses.write.parquet(f"{scratch}/api_responses.parquet")

    assert [tuple(r) for r in jobs.cohort_funnel(spark, scratch).collect()] == [(5, 4, 4, 3, 2)]
    landed = jobs.land_cohort_pages(spark, scratch, page_size=2).collect()
    assert sorted(map(tuple, landed)) == [("page_0001.json", 2), ("page_0002.json", 1)]
    recruiting = select_cohort(unwrap_responses(responses), statuses=["RECRUITING"]).collect()
    assert sorted((r.response_id, r.nct_id) for r in recruiting) == [(0, "A"), (1, "A"), (2, "A")]
