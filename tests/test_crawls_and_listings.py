"""Crawls, loads from search responses, and listings over the tables, on studies made up for the test."""

import datetime as dt
import itertools
import json
import os

from conftest import pages_df, study
from trialflow.operators import alike
from trialflow.plans import crawls, registry, reports
from trialflow.sources.crawl import crawl_completeness


def responses_df(spark, calls):
    """Search responses from ``(page_token, body)``, one call a minute."""
    rows = [(i, dt.datetime(2024, 1, 1, 0, i), token, "cancer", json.dumps(body)) for i, (token, body) in enumerate(calls)]
    return spark.createDataFrame(
        rows, "response_id bigint, requested_at timestamp_ntz, page_token string, query_term string, body string"
    )


def files_below(folder):
    return sorted(
        os.path.relpath(os.path.join(at, name), folder)
        for at, _, names in os.walk(folder) for name in names if name.endswith((".json", ".csv"))
    )


def test_completeness_of_crawls_that_overlap(spark):
    a, b = study("A"), study("B")
    calls = [
        (None, {"studies": [a, b, None, study("")], "nextPageToken": "t1", "totalCount": 9}),
        (None, {"studies": [a], "nextPageToken": "u1"}),
        ("t1", {"error": "busy"}),
        ("u1", {"studies": [a], "nextPageToken": "u2"}),
        ("t1", {"studies": [b], "nextPageToken": "t2"}),
        ("t2", {"studies": []}),
        (None, {"studies": []}),
    ]
    found = crawl_completeness(spark, responses_df(spark, calls)).orderBy("first_response_id").collect()
    at = [dt.datetime(2024, 1, 1, 0, i) for i in range(7)]
    assert [tuple(r) for r in found] == [
        (0, at[0], 3, 9, 5, 2, True), (1, at[1], 2, 0, 2, 1, False), (6, at[6], 1, 0, 0, 0, True),
    ]


def test_completed_studies_of_any_phase_get_tables_of_their_own(spark, scratch):
    calls = [(None, {"studies": [
        study("T1", "COMPLETED", None, conditions=["Lung cancer"], lead=("Acme", None)),
        study("T2", "RECRUITING", ["PHASE2"], conditions=["Lung cancer"]),
        study("T3", "COMPLETED", ["PHASE2"], conditions=["Flu"]),
        study(None, "COMPLETED", conditions=["Skin cancer"]),
    ], "nextPageToken": "t"}), ("t", {"studies": [
        study("T1", "COMPLETED", ["PHASE3"], conditions=["Breast cancer"], lead=("Beta", None)),
    ]})]
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in crawls.load_crawled_studies(spark, responses_df(spark, calls), scratch).collect()}
        assert counts == {"trials": 1, "sponsors": 2, "conditions": 2, "trial_sponsors": 2, "trial_conditions": 2,
                          "locations": 0, "quarantine": 1}
    trial = spark.read.parquet(f"{scratch}/trials").first()
    assert (trial.nct_id, trial.phase) == ("T1", None)
    none = crawls.load_crawled_studies(spark, responses_df(spark, calls), f"{scratch}/none", statuses=["WITHDRAWN"])
    assert {r.row_count for r in none.collect()} == {0} and none.count() == 7


def test_dashboards_from_responses_replace_earlier_ones(spark, scratch):
    first = study("T1", "COMPLETED", ["PHASE2"], "2012", conditions=["Lung cancer"])
    more = [study(f"M{i}", "COMPLETED", ["PHASE3"], "2013", conditions=["Cancer"]) for i in range(3)]
    crawls.refresh_dashboards(spark, responses_df(spark, [(None, {"studies": [first, *more]})]), scratch, page_size=1)
    assert len(files_below(f"{scratch}/pages")) == 4
    done = crawls.refresh_dashboards(spark, responses_df(spark, [(None, {"studies": [first]})]), scratch, page_size=1).collect()
    assert len(done) == 20 and all(r.error is None for r in done)
    assert {r.name: r.rows for r in done}["trials"] == 1
    assert files_below(f"{scratch}/pages") == ["page_0001.json"]
    assert files_below(scratch) == ["pages/page_0001.json"] + sorted(f"reports/{name}.csv" for name in reports.REPORTS)
    assert sorted(os.listdir(scratch)) == ["pages", "reports", "tables"]


def site(facility, status="RECRUITING", state=None):
    return {"facility": facility, "city": "Rome", "state": state, "country": "Italy", "status": status}


def with_sites(made, *sites):
    made["protocolSection"]["contactsLocationsModule"] = {"locations": list(sites)}
    return made


def test_sites_where_trials_compete(spark):
    t = registry.registry_tables(pages_df(spark, {"page_0001.json": [
        with_sites(study("T1", "RECRUITING", conditions=["Lung", "Skin"]), site("A"), site("A"), site("B"), site(None)),
        with_sites(study("T2", "RECRUITING", conditions=["Lung"]), site("A"), site("B", "COMPLETED"), site(None)),
        with_sites(study("T3", "COMPLETED", conditions=["Lung"]), site("A")),
        with_sites(study("T0", "RECRUITING", conditions=["Lung"]), site("A", state="RM")),
    ]}))
    assert [tuple(r) for r in reports.competing_trials_by_site(t).collect()] == [
        ("A", "Rome", None, "Italy", "Lung", 2, ["T1", "T2"])
    ]


def test_overdue_results_and_whom_to_ask(spark):
    def finished(nct_id, date, status="COMPLETED", lead=None, **more):
        made = study(nct_id, status, start="2012", lead=lead, **more)
        made["protocolSection"]["statusModule"]["primaryCompletionDateStruct"] = {"date": date}
        return made

    t = registry.registry_tables(pages_df(spark, {"page_0001.json": [
        finished("T1", "2020-01-01", lead=("Beta", None)), finished("T1", "2021", lead=("Acme", None)),
        finished("T2", "2020-01-02"), finished("T3", "2020-01-01", hasResults=True), finished("T4", None),
        finished("T5", "2019-12-31", "TERMINATED"), finished("T6", "2019", "WITHDRAWN"),
    ]}))
    late = reports.overdue_results(t, dt.date(2020, 1, 12), grace_days=10).collect()
    assert [(r.nct_id, r.days_overdue, r.lead_sponsors) for r in late] == [("T5", 2, []), ("T1", 1, ["Acme", "Beta"])]
    assert reports.overdue_results(t, None).count() == 0


def grams(text):
    return {text[i:i + 3] for i in range(len(text) - 2)}


def test_alike_names_equal_a_comparison_of_all_pairs(spark):
    words = ["acme", "labs", "north", "clinic", "a", "b", "ab", "university"]
    texts = sorted({f" {' '.join(w)} " for n in (1, 2, 3) for w in itertools.permutations(words, n)} | {" ", ""})[::2]
    df = spark.createDataFrame([(t,) for t in texts * 2], "text string")
    for limit in (0.8, 0.5, 0.2, 1.0):
        expected = {}
        for one, two in itertools.combinations(texts, 2):
            a, b = grams(one), grams(two)
            if a and b and len(a & b) / len(a | b) >= limit:
                expected[one, two] = len(a & b) / len(a | b)
        assert {(r.text, r.other): r.similarity for r in alike.alike_texts(df, limit).collect()} == expected


def test_top_lists_end_at_their_limit_with_ties_by_name(spark):
    studies = [study(f"T{i:03}", "COMPLETED", start="2015", lead=(f"S{i % 30:02}", None), conditions=[f"C{i % 30:02}"]) for i in range(75)]
    t = registry.registry_tables(pages_df(spark, {"page_0001.json": studies}))
    expected = [f"{i:02}" for i in range(30)]
    assert [r.sponsor_name[1:] for r in reports.q2_2_top_20_sponsors(t, min_trials=2).collect()] == expected[:20]
    assert [r.condition_name[1:] for r in reports.q3_1_top_25_conditions(t).collect()] == expected[:25]
    assert reports.q2_2_top_20_sponsors(t, min_trials=3).count() == 15
