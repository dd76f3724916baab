"""A hand-computed load of seven studies on two pages, and every report over it.

The studies are made up for the test.  They cover a repeated id (T1 on both pages,
first copy wins), a study without an id, a sponsor named with a trailing period,
a collaborator whose name cleans to nothing, null classes, case-distinct
conditions, a site without a country and trials outside the date window.
"""

from decimal import Decimal

import pytest

from conftest import pages_df, study
from trialflow.operators.quality import check_constraints
from trialflow.plans import registry, reports

US = "United States"


@pytest.fixture(scope="module")
def plan(spark):
    page1 = [
        study("T1", "COMPLETED", ["PHASE2", "PHASE3"], "2010", "2011-01-01", 100, ["DRUG", "RADIATION"],
              ("Acme.", "INDUSTRY"), [("Uni", None)], ["Lung", "Lung"], [(US, "Ohio"), ("France", None)]),
        study("T2", "TERMINATED", ["PHASE2"], "2015-06", "2016", 51, ["BIOLOGICAL"], ("Acme", "OTHER"),
              [("Acme", "OTHER"), ("...", "OTHER")], ["lung"], [(None, None)]),
        study(None, "COMPLETED", ["PHASE3"], "2012", None, 5, ["DRUG"], ("Ghost", "NIH"), None, ["Skin"],
              [(US, "Utah")]),
        study("T3", "RECRUITING", None, "2026-01-01", None, 10001, None, ("Uni", "OTHER"), None, ["Lung"], None),
    ]
    page2 = [
        study("T1", "WITHDRAWN", ["PHASE1"], "2020", None, 9, ["DEVICE"], ("Beta", "INDUSTRY"), None, ["Breast"],
              [(US, "Ohio")]),
        study("T4", "COMPLETED", ["PHASE3"], "2009-12-31", "2012", 10, ["DRUG"], ("Acme", "INDUSTRY"), None, ["Lung"],
              [(US, "Ohio")]),
        study("T5", "NOT_YET_RECRUITING", ["PHASE2"], "2025-12-31", None, 0, ["PROCEDURE"], ("Gov", "NIH"), None,
              None, None),
    ]
    return registry.load_pages(pages_df(spark, {"page_0001.json": page1, "page_0002.json": page2}))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_tables(plan):
    t = plan.tables
    trials = {r["nct_id"]: r for r in t.trials.collect()}
    assert sorted(trials) == ["T1", "T2", "T3", "T4", "T5"]
    assert trials["T1"]["phase"] == "PHASE3" and trials["T1"]["primary_intervention_type"] == "DRUG"
    assert trials["T1"]["overall_status"] == "COMPLETED"
    assert sorted(rows(t.sponsors)) == [(1, "Acme", "INDUSTRY"), (2, "Uni", None), (3, "Beta", "INDUSTRY"),
                                        (4, "Gov", "NIH")]
    assert sorted(rows(t.conditions)) == [(1, "Lung"), (2, "lung"), (3, "Breast")]
    assert t.trial_sponsors.count() == 8
    assert ("T2", 1, "COLLABORATOR") in rows(t.trial_sponsors)
    assert t.trial_conditions.count() == 5
    assert t.locations.count() == 5
    assert sorted(r["location_id"] for r in t.locations.collect()) == [1, 2, 3, 4, 5]


def test_audit_and_quarantine(plan):
    assert rows(plan.audit.orderBy("page_file")) == [("page_0001.json", 3, 1, 3), ("page_0002.json", 3, 0, 6)]
    assert [r["reason"] for r in plan.quarantine.collect()] == ["missing_id"]


def test_constraints_hold(plan):
    assert all(r["violations"] == 0 for r in check_constraints(plan.tables).collect())
    assert check_constraints(plan.tables).count() == 15


def test_reports(plan):
    t = plan.tables
    assert rows(reports.q1_1_kpis(t)) == [(4, 1, 2, 1, Decimal("76"))]
    assert rows(reports.q1_2_trials_over_time(t)) == [(2010, "PHASE3", 1), (2015, "PHASE2", 1), (2025, "PHASE2", 1)]
    assert rows(reports.q1_3_status_breakdown(t)) == [
        (s, 1, Decimal("25.0")) for s in ["COMPLETED", "NOT_YET_RECRUITING", "RECRUITING", "TERMINATED"]
    ]
    assert rows(reports.q2_1_class_completion_rates(t)) == [
        ("INDUSTRY", 2, 1, 1, Decimal("50.0")), ("NIH", 1, 0, 0, None)
    ]
    assert rows(reports.q2_2_top_20_sponsors(t)) == []
    assert rows(reports.sponsor_completion_rates(t, min_trials=1)) == [
        ("Acme", "INDUSTRY", 2, 1, 1, Decimal("50.0")),
        ("Beta", "INDUSTRY", 1, 1, 0, Decimal("100.0")),
        ("Gov", "NIH", 1, 0, 0, None),
        ("Uni", None, 1, 0, 0, None),
    ]
    assert rows(reports.q2_3_duration_by_class(t)) == [("INDUSTRY", 2, Decimal("365"), Decimal("1.0"))]
    assert rows(reports.q3_1_top_25_conditions(t)) == [("Lung", 2, 1, 1), ("Breast", 1, 1, 1), ("lung", 1, 0, 0)]
    assert rows(reports.q3_2_intervention_types(t)) == [
        (s, 1, Decimal("25.0")) for s in ["BIOLOGICAL", "DRUG", "PROCEDURE", "UNKNOWN"]
    ]
    assert rows(reports.q3_3_intervention_over_time(t)) == [
        (2010, 1, 0, 0, 0, 1), (2015, 0, 1, 0, 0, 1), (2025, 0, 0, 0, 1, 1)
    ]
    assert rows(reports.q4_1_trials_by_country(t)) == [("France", 1, 1), (US, 1, 2)]
    assert rows(reports.q4_2_trials_by_us_state(t)) == [("Ohio", 1, 2)]
    assert rows(reports.q4_3_geographic_reach_by_class(t)) == [("INDUSTRY", 2, 2, Decimal("1.00"))]
