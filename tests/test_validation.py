"""Dirty study input: each bad study is quarantined alone, with the first failing reason.

All studies and names are made up for the test, including the deliberately
broken values.
"""

import json

import pytest

from conftest import pages_df, study
from trialflow.operators.validate import validate_studies
from trialflow.sources.pages import parse_pages


def reasons(spark, elements):
    body = "[" + ",".join(e if isinstance(e, str) else json.dumps(e) for e in elements) + "]"
    df = validate_studies(parse_pages(pages_df(spark, {"page_0001.json": body})))
    return [r["reason"] for r in df.orderBy("study_pos").collect()]


def with_ps(nct_id="NCT1", **modules):
    return {"protocolSection": {"identificationModule": {"nctId": nct_id}, **modules}}


def test_reasons_in_order(spark):
    elements = [
        study("NCT1", "COMPLETED"),
        "null",
        '"a string"',
        "[1, 2]",
        {"protocolSection": None},
        with_ps(""),
        with_ps(" NCT2"),
        with_ps(123),
        with_ps(designModule={"enrollmentInfo": {"count": "about 120"}}),
        with_ps(designModule={"enrollmentInfo": {"count": 120.5}}),
        with_ps(designModule={"enrollmentInfo": {"count": 120.0}}),
        with_ps(designModule={"enrollmentInfo": {"count": 3000000000}}),
        with_ps(designModule={"phases": "PHASE2"}),
        with_ps(conditionsModule={"conditions": ["a", 1]}),
        with_ps(conditionsModule={"conditions": ["a", None, ""]}),
        with_ps(statusModule=None, designModule=None),
        with_ps(statusModule="RECRUITING"),
        with_ps(sponsorCollaboratorsModule={"leadSponsor": {"name": "x" * 501}}),
        with_ps(sponsorCollaboratorsModule={"leadSponsor": {"name": " " + "x" * 499 + ". "}}),
        with_ps(sponsorCollaboratorsModule={"collaborators": [{"name": "ok", "class": "c" * 51}]}),
        with_ps(sponsorCollaboratorsModule={"collaborators": [{"name": "...", "class": "c" * 51}]}),
        with_ps("N" * 21),
        with_ps(contactsLocationsModule={"locations": [{"country": "c" * 101}]}),
        with_ps(contactsLocationsModule={"locations": [{"city": 5}]}),
        with_ps(contactsLocationsModule={"locations": [None, {}]}),
        {**with_ps(), "hasResults": "yes"},
        {**with_ps(), "hasResults": None},
        with_ps(armsInterventionsModule={"interventions": [{"type": "T" * 51}]}),
        with_ps(conditionsModule={"conditions": ["c" * 501]}),
    ]
    assert reasons(spark, elements) == [
        None, "not_object", "not_object", "not_object", "missing_id", "missing_id", None, "missing_id",
        "bad_type", "bad_type", None, "bad_type", "bad_type", "bad_type", None, None, "bad_type",
        "too_long", None, "too_long", None, "too_long", "too_long", "bad_type", None, "bad_type", None,
        "too_long", "too_long",
    ]


def test_empty_page_gives_no_rows(spark):
    assert parse_pages(pages_df(spark, {"page_0001.json": "[]"})).count() == 0


def test_truncated_page_fails(spark):
    with pytest.raises(Exception):
        parse_pages(pages_df(spark, {"page_0001.json": '[{"protocolSection": {'})).count()


def test_non_array_page_fails(spark):
    with pytest.raises(Exception, match="not a JSON array"):
        parse_pages(pages_df(spark, {"page_0001.json": '{"studies": []}'})).count()


def test_has_results_absent_null_true(spark):
    body = json.dumps([study("A"), {**study("B"), "hasResults": None}, {**study("C"), "hasResults": True}])
    df = validate_studies(parse_pages(pages_df(spark, {"page_0001.json": body})))
    assert [r["has_results"] for r in df.orderBy("study_pos").collect()] == [False, None, True]


def test_text_that_looks_like_another_type(spark):
    def site(**values):
        return with_ps(contactsLocationsModule={"locations": [{"city": "Oslo"}, values]})

    texts = ["1", "-5", "true", "false", "null", "{}", "[]", "", "two", None]
    others = [1, -5, 0.5, True, False, {}, [], {"a": 1}]
    for field in (
        lambda x: site(facility=x), lambda x: with_ps(conditionsModule={"conditions": ["a", x]}),
        lambda x: with_ps(statusModule={"whyStopped": x}), lambda x: with_ps(sponsorCollaboratorsModule={"collaborators": [{"name": x}]}),
    ):
        assert reasons(spark, [field(x) for x in texts + others]) == [None] * len(texts) + ["bad_type"] * len(others)
