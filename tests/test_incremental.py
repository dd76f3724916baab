"""Pages added batch by batch, and a load that stops and resumes, equal one load."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import pages_df, study
from trialflow.plans import incremental as inc
from trialflow.plans import registry


def _pages(spark):
    # Made-up studies: repeats across pages, class conflicts, a bad study, sites.
    p1 = [study("A", "COMPLETED", ["PHASE3"], "2012", "2014", 10, ["DRUG"], ("Acme", "INDUSTRY"),
                [("Uni", None)], ["Lung", "lung"], [("France", None)]),
          study(None, "COMPLETED"),
          study("B", "TERMINATED", ["PHASE2"], "2013", None, 20, ["DRUG"], ("Acme", None), None, ["Skin"],
                [("United States", "Ohio")] * 2)]
    p2 = [study("A", "WITHDRAWN", ["PHASE1"], "2019", None, 5, ["DEVICE"], ("Beta", "OTHER"), [("Acme", "NIH")],
                ["Lung", "Breast"], [("Spain", None)]),
          study("C", "RECRUITING", None, "2021", None, 7, None, ("Uni", "OTHER"), None, ["Breast"], None)]
    p3 = [study("D", "COMPLETED", ["PHASE2"], "2011", "2012", 8, ["RADIATION"], ("Gov", "NIH"), None, ["Lung"],
                [("France", None)]),
          study("B", "COMPLETED", ["PHASE2"], "2013", None, 20, ["DRUG"], ("Beta", "INDUSTRY"), None, ["Skin"], None)]
    return pages_df(spark, {"page_0001.json": p1, "page_0002.json": p2, "page_0003.json": p3})


def _rows(df, columns=None):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=str)


def _assert_same(plan, expected):
    for (name, got), (_, wanted) in zip(plan.tables.items(), expected.tables.items(), strict=True):
        assert _rows(got, wanted.columns) == _rows(wanted), name
    assert _rows(plan.quarantine) == _rows(expected.quarantine)
    assert _rows(plan.audit) == _rows(expected.audit)


def test_batches_equal_one_load_also_when_one_is_repeated(spark, scratch):
    pages = _pages(spark)
    for batch, name in enumerate(["page_0001.json", "page_0002.json", "page_0003.json"]):
        for _ in range(1 + batch % 2):
            inc.add_pages(pages.filter(F.col("page_file") == name), scratch, batch)
    _assert_same(inc.registry_so_far(spark, scratch), registry.load_pages(pages))
