import pytest

from trialflow.operators.clusters import condition_cluster_report, condition_name_clusters
from trialflow.operators.normalize import RegistryTables
from trialflow.operators.quality import cascade_delete, check_constraints, withdrawn_trials


def test_names_of_one_disease_cluster_and_others_do_not(spark):
    groups = [
        ["Lung Cancer", "Cancer of the Lung", "Metastatic lung neoplasms"],
        ["Breast Cancer Stage II", "Breast Neoplasms"],
        ["Non-Small Cell Lung Cancer", "NSCLC", "Non Small Cell Lung Carcinoma (NSCLC)"],
        ["Small Cell Lung Cancer"], ["Squamous Cell Lung Cancer"], ["SCLC"],
        ["Acute Myeloid Leukemia", "acute myeloid leukaemia "], ["Acute Monocytic Leukemia"], ["AML"], ["..."], ["", "  "],
        ["Type I Diabetes"], ["Type II Diabetes"], ["Metastatic", "metastatic "], ["(ABC)", "(abc)"],
        ["Hypothyroidism"], ["Hyperthyroidism", "Hyperthyrodism", "Stage 2 hyperthyroidsm"], ["Hepatitis A"], ["Hepatitis B"],
        ["Glioblastoma", "Gliobalstoma"], ["Myeloma"], ["Melanoma"],
    ]
    rows = [(i, name, g) for i, (g, name) in enumerate((g, n) for g, names in enumerate(groups) for n in names)]
    got = condition_name_clusters(
        spark.createDataFrame(rows, "condition_id bigint, condition_name string, g int").drop("g")
    ).collect()
    first = {g: min(i for i, _, h in rows if h == g) for _, _, g in rows}
    assert {r.condition_id: r.cluster_id for r in got} == {i: first[g] for i, _, g in rows}


def test_report_counts_names_of_one_disease_together(spark):
    names = ["NSCLC", "Non-small Cell Lung Cancer", "nsclc ", "Small Cell Lung Cancer", "Melanoma"]
    links = [("A", 1), ("A", 2), ("B", 2), ("C", 3), ("C", 1), ("D", 4), ("E", 5), ("F", 5), ("G", 9)]
    trials = [("A", "PHASE3", "COMPLETED"), ("B", "PHASE2", "COMPLETED"), ("C", None, None), ("D", "PHASE3", "UNKNOWN"), ("E", "PHASE3", None)]
    tables = RegistryTables(
        trials=spark.createDataFrame([(*t, 2015) for t in trials] + [("F", "PHASE3", "COMPLETED", 2009)],
                                     "nct_id string, phase string, overall_status string, year int")
        .selectExpr("nct_id", "phase", "overall_status", "make_date(year, 1, 1) AS start_date"),
        conditions=spark.createDataFrame(list(enumerate(names, 1)), "condition_id bigint, condition_name string"),
        trial_conditions=spark.createDataFrame(links, "nct_id string, condition_id bigint"),
        sponsors=None, locations=None, trial_sponsors=None,
    )
    assert list(map(tuple, condition_cluster_report(tables).collect())) == [
        ("NSCLC", ["NSCLC", "Non-small Cell Lung Cancer", "nsclc "], 3, 1, 2), ("Melanoma", ["Melanoma"], 1, 1, 0),
        ("Small Cell Lung Cancer", ["Small Cell Lung Cancer"], 1, 1, 0),
    ]


def registry_tables(spark, **changed):
    """Two trials with a sponsor, a condition and a site; ``changed`` replaces the rows of a table."""
    rows = {
        "trials": [("T1", "WITHDRAWN"), ("T2", "COMPLETED")], "sponsors": [(1, "Acme")], "conditions": [(1, "Lung")],
        "locations": [(1, "T1"), (2, "T2")], "trial_sponsors": [("T1", 1, "LEAD"), ("T2", 1, "LEAD")],
        "trial_conditions": [("T1", 1), ("T2", 1)],
    } | changed
    columns = {
        "trials": "nct_id string, overall_status string", "sponsors": "sponsor_id bigint, sponsor_name string",
        "conditions": "condition_id bigint, condition_name string", "locations": "location_id bigint, nct_id string",
        "trial_sponsors": "nct_id string, sponsor_id bigint, lead_or_collaborator string",
        "trial_conditions": "nct_id string, condition_id bigint",
    }
    return RegistryTables(**{name: spark.createDataFrame(rows[name], columns[name]) for name in columns})


# Rows that break a table, and the violations that each rule then counts.
BROKEN = [
    ({}, {}),
    ({"trials": [("T1", "X"), ("T2", "X"), ("T2", "X"), (None, "X")]}, {"trials_pk": 2}),
    ({"sponsors": [(1, "Acme"), (1, "Beta"), (2, "Beta"), (3, None)]},
     {"sponsors_pk": 1, "sponsors_name_unique": 2, "sponsors_name_not_null": 1}),
    ({"conditions": [(1, "Lung"), (1, "Skin"), (2, "Skin"), (3, None)]},
     {"conditions_pk": 1, "conditions_name_unique": 2, "conditions_name_not_null": 1}),
    ({"locations": [(1, "T1"), (1, "T9"), (None, "T2")]}, {"locations_pk": 2, "locations_trial_ref": 1}),
    ({"trial_sponsors": [("T1", 1, "LEAD"), ("T1", 1, "LEAD"), ("T9", 1, "LEAD"), ("T2", 9, "LEAD")]},
     {"trial_sponsors_pk": 1, "trial_sponsors_trial_ref": 1, "trial_sponsors_sponsor_ref": 1}),
    ({"trial_conditions": [("T1", 1), ("T1", 1), ("T9", 1), ("T2", 9)]},
     {"trial_conditions_pk": 1, "trial_conditions_trial_ref": 1, "trial_conditions_condition_ref": 1}),
]


@pytest.mark.parametrize(("changed", "violations"), BROKEN)
def test_constraints_count_the_rows_that_break_them(spark, changed, violations):
    got = {r["rule"]: r["violations"] for r in check_constraints(registry_tables(spark, **changed)).collect()}
    assert len(got) == 15 and {rule: n for rule, n in got.items() if n} == violations


def test_deleting_a_trial_deletes_its_rows_only(spark):
    tables = registry_tables(spark)
    left = cascade_delete(tables, withdrawn_trials(tables.trials))
    assert [r[0] for r in left.trials.collect()] == ["T2"]
    assert [(r.location_id, r.nct_id) for r in left.locations.collect()] == [(2, "T2")]
    assert [tuple(r) for r in left.trial_sponsors.collect()] == [("T2", 1, "LEAD")]
    assert [tuple(r) for r in left.trial_conditions.collect()] == [("T2", 1)]
    assert left.sponsors.count() == 1 and left.conditions.count() == 1
