"""Causes of early ends, leftover page files and joins with dominant keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trialflow.operators import stop_reasons
from trialflow.operators.lookup import join_dimension

#: Reasons as sponsors word them, made up for the test, with their causes; none is among the examples.
REASONS = {
    "Enrolment was slower than expected": {"accrual"}, "Only 3 patients could be recruited in two years": {"accrual"},
    "Sponsor ended financial support": {"funding"}, "Grant money exhausted": {"funding"},
    "Two cases of severe liver toxicity": {"safety"}, "DSMB recommended stopping for safety": {"safety"},
    "No difference to placebo at interim analysis": {"efficacy"}, "Drug showed no efficacy": {"efficacy"},
    "Strategic business decision by the company": {"business"}, "Sponsor's decison": {"business"},
    "Dr. Smith left the university": {"staff or site"}, "Investigator has moved": {"staff or site"},
    "Manufacturer can no longer supply the drug": {"supply"}, "Study medication unavailable": {"supply"},
    "Not approved by ethics board": {"regulatory"}, "Placed on clinical hold by FDA": {"regulatory"},
    "Covid pandemic": {"pandemic"}, "Change of the standard of care": {"superseded"},
    "Slow recruitment and lack of funds": {"accrual", "funding"}, "Toxicities; no response to treatment": {"safety", "efficacy"},
}
KEYWORDS = {
    "accrual": "accrual", "funding": "funding", "safety": "safety", "efficacy": "efficacy", "business": "business",
    "staff or site": "site", "supply": "supply", "regulatory": "regulatory", "pandemic": "covid", "superseded": "replaced",
}


def test_reasons_beat_keywords(spark):
    found = {reason: set() for reason in REASONS}
    reasons = spark.createDataFrame([(r,) for r in REASONS], "why_stopped string")
    for row in stop_reasons.reason_causes(reasons, stop_reasons.fit_causes(spark)).collect():
        found[row.why_stopped].add(row.cause)
    right = sum(found[r] == causes for r, causes in REASONS.items())
    by_keyword = sum({c for c, word in KEYWORDS.items() if word in r.lower()} == causes for r, causes in REASONS.items())
    wrong = {r: found[r] for r in REASONS if found[r] != REASONS[r]}
    assert right >= 0.8 * len(REASONS) and right >= by_keyword + 6, wrong


def test_trials_per_cause(spark):
    rows = [("A", "TERMINATED", "Slow accrual"), ("B", "WITHDRAWN", " Slow accrual "), ("C", "SUSPENDED", "Slow accrual; grant expired"),
            ("D", "TERMINATED", None), ("E", "TERMINATED", ""), ("F", "COMPLETED", "Slow accrual"), ("G", "TERMINATED", "?!")]
    trials = spark.createDataFrame(rows, "nct_id string, overall_status string, why_stopped string")
    assert list(map(tuple, stop_reasons.stop_reason_categories(trials).collect())) == [
        ("accrual", 3, 2, "Slow accrual"), ("not stated", 2, 0, None), ("funding", 1, 1, "Slow accrual; grant expired"),
        ("unclear", 1, 1, "?!"),
    ]
    assert stop_reasons.stop_reason_categories(trials.limit(0)).count() == 0


@pytest.mark.parametrize("key_type", ["string", "bigint"])
def test_rows_of_a_dominant_key_are_joined_in_several_tasks(spark, key_type):
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 101 == 1, None).otherwise(F.col("id") % 97 + 1).cast(key_type)
    rows = spark.range(4000).select("id", key.alias("k")).repartition(8, "id")
    dimension = spark.range(60).select(F.col("id").cast(key_type).alias("k"), (F.col("id") * 7).alias("value"))
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        joined = join_dimension(rows, dimension, "k").select("id", "value", F.spark_partition_id().alias("part")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    expected = rows.join(dimension, "k").select("id", "value").collect()
    assert sorted((r.id, r.value) for r in joined) == sorted(map(tuple, expected))
    assert len({r.part for r in joined if r.value == 0}) >= 4
