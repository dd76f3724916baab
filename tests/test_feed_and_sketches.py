import math
import os

import pytest
from pyspark.sql import functions as F

from trialflow.operators import approx
from trialflow.plans import jobs


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_sketches_within_stated_error(spark, sf):
    t = jobs._tables(spark, sf)
    window = t.trials.filter(F.col("start_date") >= F.lit("2010-01-01").cast("date"))
    exact = {
        r["y"]: r["n"]
        for r in t.trial_conditions.join(window.select("nct_id", F.year("start_date").alias("y")), "nct_id")
        .groupBy("y").agg(F.count_distinct("condition_id").alias("n")).collect()
    }
    est = {r["start_year"]: r["distinct_conditions"] for r in approx.approx_distinct_conditions_by_year(t).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[y] - exact[y]) <= 0.05 * exact[y] for y in exact)

    values = {}
    for r in window.filter(F.col("enrollment_count").isNotNull()).select("phase", "enrollment_count").collect():
        values.setdefault(r["phase"], []).append(r["enrollment_count"])
    for r in approx.approx_enrollment_quantiles(t).collect():
        v = sorted(values[r["phase"]])
        n = len(v)
        assert r["n_trials"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)
