"""Approximate summaries with stated error bounds, computed by mergeable sketches.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
Greenwald-Khanna summary) are partial aggregates: each task builds a small sketch
and only sketches cross the network, so their cost does not depend on group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.operators.normalize import RegistryTables
from trialflow.plans.reports import SINCE, condition_trial_counts, window_trials

# Relative standard deviation of the distinct-count sketch (1 %, so the stated
# 5 % bound is five standard errors).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10000


def approx_distinct_conditions_by_year(t: RegistryTables, since: str = SINCE) -> DataFrame:
    """Estimated distinct condition ids linked to the trials starting each year."""
    trials = window_trials(t.trials, since).select("nct_id", F.year("start_date").cast("int").alias("start_year"))
    return (
        t.trial_conditions.join(trials, "nct_id")
        .groupBy("start_year")
        .agg(F.approx_count_distinct("condition_id", DISTINCT_RSD).cast("double").alias("distinct_conditions"))
        .orderBy("start_year")
    )


def approx_enrollment_quantiles(t: RegistryTables, since: str = SINCE) -> DataFrame:
    """Median and 90th-percentile enrollment per phase, within 0.01 % rank error."""
    return (
        window_trials(t.trials, since)
        .filter(F.col("enrollment_count").isNotNull())
        .groupBy("phase")
        .agg(
            F.count(F.lit(1)).alias("n_trials"),
            F.percentile_approx("enrollment_count", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
        )
        .select(
            "phase",
            "n_trials",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
        .orderBy(F.asc_nulls_last("phase"))
    )


def approx_top_conditions(t: RegistryTables, top: int = 25, since: str = SINCE) -> DataFrame:
    """The ``top`` condition strings by window trials.

    Links are unique per (trial, condition), so a per-condition row count is the
    distinct trial count; it is aggregated partially per task, so only one
    (condition, count) pair per task and condition is shuffled.  That count is
    exact, which is within any stated error.
    """
    return (
        condition_trial_counts(t, since)
        .join(t.conditions, "condition_id")
        .select("condition_name", F.col("trial_count").cast("double").alias("trial_count"))
        .orderBy(F.desc("trial_count"), F.asc("condition_name"))
        .limit(top)
    )
