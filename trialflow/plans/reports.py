"""The twelve dashboard reports, and further listings over the same tables.

Every report reads the registry tables, applies the start-date window and returns a
sorted DataFrame whose column names and types are the CSV layout.  Ratios are
rounded half away from zero from the exact integer ratio (``rounded_ratio``).
Sort ties are broken by the group key ascending with nulls last, so output is
deterministic.

Plan notes: filters on ``trials`` run before any join, so they reach the Parquet
scan; sponsor-level counts are aggregated per ``sponsor_id`` before the join to
``sponsors``, and where links themselves are joined, dominant sponsors are joined apart.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialflow.functions.scalars import rounded_ratio
from trialflow.operators.lookup import join_dimension
from trialflow.operators.normalize import RegistryTables

SINCE = "2010-01-01"
UNTIL = "2026-01-01"
ACTIVE_STATUSES = ["RECRUITING", "ACTIVE_NOT_RECRUITING", "NOT_YET_RECRUITING"]
UNITED_STATES = "United States"


def _d(value: str | date) -> F.Column:
    return F.lit(value if isinstance(value, date) else date.fromisoformat(value))


def window_trials(trials: DataFrame, since: str = SINCE, until: str | None = None) -> DataFrame:
    """Trials starting on or after ``since`` (and before ``until`` when given)."""
    cond = F.col("start_date") >= _d(since)
    if until is not None:
        cond = cond & (F.col("start_date") < _d(until))
    return trials.filter(cond)


def _lead_links(t: RegistryTables) -> DataFrame:
    return t.trial_sponsors.filter(F.col("lead_or_collaborator") == "LEAD").select("nct_id", "sponsor_id")


def _share(counts: DataFrame, count_col: str = "trial_count") -> F.Column:
    total = F.sum(count_col).over(Window.partitionBy())
    return rounded_ratio(F.col(count_col) * 100, total, 1, 4).alias("percentage")


def q1_1_kpis(t: RegistryTables, since: str = SINCE) -> DataFrame:
    """Headline counts of window trials by outcome and their mean enrollment."""
    enrolled = F.when(F.col("enrollment_count").between(1, 10000), F.col("enrollment_count"))
    status = F.col("overall_status")
    return window_trials(t.trials, since).agg(
        F.count(F.lit(1)).alias("total_trials"),
        F.count_if(status == "COMPLETED").alias("completed_trials"),
        F.count_if(status.isin(*ACTIVE_STATUSES)).alias("active_trials"),
        F.count_if(status == "TERMINATED").alias("terminated_trials"),
        rounded_ratio(F.sum(enrolled), F.count(enrolled), 0, 5).alias("avg_enrollment"),
    )


def q1_2_trials_over_time(t: RegistryTables, since: str = SINCE, until: str = UNTIL) -> DataFrame:
    """Yearly trial starts by phase; a null phase is its own group."""
    return (
        window_trials(t.trials, since, until)
        .groupBy(F.year("start_date").cast("int").alias("start_year"), "phase")
        .agg(F.count(F.lit(1)).alias("trial_count"))
        .orderBy(F.asc("start_year"), F.asc_nulls_last("phase"))
    )


def q1_3_status_breakdown(t: RegistryTables, since: str = SINCE) -> DataFrame:
    """Share of window trials in each overall status."""
    counts = window_trials(t.trials, since).groupBy("overall_status").agg(F.count(F.lit(1)).alias("trial_count"))
    return counts.select("overall_status", "trial_count", _share(counts)).orderBy(
        F.desc("trial_count"), F.asc_nulls_last("overall_status")
    )


def _completion(total: str, completed: str, terminated: str) -> F.Column:
    return rounded_ratio(F.col(completed) * 100, F.col(completed) + F.col(terminated), 1, 4).alias(
        "completion_rate_pct"
    )


def q2_1_class_completion_rates(t: RegistryTables, since: str = SINCE) -> DataFrame:
    """Distinct lead trials per sponsor class, with completed, terminated and the rate."""
    trials = window_trials(t.trials, since).select("nct_id", "overall_status")
    classed = t.sponsors.filter(F.col("sponsor_class").isNotNull()).select("sponsor_id", "sponsor_class")
    per_class = (
        join_dimension(_lead_links(t).join(trials, "nct_id"), classed, "sponsor_id")
        .select("sponsor_class", "nct_id", "overall_status")
        .distinct()
        .groupBy("sponsor_class")
        .agg(
            F.count(F.lit(1)).alias("total_trials"),
            F.count_if(F.col("overall_status") == "COMPLETED").alias("completed_trials"),
            F.count_if(F.col("overall_status") == "TERMINATED").alias("terminated_trials"),
        )
    )
    return per_class.select(
        "sponsor_class",
        "total_trials",
        "completed_trials",
        "terminated_trials",
        _completion("total_trials", "completed_trials", "terminated_trials"),
    ).orderBy(F.desc("total_trials"), F.asc("sponsor_class"))


def sponsor_completion_rates(t: RegistryTables, min_trials: int = 1, since: str = SINCE) -> DataFrame:
    """Lead-sponsor trial volume and completion rate, for sponsors with enough trials.

    Lead links are unique per (trial, sponsor), so counting rows per ``sponsor_id``
    counts distinct trials.  The counts are reduced per sponsor before the join to
    the sponsor names.
    """
    trials = window_trials(t.trials, since).select("nct_id", "overall_status")
    per_sponsor = (
        _lead_links(t)
        .join(trials, "nct_id")
        .groupBy("sponsor_id")
        .agg(
            F.count(F.lit(1)).alias("total_trials"),
            F.count_if(F.col("overall_status") == "COMPLETED").alias("completed_trials"),
            F.count_if(F.col("overall_status") == "TERMINATED").alias("terminated_trials"),
        )
        .filter(F.col("total_trials") >= min_trials)
    )
    return (
        per_sponsor.join(t.sponsors, "sponsor_id")
        .select(
            "sponsor_name",
            "sponsor_class",
            "total_trials",
            "completed_trials",
            "terminated_trials",
            _completion("total_trials", "completed_trials", "terminated_trials"),
        )
        .orderBy(F.desc("total_trials"), F.asc("sponsor_name"))
    )


def q2_2_top_20_sponsors(t: RegistryTables, min_trials: int = 20, top: int = 20, since: str = SINCE) -> DataFrame:
    """The ``top`` lead sponsors by window trials, each with at least ``min_trials``."""
    return sponsor_completion_rates(t, min_trials, since).limit(top)


def q2_3_duration_by_class(t: RegistryTables, since: str = SINCE) -> DataFrame:
    """Mean duration of completed trials per lead class, over joined lead rows."""
    done = window_trials(t.trials, since).filter(
        (F.col("overall_status") == "COMPLETED")
        & F.col("completion_date").isNotNull()
        & (F.col("completion_date") > F.col("start_date"))
    )
    per_sponsor = (
        _lead_links(t)
        .join(done.select("nct_id", F.datediff("completion_date", "start_date").alias("days")), "nct_id")
        .groupBy("sponsor_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("days").alias("days"))
    )
    per_class = (
        per_sponsor.join(t.sponsors.filter(F.col("sponsor_class").isNotNull()), "sponsor_id")
        .groupBy("sponsor_class")
        .agg(F.sum("n").alias("completed_trial_count"), F.sum("days").alias("days"))
    )
    return per_class.select(
        "sponsor_class",
        F.col("completed_trial_count").cast("bigint").alias("completed_trial_count"),
        rounded_ratio(F.col("days"), F.col("completed_trial_count"), 0, 10).alias("avg_duration_days"),
        rounded_ratio(F.col("days"), F.col("completed_trial_count") * 365, 1, 8).alias("avg_duration_years"),
    ).orderBy(F.desc("completed_trial_count"), F.asc("sponsor_class"))


def condition_trial_counts(t: RegistryTables, since: str = SINCE) -> DataFrame:
    """Per condition id: distinct window trials, phase-3 ones and completed ones."""
    trials = window_trials(t.trials, since).select("nct_id", "phase", "overall_status")
    return (
        t.trial_conditions.join(trials, "nct_id")
        .groupBy("condition_id")
        .agg(
            F.count(F.lit(1)).alias("trial_count"),
            F.count_if(F.col("phase") == "PHASE3").alias("phase3_count"),
            F.count_if(F.col("overall_status") == "COMPLETED").alias("completed_count"),
        )
    )


def q3_1_top_25_conditions(t: RegistryTables, top: int = 25, since: str = SINCE) -> DataFrame:
    """The ``top`` condition strings by distinct window trials."""
    return (
        condition_trial_counts(t, since)
        .join(t.conditions, "condition_id")
        .select("condition_name", "trial_count", "phase3_count", "completed_count")
        .orderBy(F.desc("trial_count"), F.asc("condition_name"))
        .limit(top)
    )


def q3_2_intervention_types(t: RegistryTables, since: str = SINCE) -> DataFrame:
    """Share of window trials by first-intervention type; null shows as ``UNKNOWN``."""
    counts = (
        window_trials(t.trials, since)
        .groupBy("primary_intervention_type")
        .agg(F.count(F.lit(1)).alias("trial_count"))
    )
    return (
        counts.select(
            F.coalesce("primary_intervention_type", F.lit("UNKNOWN")).alias("intervention_type"),
            "trial_count",
            _share(counts),
            F.col("primary_intervention_type").isNull().alias("_null_group"),
        )
        .orderBy(F.desc("trial_count"), F.asc("intervention_type"), F.asc("_null_group"))
        .drop("_null_group")
    )


def q3_3_intervention_over_time(t: RegistryTables, since: str = SINCE, until: str = UNTIL) -> DataFrame:
    """Yearly trial starts by first-intervention type, with the yearly total."""
    kind = F.col("primary_intervention_type")
    return (
        window_trials(t.trials, since, until)
        .groupBy(F.year("start_date").cast("int").alias("start_year"))
        .agg(
            F.count_if(kind == "DRUG").alias("drug_trials"),
            F.count_if(kind == "BIOLOGICAL").alias("biological_trials"),
            F.count_if(kind == "RADIATION").alias("radiation_trials"),
            F.count_if(kind == "PROCEDURE").alias("procedure_trials"),
            F.count(F.lit(1)).alias("total_trials"),
        )
        .orderBy("start_year")
    )


def _window_sites(t: RegistryTables, since: str) -> DataFrame:
    return t.locations.join(window_trials(t.trials, since).select("nct_id"), "nct_id", "left_semi")


def q4_1_trials_by_country(t: RegistryTables, since: str = SINCE) -> DataFrame:
    """Distinct window trials and site rows per known site country."""
    return (
        _window_sites(t, since)
        .filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count_distinct("nct_id").alias("trial_count"), F.count(F.lit(1)).alias("site_count"))
        .orderBy(F.desc("trial_count"), F.asc("country"))
    )


def q4_2_trials_by_us_state(t: RegistryTables, since: str = SINCE) -> DataFrame:
    """Distinct window trials and site rows per known state of United States sites."""
    return (
        _window_sites(t, since)
        .filter((F.col("country") == UNITED_STATES) & F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count_distinct("nct_id").alias("trial_count"), F.count(F.lit(1)).alias("site_count"))
        .orderBy(F.desc("trial_count"), F.asc("state"))
    )


def q4_3_geographic_reach_by_class(t: RegistryTables, since: str = SINCE) -> DataFrame:
    """Countries reached per lead class and mean distinct countries per trial with sites.

    Sites are first reduced to distinct ``(nct_id, country)`` pairs (null country
    kept, so a trial whose sites lack a country still counts in the denominator),
    then joined to the distinct ``(nct_id, sponsor_class)`` lead pairs.
    """
    pairs = _window_sites(t, since).select("nct_id", "country").distinct()
    classes = (
        join_dimension(_lead_links(t), t.sponsors.filter(F.col("sponsor_class").isNotNull()), "sponsor_id")
        .select("nct_id", "sponsor_class")
        .distinct()
    )
    reach = pairs.join(classes, "nct_id")
    per_trial = reach.groupBy("sponsor_class", "nct_id").agg(F.count("country").alias("countries"))
    trials = per_trial.groupBy("sponsor_class").agg(
        F.count(F.lit(1)).alias("trials_with_locations"), F.sum("countries").alias("pairs")
    )
    countries = (
        reach.filter(F.col("country").isNotNull())
        .select("sponsor_class", "country")
        .distinct()
        .groupBy("sponsor_class")
        .agg(F.count(F.lit(1)).alias("countries_reached"))
    )
    return (
        trials.join(countries, "sponsor_class", "left")
        .select(
            "sponsor_class",
            F.coalesce("countries_reached", F.lit(0)).cast("bigint").alias("countries_reached"),
            "trials_with_locations",
            rounded_ratio(F.col("pairs"), F.col("trials_with_locations"), 2, 8).alias("avg_countries_per_trial"),
        )
        .orderBy(F.desc("trials_with_locations"), F.asc("sponsor_class"))
    )


def country_completion_rates(t: RegistryTables, since: str = SINCE) -> DataFrame:
    """Distinct window trials per site country, with completed, terminated and the rate.

    Several sites in one country count their trial once.  An empty country is a group of its own.
    """
    trials = window_trials(t.trials, since).select("nct_id", "overall_status")
    per_country = (
        t.locations.where("country is not null").select("nct_id", "country").distinct().join(trials, "nct_id")
        .groupBy("country").agg(
            F.count(F.lit(1)).alias("total_trials"),
            F.count_if(F.col("overall_status") == "COMPLETED").alias("completed_trials"),
            F.count_if(F.col("overall_status") == "TERMINATED").alias("terminated_trials"),
        )
    )
    return per_country.select("*", _completion("total_trials", "completed_trials", "terminated_trials")).orderBy(
        F.desc("total_trials"), "country"
    )


def overdue_results(t: RegistryTables, as_of: date | None, grace_days: int = 365, since: str = SINCE) -> DataFrame:
    """Finished window trials without posted results more than ``grace_days`` after primary completion.

    ``lead_sponsors`` are the sponsors to ask, in byte order; the array is empty when a trial has
    none.  Trials without a primary completion date are never overdue; without ``as_of`` none is.
    """
    late = F.datediff(F.lit(as_of).cast("date"), "primary_completion_date") - grace_days
    overdue = window_trials(t.trials, since).where(
        F.col("overall_status").isin("COMPLETED", "TERMINATED") & ~F.coalesce("has_results", F.lit(False)) & (late > 0)
    ).select("nct_id", "primary_completion_date", late.alias("days_overdue"))
    links = _lead_links(t).join(overdue.select("nct_id"), "nct_id", "left_semi")
    leads = join_dimension(links, t.sponsors.select("sponsor_id", "sponsor_name"), "sponsor_id").groupBy("nct_id").agg(
        F.array_sort(F.collect_set("sponsor_name")).alias("lead_sponsors")
    )
    return overdue.join(leads, "nct_id", "left").withColumn(
        "lead_sponsors", F.coalesce("lead_sponsors", F.array().cast("array<string>"))
    ).orderBy(F.desc("days_overdue"), "nct_id")


SITE_COLUMNS = ["facility_name", "city", "state", "country"]


def competing_trials_by_site(t: RegistryTables) -> DataFrame:
    """Sites at which two or more trials recruit patients with the same condition, and those trials.

    A trial recruits at a site when both its own status and that of the site say so.  Sites are
    compared by all four columns, nulls being equal; those without a facility name are left out.
    """
    recruiting = t.trials.where(F.col("overall_status") == "RECRUITING").select("nct_id")
    sites = t.locations.where((F.col("status") == "RECRUITING") & F.col("facility_name").isNotNull())
    open_sites = sites.select("nct_id", *SITE_COLUMNS).distinct().join(recruiting, "nct_id", "left_semi")
    competing = (
        open_sites.join(t.trial_conditions, "nct_id").groupBy(*SITE_COLUMNS, "condition_id")
        .agg(F.array_sort(F.collect_list("nct_id")).alias("nct_ids")).where(F.size("nct_ids") >= 2)
    )
    return join_dimension(competing, t.conditions, "condition_id").select(
        *SITE_COLUMNS, "condition_name", F.size("nct_ids").cast("bigint").alias("trial_count"), "nct_ids"
    )


def sponsor_trials_by_year(t: RegistryTables, since: str = SINCE, until: str = UNTIL) -> DataFrame:
    """Lead-sponsor trial starts per year, for sponsor trend lines.

    Lead links are unique per (trial, sponsor), so rows per (sponsor, year) count
    distinct trials; they are reduced per ``sponsor_id`` before the join to names.
    """
    trials = window_trials(t.trials, since, until).select(
        "nct_id", F.year("start_date").cast("int").alias("start_year")
    )
    per_sponsor = (
        _lead_links(t).join(trials, "nct_id").groupBy("sponsor_id", "start_year")
        .agg(F.count(F.lit(1)).alias("trial_count"))
    )
    return (
        per_sponsor.join(t.sponsors, "sponsor_id")
        .select("sponsor_name", "sponsor_class", "start_year", "trial_count")
        .orderBy("sponsor_name", "start_year")
    )


# The dashboard reports under their fixed names (also the CSV file stems).
REPORTS = {
    "q1_1_kpis": q1_1_kpis,
    "q1_2_trials_over_time": q1_2_trials_over_time,
    "q1_3_status_breakdown": q1_3_status_breakdown,
    "q2_1_class_completion_rates": q2_1_class_completion_rates,
    "q2_2_top_20_sponsors": q2_2_top_20_sponsors,
    "q2_3_duration_by_class": q2_3_duration_by_class,
    "q3_1_top_25_conditions": q3_1_top_25_conditions,
    "q3_2_intervention_types": q3_2_intervention_types,
    "q3_3_intervention_over_time": q3_3_intervention_over_time,
    "q4_1_trials_by_country": q4_1_trials_by_country,
    "q4_2_trials_by_us_state": q4_2_trials_by_us_state,
    "q4_3_geographic_reach_by_class": q4_3_geographic_reach_by_class,
}
