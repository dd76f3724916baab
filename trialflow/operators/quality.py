"""Data-quality views of a load: per-page audit, grand totals, constraint checks and
cascading removal of trials."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.operators.normalize import RegistryTables


def load_audit(page_files: DataFrame, validated: DataFrame) -> DataFrame:
    """Loaded and skipped studies per page file, with the running loaded total.

    ``page_files`` lists every page (``page_file``), so pages holding an empty array
    still get a row.  The running total is a prefix sum over the per-page counts,
    one row per page, ordered by file name (``running_totals``).
    """
    from trialflow.operators.ids import running_totals

    per_page = validated.groupBy("page_file").agg(
        F.count_if(F.col("valid")).alias("loaded"), F.count_if(~F.col("valid")).alias("skipped")
    )
    counts = (
        page_files.select("page_file")
        .distinct()
        .join(per_page, "page_file", "left")
        .select(
            "page_file",
            F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
            F.coalesce("skipped", F.lit(0)).cast("bigint").alias("skipped"),
        )
    )
    return running_totals(counts, "page_file", "loaded", "_before").select(
        "page_file", "loaded", "skipped", (F.col("_before") + F.col("loaded")).cast("bigint").alias("running_loaded")
    )


def one_row(**scalars: DataFrame) -> DataFrame:
    """Combine single-value DataFrames (column ``value``) into one row of named columns.

    The values are unioned as ``(name, value)`` pairs and folded by a global
    aggregate, which yields exactly one row even when some inputs are empty.
    """
    pairs = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("name"), F.col("value").cast("bigint").alias("value")) for name, df in scalars.items()],
    )
    return pairs.agg(
        *[F.coalesce(F.sum(F.when(F.col("name") == name, F.col("value"))), F.lit(0)).cast("bigint").alias(name)
          for name in scalars]
    )


def load_summary(audit: DataFrame, sponsors: DataFrame, conditions: DataFrame) -> DataFrame:
    """Grand totals: studies loaded and skipped, distinct sponsors and conditions."""
    return one_row(
        total_loaded=audit.agg(F.sum("loaded").alias("value")),
        total_skipped=audit.agg(F.sum("skipped").alias("value")),
        unique_sponsors=sponsors.agg(F.count(F.lit(1)).alias("value")),
        unique_conditions=conditions.agg(F.count(F.lit(1)).alias("value")),
    )


def _key_violations(rule: str, df: DataFrame, keys: list[str]) -> DataFrame:
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    nulls = df.filter(any_null).agg(F.count(F.lit(1)).alias("v"))
    repeats = (
        df.filter(~any_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .agg(F.sum(F.col("n") - 1).alias("v"))
    )
    return _as_rule(rule, nulls.unionByName(repeats))


def _not_null(rule: str, df: DataFrame, col: str) -> DataFrame:
    return _as_rule(rule, df.filter(F.col(col).isNull()).agg(F.count(F.lit(1)).alias("v")))


def _reference(rule: str, child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    orphans = child.select(key).filter(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")
    return _as_rule(rule, orphans.agg(F.count(F.lit(1)).alias("v")))


def _as_rule(rule: str, counts: DataFrame) -> DataFrame:
    return counts.agg(F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(rule).alias("rule"), "violations"
    )


def check_constraints(t: RegistryTables) -> DataFrame:
    """One row per key, uniqueness, not-null and reference rule with its violation count."""
    rules = [
        _key_violations("trials_pk", t.trials, ["nct_id"]),
        _key_violations("sponsors_pk", t.sponsors, ["sponsor_id"]),
        _key_violations("sponsors_name_unique", t.sponsors, ["sponsor_name"]),
        _not_null("sponsors_name_not_null", t.sponsors, "sponsor_name"),
        _key_violations("conditions_pk", t.conditions, ["condition_id"]),
        _key_violations("conditions_name_unique", t.conditions, ["condition_name"]),
        _not_null("conditions_name_not_null", t.conditions, "condition_name"),
        _key_violations("locations_pk", t.locations, ["location_id"]),
        _reference("locations_trial_ref", t.locations, t.trials, "nct_id"),
        _key_violations("trial_sponsors_pk", t.trial_sponsors, ["nct_id", "sponsor_id", "lead_or_collaborator"]),
        _reference("trial_sponsors_trial_ref", t.trial_sponsors, t.trials, "nct_id"),
        _reference("trial_sponsors_sponsor_ref", t.trial_sponsors, t.sponsors, "sponsor_id"),
        _key_violations("trial_conditions_pk", t.trial_conditions, ["nct_id", "condition_id"]),
        _reference("trial_conditions_trial_ref", t.trial_conditions, t.trials, "nct_id"),
        _reference("trial_conditions_condition_ref", t.trial_conditions, t.conditions, "condition_id"),
    ]
    return reduce(DataFrame.unionByName, rules)


def withdrawn_trials(trials: DataFrame) -> DataFrame:
    """The default removal set: trials whose overall status is ``WITHDRAWN``."""
    return trials.filter(F.col("overall_status") == "WITHDRAWN").select("nct_id")


def cascade_delete(t: RegistryTables, removed: DataFrame) -> RegistryTables:
    """Remove the trials in ``removed`` (column ``nct_id``) and every dependent row.

    Sponsors and conditions stay even when no link remains, and kept ids do not
    change.  Each child is an anti join on ``nct_id``.
    """
    gone = removed.select("nct_id").distinct()
    return t.replace(
        trials=t.trials.join(gone, "nct_id", "left_anti"),
        locations=t.locations.join(gone, "nct_id", "left_anti"),
        trial_sponsors=t.trial_sponsors.join(gone, "nct_id", "left_anti"),
        trial_conditions=t.trial_conditions.join(gone, "nct_id", "left_anti"),
    )


def table_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """``(table_name, row_count)`` for each named table, in the given order."""
    return reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
         for n, df in tables],
    )
