"""The cohort selection the registry search applies: a condition term and phases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TERM = "cancer"
DEFAULT_PHASES = ("PHASE2", "PHASE3")


def _strings(study: Column, path: str) -> Column:
    """The string elements of the array at ``path`` (non-strings and nulls left out)."""
    arr = F.coalesce(F.try_variant_get(study, path, "array<variant>"), F.array().cast("array<variant>"))
    kept = F.filter(arr, lambda e: F.coalesce(F.schema_of_variant(e) == "STRING", F.lit(False)))
    return F.transform(kept, lambda e: F.variant_get(e, "$", "string"))


def mentions_term(study: Column, term: str = DEFAULT_TERM) -> Column:
    """Some condition contains ``term``, both in lower case, no trimming."""
    needle = term.lower()
    conditions = _strings(study, "$.protocolSection.conditionsModule.conditions")
    return F.exists(conditions, lambda c: F.lower(c).contains(needle))


def has_phase(study: Column, phases=DEFAULT_PHASES) -> Column:
    """The raw phase list shares an element with ``phases`` (exact comparison)."""
    raw = _strings(study, "$.protocolSection.designModule.phases")
    return F.exists(raw, lambda p: p.isin(*phases))


def has_status(study: Column, statuses) -> Column:
    status = F.try_variant_get(study, "$.protocolSection.statusModule.overallStatus", "variant")
    return F.coalesce(
        (F.schema_of_variant(status) == "STRING") & F.variant_get(status, "$", "string").isin(*statuses), F.lit(False)
    )


def cohort_test(study: Column, term: str | None = DEFAULT_TERM, phases=DEFAULT_PHASES, statuses=None) -> Column:
    """All tests that a value is given for; without ``phases`` a study may have any phase or none."""
    cond = F.lit(True) if term is None else mentions_term(study, term)
    if phases:
        cond = cond & has_phase(study, phases)
    if statuses:
        cond = cond & has_status(study, statuses)
    return cond


def select_cohort(studies: DataFrame, term: str | None = DEFAULT_TERM, phases=DEFAULT_PHASES, statuses=None) -> DataFrame:
    """Studies (with a VARIANT ``study`` column) that pass the cohort test, unchanged."""
    return studies.filter(cohort_test(F.col("study"), term, phases, statuses))
