"""Reference SQL (DuckDB dialect) stating what queries return, as a test of the
Spark plans.

``sql/registry_tables.sql`` restates the load over the raw ``registry_pages``
table as a chain of named CTEs (elements, validation, the six tables), and
``sql/feed_deliveries.sql`` the feed's delivery view over ``study_records``.  Each
other file in ``sql/`` is one query selecting from those CTEs, named after it.
"""

from __future__ import annotations

import re
from importlib import resources

# Queries answered by the load chain over registry_pages.
LOAD_QUERIES = [
    "validate_studies", "flatten_trials", "explode_sponsors", "explode_conditions", "explode_locations",
    "dedupe_trials", "build_sponsors", "build_conditions", "link_sponsors", "link_conditions", "build_locations",
    "assign_ids", "load_audit", "load_summary", "repeated_studies", "sponsor_class_conflicts",
    "sponsor_name_variants", "sponsor_trials_by_year", "country_completion_rates", "overdue_results",
    "competing_trials_by_site", "sponsor_merge_candidates",
]
# Queries answered by the feed chain over study_records.
FEED_QUERIES = ["dedupe_study_records", "late_deliveries", "status_transitions", "trial_version_history",
                "apply_study_updates", "completion_date_slips"]


def _date_sql(text: str) -> str:
    """DuckDB expression: a registry date string to a date, null unless well formed."""
    d = text

    def part(i: int) -> str:
        return f"lpad(coalesce(nullif(split_part({d}, '-', {i}), ''), '1'), 2, '0')"

    return (
        f"(CASE WHEN regexp_full_match({d}, '[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}})?)?') "
        f"AND substr({d}, 1, 4) <> '0000' "
        f"THEN CAST(try_strptime(split_part({d}, '-', 1) || '-' || {part(2)} || '-' || {part(3)}, '%Y-%m-%d') AS DATE) "
        f"END)"
    )


def _expand(sql: str) -> str:
    sql = re.sub(r"\{date_of\('([^']+)'\)\}", lambda m: _date_sql(f"json_extract_string(ps, '{m.group(1)}')"), sql)
    return re.sub(r"\{date_of_text\('([^']+)'\)\}", lambda m: _date_sql(m.group(1)), sql)


def _read(name: str) -> str:
    return resources.files("trialflow.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def load_chain() -> str:
    return _expand(_read("registry_tables"))


def feed_chain() -> str:
    return _expand(_read("feed_deliveries"))


def oracle_queries() -> dict[str, str]:
    """DuckDB SQL per query, over the source tables registered as views by name."""
    out = {}
    load, feed = load_chain(), feed_chain()
    for name in LOAD_QUERIES:
        out[name] = f"WITH {load}\n{_expand(_read(name))}"
    for name in FEED_QUERIES:
        out[name] = f"WITH {feed}\n{_expand(_read(name))}"
    out["stream_daily_update_counts"] = f"WITH {feed}\n{_read('stream_daily_update_counts')}"
    out["stream_study_updates"] = out["apply_study_updates"]
    current = _expand(_read("apply_study_updates"))
    out["current_status_breakdown"] = (
        f"WITH {feed}, current_trials AS ({current})\n{_read('current_status_breakdown')}"
    )
    return out
