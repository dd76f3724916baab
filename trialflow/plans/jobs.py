"""Runnable jobs: each takes a session and the folder holding the source tables.

The source folder holds one Parquet table per input: ``registry_pages`` (landed
page files), ``api_responses`` (raw search responses) and ``study_records`` (the
typed study change feed).  Jobs that write output do so under a fresh folder in
the session's checkpoint directory and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialflow.functions.scalars import clean_sponsor_name, highest_phase, parse_partial_date
from trialflow.operators import extract, ids, normalize, quality, validate
from trialflow.plans import registry, reports
from trialflow.session import job_dir
from trialflow.sources import csv as csv_sink
from trialflow.sources import tables as table_store


def source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table of ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return source(spark, source_dir, "registry_pages").select("page_file", "body")


def _validated(spark, source_dir):
    """Parsed and validated studies, staged once as Parquet under the checkpoint folder.

    Staging cuts the lineage: every table derived below re-reads compact typed
    Parquet instead of re-parsing the JSON pages, and a lost executor recomputes
    from the staged files.
    """
    path = job_dir(spark, "validated_studies")
    registry.stage_validated(pages(spark, source_dir), path)
    return spark.read.parquet(path)


def _valid(spark, source_dir):
    return validate.valid_studies(_validated(spark, source_dir))


def _plan(spark, source_dir) -> registry.LoadPlan:
    return registry.plan_from_validated(pages(spark, source_dir).select("page_file"), _validated(spark, source_dir))


def _tables(spark, source_dir) -> normalize.RegistryTables:
    return _plan(spark, source_dir).tables


# ----------------------------------------------------------------- load steps
def validate_studies(spark, source_dir):
    return _validated(spark, source_dir).select("page_file", "study_pos", "nct_id", "valid", "reason")


def require_id(spark, source_dir):
    from trialflow.sources.pages import parse_pages

    return validate.require_id(parse_pages(pages(spark, source_dir))).select("page_file", "study_pos", "nct_id")


def flatten_trials(spark, source_dir):
    return extract.flatten_trials(_valid(spark, source_dir))


def explode_sponsors(spark, source_dir):
    return extract.explode_sponsors(_valid(spark, source_dir))


def explode_conditions(spark, source_dir):
    return extract.explode_conditions(_valid(spark, source_dir))


def explode_locations(spark, source_dir):
    return extract.explode_locations(_valid(spark, source_dir))


def profile_studies(spark, source_dir):
    return extract.profile_studies(_valid(spark, source_dir))


def dedupe_trials(spark, source_dir):
    return normalize.dedupe_trials(extract.flatten_trials(_valid(spark, source_dir)))


def build_sponsors(spark, source_dir):
    return normalize.build_sponsors(extract.explode_sponsors(_valid(spark, source_dir)))


def build_conditions(spark, source_dir):
    return normalize.build_conditions(extract.explode_conditions(_valid(spark, source_dir)))


def link_sponsors(spark, source_dir):
    mentions = extract.explode_sponsors(_valid(spark, source_dir))
    return normalize.link_sponsors(mentions, normalize.build_sponsors(mentions))


def link_conditions(spark, source_dir):
    conditions = extract.explode_conditions(_valid(spark, source_dir))
    return normalize.link_conditions(conditions, normalize.build_conditions(conditions))


def build_locations(spark, source_dir):
    return normalize.build_locations(extract.explode_locations(_valid(spark, source_dir)))


def assign_ids(spark, source_dir):
    mentions = extract.explode_sponsors(_valid(spark, source_dir))
    return ids.assign_ids(mentions, ["page_file", "study_pos", "mention_pos"]).select(
        "page_file", "study_pos", "mention_pos", "row_id"
    )


def load_audit(spark, source_dir):
    return _plan(spark, source_dir).audit


def load_summary(spark, source_dir):
    plan = _plan(spark, source_dir)
    return quality.load_summary(plan.audit, plan.tables.sponsors, plan.tables.conditions)


def check_constraints(spark, source_dir):
    return quality.check_constraints(_tables(spark, source_dir))


def load_registry(spark, source_dir):
    """Load every landed page into a fresh folder; one row per written table."""
    return registry.run_load(spark, pages(spark, source_dir), job_dir(spark, "load_registry"))


def cascade_delete(spark, source_dir):
    """Remove withdrawn trials and their dependants, store the six tables, count them."""
    t = _tables(spark, source_dir)
    kept = quality.cascade_delete(t, quality.withdrawn_trials(t.trials))
    dest = job_dir(spark, "cascade_delete")
    table_store.write_tables(kept, dest)
    return table_store.stored_table_summary(spark, dest).select("table_name", "row_count")


# ------------------------------------------------------------------- scalars
def _study_strings(spark, source_dir, paths):
    from trialflow.sources.pages import parse_pages

    studies = parse_pages(pages(spark, source_dir))
    values = F.array(*[F.try_variant_get("study", p, "variant") for p in paths])
    kept = F.filter(values, lambda x: F.schema_of_variant(x) == "STRING")
    return studies.select(F.explode(F.transform(kept, lambda x: F.variant_get(x, "$", "string"))).alias("text"))


def parse_partial_dates(spark, source_dir):
    paths = [
        "$.protocolSection.statusModule.startDateStruct.date",
        "$.protocolSection.statusModule.completionDateStruct.date",
        "$.protocolSection.statusModule.primaryCompletionDateStruct.date",
    ]
    return (
        _study_strings(spark, source_dir, paths)
        .distinct()
        .select(F.col("text").alias("date_text"), parse_partial_date(F.col("text")).alias("parsed"))
    )


def clean_sponsor_names(spark, source_dir):
    from trialflow.sources.pages import parse_pages

    studies = parse_pages(pages(spark, source_dir))
    sc = "$.protocolSection.sponsorCollaboratorsModule"
    lead = F.array(F.try_variant_get("study", f"{sc}.leadSponsor.name", "variant"))
    collaborators = F.transform(
        F.coalesce(F.try_variant_get("study", f"{sc}.collaborators", "array<variant>"), F.array().cast("array<variant>")),
        lambda c: F.try_variant_get(c, "$.name", "variant"),
    )
    names = F.filter(F.concat(lead, collaborators), lambda x: F.schema_of_variant(x) == "STRING")
    return (
        studies.select(F.explode(F.transform(names, lambda x: F.variant_get(x, "$", "string"))).alias("raw_name"))
        .distinct()
        .select("raw_name", clean_sponsor_name(F.col("raw_name")).alias("clean_name"))
    )


def highest_phase_job(spark, source_dir):
    valid = _valid(spark, source_dir)
    return (
        valid.select(F.col("protocol")["designModule"]["phases"].alias("phases"))
        .distinct()
        .select("phases", highest_phase(F.col("phases")).alias("phase"))
    )


# ------------------------------------------------------------------- reports
def _report(name):
    def run(spark, source_dir):
        return reports.REPORTS[name](_tables(spark, source_dir))

    run.__name__ = name
    run.__doc__ = reports.REPORTS[name].__doc__
    return run


q1_1_kpis = _report("q1_1_kpis")
q1_2_trials_over_time = _report("q1_2_trials_over_time")
q1_3_status_breakdown = _report("q1_3_status_breakdown")
q2_1_class_completion_rates = _report("q2_1_class_completion_rates")
q2_2_top_20_sponsors = _report("q2_2_top_20_sponsors")
q2_3_duration_by_class = _report("q2_3_duration_by_class")
q3_1_top_25_conditions = _report("q3_1_top_25_conditions")
q3_2_intervention_types = _report("q3_2_intervention_types")
q3_3_intervention_over_time = _report("q3_3_intervention_over_time")
q4_1_trials_by_country = _report("q4_1_trials_by_country")
q4_2_trials_by_us_state = _report("q4_2_trials_by_us_state")
q4_3_geographic_reach_by_class = _report("q4_3_geographic_reach_by_class")


def sponsor_trials_by_year(spark, source_dir):
    return reports.sponsor_trials_by_year(_tables(spark, source_dir))


def sponsor_completion_rates(spark, source_dir):
    return reports.sponsor_completion_rates(_tables(spark, source_dir), min_trials=1)


def country_completion_rates(spark, source_dir):
    return reports.country_completion_rates(_tables(spark, source_dir))


def overdue_results(spark, source_dir):
    """Overdue results as of the day on which the newest page was saved."""
    newest = source(spark, source_dir, "registry_pages").agg(F.max("saved_at").cast("date")).first()[0]
    return reports.overdue_results(_tables(spark, source_dir), newest)


def competing_trials_by_site(spark, source_dir):
    return reports.competing_trials_by_site(_tables(spark, source_dir))


# --------------------------------------------------------------- storage, csv
def write_tables(spark, source_dir):
    dest = job_dir(spark, "write_tables")
    table_store.write_tables(_tables(spark, source_dir), dest)
    return table_store.stored_table_summary(spark, dest)


def read_tables(spark, source_dir):
    dest = job_dir(spark, "read_tables")
    table_store.write_tables(_tables(spark, source_dir), dest)
    table_store.read_tables(spark, dest, register=True)
    return table_store.stored_table_summary(spark, dest)


def write_report_csv(spark, source_dir):
    path = f"{job_dir(spark, 'write_report_csv')}/q4_1_trials_by_country.csv"
    return csv_sink.write_report_csv(spark, reports.q4_1_trials_by_country(_tables(spark, source_dir)), path)


def export_reports(spark, source_dir):
    dest = job_dir(spark, "export_reports")
    registry.run_load(spark, pages(spark, source_dir), f"{dest}/tables")
    stored = table_store.read_tables(spark, f"{dest}/tables")
    return csv_sink.export_reports(spark, reports.REPORTS, stored, f"{dest}/reports")


# ------------------------------------------------------------------ review
def sponsor_class_conflicts(spark, source_dir):
    from trialflow.operators import review

    return review.sponsor_class_conflicts(extract.explode_sponsors(_valid(spark, source_dir)))


def sponsor_name_variants(spark, source_dir):
    from trialflow.operators import review

    return review.sponsor_name_variants(extract.sponsor_mentions(_valid(spark, source_dir)))


def sponsor_merge_candidates(spark, source_dir):
    from trialflow.operators import alike

    return alike.sponsor_merge_candidates(_tables(spark, source_dir))


def condition_case_variants(spark, source_dir):
    from trialflow.operators import review

    t = _tables(spark, source_dir)
    return review.condition_case_variants(t.conditions, t.trial_conditions)


def repeated_studies(spark, source_dir):
    from trialflow.operators import review

    return review.repeated_studies(extract.flatten_trials(_valid(spark, source_dir)))


# -------------------------------------------------------------- search api
def unwrap_responses(spark, source_dir):
    from trialflow.sources.pages import unwrap_responses as unwrap

    return unwrap(source(spark, source_dir, "api_responses")).drop("study")


def select_cohort(spark, source_dir):
    from trialflow.operators.cohort import select_cohort as cohort
    from trialflow.sources.pages import unwrap_responses as unwrap

    return cohort(unwrap(source(spark, source_dir, "api_responses"))).drop("study")


# -------------------------------------------------------------------- feed
def _records(spark, source_dir):
    return source(spark, source_dir, "study_records")


def dedupe_study_records(spark, source_dir):
    from trialflow.operators import feed

    return feed.dedupe_study_records(_records(spark, source_dir))


def late_deliveries(spark, source_dir):
    from trialflow.operators import feed

    return feed.late_deliveries(_records(spark, source_dir))


def status_transitions(spark, source_dir):
    from trialflow.operators import feed

    return feed.status_transitions(_records(spark, source_dir))


def completion_date_slips(spark, source_dir):
    from trialflow.operators import feed

    return feed.completion_date_slips(_records(spark, source_dir))


def _current_trials(spark, source_dir):
    from trialflow.operators import feed

    return feed.apply_study_updates(_records(spark, source_dir))


def current_status_breakdown(spark, source_dir):
    from trialflow.operators import feed

    current = _current_trials(spark, source_dir).select(*feed.CURRENT_COLUMNS)
    t = normalize.RegistryTables(current, *[None] * 5)
    return reports.q1_3_status_breakdown(t)


def reconcile_feed_with_load(spark, source_dir):
    from trialflow.operators import feed

    return feed.reconcile_feed_with_load(_tables(spark, source_dir).trials, _current_trials(spark, source_dir))


def arrival_batches(records: DataFrame, n: int) -> list[DataFrame]:
    """Split feed rows into ``n`` consecutive arrival-time slices.

    Slice bounds are approximate quantiles of ``received_at`` (``n - 1`` scalars on
    the driver); all copies of a delivery share ``received_at`` and so one slice.
    """
    at = F.col("received_at").cast("timestamp").cast("double")
    qs = [i / n for i in range(1, n)]
    row = records.agg(F.percentile_approx(at, qs, 10000).alias("q")).first()
    bounds = sorted(set(row["q"] or [])) if row else []
    edges = [None, *bounds, None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (at >= lo)
        if hi is not None:
            cond = cond & (at < hi)
        out.append(records.filter(cond))
    return out


def apply_study_updates(spark, source_dir, batches: int = 4):
    """Upsert the feed, slice by slice in arrival order, into a stored current-trials table."""
    from trialflow.operators import feed

    records = _records(spark, source_dir)
    dest = job_dir(spark, "current_trials")
    current = None
    for i, batch in enumerate(arrival_batches(records, batches)):
        nxt = feed.apply_study_updates(batch) if current is None else feed.upsert_current(current, batch)
        nxt.write.mode("overwrite").parquet(f"{dest}/v{i:04d}")
        current = spark.read.parquet(f"{dest}/v{i:04d}")
    return current.select(*feed.CURRENT_COLUMNS)


def trial_version_history(spark, source_dir, batches: int = 4):
    """Build the version history slice by slice, merging each slice into the stored table."""
    from trialflow.operators import feed

    records = _records(spark, source_dir)
    dest = job_dir(spark, "trial_version_history")
    stored = None
    for i, batch in enumerate(arrival_batches(records, batches)):
        if stored is None:
            nxt = feed.version_history(feed.history_input(batch))
        else:
            nxt = feed.merge_history(stored, batch)
        nxt.write.mode("overwrite").parquet(f"{dest}/v{i:04d}")
        stored = spark.read.parquet(f"{dest}/v{i:04d}")
    return stored.select(*feed.HISTORY_COLUMNS)


# ------------------------------------------------------------ page landing
def write_study_pages(spark, source_dir, page_size: int = 1000):
    """Re-land the read studies as numbered page files; one row per written file."""
    from trialflow.sources.pages import parse_pages, write_study_pages as write_pages

    studies = parse_pages(pages(spark, source_dir))
    return write_pages(spark, studies, job_dir(spark, "study_pages"), page_size=page_size)


def land_cohort_pages(spark, source_dir, page_size: int = 1000):
    """Follow each crawl of the search responses, keep the cohort, write page files."""
    from trialflow.plans import crawls

    responses = source(spark, source_dir, "api_responses")
    return crawls.land_cohort_pages(spark, responses, job_dir(spark, "cohort_pages"), page_size)


def load_completed_studies(spark, source_dir):
    """Load the completed cancer studies of the search responses into tables of their own."""
    from trialflow.plans import crawls

    responses = source(spark, source_dir, "api_responses")
    return crawls.load_crawled_studies(spark, responses, job_dir(spark, "completed_studies"))


def refresh_dashboards(spark, source_dir):
    """Search responses to page files, registry tables and dashboard files in one run."""
    from trialflow.plans import crawls

    return crawls.refresh_dashboards(spark, source(spark, source_dir, "api_responses"), job_dir(spark, "dashboards"))


def crawl_completeness(spark, source_dir):
    from trialflow.sources.crawl import crawl_completeness as completeness

    return completeness(spark, source(spark, source_dir, "api_responses"))


def cohort_funnel(spark, source_dir):
    """How many crawl studies pass the term test, the phase test, and both."""
    from trialflow.operators.cohort import has_phase, mentions_term
    from trialflow.sources.crawl import crawl_studies

    studies = crawl_studies(spark, source(spark, source_dir, "api_responses"))
    term, phase = mentions_term(F.col("study")), has_phase(F.col("study"))
    kept = term & phase
    return studies.agg(
        F.count(F.lit(1)).alias("studies"),
        F.count_if(term).alias("with_term"),
        F.count_if(phase).alias("with_phase"),
        F.count_if(kept).alias("kept"),
        F.count_distinct(F.when(kept & (F.length("nct_id") > 0), F.col("nct_id"))).alias("kept_ids"),
    )


# ------------------------------------------------ sketches, graphs, models
def approx_distinct_conditions_by_year(spark, source_dir):
    from trialflow.operators import approx

    return approx.approx_distinct_conditions_by_year(_tables(spark, source_dir))


def approx_enrollment_quantiles(spark, source_dir):
    from trialflow.operators import approx

    return approx.approx_enrollment_quantiles(_tables(spark, source_dir))


def approx_top_conditions(spark, source_dir):
    from trialflow.operators import approx

    return approx.approx_top_conditions(_tables(spark, source_dir))


def sponsor_collaboration_components(spark, source_dir):
    from trialflow.operators.graph import sponsor_collaboration_components as components

    t = _tables(spark, source_dir)
    return components(t.sponsors, t.trial_sponsors)


def termination_risk_model(spark, source_dir):
    from trialflow.operators.model import termination_risk_model as risk

    return risk(_tables(spark, source_dir))


def condition_name_clusters(spark, source_dir):
    from trialflow.operators.clusters import condition_name_clusters as clusters

    return clusters(_tables(spark, source_dir).conditions)


def condition_cluster_report(spark, source_dir):
    from trialflow.operators.clusters import condition_cluster_report as report

    return report(_tables(spark, source_dir))


def stop_reason_categories(spark, source_dir):
    from trialflow.operators.stop_reasons import stop_reason_categories as categories

    return categories(_tables(spark, source_dir).trials)


def stale_page_files(spark, source_dir):
    from trialflow.operators.review import stale_page_files as stale
    from trialflow.sources.pages import parse_pages

    return stale(source(spark, source_dir, "registry_pages"), parse_pages(pages(spark, source_dir)))


# ------------------------------------------------------- incremental loads
def merge_new_pages(spark, source_dir, cut=None):
    """Load the pages saved before ``cut`` (default: the median save time), then
    merge the later pages into the stored tables; counts after the merge.

    ``cut`` is a ``datetime`` or seconds since 1970."""
    from trialflow.plans import incremental as inc

    all_pages = source(spark, source_dir, "registry_pages").select("page_file", "saved_at", "body")
    if cut is None:
        cut = all_pages.agg(F.median(F.col("saved_at").cast("timestamp").cast("double"))).first()[0]
    at = F.col("saved_at").cast("timestamp").cast("double")
    cut = F.lit(cut).cast("timestamp").cast("double")
    root = job_dir(spark, "merge_new_pages")
    inc.add_pages(all_pages.filter(at < cut), root, 0)
    before = {row.table_name: row.row_count for row in inc.publish(spark, root).collect()}
    inc.add_pages(all_pages.filter(at >= cut), root, 1)
    earlier = spark.createDataFrame(list(before.items()), "table_name string, earlier bigint")
    after = inc.publish(spark, root).filter("table_name != 'load_audit'").join(earlier, "table_name")
    return after.select("table_name", "row_count", (F.col("row_count") - F.col("earlier")).alias("added_rows"))


def sync_registry_with_feed(spark, source_dir):
    """Load the pages, bring the tables up to date with the feed, and list what each trial then has."""
    from trialflow.plans import sync

    loaded, updated = job_dir(spark, "registry"), job_dir(spark, "synced_registry")
    registry.run_load(spark, pages(spark, source_dir), loaded)
    versions = sync.page_versions(validate.valid_studies(spark.read.parquet(f"{loaded}/_staging/validated")))
    tables = sync.sync_registry(spark, table_store.read_tables(spark, loaded), versions, _records(spark, source_dir), updated)
    return sync.trial_contents(tables, spark.read.parquet(f"{updated}/trial_versions"))
