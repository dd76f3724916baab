"""From landed search responses to page files, registry tables and dashboard files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialflow.operators.cohort import DEFAULT_TERM, select_cohort
from trialflow.plans import registry, reports
from trialflow.session import hadoop_fs, job_dir
from trialflow.sources.crawl import crawl_studies
from trialflow.sources.csv import export_reports
from trialflow.sources.pages import read_page_files, write_study_pages
from trialflow.sources.tables import read_tables


def land_cohort_pages(spark: SparkSession, responses: DataFrame, folder: str, page_size: int = 1000) -> DataFrame:
    """Write the cohort's studies in crawl order as page files; one row per file."""
    kept = select_cohort(crawl_studies(spark, responses))
    written = write_study_pages(spark, kept, folder, order=["crawl_key", "study_pos"], page_size=page_size)
    return written.select("page_file", "study_count")


def load_crawled_studies(
    spark: SparkSession, responses: DataFrame, dest: str, term: str | None = DEFAULT_TERM, phases=None,
    statuses=("COMPLETED",),
) -> DataFrame:
    """Load the crawled studies that pass the cohort tests into six tables and a quarantine at ``dest``.

    By default these are the completed cancer studies of any phase.  The quarantine names a study's
    crawl and response where a load of page files names the page.  Returns one row per table.
    """
    kept = select_cohort(crawl_studies(spark, responses), term, phases, statuses)
    crawl, response = F.shiftright("crawl_key", 32), F.col("crawl_key").bitwiseAND(F.lit(2**32 - 1))
    place = F.format_string("crawl_%010d_%010d", crawl, response)
    studies = kept.select(place.alias("page_file"), "study_pos", "nct_id", "study_json", "study")
    return registry.load_studies(spark, studies, dest)


def refresh_dashboards(spark: SparkSession, responses: DataFrame, dest: str, page_size: int = 1000) -> DataFrame:
    """Page files, tables and dashboard files at ``dest``, all made anew from the search responses.

    Returns one row per table and per CSV file with its number of rows; a report that fails has an
    ``error`` instead, and the others are still written.  Another run replaces everything.
    """
    land_cohort_pages(spark, responses, f"{dest}/pages", page_size)
    staging = job_dir(spark, "staged_pages")
    loaded = registry.run_load(spark, read_page_files(spark, f"{dest}/pages"), f"{dest}/tables", staging=staging)
    fs, folder = hadoop_fs(spark, staging)
    fs.delete(folder, True)
    files = export_reports(spark, reports.REPORTS, read_tables(spark, f"{dest}/tables"), f"{dest}/reports")
    tables = loaded.select(
        F.col("table_name").alias("name"), F.col("row_count").alias("rows"), F.lit(None).cast("string").alias("error")
    )
    return tables.union(files)
