"""The registry load: landed pages to six tables, a quarantine and a per-page audit.

``load_pages`` is the lazy plan; ``run_load`` materialises it.  The run parses and
validates every page once, writes the validated studies to a staging table (this
cuts the lineage, so a lost executor re-reads Parquet instead of re-parsing JSON),
and derives all tables from that staging table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialflow.operators.normalize import RegistryTables, normalize_studies
from trialflow.operators.quality import load_audit, table_counts
from trialflow.operators.validate import quarantine, valid_studies, validate_studies
from trialflow.session import hadoop_fs, job_dir
from trialflow.sources.pages import parse_pages


@dataclass
class LoadPlan:
    """Lazy results of one load over a set of pages."""

    validated: DataFrame
    tables: RegistryTables
    quarantine: DataFrame
    audit: DataFrame


def plan_from_validated(page_files: DataFrame, validated: DataFrame) -> LoadPlan:
    """Tables, quarantine and audit from validated studies."""
    return LoadPlan(
        validated=validated,
        tables=normalize_studies(valid_studies(validated)),
        quarantine=quarantine(validated),
        audit=load_audit(page_files, validated),
    )


def load_pages(pages: DataFrame) -> LoadPlan:
    """The lazy load of ``pages`` (``page_file``, ``body``)."""
    return plan_from_validated(pages.select("page_file"), validate_studies(parse_pages(pages)))


def registry_tables(pages: DataFrame) -> RegistryTables:
    """The six tables a load of ``pages`` builds, as lazy DataFrames."""
    return load_pages(pages).tables


STAGED_COLUMNS = ["page_file", "study_pos", "nct_id", "valid", "reason", "protocol", "has_results", "study_json"]


def _staged(studies: DataFrame) -> DataFrame:
    validated = validate_studies(studies)
    return validated.select(*STAGED_COLUMNS[:-1], F.when(~F.col("valid"), F.to_json("study")).alias("study_json"))


def stage_validated(pages: DataFrame, path: str, resume: bool = False) -> None:
    """Parse and validate ``pages`` once and store the result at ``path``.

    The JSON text is kept only for rejected studies, which the quarantine needs.  Every task puts
    its file in place when it ends, and a page lies in one file.  So a stopped run leaves whole
    pages, and with ``resume`` only the others are parsed.
    """
    if resume:
        fs, folder = hadoop_fs(pages.sparkSession, path)
        if fs.exists(folder):
            done = pages.sparkSession.read.schema("page_file string").parquet(path).distinct()
            pages = pages.join(done, "page_file", "left_anti")
    writer = _staged(parse_pages(pages)).write.mode("append" if resume else "overwrite")
    writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)
