"""Registry tables from pages that arrive batch by batch.

Adding a batch parses and validates its own pages and reads nothing of earlier ones, so its
cost does not grow with what is stored.  The six tables are derived from all stored studies
whenever they are published, as often as readers need them.

The encounter order is batch by batch, so everything that was there before wins: trials keep
their values, sponsors their class, and all ids stay as they are when later batches come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialflow.plans.registry import LoadPlan, plan_from_validated, stage_validated, written_counts
from trialflow.sources.tables import table_outputs, write_all


def add_pages(pages: DataFrame, root: str, batch: int, order: Column | None = None) -> None:
    """Store the studies of ``pages`` (``page_file``, ``body``) under ``root`` as batch number ``batch``.

    ``order`` is a text by which pages of the batch are sorted, by default their name; no two may
    be equal.  Adding a batch again replaces it.
    """
    key = F.concat(F.format_string("%012d|", F.lit(batch)), F.col("page_file") if order is None else order)
    pages.select("page_file", key.alias("page_key")).write.mode("overwrite").parquet(f"{root}/_pages/batch={batch}")
    stage_validated(pages.select("page_file", "body"), f"{root}/_studies/batch={batch}")


def registry_so_far(spark: SparkSession, root: str) -> LoadPlan:
    """The tables, quarantine and audit of all batches added under ``root``."""
    pages = spark.read.parquet(f"{root}/_pages")
    studies = spark.read.parquet(f"{root}/_studies").join(pages, ["batch", "page_file"])
    by_order = studies.withColumn("page_file", F.col("page_key"))
    plan = plan_from_validated(pages.select(F.col("page_key").alias("page_file")), by_order)
    names = pages.select(F.col("page_key"), F.col("page_file").alias("name"))
    audit = plan.audit.join(names, plan.audit["page_file"] == names["page_key"]).select(
        F.col("name").alias("page_file"), "loaded", "skipped", "running_loaded"
    )
    rejected = studies.where(~F.col("valid")).select(*plan.quarantine.columns)
    return LoadPlan(studies, plan.tables, rejected, audit)


def publish(spark: SparkSession, root: str) -> DataFrame:
    """Write the tables of all batches under ``root``, replacing earlier ones; returns their row counts."""
    plan = registry_so_far(spark, root)
    write_all(table_outputs(plan.tables, root) + [
        ("quarantine", plan.quarantine, f"{root}/quarantine"), ("load_audit", plan.audit, f"{root}/load_audit"),
    ])
    return written_counts(spark, root)
