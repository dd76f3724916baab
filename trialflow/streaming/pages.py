"""Continuous loading of page files as they land.

The stream reads a landing folder of page rows (``page_file``, ``saved_at``, ``body``).  Spark's
checkpoint replays an unfinished batch with the same number and the same files, and a batch
that is stored again replaces itself, so no page is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialflow.functions.scalars import rounded_ratio
from trialflow.operators.extract import flatten_trials
from trialflow.operators.validate import validate_studies
from trialflow.plans.incremental import add_pages
from trialflow.plans.reports import ACTIVE_STATUSES, SINCE
from trialflow.sources.pages import parse_pages
from trialflow.streaming.landing import landed_files

PAGE_SCHEMA = "page_file string, saved_at timestamp_ntz, body string"
KPI_SUMS = ["total_trials", "completed_trials", "active_trials", "terminated_trials", "enrollment_sum", "enrollment_n"]


def arrival_key() -> F.Column:
    """Sortable text of a page's arrival: save time to the microsecond, then name."""
    return F.concat(F.date_format("saved_at", "yyyyMMddHHmmssSSSSSS"), F.lit("|"), F.col("page_file"))


def page_stream(spark: SparkSession, folder: str, pages_per_batch: int | None = None) -> DataFrame:
    """Page rows landing in ``folder`` (Parquet files) as a stream; see ``landed_files`` for its batches."""
    return landed_files(spark, folder, PAGE_SCHEMA, pages_per_batch)


def stream_load_pages(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Start storing the studies of arriving pages under ``root``.

    ``trialflow.plans.incremental.publish`` turns what is there into the registry tables.
    """
    writer = stream.writeStream.foreachBatch(lambda batch, number: add_pages(batch, root, number, arrival_key()))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_kpis(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, since: str = SINCE) -> StreamingQuery:
    """Start keeping headline counts of the trials in arriving pages.

    Spark's streaming state remembers which trials were counted, so a batch costs its own studies.
    Each arriving page adds a row with the sums so far, from which ``latest_kpis`` gives the counts.
    """
    # A second row without studies stands for the arrival itself: a page may hold no new trial.
    pages = stream.select(arrival_key().alias("page_file"), F.explode(F.array("body", F.lit("[null]"))).alias("body"))
    studies = validate_studies(parse_pages(pages)).where(F.col("valid") | F.is_variant_null("study"))
    trials = flatten_trials(studies, keep=("valid",))
    status, enrolled = F.col("overall_status"), F.coalesce(F.col("enrollment_count").between(1, 10000), F.lit(False))
    counted = {
        "total_trials": F.lit(True), "completed_trials": status == "COMPLETED", "active_trials": status.isin(*ACTIVE_STATUSES),
        "terminated_trials": status == "TERMINATED", "enrollment_n": enrolled,
    }
    ones = {name: F.when(F.col("valid") & (F.col("start_date") >= since) & test, 1).otherwise(0) for name, test in counted.items()}
    ones["enrollment_sum"] = F.when(ones["enrollment_n"] == 1, F.col("enrollment_count")).otherwise(0)
    parts = trials.select(
        F.when(F.col("valid"), F.col("nct_id")).alias("nct_id"), F.when(~F.col("valid"), F.col("page_file")).alias("arrival"),
        F.struct("page_file", "study_pos", *[ones[name].cast("bigint").alias(name) for name in KPI_SUMS]).alias("study"),
        F.current_timestamp().alias("at"),
    )
    # The time is that of the batch: a trial is new if the state has it from this batch alone.
    first = parts.groupBy("nct_id", "arrival").agg(F.min("study").alias("study"), F.min("at").alias("since"), F.max("at").alias("until"))
    new = first.where(F.col("since") == F.col("until")).select("study.page_file", *[f"study.{name}" for name in KPI_SUMS])
    schema = ", ".join(["page_file string", *[f"{name} bigint" for name in KPI_SUMS]])

    def add(batch: DataFrame, number: int) -> None:
        if number:
            before = _last_row(spark.read.schema(schema).parquet(f"{root}/kpis/batch={number - 1}"))
        else:
            before = spark.range(1).select(F.lit("").alias("page_file"), *[F.lit(0).cast("bigint").alias(name) for name in KPI_SUMS])
        pages = batch.groupBy("page_file").agg(*[F.sum(name).alias(name) for name in KPI_SUMS])
        rows = before.withColumn("new", F.lit(False)).unionByName(pages.withColumn("new", F.lit(True)))
        so_far = Window.orderBy("new", "page_file").rowsBetween(Window.unboundedPreceding, 0)
        sums = rows.select(
            "page_file", "new", F.max("new").over(Window.partitionBy()).alias("any"), *[F.sum(name).over(so_far).alias(name) for name in KPI_SUMS]
        )
        # A batch without pages repeats the row before it, so that the next one finds the sums.
        sums.where(F.col("new") | ~F.col("any")).drop("new", "any").write.mode("overwrite").parquet(f"{root}/kpis/batch={number}")

    return new.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _last_row(rows: DataFrame, *order: str) -> DataFrame:
    return rows.orderBy(*[F.desc(name) for name in (*order, "page_file")]).limit(1)


def latest_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The headline row after the last page that ``stream_kpis`` has written under ``root``."""
    last = _last_row(spark.read.parquet(f"{root}/kpis"), "batch")
    return last.select(*KPI_SUMS[:4], rounded_ratio(F.col("enrollment_sum"), F.col("enrollment_n"), 0, 5).alias("avg_enrollment"))
