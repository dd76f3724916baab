"""Study sources: landed JSON-array page files and raw search-API responses.

A page file holds one JSON array of study objects.  Each study becomes one row
carrying its encounter position ``(page_file, study_pos)``; that pair is the total
order every first-wins rule and every dense id of the load is defined on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialflow.session import accept_repeated_keys

NCT_ID_PATH = "$.protocolSection.identificationModule.nctId"
PAGE_GLOB = "page_*.json"


def study_nct_id(study: Column) -> Column:
    """The study's ``nctId`` when that path exists and holds a JSON string, else null."""
    raw = F.variant_get(study, NCT_ID_PATH, "variant")
    return F.when(F.schema_of_variant(raw) == "STRING", F.variant_get(raw, "$", "string"))


def parse_pages(pages: DataFrame, file_col: str = "page_file", body_col: str = "body") -> DataFrame:
    """One row per array element of every page body, in encounter order.

    Columns: ``page_file``, ``study_pos`` (0-based), ``nct_id``, ``study_json`` and
    ``study`` (the element as a VARIANT, for typed access downstream).  A body that
    is not valid JSON, or valid JSON that is not an array, fails the job: a page is
    the unit of landing, so a damaged one means the landing itself went wrong.
    Each page is parsed inside one task; pages are bounded by the page size.
    """
    accept_repeated_keys(pages.sparkSession)
    body = F.parse_json(F.col(body_col))
    arr = F.try_variant_get(body, "$", "array<variant>")
    checked = F.when(
        arr.isNull(), F.raise_error(F.concat(F.lit("page is not a JSON array: "), F.col(file_col)))
    ).otherwise(arr)
    exploded = pages.select(
        F.col(file_col).alias("page_file"), F.posexplode(checked).alias("study_pos", "study")
    )
    return exploded.select(
        "page_file",
        F.col("study_pos").cast("int").alias("study_pos"),
        study_nct_id(F.col("study")).alias("nct_id"),
        F.to_json("study").alias("study_json"),
        "study",
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """The page files of ``folder`` (names ``page_*.json``) as ``(page_file, body)`` rows."""
    return (
        spark.read.option("pathGlobFilter", PAGE_GLOB)
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_name").alias("page_file"), F.col("value").alias("body"))
    )


def read_study_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON-array page files into one row per study (see ``parse_pages``)."""
    return parse_pages(read_page_files(spark, folder))


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """One row per study of each landed search response.

    Columns: ``response_id``, ``study_pos``, ``total_count`` (0 when absent),
    ``next_page_token`` (null when absent), ``nct_id``, ``study_json`` and ``study``.
    Error bodies and bodies without a ``studies`` array give no rows.
    """
    accept_repeated_keys(responses.sparkSession)
    body = F.try_parse_json(F.col("body"))
    return (
        responses.select(
            "response_id",
            F.coalesce(F.try_variant_get(body, "$.totalCount", "bigint"), F.lit(0).cast("bigint")).alias(
                "total_count"
            ),
            F.try_variant_get(body, "$.nextPageToken", "string").alias("next_page_token"),
            F.posexplode(F.try_variant_get(body, "$.studies", "array<variant>")).alias("study_pos", "study"),
        )
        .select(
            "response_id",
            F.col("study_pos").cast("int").alias("study_pos"),
            "total_count",
            "next_page_token",
            study_nct_id(F.col("study")).alias("nct_id"),
            F.to_json("study").alias("study_json"),
            "study",
        )
    )


def write_study_pages(
    spark: SparkSession,
    studies: DataFrame,
    folder: str,
    order: list[str] | None = None,
    page_size: int = 1000,
) -> DataFrame:
    """Write studies as numbered JSON-array page files of at most ``page_size``.

    ``studies`` carries ``study_json`` and ``nct_id``; ``order`` (default the page
    position) is their total encounter order.  Files are named ``page_0001.json``
    onwards (wider numbers when there are more than 9,999 pages, so that name
    order stays page order) and the folder's earlier contents are replaced.  Each
    page is grouped by one aggregation bounded by ``page_size``.  Returns
    ``(page_file, study_count, first_nct_id)`` read back from the written folder.
    """
    from trialflow.operators.ids import assign_ids
    from trialflow.session import hadoop_fs

    order = order or ["page_file", "study_pos"]
    seq = assign_ids(studies.select(*order, "nct_id", "study_json"), order, "_seq")
    numbered = seq.select(
        (F.floor((F.col("_seq") - 1) / page_size) + 1).cast("bigint").alias("_page"),
        ((F.col("_seq") - 1) % page_size).cast("int").alias("_pos"),
        "study_json",
    )
    n_pages = numbered.agg(F.max("_page")).first()[0] or 0
    width = max(4, len(str(n_pages)))
    grouped = numbered.groupBy("_page").agg(F.sort_array(F.collect_list(F.struct("_pos", "study_json"))).alias("_items"))
    files = grouped.select(
        F.format_string(f"page_%0{width}d.json", F.col("_page")).alias("page_file"),
        F.concat(
            F.lit("[\n"), F.array_join(F.transform("_items", lambda x: x["study_json"]), ",\n"), F.lit("\n]")
        ).alias("body"),
    )
    files.write.mode("overwrite").partitionBy("page_file").text(folder)
    fs, root = hadoop_fs(spark, folder)
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("page_file="):
            parts = [s.getPath() for s in fs.listStatus(status.getPath()) if s.getPath().getName().startswith("part-")]
            target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, name[len("page_file="):])
            if parts:
                fs.rename(parts[0], target)
            fs.delete(status.getPath(), True)
        elif name == "_SUCCESS":
            fs.delete(status.getPath(), False)
    written = read_study_pages(spark, folder)
    return written.groupBy("page_file").agg(
        F.count(F.lit(1)).alias("study_count"), F.min_by("nct_id", "study_pos").alias("first_nct_id")
    )
