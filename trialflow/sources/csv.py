"""CSV export of reports: one UTF-8 file per report, header first, rows in order.

The dialect is the common spreadsheet one: comma separated, CR LF line ends,
fields quoted only when they hold a comma, a double quote, CR or LF, inner quotes
doubled, and null and empty string both written as nothing.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialflow.session import hadoop_fs

LINE_END = "\r\n"
_NEEDS_QUOTES = r'[,"\r\n]'


def _quote(value: str) -> str:
    if any(ch in value for ch in ',"\r\n'):
        return '"' + value.replace('"', '""') + '"'
    return value


def csv_field(col: F.Column) -> F.Column:
    """One CSV field: text as is, quoted (inner quotes doubled) only when needed;
    null and empty both become nothing.  Decimals keep their scale, dates print as
    ``YYYY-MM-DD``."""
    text = F.coalesce(col.cast("string"), F.lit(""))
    return F.when(text.rlike(_NEEDS_QUOTES), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def csv_lines(report: DataFrame) -> DataFrame:
    """The report's rows rendered as CSV lines (column ``value``), in report order."""
    return report.select(F.concat_ws(",", *[csv_field(F.col(f"`{c}`")) for c in report.columns]).alias("value"))


def write_report_csv(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Write ``report`` as exactly one CSV file at ``path``; return ``(path, rows)``.

    Lines are rendered with column expressions (so embedded line breaks are kept
    byte for byte) and held in executor storage while they are counted and
    written, so the report is computed once.  Each line carries a key: 0 for the header, and for data
    lines ``monotonically_increasing_id`` taken right after the report's sort,
    which follows sort order across and within partitions.  The report is
    aggregated and small, so it is gathered into one partition and sorted by that
    key there.  The single part file is written to a private staging folder next
    to ``path`` and then moved into place, replacing any file there.
    """
    fs, target = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    header = spark.createDataFrame([(",".join(_quote(c) for c in report.columns), 0)], "value string, _k bigint")
    body = csv_lines(report).withColumn("_k", F.monotonically_increasing_id() + 1).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        rows = body.count()
        lines = header.unionByName(body).coalesce(1).sortWithinPartitions("_k").select("value")
        lines.write.option("lineSep", LINE_END).mode("errorifexists").text(staging)
    finally:
        body.unpersist()
    _, staging_path = hadoop_fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    parent = target.getParent()
    if parent is not None:
        fs.mkdirs(parent)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(parts[0], target, rename_opts)
    fs.delete(staging_path, True)
    return spark.createDataFrame([(path, rows)], "path string, rows bigint")


def export_reports(spark: SparkSession, reports: dict, tables, folder: str) -> DataFrame:
    """Write each report as ``NAME.csv`` under ``folder``; one manifest row per report.

    A failing report is recorded with its error message and the others continue.
    """
    manifest = []
    for name, build in reports.items():
        file = f"{name}.csv"
        try:
            written = write_report_csv(spark, build(tables), f"{folder}/{file}").first()
            manifest.append((file, int(written["rows"]), None))
        except Exception as exc:
            manifest.append((file, None, f"{type(exc).__name__}: {str(exc).splitlines()[0][:500]}"))
    return spark.createDataFrame(manifest, "file string, rows bigint, error string")
