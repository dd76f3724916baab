"""Ordered per-key sequences that stay balanced when one key is very large.

``Window.partitionBy(key)`` sends every row of a key to one task, so a trial with a
third of all feed rows would serialise there.  Here rows are first range partitioned
on ``(key, order)``: a hot key spans several slices of the global order.  Windows then
run within a slice, and a table with one row per key and slice carries values across
the edges between slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialflow.session import checkpoint_root


def sequence_neighbors(
    df: DataFrame,
    key: str,
    order: list[Column],
    carry: list[str],
    max_date: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add, per row, the neighbours in its key's order.

    For each column ``c`` in ``carry``: ``prev_c`` and ``next_c``, its value on the
    previous and next row of the same key.  ``is_first`` and ``is_last`` mark the
    key's first and last row.  With ``max_date`` (a date column), ``max_before`` is
    the latest non-null date on earlier rows of the key.  ``order`` must make the
    order within a key total, nulls being lowest; keys are not null.  ``partitions``
    is the number of slices, by default the session's number of shuffle partitions.
    """
    checkpoint_root(df.sparkSession)
    by = [F.col(key), *order]
    ranged = df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    # The checkpoint fixes the slices: both the windows and the edges below rely on them.
    ranged = ranged.withColumn("_slice", F.spark_partition_id()).checkpoint()

    row = F.struct(F.lit(True).alias("_there"), *carry)
    date = F.col(max_date) if max_date else F.lit(None).cast("date")
    ends = ranged.groupBy(key, "_slice").agg(
        F.min_by(row, F.struct(*order)).alias("_head"),
        F.max_by(row, F.struct(*order)).alias("_tail"),
        F.max(date).alias("_latest"),
    )
    across = Window.partitionBy(key).orderBy("_slice")
    edges = ends.select(
        key,
        "_slice",
        F.lag("_tail").over(across).alias("_from_left"),
        F.lead("_head").over(across).alias("_from_right"),
        F.max("_latest").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_latest_left"),
    ).filter("_from_left is not null or _from_right is not null")

    inside = Window.partitionBy(key, "_slice").orderBy(*order)
    near = ranged.select(
        "*",
        F.lag(row).over(inside).alias("_prev"),
        F.lead(row).over(inside).alias("_next"),
        F.max(date).over(inside.rowsBetween(Window.unboundedPreceding, -1)).alias("_latest"),
    ).join(edges, [key, "_slice"], "left")
    prev, following = F.coalesce("_prev", "_from_left"), F.coalesce("_next", "_from_right")
    neighbours = [x for c in carry for x in (prev[c].alias(f"prev_{c}"), following[c].alias(f"next_{c}"))]
    latest = [F.greatest("_latest", "_latest_left").alias("max_before")] if max_date else []
    return near.select(
        *df.columns, *neighbours, prev.isNull().alias("is_first"), following.isNull().alias("is_last"), *latest
    )
