"""Dense ids in encounter order, independent of how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(groups: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows before this one in
    ``order_col`` order (exclusive prefix sum; ``order_col`` must be unique).

    ``groups`` has one short row per page file, each of which stands for up to 1,000
    studies, so one window partition holds them all: a billion studies are a million rows.
    """
    before = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return groups.withColumn(out_col, F.coalesce(F.sum(value_col).over(before), F.lit(0)).cast("bigint"))


def assign_ids(df: DataFrame, order: list[str], id_col: str = "row_id") -> DataFrame:
    """Add ``id_col`` = 1-based rank of each row in the total order ``order``.

    ``order[0]`` must be a coarse grouping column (the page file) and the whole
    list must be a total order.  A global ``row_number`` would pull every row into
    one task, so the rank is split in two: rows are numbered within their group
    (one task per group, groups are bounded by the page size), and each group's
    offset is the running count of all earlier groups over the small table of
    per-group counts (``running_totals``).
    """
    group, rest = order[0], order[1:]
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = running_totals(counts, group, "_n", "_offset").select(group, "_offset")
    within = F.row_number().over(Window.partitionBy(group).orderBy(*rest)) if rest else F.lit(1)
    return (
        df.withColumn("_rn", within)
        .join(offsets, group)
        .withColumn(id_col, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_offset", "_rn")
    )
