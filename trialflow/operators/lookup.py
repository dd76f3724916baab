"""Joining rows with a dimension when one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The rows of one key are dealt to so many slices.
SLICES = 16


def join_dimension(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``dimension``, in which every ``key`` occurs once.

    Rows are shuffled by key and slice, and every dimension row is sent to all slices, so no task
    gets all rows of a dominant key.  The slice follows from the rows' other columns.
    """
    others = [name for name in rows.columns if name != key]
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(*others), F.lit(SLICES)))
    copies = dimension.withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SLICES - 1).cast("bigint"))))
    return sliced.join(copies, [key, "_slice"]).drop("_slice")
