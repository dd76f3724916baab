"""Small helpers for joins and intermediate tables shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialflow.session import checkpoint_root, job_dir

BROADCAST_ROWS = 500_000
BATCH_ROWS = 2_000
BATCH_BYTES = 8 << 20

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def in_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType,
    rows: int = BATCH_ROWS,
) -> DataFrame:
    """``df.mapInArrow`` over batches of at most ``rows`` rows and about ``BATCH_BYTES`` bytes.

    A row may hold a whole text, so rows alone do not bound a batch.  The limits stay set in the
    session, because Spark reads them when the result is computed.  After its last batch a task
    returns unused Arrow memory, since its worker process lives on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared job folder and read back.

    Later steps start from these files, so a lost executor costs no recomputation of
    what lies before them, and the shuffle files of the write are removed when it ends.
    """
    spark, path = df.sparkSession, job_dir(df.sparkSession, name)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut by a checkpoint; for the small tables of a loop."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def sized(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``BROADCAST_ROWS`` rows; it is counted first.

    Joined with documents, small tables of keys then leave the texts where they are, and larger
    ones are joined by a shuffle.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def matching(docs: DataFrame, keys: DataFrame, how: str = "left_semi", **columns: Column) -> DataFrame:
    """Rows of ``docs`` that have a row in ``keys`` (or have none, for ``left_anti``).

    ``columns`` gives, for each column of ``keys``, the expression over ``docs`` that must equal
    it; nulls match nulls.
    """
    keys = cut(keys.select(*columns).distinct())
    return docs.join(sized(keys), reduce(and_, [value.eqNullSafe(keys[name]) for name, value in columns.items()]), how)
