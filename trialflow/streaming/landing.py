"""Files landing in a folder as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES = 512 << 20


def landed_files(spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of the Parquet files landing in ``folder`` as a stream, oldest files first.

    A batch takes all files that wait, up to about ``BATCH_BYTES``: every batch has a fixed cost, so
    a backlog of small files would take hours one by one.  ``files_per_batch`` bounds it by number instead.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(folder)
