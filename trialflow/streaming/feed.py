"""Continuous application of the study change feed.

Each batch is stored under its number, and a batch that Spark replays after a stop replaces
itself, so a restart from the checkpoint neither loses nor repeats a delivery.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from trialflow.functions.scalars import parse_partial_date
from trialflow.operators import feed
from trialflow.streaming.landing import landed_files

COUNTS = ["deliveries", "trials", "late"]
TRIAL_GROUPS = 2048
TRIAL_STATE = pa.schema({"nct_id": pa.string(), "at": pa.int64(), "record_id": pa.int64(), "version": pa.int64(), "day": pa.int64()})


def record_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Feed rows landing in ``folder`` (Parquet files) as a stream; see ``landed_files`` for its batches."""
    return landed_files(spark, folder, schema, files_per_batch)


def stream_study_updates(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Start keeping the newest version of every trial in the feed under ``root``.

    A batch stores its own newest row of each trial, so it costs its own size, not the table's.
    """
    def add(batch: DataFrame, number: int) -> None:
        feed.apply_study_updates(batch).write.mode("overwrite").parquet(f"{root}/newest/batch={number}")

    return stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The current-trials table: of each trial the newest row of any batch, late and repeated ones losing."""
    return feed.newest_per_trial(spark.read.parquet(f"{root}/newest").drop("batch")).select(*feed.CURRENT_COLUMNS)


def _count_deliveries(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Counts per day for the new deliveries of one group of trials.

    The state holds a row for each trial: the last delivery's arrival, id and day, and the newest
    version; -1 stands for a missing version.  A delivery is new if it arrived after the last one.
    """
    rows = pd.concat(frames, ignore_index=True)[TRIAL_STATE.names].assign(new=True)
    if state.exists:
        known = pa.ipc.open_stream(state.get[0]).read_pandas().assign(new=False)
        last = known.set_index("nct_id").reindex(rows["nct_id"], fill_value=-(2**63)).set_index(rows.index)
        seen = (rows["at"] < last["at"]) | (rows["at"] == last["at"]) & (rows["record_id"] <= last["record_id"])
        rows = pd.concat([known, rows[~seen]])
    rows = rows.sort_values(["nct_id", "new", "at", "record_id"]).drop_duplicates(["nct_id", "at", "record_id"])
    trials = rows["nct_id"]
    newest = rows.groupby(trials)["version"].cummax()
    counts = pd.DataFrame({
        "day": rows["day"], "deliveries": 1,
        "trials": (trials != "") & (rows["day"] != rows.groupby(trials)["day"].shift()),
        "late": (trials != "") & (rows["version"] < newest),
    })[rows["new"]]
    stored = pa.Table.from_pandas(rows.assign(version=newest).drop_duplicates("nct_id", keep="last"), TRIAL_STATE, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, TRIAL_STATE) as writer:
        writer.write_table(stored.replace_schema_metadata())
    state.update((sink.getvalue().to_pybytes(),))
    yield counts.groupby("day", as_index=False).sum().astype("int64")


def stream_daily_update_counts(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Start counting deliveries, trials and late deliveries per arrival day under ``root``.

    The stream must come in arrival order.  What was seen of each trial is in Spark's streaming
    state, in ``TRIAL_GROUPS`` groups of trials, since a call for every single trial costs more than
    its deliveries.  A delivery without a trial id is counted by itself and never late.
    """
    study = F.col("protocolSection")
    nct_id = F.coalesce(study["identificationModule"]["nctId"], F.lit(""))
    version = F.unix_date(parse_partial_date(study["statusModule"]["lastUpdatePostDateStruct"]["date"]))
    since = F.lit("1970-01-01").cast("timestamp_ntz")
    rows = stream.select(
        F.pmod(F.when(nct_id != "", F.xxhash64(nct_id)).otherwise(F.xxhash64("record_id")), F.lit(TRIAL_GROUPS)).alias("trials"),
        nct_id.alias("nct_id"), F.timestamp_diff("MICROSECOND", since, F.col("received_at")).alias("at"), "record_id",
        F.coalesce(version + 1_000_000, F.lit(-1)).cast("bigint").alias("version"),
        F.unix_date(F.to_date("received_at")).cast("bigint").alias("day"),
    )
    counts = rows.groupBy("trials").applyInPandasWithState(
        _count_deliveries, "day bigint, deliveries bigint, trials bigint, late bigint", "seen binary", "append", GroupStateTimeout.NoTimeout,
    )

    def add(batch: DataFrame, number: int) -> None:
        days = batch.groupBy("day").agg(*[F.sum(name).alias(name) for name in COUNTS])
        days.write.mode("overwrite").parquet(f"{root}/days/batch={number}")

    return counts.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts per day over every batch."""
    days = spark.read.parquet(f"{root}/days").groupBy(F.date_from_unix_date(F.col("day").cast("int")).alias("day"))
    return days.agg(*[F.sum(name).alias(name) for name in COUNTS]).orderBy("day")
