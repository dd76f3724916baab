"""Streams consume landed files, stop part way, restart from their checkpoint and
end with the same tables as the batch computation."""

import json
import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from conftest import study
from trialflow.plans import incremental as inc
from trialflow.plans import reports
from trialflow.streaming import feed as feed_stream
from trialflow.streaming import pages as page_stream


def _land(table: pa.Table, folder: str, rows_per_file: int, first: int, last: int) -> None:
    """Write files ``first``..``last - 1`` of ``table`` cut into ``rows_per_file`` rows."""
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        chunk = table.slice(i * rows_per_file, rows_per_file)
        if chunk.num_rows == 0:
            continue
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _in_two_runs(spark, source, order, rows_per_file, scratch, start):
    """Run a stream over the first files of a table, land the rest and run it again."""
    table = pq.read_table(source).sort_by([(name, "ascending") for name in order])
    folder = os.path.join(scratch, "landing")
    files = -(-table.num_rows // rows_per_file)
    for first, last in ((0, files // 2), (files // 2, files)):
        _land(table, folder, rows_per_file, first, last)
        start(folder).awaitTermination()
    return files


def test_page_streams_restart(spark, data_root, scratch):
    source = os.path.join(data_root, "odd", "registry_pages.parquet")
    tables = f"{scratch}/tables"

    def start(folder):
        stream = page_stream.page_stream(spark, folder)
        page_stream.stream_kpis(spark, stream, f"{scratch}/kpis", f"{scratch}/kpi_checkpoint").awaitTermination()
        return page_stream.stream_load_pages(stream, tables, f"{scratch}/checkpoint")

    files = _in_two_runs(spark, source, ["saved_at", "page_file"], 1, scratch, start)
    pages = spark.read.parquet(source)
    inc.add_pages(pages, f"{scratch}/once", 0, page_stream.arrival_key())
    got, once = inc.registry_so_far(spark, tables), inc.registry_so_far(spark, f"{scratch}/once")
    for (name, a), (_, b) in zip(got.tables.items(), once.tables.items(), strict=True):
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str), name
    expected = reports.q1_1_kpis(once.tables).collect()
    assert page_stream.latest_kpis(spark, f"{scratch}/kpis").collect() == expected
    assert spark.read.parquet(f"{scratch}/kpis/kpis").select("batch").distinct().count() >= files


def test_headline_counts_after_each_page_of_a_batch(spark, scratch):
    pages = [
        [study("NCT1", "COMPLETED", start="2015-01-01", enrollment=10), study("NCT2", "TERMINATED", start="2016-01-01")],
        [],
        [study("NCT1", "RECRUITING", start="2015-01-01"), study("NCT3", "RECRUITING", start="2017-01-01", enrollment=30), None],
        [study("NCT3", "COMPLETED", start="2017-01-01"), study("", "COMPLETED", start="2017-01-01")],
        [study("NCT4", "COMPLETED", start="2018-01-01", enrollment=50)],
    ]
    rows = [(f"page_{i}.json", datetime(2024, 1, 1 + i), json.dumps(page)) for i, page in enumerate(pages)]
    table = pa.table(dict(zip(["page_file", "saved_at", "body"], map(list, zip(*rows)), strict=True)))
    _land(table, f"{scratch}/landing", 1, 0, len(pages))
    expected = [(2, 1, 0, 1), (2, 1, 0, 1), (3, 1, 1, 1), (3, 1, 1, 1), (4, 2, 1, 1)]
    for per_batch, batches in ((None, 1), (2, 3), (1, 5)):
        root = f"{scratch}/kpis-{per_batch}"
        stream = page_stream.page_stream(spark, f"{scratch}/landing", per_batch)
        page_stream.stream_kpis(spark, stream, root, f"{root}-checkpoint").awaitTermination()
        kpis = spark.read.parquet(f"{root}/kpis").orderBy("page_file")
        assert [tuple(row)[1:5] for row in kpis.select("page_file", *page_stream.KPI_SUMS).collect()] == expected
        assert kpis.select("batch").distinct().count() == batches
        assert tuple(page_stream.latest_kpis(spark, root).first()) == (4, 2, 1, 1, 30)


def test_daily_counts_under_any_batches(spark, scratch):
    big = 2**60  # neighbouring ids of this size are equal as floating-point numbers
    feed_rows = [  # day, record id, trial, version
        (1, big, "NCT1", "2023-05-01"), (1, big + 1, "NCT1", "2023-04-01"), (1, big + 1, "NCT1", "2023-04-01"),
        (1, big + 2, "", None), (2, big + 3, None, "2023-01-01"), (2, big + 4, "NCT1", None), (2, big + 5, "NCT2", None),
        (2, big + 6, "NCT1", "2023-06-01"), (3, big + 7, "NCT1", "2023-05-15"), (3, big + 7, "NCT1", "2023-05-15"),
    ]
    study_type = pa.struct({
        "identificationModule": pa.struct({"nctId": pa.string()}),
        "statusModule": pa.struct({"lastUpdatePostDateStruct": pa.struct({"date": pa.string()})}),
    })
    table = pa.table({
        "record_id": [row[1] for row in feed_rows], "received_at": pa.array([datetime(2024, 1, row[0]) for row in feed_rows], pa.timestamp("us")),
        "protocolSection": pa.array([
            {"identificationModule": {"nctId": row[2]}, "statusModule": {"lastUpdatePostDateStruct": {"date": row[3]}}} for row in feed_rows
        ], study_type),
    })
    _land(table, f"{scratch}/landing", 1, 0, len(feed_rows))
    schema = spark.read.parquet(f"{scratch}/landing").schema
    for per_batch, batches in ((None, 1), (3, 4), (1, 10)):
        root = f"{scratch}/daily-{per_batch}"
        stream = feed_stream.record_stream(spark, f"{scratch}/landing", schema, per_batch)
        feed_stream.stream_daily_update_counts(stream, root, f"{root}-checkpoint").awaitTermination()
        counts = [(row.day.day, *row[1:]) for row in feed_stream.daily_counts(spark, root).collect()]
        assert counts == [(1, 3, 1, 1), (2, 4, 2, 1), (3, 1, 1, 1)]
        assert len([name for name in os.listdir(f"{root}-checkpoint/commits") if name.isdigit()]) == batches


def test_waiting_pages_are_stored_together(spark, scratch):
    pages = [[study("NCT1", "COMPLETED"), study("NCT2")], [study("NCT1", "TERMINATED")], [study("NCT3"), study("")]]
    table = pa.table({
        "page_file": ["page_9.json", "page_5.json", "page_1.json"], "saved_at": [datetime(2024, 1, 1 + i) for i in range(3)],
        "body": [json.dumps(page) for page in pages],
    })
    _land(table, f"{scratch}/landing", 1, 0, 3)
    stream = page_stream.page_stream(spark, f"{scratch}/landing")
    page_stream.stream_load_pages(stream, f"{scratch}/tables", f"{scratch}/checkpoint").awaitTermination()
    assert [name for name in os.listdir(f"{scratch}/checkpoint/commits") if name.isdigit()] == ["0"]
    loaded = inc.registry_so_far(spark, f"{scratch}/tables")
    trials = loaded.tables.trials.select("nct_id", "overall_status").collect()
    assert sorted(map(tuple, trials)) == [("NCT1", "COMPLETED"), ("NCT2", None), ("NCT3", None)]
    assert loaded.quarantine.count() == 1


def test_backlog_of_large_pages_is_one_batch(spark, scratch):
    body = os.urandom(15 << 20).hex()  # made up, so that compression keeps its size
    table = pa.table({"page_file": ["a", "b", "c"], "saved_at": [datetime(2024, 1, 1 + i) for i in range(3)], "body": [body] * 3})
    _land(table, f"{scratch}/landing", 1, 0, 3)
    sink = page_stream.page_stream(spark, f"{scratch}/landing").writeStream.format("noop").trigger(availableNow=True)
    sink.option("checkpointLocation", f"{scratch}/checkpoint").start().awaitTermination()
    assert [name for name in os.listdir(f"{scratch}/checkpoint/commits") if name.isdigit()] == ["0"]
