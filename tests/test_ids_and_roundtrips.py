import json
import os

from pyspark.sql import functions as F

from conftest import pages_df, study
from trialflow.operators.ids import assign_ids
from trialflow.plans import registry
from trialflow.sources.pages import parse_pages, read_study_pages, write_study_pages


def _pages(n_pages, per_page):
    out = {}
    k = 0
    for p in range(n_pages):
        studies = []
        for _ in range(per_page):
            studies.append(study(f"NCT{k % 37:04d}", "COMPLETED", ["PHASE2"], "2015", None, 10 + k, ["DRUG"],
                                 (f"Sponsor {k % 11}", "OTHER"), [(f"Collab {k % 5}", None)], [f"Cond {k % 13}"],
                                 [("France", None)] * (k % 3)))
            k += 1
        out[f"page_{p + 1:04d}.json"] = studies
    return out


def test_assign_ids_independent_of_partitioning(spark):
    df = spark.createDataFrame(
        [(f"p{p:03d}", s, m) for p in range(20) for s in range(15) for m in range(3)],
        "page_file string, study_pos int, mention_pos int",
    )
    order = ["page_file", "study_pos", "mention_pos"]
    base = {tuple(r[:3]): r[3] for r in assign_ids(df, order).select(*order, "row_id").collect()}
    shuffled = df.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    again = {tuple(r[:3]): r[3] for r in assign_ids(shuffled, order).select(*order, "row_id").collect()}
    assert base == again
    expected = {k: i + 1 for i, k in enumerate(sorted(base))}
    assert base == expected


def test_tables_same_under_any_partitioning(spark):
    pages = pages_df(spark, _pages(6, 25))
    one = registry.load_pages(pages.coalesce(1)).tables
    many = registry.load_pages(pages.repartition(5)).tables
    for (name, a), (_, b) in zip(one.items(), many.items()):
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect())), name


def test_write_then_read_pages_round_trip(spark, scratch):
    pages = pages_df(spark, {"page_0001.json": "[" + ",".join(
        [json.dumps(study("A")), "null", json.dumps(study("B")), json.dumps({"x": [1, {"y": None}]})]) + "]",
        "page_0002.json": json.dumps([study("C")] * 3)})
    studies = parse_pages(pages)
    folder = os.path.join(scratch, "pages")
    summary = write_study_pages(spark, studies, folder, page_size=2)
    assert sorted(map(tuple, summary.collect())) == [
        ("page_0001.json", 2, "A"), ("page_0002.json", 2, "B"), ("page_0003.json", 2, "C"),
        ("page_0004.json", 1, "C"),
    ]
    assert sorted(f for f in os.listdir(folder) if not f.startswith(".")) == [
        "page_0001.json", "page_0002.json", "page_0003.json", "page_0004.json"
    ]
    back = read_study_pages(spark, folder).orderBy("page_file", "study_pos")
    original = studies.orderBy("page_file", "study_pos")
    assert [json.loads(r["study_json"]) for r in back.collect()] == [
        json.loads(r["study_json"]) for r in original.collect()
    ]
    write_study_pages(spark, studies.limit(1), folder, page_size=2)
    assert sorted(f for f in os.listdir(folder) if not f.startswith(".")) == ["page_0001.json"]
