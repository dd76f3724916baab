import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trialflow.llm import url_filter, vector_search

RULES = [("com", "/", "allow"), ("bad.com", "/x/", "block"), ("ok.bad.com", "/x/", "allow"), ("net", "", "block")]


def test_urls(spark):
    urls = {
        1: "https://www.BAD.com/x/1?q=http://a.net", 2: "http://ok.bad.com/x/", 3: "http://bad.com/X/", 4: "http://notbad.com#/x/",
        5: "http://a.net", 6: "bad.com/x/", 7: None, 8: "", 9: "http://bad.com/x/y#z", 10: "://net/é/?a", 11: "http:///x/",
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in urls.items()] + [(9, urls[9], "x")], "page_id long, url string, rule string")
    rows = url_filter.filter_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {
        1: ("www.bad.com", "/x/1", "bad.com/x/", "block"), 2: ("ok.bad.com", "/x/", "ok.bad.com/x/", "allow"),
        3: ("bad.com", "/X/", "com/", "allow"), 4: ("notbad.com", "", None, "allow"), 5: ("a.net", "", "net", "block"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("bad.com", "/x/y", "bad.com/x/", "block"), 10: ("net", "/é/", "net", "block"), 11: ("", "/x/", None, "allow"),
    }
    assert len(rows) == 12


def test_url_filter_passes_all_that_is_listed(spark):
    listed = spark.range(3000).select(F.concat(F.lit("h"), "id").alias("key"))
    table = url_filter.build_filter(listed)
    hashes = np.array([r[0] for r in listed.select(F.xxhash64("key")).collect()])
    word, bits = url_filter._word_and_bits(hashes, len(table))
    assert ((table[word] & bits) == bits).all()
    other = np.array([r[0] for r in spark.range(3000).select(F.xxhash64(F.concat(F.lit("g"), "id"))).collect()])
    word, bits = url_filter._word_and_bits(other, len(table))
    assert ((table[word] & bits) == bits).mean() < 0.1


def test_search_equals_brute_force_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 150)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(5)
    centres = rng.integers(-60, 60, (8, 6))
    points = centres[rng.integers(0, 8, 700)] + rng.integers(-3, 4, (700, 6))
    points[100:140] = points[100]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(1000, None), (1020, [1.0, None] * 3), (1040, [math.nan] * 6), (1060, [math.inf] * 6), (None, [1.0] * 6), (1080, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = vector_search.top_inner_products(vectors, F.col("vec_id") % 20 == 0).collect()
    expected = []
    for i in range(0, 700, 20):
        best = sorted((-int(points[i] @ p), j) for j, p in enumerate(points) if j != i)[:20]
        expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


def test_queries_skip_regions_without_better_vectors():
    rng = np.random.default_rng(6)
    middles = 1000.0 * np.eye(8)
    points = middles[np.arange(800) % 8] + rng.integers(-5, 6, (800, 8))
    centres = vector_search.region_centres(points.tolist(), 32)[8]
    rows = pa.record_batch({
        "width": pa.array([8] * 800, pa.int32()), "vector": pa.array(points.tolist(), pa.list_(pa.float64())),
    })
    dealt = next(vector_search._deal({8: centres})(iter([rows])))
    region, distance = dealt["region"].to_numpy(), dealt["distance"].to_numpy()
    numbers = np.unique(region)
    radii = np.array([distance[region == n].max() for n in numbers])
    floor = np.array([np.sort(points[i] @ points.T)[-20] for i in range(8)]).astype(np.int64)
    block = pa.record_batch({
        "width": pa.array([8], pa.int32()), "shard": pa.array([0]), "query_ids": [np.arange(8).tobytes()],
        "queries": [points[:8].tobytes()], "floor": [floor.tobytes()],
    })
    visits = set()
    for batch in vector_search._to_regions({8: (numbers, centres[numbers], radii)})(iter([block])):
        for row in batch.to_pylist():
            visits |= {(i, row["region"]) for i in np.frombuffer(row["query_ids"], np.int64).tolist()}
    best = {(i, region[j]) for i in range(8) for j in np.flatnonzero(points[i] @ points.T >= floor[i])}
    assert best <= visits and len(visits) <= 8 * len(numbers) / 3


def test_search_over_lengths_that_the_sample_missed(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 10)
    monkeypatch.setattr(vector_search, "region_centres", lambda sample, regions: {2: np.zeros((1, 2))})
    rows = [(i, [float(i % 7), 1.0, float(i % 3)]) for i in range(60)] + [(100 + i, [float(i), 1.0]) for i in range(30)]
    found = vector_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 20 == 0)
    expected = []
    for i, query in rows:
        if i % 20 == 0:
            scores = sorted((-int(np.dot(query, p)), j) for j, p in rows if j != i and len(p) == len(query))
            expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:20], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_with_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (0, [1.0, 2.0]), (3, [2.0, 0.0]), (4, [5.0])], "vec_id long, vector array<double>")
    found = vector_search.top_inner_products(vectors, F.col("vec_id") == 0)
    assert list(map(tuple, found.collect())) == [(0, 1, 3, 2)]
    assert vector_search.top_inner_products(vectors.limit(0), F.col("vec_id") == 0).count() == 0
