import json

from trialflow.operators.graph import connected_components, sponsor_collaboration_components
from trialflow.sources.crawl import crawl_positions
from trialflow.sources.pages import parse_pages, unwrap_responses


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in links:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(ms) for ms in comp.values() for n in ms}


def test_components_match_union_find(spark):
    nodes = list(range(1, 61))
    links = [(n, f"k{(n * 7) % 23}") for n in nodes if n % 4] + [(n, f"chain{n // 2}") for n in range(30, 60)]
    links += [(1, "hub"), (59, "hub")]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node bigint"),
        spark.createDataFrame(links, "node bigint, key string"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == _union_find(nodes, links)


def _walk(calls):
    """Follow every crawl response by response: the first later answer to the token it names."""
    calls = [(*c[:3], json.loads(c[3])) for c in sorted(calls, key=lambda c: (c[1], c[0]))]
    calls = [c for c in calls if "studies" in c[3]]
    out = []
    for crawl, start in enumerate([c for c in calls if c[2] is None], 1):
        at, pos = start, 0
        while at:
            out.append((crawl, pos, at[0]))
            token = at[3].get("nextPageToken") if at[3]["studies"] else None
            later = [c for c in calls if token and c[2] == token and (c[1], c[0]) > (at[1], at[0])]
            at, pos = (later[0] if later else None), pos + 1
    return sorted(out)


def test_crawl_order_matches_sequential_walk(spark):
    def body(n, token):
        b = {"studies": [{"protocolSection": {}}] * n, "totalCount": 9}
        if token:
            b["nextPageToken"] = token
        return json.dumps(b)

    err = json.dumps({"error": "timeout"})
    # Made-up calls: (id, time, token sent, body). Retries, an orphan, two crawls.
    calls = [
        (1, 1, None, body(2, "t1")), (2, 2, "t1", err), (3, 3, "t1", body(2, "t2")), (4, 4, "t2", body(2, "t3")),
        (5, 5, "zz", body(1, "t9")), (6, 6, "t3", body(2, "t4")), (7, 7, "t4", body(0, None)),
        (8, 10, None, err), (9, 11, None, body(1, "u1")), (10, 12, "u1", body(1, "u2")),
        (11, 13, "u1", body(1, "u2")), (12, 14, "u2", body(1, None)),
        # Two crawls whose calls alternate; the second one uses a token of the first again.
        (20, 20, None, body(1, "a1")), (21, 21, None, body(1, "b1")), (22, 22, "a1", body(1, "a2")),
        (23, 23, "b1", body(1, "a1")), (24, 24, "a2", body(1, None)), (25, 25, "a1", body(1, "none")),
    ]
    df = spark.createDataFrame(
        [(i, t, tok, b) for i, t, tok, b in calls], "response_id bigint, requested_at bigint, page_token string, body string"
    )
    df = df.selectExpr("response_id", "timestamp_seconds(requested_at) as requested_at", "page_token", "body")
    got = sorted((r["crawl_no"], r["crawl_pos"], r["response_id"]) for r in crawl_positions(spark, df).collect())
    assert got == _walk(calls)
    assert [r for _, _, r in got if r >= 20] == [20, 22, 24, 21, 23, 25]


def test_components_of_a_long_chain(spark):
    nodes = spark.range(3000).withColumnRenamed("id", "node")
    links = nodes.selectExpr("node", "explode(array(node, node + 1)) as key")
    assert connected_components(nodes, links).select("component").distinct().collect() == [(0,)]


def test_repeated_json_keys_lose_nothing(spark):
    study = '{"protocolSection": {"identificationModule": {"nctId": "N0", "nctId": "N1"}}}'
    pages = spark.createDataFrame([("page_0001.json", f"[{study}]")], "page_file string, body string")
    assert [r.nct_id for r in parse_pages(pages).collect()] == ["N1"]
    calls = spark.createDataFrame([(1, f'{{"studies": [{study}, {study}]}}')], "response_id bigint, body string")
    assert [(r.study_pos, r.nct_id) for r in unwrap_responses(calls).collect()] == [(0, "N1"), (1, "N1")]


def test_sponsors_that_share_trials_form_a_network(spark):
    sponsors = spark.createDataFrame([(1,), (2,), (3,), (4,)], "sponsor_id bigint")
    links = spark.createDataFrame([("T1", 1), ("T1", 3), ("T2", 3), ("T2", 4), ("T3", 2)], "nct_id string, sponsor_id bigint")
    got = sponsor_collaboration_components(sponsors, links).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 3), (2, 2, 1), (3, 1, 3), (4, 1, 3)]
