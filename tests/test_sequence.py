"""Per-key neighbours over range partitions equal a plain sequential scan, also
when one key holds most rows and spans many partitions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from trialflow.operators.sequence import sequence_neighbors


def _brute(rows):
    out = {}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(r[0], []).append(r)
    for key, seq in by_key.items():
        best = None
        for i, (k, pos, status, day) in enumerate(seq):
            prev = seq[i - 1] if i else None
            nxt = seq[i + 1] if i + 1 < len(seq) else None
            out[pos] = (prev[2] if prev else None, nxt[2] if nxt else None, i == 0, nxt is None, best)
            if day is not None:
                best = day if best is None else max(best, day)
    return out


@pytest.mark.parametrize("parts", [1, 3, 7, 16])
def test_neighbors_match_scan(spark, parts):
    rnd = random.Random(parts)
    rows = []
    for pos in range(400):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randrange(25)}"
        day = None if rnd.random() < 0.2 else dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randrange(300))
        status = rnd.choice(["A", "B", None])
        rows.append((key, pos, status, day))
    df = spark.createDataFrame(rows, "k string, pos bigint, status string, day date")
    got = sequence_neighbors(df, "k", [F.col("pos")], ["status"], max_date="day", partitions=parts)
    result = {r["pos"]: (r["prev_status"], r["next_status"], r["is_first"], r["is_last"], r["max_before"])
              for r in got.collect()}
    assert result == _brute(rows)


def test_neighbors_inside_a_union(spark):
    rows = [("hot", p, "A" if p % 2 else "B", None) for p in range(60)] + [("cold", 100, "A", None)]
    df = spark.createDataFrame(rows, "k string, pos bigint, status string, day date")
    seq = sequence_neighbors(df, "k", [F.col("pos")], ["status"], partitions=5)
    other = spark.createDataFrame([("x", 999, None, None, None, None, True, True)], seq.schema)
    got = {r["pos"]: r["is_last"] for r in other.unionByName(seq).collect() if r["k"] != "x"}
    assert sorted(p for p, last in got.items() if last) == [59, 100]


def test_running_totals(spark):
    from trialflow.operators import ids

    rows = [(f"p{i:04d}", (i * 7) % 13) for i in range(300)]
    df = spark.createDataFrame(rows, "page string, n bigint")
    expected, acc = {}, 0
    for page, n in rows:
        expected[page] = acc
        acc += n
    for pages in (df, df.repartition(4)):
        assert {r["page"]: r["off"] for r in ids.running_totals(pages, "page", "n", "off").collect()} == expected
