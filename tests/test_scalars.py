import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from trialflow.functions.scalars import clean_sponsor_name, highest_phase, parse_partial_date, rounded_ratio


def _one(spark, expr, values, ddl):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_partial_dates_parse(spark):
    got = _one(spark, parse_partial_date, ["2023-06-15", "2023-06", "2023", "2023-6-5", "2024-02-29"], "s string")
    assert got == [dt.date(2023, 6, 15), dt.date(2023, 6, 1), dt.date(2023, 1, 1), dt.date(2023, 6, 5),
                   dt.date(2024, 2, 29)]


def test_partial_dates_reject(spark):
    bad = [None, "", "2023-02-30", "2023-13", " 2023", "2023-06-15T00:00", "0000", "12023", "June 2023", "TBD",
           "2023-06-15\n", "2023-00", "2023-06-00"]
    assert _one(spark, parse_partial_date, bad, "s string") == [None] * len(bad)


def test_highest_phase(spark):
    arrays = [["PHASE1", "PHASE2"], ["PHASE3", "PHASE4"], ["NA", "EARLY_PHASE1"], ["X", "NA"], ["X", "Y"], None, [],
              [None, "X"], ["phase3", "PHASE2B"]]
    got = _one(spark, highest_phase, arrays, "p array<string>")
    assert got == ["PHASE2", "PHASE4", "EARLY_PHASE1", "NA", "X", None, None, None, "phase3"]


def test_clean_sponsor_names(spark):
    raw = ["\tA Inc. ", "A , .", "ACME;", "...", "", None, " Acme ", "\x1fAcme,;.", "Acme Corp",
           "  ", "A.B.", "Acme . "]
    got = _one(spark, clean_sponsor_name, raw, "s string")
    assert got == ["A Inc", "A , ", "ACME", "", None, None, "Acme", "Acme", "Acme Corp", "", "A.B", "Acme "]


def test_rounded_ratio(spark):
    df = spark.createDataFrame([(100, 16, 1), (201, 200, 2), (2300, 160, 2), (5, 2, 0), (1, 0, 1), (1, 3, 1),
                                (2, 3, 0), (0, 7, 1)], "n bigint, d bigint, k int")
    rows = df.collect()
    got = []
    for n, d, k in rows:
        got.append(df.filter((F.col("n") == n) & (F.col("d") == d)).select(
            rounded_ratio(F.col("n"), F.col("d"), k, 10)).first()[0])
    assert got == [Decimal("6.3"), Decimal("1.01"), Decimal("14.38"), Decimal("3"), None, Decimal("0.3"),
                   Decimal("1"), Decimal("0.0")]
