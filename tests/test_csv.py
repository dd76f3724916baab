import os
from decimal import Decimal

from trialflow.sources.csv import export_reports, write_report_csv


def test_csv_dialect(spark, scratch):
    df = spark.createDataFrame(
        [("Acme, Inc", 2, Decimal("50.0")), ('Say "hi"', 1, Decimal("1.50")), ("trailing ", 0, None), ("", 3, None),
         (None, 4, Decimal("0.10")), ("line\nbreak", 5, Decimal("2.00"))],
        "name string, n bigint, rate decimal(4,2)",
    )
    path = os.path.join(scratch, "out", "report.csv")
    with open(os.path.join(scratch, "stale.csv"), "w") as fh:
        fh.write("old")
    result = write_report_csv(spark, df, path).first()
    assert result["rows"] == 6
    data = open(path, "rb").read()
    assert data == (
        b'name,n,rate\r\n"Acme, Inc",2,50.00\r\n"Say ""hi""",1,1.50\r\ntrailing ,0,\r\n,3,\r\n,4,0.10\r\n'
        b'"line\nbreak",5,2.00\r\n'
    )
    write_report_csv(spark, df.limit(1), path)
    assert open(path, "rb").read() == b'name,n,rate\r\n"Acme, Inc",2,50.00\r\n'
    assert [f for f in os.listdir(os.path.dirname(path))] == ["report.csv"] or all(
        f.startswith(".") or f == "report.csv" for f in os.listdir(os.path.dirname(path))
    )


def test_empty_report_has_header(spark, scratch):
    df = spark.createDataFrame([], "a string, b bigint")
    path = os.path.join(scratch, "empty.csv")
    assert write_report_csv(spark, df, path).first()["rows"] == 0
    assert open(path, "rb").read() == b"a,b\r\n"


def test_failing_report_is_recorded(spark, scratch):
    def good(_):
        return spark.createDataFrame([(1,)], "x int")

    def bad(_):
        raise ValueError("broken report")

    manifest = export_reports(spark, {"good": good, "bad": bad, "also": good}, None, scratch)
    rows = {r["file"]: (r["rows"], r["error"]) for r in manifest.collect()}
    assert rows["good.csv"] == (1, None) and rows["also.csv"] == (1, None)
    assert rows["bad.csv"][0] is None and "broken report" in rows["bad.csv"][1]
