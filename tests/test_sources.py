"""Round trips through files and an embedded database in fresh folders."""

import datetime as dt
import os

from pyspark.sql import functions as F

from linkaudit.operators import reports
from linkaudit.sources import delimited


def test_extract_csv_keeps_file_order(spark, scratch):
    path = os.path.join(scratch, "extract.csv")
    header = ";".join(delimited.EXTRACT_HEADER)
    lines = [header]
    for i in range(50):
        lines.append(f"{1000 + i % 7};DL:12.00Mb-UL:3.00Mb;3000;12000;2024-01-16 07:12:00;7;E;12840.5;2910;NO;NO;SI;-1;1A")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    df = delimited.read_tests_csv(spark, path)
    rows = df.orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(50))
    assert [r.site_id for r in rows] == [1000 + i % 7 for i in range(50)]
    assert rows[0].down_kbps == 12840.5 and rows[0].test_time == dt.datetime(2024, 1, 16, 7, 12)


def test_report_csv_latin1_headers_and_decimal_comma(spark, scratch):
    folder = os.path.join(scratch, "reports")
    os.makedirs(folder)
    header = ";".join(delimited.REPORT_HEADER)
    # Made-up report lines for the test: a principal test and the same test repeated in the additional file.
    line = "10001;DL:12.00Mb-UL:3.00Mb;3000;12000;16/01/2024;7;E;12840,5;s/d;NO;SI;NO"
    for name in ("principal_2024-01", "adicional_2024-01"):
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="iso-8859-1") as f:
            f.write(header + "\n" + line + "\n")
    lines = delimited.read_report_csv(spark, folder)
    assert sorted(r.report_file for r in lines.collect()) == ["adicional_2024-01", "principal_2024-01"]
    register = spark.createDataFrame([(1, 10001, "1A", "x", "ACTIVO")], "register_id long, site_id long, site_class string, state string, status string")
    calendar = spark.createDataFrame([], "year int, month int, day int, name string")
    out = reports.ingest_reports(lines, register, calendar).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.source, row.down_kbps, row.up_kbps, row.meets_down, row.meets_up) == ("principal", 12840.5, None, "SI", "NO")
    assert row.test_date == dt.date(2024, 1, 16) and row.day_type == "hab"


def test_cut_lineage_round_trips_through_parquet(spark):
    from linkaudit import session

    df = spark.createDataFrame([(1, [1.5, None], {"a": 2}), (2, None, None)], "k long, xs array<double>, m map<string,int>")
    back = session.cut_lineage(df.where("k > 0"))
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())
    # A column of NULL type cannot be stored as Parquet: a reliable checkpoint is used instead.
    untyped = session.cut_lineage(df.select("k", F.lit(None).alias("nothing")))
    assert sorted((r.k, r.nothing) for r in untyped.collect()) == [(1, None), (2, None)]


def test_recent_window_range_reaches_the_scan(spark, sf001):
    import contextlib
    import io

    from linkaudit.plans.common import recent

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        recent(spark, sf001).explain("formatted")
    pushed = [line for line in out.getvalue().splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(test_time" in p and "LessThan(test_time" in p for p in pushed)


def test_input_position_holds_over_many_splits(spark, scratch):
    path = os.path.join(scratch, "long.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("n\n" + "".join(f"{i}\n" for i in range(20_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        rows = delimited.with_input_position(spark.read.option("header", True).csv(path).select("n", "_metadata"), "at").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(rows) == 20_000 and all(int(r.n) == r["at"] for r in rows)
