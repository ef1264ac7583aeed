"""CSV and JSON exports read back exactly: blanks, quotes, line breaks,
NULL versus "", microsecond timestamps."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from spamsift.sources import exports as X
from tests.conftest import data_root


def test_csv_round_trip_of_odd_values(spark):
    # Made-up rows with the awkward cases.
    rows = [(1, "a,b", "line1\r\nline2", dt.datetime(2025, 1, 1, 0, 0, 0, 123456)),
            (2, "", None, None), (3, None, '  "quoted"  ', dt.datetime(2025, 6, 30, 23, 59, 59, 999999)),
            (4, " lead", "trail ", dt.datetime(2025, 3, 1))]
    df = spark.createDataFrame(rows, "id long, a string, b string, t timestamp")
    path = os.path.join(tempfile.mkdtemp(prefix="spamsift-csv-"), "t.csv")
    X.write_table(df, path)
    back = X.read_written_table(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_bom_header(spark):
    df = spark.createDataFrame([(1, "x")], "id long, a string")
    path = os.path.join(tempfile.mkdtemp(prefix="spamsift-csv-"), "e.csv")
    X.write_table(df.coalesce(1), path, bom=True)
    part = [f for f in os.listdir(path) if f.startswith("part-")][0]
    with open(os.path.join(path, part), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"


def test_traffic_round_trip(spark):
    d = os.path.join(data_root(), "odd")
    from spamsift.sources.tables import read_table
    got = X.write_table_at(spark, d)
    src = read_table(spark, d, "sms_traffic")
    assert got.count() == src.count()
    assert src.exceptAll(got).count() == 0 and got.exceptAll(src).count() == 0


def test_metrics_round_trip(spark):
    d = os.path.join(data_root(), "sf0.001")
    from spamsift.operators.evaluate import binary_metrics
    from spamsift.sources.tables import read_table
    want = binary_metrics(read_table(spark, d, "model_scores"), ["model_name"])
    got = X.write_metrics_at(spark, d)
    assert sorted(got.collect()) == sorted(want.collect())


def test_long_tables_are_written_as_files_of_bounded_length(spark, tmp_path):
    df = spark.range(X.CSV_ROWS * 2 + 1).coalesce(1)
    X.write_table(df, str(tmp_path / "long.csv"))
    assert len(list((tmp_path / "long.csv").glob("part-*"))) == 3
    assert X.read_written_table(spark, str(tmp_path / "long.csv"), df.schema).distinct().count() == X.CSV_ROWS * 2 + 1
