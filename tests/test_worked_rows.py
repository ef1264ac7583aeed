"""Operators and jobs on a few rows whose results are worked out by hand; all messages are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from spamsift.operators import profile, split
from spamsift.plans import jobs

T0 = dt.datetime(2025, 3, 1, 15, 30)  # half past midnight on Sunday, 2 March, in Korea


def test_histogram_bins_are_equal_and_the_last_is_closed(spark):
    df = spark.createDataFrame([("a" * n,) for n in (0, 1, 5, 9, 10)] + [(None,)], "message string")
    rows = profile.size_histogram(df, bins=5).collect()
    lengths = {r.bin: (r.lower, r.upper, r["count"]) for r in rows if r.measure == "length"}
    assert lengths == {0: (0, 2, 2), 1: (2, 4, 0), 2: (4, 6, 1), 3: (6, 8, 0), 4: (8, 10, 2)}
    assert sum(r["count"] for r in rows if r.measure == "words") == 5


def test_sample_has_n_rows_and_stays_the_same(spark):
    df = spark.createDataFrame([(i,) for i in range(30)], "id int")
    drawn = {r.id for r in split.sample_n(df, ["id"], 10).collect()}
    assert len(drawn) == 10 and drawn == {r.id for r in split.sample_n(df.repartition(7), ["id"], 10).collect()}
    assert drawn != {r.id for r in split.sample_n(df, ["id"], 10, seed=1).collect()}
    assert split.sample_n(df, ["id"], 99).count() == 30


def test_analyze_job_counts_and_writes(spark, tmp_path):
    df = spark.createDataFrame([("ab cd", 0), ("http://x.kr", 1), (None, 1), ("", None)], "message string, is_spam int")
    got = {(r.metric, r.label): r.value for r in jobs.analyze_job(df, str(tmp_path)).collect()}
    assert got["rows", None] == 4 and got["null_texts", None] == 1 and got["empty_texts", None] == 1 and got["url_count", None] == 1
    assert got["label_pct", 1] == 50 and got["url_rate", 1] == 1 and got["length_mean", 0] == 5
    assert spark.read.json(str(tmp_path / "dataset_analysis.json")).count() == len(got)


def test_evaluate_job_returns_what_it_wrote(spark, tmp_path):
    scores = spark.createDataFrame([("m", 1, 1, 0.9), ("m", 1, 0, 0.4), ("m", 0, 0, 0.2), ("m", 0, 1, 0.8), ("m", None, 1, 0.8)],
                                   "model_name string, label int, prediction int, score double")
    got = {row.metric: row.value for row in jobs.evaluate_job(scores, str(tmp_path)).collect()}
    assert all(got[name] == 0.5 for name in ("accuracy", "precision", "recall", "f1")) and got["roc_auc"] == 0.75 and got["errors"] == 2
    assert spark.read.option("header", True).csv(str(tmp_path / "misclassified.csv")).count() == 2
