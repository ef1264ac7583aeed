"""Curves, areas and sweeps against worked examples."""

from __future__ import annotations

import pytest

from spamsift.operators import evaluate as E

RANKED = [(1, 0.95), (1, 0.90), (1, 0.85), (1, 0.85), (1, 0.80), (1, 0.75),
          (0, 0.25), (0, 0.18), (0, 0.16), (0, 0.14), (0, 0.14), (0, 0.12), (0, 0.09), (0, 0.07),
          (0, 0.05), (0, 0.03), (0, 0.02), (0, 0.02), (0, 0.0), (0, 0.0)]
TIED = [(1, 0.9), (0, 0.8), (1, 0.7), (1, 0.4), (0, 0.4), (0, 0.1)]


def frame(spark, rows, name="m"):
    return spark.createDataFrame([(name, y, int(s > 0.5), s) for y, s in rows],
                                 "model_name string, label int, prediction int, score double")


def test_recorded_curve_shapes(spark):
    df = frame(spark, RANKED)
    assert E.roc_curve(df, ["model_name"]).count() == 9
    assert E.pr_curve(df, ["model_name"]).count() == 17
    best = E.best_threshold(E.threshold_sweep(df, ["model_name"]), ["model_name"]).first()
    assert best["threshold"] == 0.1 + 2 * 0.1


def test_tied_scores(spark):
    df = frame(spark, TIED)
    assert E.roc_auc(df, ["model_name"]).first()["roc_auc"] == pytest.approx(0.722222, abs=1e-6)
    assert E.average_precision(df, ["model_name"]).first()["pr_auc"] == pytest.approx(0.755556, abs=1e-6)
    best = E.best_threshold(E.threshold_sweep(df, ["model_name"]), ["model_name"]).first()
    assert best["threshold"] == pytest.approx(0.2) and best["f1"] == pytest.approx(0.75)


def test_roc_auc_matches_pair_count(spark):
    import random
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(300)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    got = E.roc_auc(frame(spark, rows), ["model_name"]).first()["roc_auc"]
    assert got == pytest.approx(brute, abs=1e-12)


def test_single_class_auc_is_null(spark):
    df = frame(spark, [(1, 0.3), (1, 0.9)])
    assert E.roc_auc(df, ["model_name"]).first()["roc_auc"] is None


def test_class_report_recorded_counts(spark):
    rows = ([("m", 0, 0, 0.1)] * 210 + [("m", 0, 1, 0.9)] * 5 + [("m", 1, 0, 0.1)] * 6 + [("m", 1, 1, 0.9)] * 262)
    df = spark.createDataFrame(rows, "model_name string, label int, prediction int, score double")
    rep = {r["class"]: r for r in E.classification_report(df, ["model_name"]).collect()}
    assert rep["accuracy"]["f1"] == pytest.approx(0.977226, abs=1e-6)
    assert round(rep["1"]["precision"], 2) == 0.98 and round(rep["0"]["recall"], 2) == 0.98
