"""Exact split sizes, fold balance and the TF-IDF worked example."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from spamsift.operators import features as FE
from spamsift.operators import split as S


def test_stratified_sizes(spark):
    df = spark.createDataFrame([(i, 0) for i in range(70)] + [(100 + i, 1) for i in range(30)], "id int, is_spam int")
    got = {(r["split"], r["is_spam"]): r["count"]
           for r in S.stratified_split(df, "is_spam", ["id"]).groupBy("split", "is_spam").count().collect()}
    assert got == {("train", 0): 49, ("train", 1): 21, ("validation", 0): 7, ("validation", 1): 3,
                   ("test", 0): 14, ("test", 1): 6}


def test_split_is_stable_under_repartitioning(spark):
    df = spark.createDataFrame([(i, i % 3 == 0) for i in range(500)], "id int, y boolean").withColumn(
        "is_spam", F.col("y").cast("int"))
    a = {r["id"]: r["split"] for r in S.stratified_split(df, "is_spam", ["id"]).collect()}
    b = {r["id"]: r["split"] for r in S.stratified_split(df.repartition(7), "is_spam", ["id"]).collect()}
    assert a == b and len(a) == 500


def test_holdout_and_folds(spark):
    df = spark.createDataFrame([(i, i % 4 == 0) for i in range(1610)], "id int, y boolean").withColumn(
        "is_spam", F.col("y").cast("int"))
    got = {r["split"]: r["count"] for r in S.holdout_split(df, ["id"]).groupBy("split").count().collect()}
    assert got == {"train": 1127, "test": 483}
    folds = S.stratified_folds(df, "is_spam", ["id"]).groupBy("fold", "is_spam").count().collect()
    for r in folds:
        n = 1610 // 4 + 1 if r["is_spam"] == 1 else 1610 - (1610 // 4 + 1)
        assert r["count"] == n // 5 + (1 if r["fold"] < n % 5 else 0)


def test_grouped_split_keeps_copies_together(spark):
    rows = [(i, f"text {i % 50}", i % 2) for i in range(1000)]
    df = spark.createDataFrame(rows, "id int, message string, is_spam int")
    s = S.grouped_split(df, F.col("message"), "is_spam")
    assert s.groupBy("_g").agg(F.countDistinct("split").alias("n")).filter("n > 1").count() == 0
    sizes = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    assert sum(sizes.values()) == 1000
    for name, share in (("train", 0.7), ("validation", 0.1), ("test", 0.2)):
        assert abs(sizes.get(name, 0) - share * 1000) <= 10 + 20


def test_resample_sizes(spark):
    df = spark.createDataFrame([(i, int(i < 5)) for i in range(40)], "id int, is_spam int")
    got = {r["is_spam"]: r["count"] for r in S.resample_to_ratio(df, "is_spam", ["id"]).groupBy("is_spam").count().collect()}
    assert got == {1: 30, 0: 70}


def test_tfidf_worked_example(spark):
    docs = spark.createDataFrame([(1, "win win cash"), (2, "win cash now"), (3, "lunch now"), (4, "now")],
                                 "id int, message string")
    d = FE.ngram_docs(docs, ["id"])
    vocab = {r["term"]: r["idf"] for r in FE.fit_vocabulary(d, ["id"]).collect()}
    assert set(vocab) == {"cash", "win", "win cash", "now"}
    assert vocab["now"] == pytest.approx(1.223144, abs=1e-6) and vocab["win"] == pytest.approx(1.510826, abs=1e-6)
    w = {(r["id"], r["term"]): r["weight"] for r in FE.tfidf_long(d, FE.fit_vocabulary(d, ["id"]), ["id"]).collect()}
    assert w[(1, "win")] == pytest.approx(0.767495, abs=1e-6) and w[(2, "now")] == pytest.approx(0.423442, abs=1e-6)
    assert w[(3, "now")] == pytest.approx(1.0)


def test_sketch_drops_only_terms_outside_the_vocabulary(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices([f"w{n}" for n in range(40)], weights=range(1, 41), k=12)) + f" once{i}") for i in range(400)]
    docs = FE.ngram_docs(spark.createDataFrame(rows, "id int, message string"), ["id"]).cache()
    counted = FE.term_counts(docs, ["id"], weight_col="copies")
    kept = {r.term for r in FE.promising(counted, ["id"], 20, 2).select("term").distinct().collect()}
    totals = FE.term_stats(counted).where("df >= 2").orderBy(F.desc("tf_total"), "term").limit(20).collect()
    vocabulary = FE.fit_vocabulary(docs, ["id"], max_features=20).collect()
    assert {r.term: (r.df, r.tf_total) for r in vocabulary} == {r.term: (r.df, r.tf_total) for r in totals}
    assert {r.term for r in totals} <= kept and len(kept) < counted.select("term").distinct().count() / 4


@pytest.mark.parametrize("text, folded", [
    ("각 가다 x", "각 가다 x"), ("é 가", "e 가"), ("ａ１①ﬁ", "a11fi"), ("\u1100\u1161", "가"), ("e\u0301", "e"), ("", ""), (None, None)])
def test_accents_fold_and_hangul_stays_whole(text, folded):
    assert FE._fold_one(text) == folded
