"""Training, saving and curves on small made-up messages."""

from __future__ import annotations

import random
import subprocess
import sys

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spamsift.operators import evaluate as E
from spamsift.operators import models as M
from spamsift.plans import jobs


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up messages: spam speaks of prizes; one text is missing, one label too."""
    draw = random.Random(1)
    say = lambda words: " ".join(draw.choices(words.split(), k=8))
    made = [(i, say("무료 당첨 쿠폰 click now") if i % 3 == 0 else say("회의 내일 점심 see you"), int(i % 3 == 0)) for i in range(240)]
    return spark.createDataFrame([*made, (240, None, 0), (241, "무료", None)], "id long, body string, spam int")


def test_any_table_trains_and_the_model_reloads_in_a_new_process(spark, rows, tmp_path):
    quality, path = jobs.train_job(rows, str(tmp_path / "run"), ["id"], "body", "spam")
    found = {r.split: r for r in quality.collect()}
    assert {k: r.rows for k, r in found.items()} == {"train": 168, "validation": 24, "test": 49}
    assert found["test"].roc_auc >= 0.9 and found["test"].f1 >= 0.8
    renamed, _ = jobs.train_job(rows.select("id", F.col("body").alias("t"), F.col("spam").alias("y"), F.rand().alias("more")),
                                str(tmp_path / "again"), ["id"], "t", "y")
    assert sorted(renamed.collect()) == sorted(quality.collect())
    texts = ["무료 쿠폰", None, "내일 회의"]
    own = M.score(M.load_model(path), spark.createDataFrame([(t,) for t in texts], "message string")).collect()
    script = ("import sys; from spamsift.session import build_session; from spamsift.operators import models as M; "
              "s = build_session('local[1]'); df = s.createDataFrame([(t,) for t in ['무료 쿠폰', None, '내일 회의']], 'message string'); "
              "print([r.spam_probability for r in M.score(M.load_model(sys.argv[1]), df).collect()])")
    out = subprocess.run([sys.executable, "-c", script, path], capture_output=True, text=True, timeout=120)
    assert out.stdout.strip().splitlines()[-1] == str([r.spam_probability for r in own]), out.stderr[-500:]


def test_missing_columns_are_named(rows, tmp_path):
    with pytest.raises(ValueError, match="label"):
        jobs.train_job(rows, str(tmp_path), ["id"], "body", "label")


def test_same_forest_however_the_input_is_partitioned(spark, rows):
    def importances(df):
        tagged = M.labelled_split(df, ["id"], "body", "spam").filter("split = 'train'")
        model = M.fit_spam_pipeline(tagged, ["id"], classifier=M.forest(num_trees=5))
        return sorted(M.feature_importances(model, spark).collect())

    assert importances(rows.repartition(7)) == importances(rows.coalesce(1))


def test_grid_marks_one_best_point(spark, rows):
    train = rows.select("id", F.col("body").alias("message"), F.col("spam").alias("is_spam")).filter("is_spam is not null")
    grid, model = M.grid_search(spark, train, (3, 50, 60), (2, 4), (2,), k=2, key_cols=["id"])
    found = grid.collect()
    assert len(found) == 6 and sum(r.is_best for r in found) == 1
    best = max(found, key=lambda r: r.mean_f1)
    assert next(r for r in found if r.is_best).mean_f1 == best.mean_f1
    assert abs(M.feature_importances(model, spark).agg(F.sum("importance")).first()[0] - 1) < 1e-9


def test_roc_points_are_numbered_across_buckets(spark):
    draw = random.Random(2)
    made = [(draw.choice([0.0, 1.0, 1e-9, 1 - 1e-9, draw.random(), draw.random() ** 20]), draw.randint(0, 1)) for _ in range(500)]
    points = sorted(E.roc_curve(spark.createDataFrame(made, "score double, label int")).collect(), key=lambda r: r.point)
    assert [r.point for r in points] == list(range(len(points)))
    assert [r.threshold for r in points] == sorted((r.threshold for r in points), reverse=True)
    for r in points:
        assert r.tpr == sum(s >= r.threshold and y for s, y in made) / sum(y for _, y in made)
    assert points[-1].fpr == 1.0


def test_boosting_stops_where_the_loss_series_says():
    assert M.best_round([5, 4, 3, 3.5, 3.2, 2.9, 3, 3, 3, 2], patience=3) == (6, True)  # the last round is never reached
    assert M.best_round([5, 4, 3, 3.5, 3.2], patience=3) == (3, False)
    assert M.best_round([1, 1, 1], patience=2) == (1, True)


def test_boosted_model_is_cut_back_to_its_best_round(spark, rows, tmp_path):
    noisy = rows.withColumn("spam", F.when(F.col("id") % 7 == 0, 1 - F.col("spam")).otherwise(F.col("spam")))
    model, quality = M.train_boosted(noisy, ["id"], "body", "spam", rounds=12, patience=3, partitions=2)
    kept = model.stages[-1]
    found = {r.split: r for r in quality.collect()}
    assert set(found) == {"train", "validation", "test"} and {r.rounds for r in found.values()} == {kept.getNumTrees}
    vectors = PipelineModel(stages=model.stages[:-1]).transform(
        M.labelled_split(noisy, ["id"], "body", "spam").withColumn("label", F.col("is_spam").cast("double")))
    fitted, checked = [M.packed(vectors.where(F.col("split") == part), ["id"], ["features", "label"], 2) for part in ("train", "validation")]
    whole = M.boosted_trees(fitted, checked, rounds=12, patience=99)
    losses = whole.evaluateEachIteration(checked)
    assert whole.getNumTrees == losses.index(min(losses)) + 1 == len(losses)
    texts = spark.createDataFrame([("무료 쿠폰",), (None,), ("내일 회의",)], "message string")
    M.save_model(model, str(tmp_path / "boosted"))
    assert M.score(M.load_model(str(tmp_path / "boosted")), texts).collect() == M.score(model, texts).collect()


def test_every_compared_model_beats_the_majority_class(spark, rows):
    labelled = rows.select("id", F.col("body").alias("message"), F.col("spam").alias("is_spam")).where("is_spam is not null")
    found = M.compare_models(spark, labelled, k=2, key_cols=["id"], partitions=2).where("metric = 'accuracy'").collect()
    assert {r.model for r in found} == set(M.COMPARED_MODELS) and all(2 / 3 < r["mean"] <= 1 for r in found)


def test_training_parts_grow_in_number_not_in_size(spark):
    assert M.fit_partitions(spark.range(100)) == M.FIT_PARTITIONS
    assert M.fit_partitions(spark.range(M.FIT_ROWS * 50 + 1)) == 51


def test_terms_for_the_vocabulary_lie_in_more_parts_as_the_table_grows(spark, monkeypatch):
    parts, fit = [], M.FE.fit_vocabulary
    monkeypatch.setattr(M, "FIT_ROWS", 10)
    monkeypatch.setattr(M.FE, "fit_vocabulary", lambda docs, *more: parts.append(docs.rdd.getNumPartitions()) or fit(docs, *more))
    messages = spark.range(300).select("id", F.concat(F.lit("word "), F.col("id") % 2).alias("message"))
    assert [term for term, _ in M.fit_vocabulary(messages, ["id"])] == ["word", "0", "1", "word 0", "word 1"]
    assert parts == [30]


def test_norm_is_worked_out_once_per_message(spark):
    """Terms see a finished norm: an aggregate inside their own function would run again for each of them."""
    counts = spark.createDataFrame([(Vectors.sparse(3, {0: 1.0, 2: 2.0}),), (Vectors.sparse(3, {}),)], StructType([StructField("tf", VectorUDT())]))
    weighted = M.TfIdfWeights(inputCol="tf", outputCol="features", idf=[3.0, 1.0, 2.0], sublinear=False).transform(counts)
    assert weighted.columns == ["tf", "features"]
    assert [list(r.features.toArray()) for r in weighted.collect()] == [[0.6, 0.0, 0.8], [0.0, 0.0, 0.0]]
    plan = weighted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == 1
