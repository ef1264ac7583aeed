"""End-to-end jobs: analyse, train, predict, evaluate and audit.

Each job reads its inputs once into a narrow projection, computes its tables
with the operators, writes every output under one run folder, and returns its
headline table.  The ``*_at`` functions bind a job to the standard message
tables in a data folder and write under the session's work root.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.functions import text as T
from spamsift.operators import audit as A
from spamsift.operators import evaluate as E
from spamsift.operators import models as M
from spamsift.operators import profile as Pr
from spamsift.operators import rules as R
from spamsift.session import run_dir, work_root
from spamsift.sources.exports import write_metrics, write_report, write_table
from spamsift.sources.tables import one_per_key, read_table, require_columns


def analyze_job(df: DataFrame, out_dir: str | None, text_col: str = "message",
                label_col: str = "is_spam") -> DataFrame:
    """Profile a labelled message table; write metrics, histograms and boxes."""
    require_columns(df, text_col, label_col)
    narrow = df.select(text_col, label_col).cache()
    metrics = Pr.analyze_metrics(narrow, text_col, label_col)
    if out_dir:
        write_metrics(metrics, os.path.join(out_dir, "dataset_analysis.json"))
        write_metrics(Pr.size_histogram(narrow, text_col), os.path.join(out_dir, "size_histogram.json"))
        write_metrics(Pr.length_box_stats(narrow, label_col, text_col), os.path.join(out_dir, "length_box.json"))
    return metrics


def analyze_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyze_job(read_table(spark, data_dir, "sms_train"), run_dir(spark, "analyze"))


def train_job(rows: DataFrame, out_dir: str, key_cols: list[str] = M.TRAIN_KEY, text_col: str = "message",
              label_col: str = "is_spam", partitions: int | None = None) -> tuple[DataFrame, str]:
    """Clean, split, fit n-gram TF-IDF and the weighted forest on any labelled table; save and report.

    Returns the per-split quality table and the saved model's path.
    """
    model, scored = M.train_classifier(rows, key_cols, text_col, label_col, partitions)
    model_path = M.save_model(model, os.path.join(out_dir, "spam_model"))
    path = os.path.join(out_dir, "training_results.json")
    quality = M.split_quality(scored).select("split", "rows", "spam_rows", "accuracy", "precision", "recall",
                                             "f1", "roc_auc")
    write_metrics(quality, path)
    write_curves(scored.filter(F.col("split") == "test"), out_dir, [], "spam_probability")
    return rows.sparkSession.read.schema(quality.schema).json(path), model_path


def write_curves(scores: DataFrame, out_dir: str, group_cols: list[str], score_col: str = "score") -> None:
    """Write ROC and precision-recall curves, the threshold sweep and the best threshold."""
    g = group_cols
    write_metrics(E.roc_curve(scores, g, score_col=score_col), os.path.join(out_dir, "roc_curve.json"), one_file=False)
    write_metrics(E.pr_curve(scores, g, score_col=score_col), os.path.join(out_dir, "pr_curve.json"), one_file=False)
    sweep = E.threshold_sweep(scores, g, score_col=score_col)
    write_metrics(sweep, os.path.join(out_dir, "threshold_sweep.json"))
    write_metrics(E.best_threshold(sweep, g), os.path.join(out_dir, "best_threshold.json"))


def train_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_job(read_table(spark, data_dir, "sms_train"), run_dir(spark, "train"))[0]


def train_reviews_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job on human-reviewed messages, with any spam class as label 1."""
    reviews = read_table(spark, data_dir, "spam_reviews").withColumn("label", T.binarize_label_expr("human_label"))
    return train_job(reviews, run_dir(spark, "train_reviews"), ["id"], "message", "label")[0]


def tuned_train_job(rows: DataFrame, out_dir: str, key_cols: list[str] = M.TRAIN_KEY, partitions: int | None = None) -> DataFrame:
    """Search the parameter grid on the train part, save the refitted best model and list its top terms.

    Every grid point's score and the model's validation and test metrics are written too.
    """
    spark = rows.sparkSession
    tagged = M.labelled_split(rows, key_cols).cache()
    grid, model = M.grid_search(spark, tagged.filter(F.col("split") == "train"), key_cols=key_cols, partitions=partitions)
    write_metrics(grid, os.path.join(out_dir, "grid.json"))
    M.save_model(model, os.path.join(out_dir, "spam_model"))
    held_out = M.score(model, tagged.filter(F.col("split") != "train")).withColumnRenamed("is_spam", "label")
    write_metrics(M.split_quality(held_out), os.path.join(out_dir, "tuned_results.json"))
    best = grid.filter("is_best").select("max_features", "n_trees", "min_split")
    return M.top_importances(M.feature_importances(model, spark), 20).select(
        "*", *[F.lit(value).alias(name) for name, value in best.first().asDict().items()])


def tuned_train_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuned_train_job(read_table(spark, data_dir, "sms_train"), run_dir(spark, "tuned_train"))


def evaluate_saved_model(model_path: str, reviews: DataFrame, out_dir: str, text_col: str = "message",
                         label_col: str = "human_label") -> DataFrame:
    """How much of each human class a saved model flags; full metrics and misclassified rows are written.

    Every row counts.  Labels only group and grade: the model never sees them.
    """
    require_columns(reviews, text_col, label_col)
    model = M.load_model(model_path)
    rows = reviews.select(F.col(text_col).alias("message"), F.col(label_col).alias("human_label"))
    write_table(M.score(model, rows), os.path.join(out_dir, "predictions.parquet"))
    scored = reviews.sparkSession.read.parquet(os.path.join(out_dir, "predictions.parquet"))
    graded = scored.withColumn("label", T.binarize_label_expr("human_label")).withColumnRenamed("spam_probability", "score")
    by_model = graded.withColumn("model_name", F.lit(os.path.basename(model_path)))
    write_metrics(E.evaluation_metrics(by_model, ["model_name"]), os.path.join(out_dir, "metrics.json"))
    write_metrics(E.confusion_matrix(graded, []), os.path.join(out_dir, "confusion_matrix.json"))
    write_metrics(E.classification_report(graded, []), os.path.join(out_dir, "classification_report.json"))
    write_curves(graded, out_dir, [])
    write_table(E.misclassified(graded), os.path.join(out_dir, "misclassified.csv"), bom=True)
    return scored.groupBy("human_label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prediction") == 1).alias("flagged"),
        F.avg("prediction").alias("flagged_share"), F.avg("spam_probability").alias("mean_probability"))


def evaluate_saved_model_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "evaluate_saved_model")
    _, model_path = train_job(read_table(spark, data_dir, "sms_train"), os.path.join(out, "train"))
    return evaluate_saved_model(model_path, read_table(spark, data_dir, "spam_reviews"), out)


def predict_job(spark: SparkSession, model_path: str, messages: DataFrame, out_dir: str | None,
                key_col: str = "msg_id", text_col: str = "message", label_col: str | None = None) -> DataFrame:
    """Score messages with a saved model; one row per distinct key.

    Writes the scored rows with all input columns; with a label column, also
    writes binary metrics and the class report.
    """
    require_columns(messages, key_col, text_col)
    for c in ("message_processed", "prediction", "spam_probability"):
        if c in messages.columns:
            raise ValueError(f"output column {c!r} already exists in the input")
    model = M.load_model(model_path)
    base = one_per_key(messages, [key_col], "received_at" if "received_at" in messages.columns else None,
                       text_col)
    base = base.withColumn("message_processed", T.normalize_text_expr(text_col))
    scored = M.score(model, base)
    if out_dir:
        write_table(scored, os.path.join(out_dir, "predictions.parquet"))
        scored = spark.read.parquet(os.path.join(out_dir, "predictions.parquet"))
        if label_col and label_col in messages.columns:
            s = scored.withColumnRenamed(label_col, "label")
            write_metrics(E.binary_metrics(s), os.path.join(out_dir, "binary_metrics.json"))
            write_metrics(E.classification_report(s), os.path.join(out_dir, "classification_report.json"))
    return scored


def predict_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "predict")
    _, model_path = train_job(read_table(spark, data_dir, "sms_train"), os.path.join(out, "train"))
    scored = predict_job(spark, model_path, read_table(spark, data_dir, "sms_traffic"), out)
    return scored.select("msg_id", "message_processed", "prediction", "spam_probability")


def evaluate_job(scores: DataFrame, out_dir: str | None, group_cols: list[str] = ("model_name",)) -> DataFrame:
    """Evaluate stored scores per model; write all tables and the error rows."""
    g = list(group_cols)
    require_columns(scores, "label", "prediction", "score", *g)
    s = scores.filter(F.col("label").isNotNull()).cache()
    metrics = E.evaluation_metrics(s, g)
    if out_dir:
        write_metrics(E.confusion_matrix(s, g), os.path.join(out_dir, "confusion_matrix.json"))
        write_metrics(E.classification_report(s, g), os.path.join(out_dir, "classification_report.json"))
        write_curves(s, out_dir, g)
        write_table(E.misclassified(s), os.path.join(out_dir, "misclassified.csv"), bom=True)
        path = write_metrics(metrics, os.path.join(out_dir, "evaluation_results.json"))
        metrics = scores.sparkSession.read.schema(metrics.schema).json(path)
    return metrics


def evaluate_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_job(read_table(spark, data_dir, "model_scores"), run_dir(spark, "evaluate"))


REVIEW_REQUIRED = {"message": "내용", "human_label": "휴먼 분류", "model_label": "AI 분류"}


def require_review_columns(df: DataFrame) -> None:
    missing = [f"{en} ({ko})" for en, ko in REVIEW_REQUIRED.items() if en not in df.columns]
    if missing:
        raise ValueError(f"missing required review column(s): {', '.join(missing)}")


def audit_profile(reviews: DataFrame) -> DataFrame:
    """Class sizes, length statistics, link/phone rates and agreement, long form."""
    require_review_columns(reviews)
    r = reviews.select("message", "human_label", "model_label").cache()
    sizes = Pr.label_distribution(r, "human_label").select(
        "human_label", F.col("count").cast("double").alias("count"), F.col("percentage").alias("pct"))
    desc = Pr.describe_by_label(r, "human_label").select(
        "human_label", F.col("count").cast("double").alias("length_count"), F.col("mean").alias("length_mean"),
        F.col("std").alias("length_std"), F.col("min").alias("length_min"), F.col("q25").alias("length_q25"),
        F.col("q50").alias("length_q50"), F.col("q75").alias("length_q75"), F.col("max").alias("length_max"))
    rates = (Pr.pattern_rate_long(r, "human_label").groupBy("human_label").pivot("feature", ["has_link", "has_phone"])
             .agg(F.first("rate")).select("human_label", F.col("has_link").alias("link_rate"),
                                          F.col("has_phone").alias("phone_rate")))
    per = sizes.join(desc, "human_label", "left").join(rates, "human_label", "left")
    names = ["count", "pct", "length_count", "length_mean", "length_std", "length_min", "length_q25",
             "length_q50", "length_q75", "length_max", "link_rate", "phone_rate"]
    per_long = per.select("human_label", *[F.col(c).cast("double") for c in names]).unpivot(
        ["human_label"], names, "metric", "value")
    is_spam = T.binarize_label_expr("human_label")
    corpus = r.agg(F.count(F.lit(1)).cast("double").alias("rows"),
                   F.avg(F.coalesce(F.col("model_label") == F.col("human_label"), F.lit(False)).cast("double"))
                   .alias("model_human_agreement"),
                   F.count_if(is_spam == 1).cast("double").alias("spam_rows"),
                   F.count_if(is_spam == 0).cast("double").alias("normal_rows"))
    corpus_long = corpus.select(F.lit(None).cast("string").alias("human_label"), "*").unpivot(
        ["human_label"], ["rows", "model_human_agreement", "spam_rows", "normal_rows"], "metric", "value")
    return per_long.unionByName(corpus_long).select("metric", "human_label", "value")


def audit_profile_job(reviews: DataFrame, out_dir: str | None) -> DataFrame:
    prof = audit_profile(reviews)
    if out_dir:
        write_metrics(prof, os.path.join(out_dir, "audit_profile.json"))
        write_report(prof.orderBy("human_label", "metric"), os.path.join(out_dir, "audit_profile"))
    return prof


def audit_profile_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_profile_job(read_table(spark, data_dir, "spam_reviews"), run_dir(spark, "audit_profile"))


def label_audit_job(spark: SparkSession, data_dir: str, out_dir: str, analyze_only: bool = False) -> DataFrame:
    """The full audit: profile, baseline forest with its top terms and, unless
    ``analyze_only``, the judge comparison over the recorded calls.  Returns
    (section, metric, key, value) rows; the first disagreements have their
    shortened texts as JSON in ``key`` and no value."""
    reviews = read_table(spark, data_dir, "spam_reviews")
    prof = audit_profile_job(reviews, out_dir).select(
        F.lit("profile").alias("section"), "metric", F.col("human_label").alias("key"), "value")
    model, scored = M.train_baseline(reviews)
    base = M.baseline_quality(scored)
    base_long = base.select(*[F.col(c).cast("double") for c in base.columns]).unpivot(
        [], base.columns, "metric", "value").select(F.lit("baseline").alias("section"), "metric",
                                                    F.lit(None).cast("string").alias("key"), "value")
    terms = M.top_importances(M.feature_importances(model, spark), 10).select(
        F.lit("top_terms").alias("section"), F.lit("importance").alias("metric"),
        F.col("term").alias("key"), F.col("importance").alias("value"))
    out = prof.unionByName(base_long).unionByName(terms)
    if analyze_only:
        return out
    calls = read_table(spark, data_dir, "judge_replies")
    agree = A.label_agreement(reviews, calls).select(
        F.lit("agreement").alias("section"), F.concat_ws("_", "pair", "kind").alias("metric"),
        F.lit(None).cast("string").alias("key"), F.col("rate").alias("value"))
    by_label = A.agreement_by_label(reviews, calls).select(
        F.lit("agreement_by_label").alias("section"), F.lit("raw_rate").alias("metric"),
        F.col("human_label").alias("key"), F.col("raw_rate").alias("value"))
    crosstab = A.label_crosstab(reviews, calls).select(
        F.lit("label_crosstab").alias("section"), F.col("verdict").alias("metric"),
        F.col("human_label").alias("key"), F.col("share").alias("value"))
    first = A.disagreements(reviews, calls)
    mismatches = first.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("double").alias(c) for c in ("mismatches", "mismatch_pct")]).unpivot(
        [], ["mismatches", "mismatch_pct"], "metric", "value").select(
        F.lit("disagreements").alias("section"), "metric", F.lit(None).cast("string").alias("key"), "value")
    examples = first.select(
        F.lit("disagreements").alias("section"), F.lit("example").alias("metric"),
        F.to_json(F.struct("id", "human_label", "verdict", "message", "reason")).alias("key"),
        F.lit(None).cast("double").alias("value"))
    summary = A.judge_summary(calls).withColumn("calls", F.col("calls").cast("double")).unpivot(
        ["verdict"], ["calls", "mean_latency_s"], "metric", "value").select(
        F.lit("judge_summary").alias("section"), "metric", F.col("verdict").alias("key"), "value")
    for part in (agree, by_label, crosstab, mismatches, examples, summary):
        out = out.unionByName(part)
    write_metrics(out, os.path.join(out_dir, "label_audit.json"))
    return out


def label_audit_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_audit_job(spark, data_dir, run_dir(spark, "label_audit"))


def label_audit_report(reviews: DataFrame, calls: DataFrame, out_dir: str) -> DataFrame:
    """Compare judge, legacy model and human reviewers; returns (section, item, verdict, value).

    The text report under ``<out_dir>/report`` adds the class profile, the
    accuracy and ten top terms of the baseline forest, and the first ten disagreements.
    """
    spark = reviews.sparkSession
    path = write_metrics(A.comparison(reviews, calls), os.path.join(out_dir, "comparison.json"))
    found = spark.read.schema("section string, item string, verdict string, value double").json(path)
    model, scored = M.train_baseline(reviews)
    none = F.lit(None).cast("string").alias("verdict")
    parts = [
        audit_profile(reviews).select(F.concat(F.lit("profile_"), "metric").alias("section"), F.col("human_label").alias("item"), none, "value"),
        M.baseline_quality(scored).select(F.lit("baseline").alias("section"), F.lit("accuracy").alias("item"), none,
                                          F.col("accuracy").cast("double").alias("value")),
        M.top_importances(M.feature_importances(model, spark), 10).select(
            F.lit("top_terms").alias("section"), F.col("term").alias("item"), none, F.col("importance").alias("value")),
        A.disagreements(reviews, calls).select(
            F.lit("disagreement").alias("section"), F.to_json(F.struct("id", "human_label", "message", "reason")).alias("item"), "verdict",
            F.lit(None).cast("double").alias("value"))]
    report = found
    for part in parts:
        report = report.unionByName(part)
    write_report(report, os.path.join(out_dir, "report"))
    return found


def label_audit_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_audit_report(read_table(spark, data_dir, "spam_reviews"), read_table(spark, data_dir, "judge_replies"),
                              run_dir(spark, "label_audit_report"))


def screening_throughput(model_path: str, traffic: DataFrame, history: str) -> DataFrame:
    """Score all traffic once against the clock, with a saved model; returns this run's row and appends it to ``history``.

    Messages and characters are counted by the scoring pass itself, and the clock
    stops when the last probability is there.  Each message id counts once, by
    its first delivery.
    """
    spark, model = traffic.sparkSession, M.load_model(model_path)
    began = time.perf_counter()
    first = R.first_delivery(traffic.select("msg_id", "message", "received_at")).select("message")
    messages, characters, _ = M.score(model, first).agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.length("message")), F.lit(0)), F.sum("spam_probability")).first()
    seconds = time.perf_counter() - began
    row = spark.createDataFrame(
        [(messages, characters, seconds, messages / seconds, characters / seconds)],
        "messages bigint, characters bigint, seconds double, messages_per_s double, characters_per_s double")
    row.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(history)
    return row


def screening_throughput_at(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = M.sms_classifier(spark, data_dir)
    path = M.save_model(model, os.path.join(run_dir(spark, "screening_throughput"), "spam_model"))
    return screening_throughput(path, read_table(spark, data_dir, "sms_traffic"),
                                os.path.join(work_root(spark), "history", "screening_throughput"))
