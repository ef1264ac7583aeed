"""Evaluation of stored or fresh model scores, per model or any grouping.

Counting metrics are one aggregate of ``count_if`` terms.  Curves need
running totals over distinct scores in descending order; ``score_steps``
computes them in two levels (score buckets, then rows inside a bucket) so no
window ever holds all distinct scores of a model in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.session import run_dir
from spamsift.sources.exports import write_table
from spamsift.sources.tables import read_table, require_columns

DEFAULT_THRESHOLDS = tuple(0.1 + i * 0.1 for i in range(9))  # 0.1 .. 0.9 as doubles
SCORE_BUCKETS = 4096


def _div0(a: Column, b: Column) -> Column:
    """a / b, or 0 when b is 0 (the metric convention for empty denominators)."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _divnull(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def _labelled(df: DataFrame, label_col: str) -> DataFrame:
    return df.filter(F.col(label_col).isNotNull())


def _counts(df: DataFrame, group_cols: list[str], label_col: str, pred: Column) -> DataFrame:
    y = F.col(label_col)
    return _labelled(df, label_col).groupBy(*group_cols).agg(
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count(F.lit(1)).alias("n"),
    )


def _metric_cols(tp="tp", tn="tn", fp="fp", fn="fn", n="n") -> list[Column]:
    tp, tn, fp, fn, n = (F.col(c) for c in (tp, tn, fp, fn, n))
    return [
        _div0(tp + tn, n).alias("accuracy"),
        _div0(tp, tp + fp).alias("precision"),
        _div0(tp, tp + fn).alias("recall"),
        _div0(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def confusion_matrix(df: DataFrame, group_cols: list[str] | None = None, label_col: str = "label",
                     pred_col: str = "prediction") -> DataFrame:
    """Counts of actual by predicted class, all four cells per group."""
    g = list(group_cols or [])
    require_columns(df, label_col, pred_col, *g)
    c = _counts(df, g, label_col, F.col(pred_col))
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                               F.col(name).alias("count"))
                      for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return c.select(*g, F.explode(cells).alias("c")).select(*g, "c.actual", "c.predicted", "c.count")


def binary_metrics(df: DataFrame, group_cols: list[str] | None = None, label_col: str = "label",
                   pred_col: str = "prediction") -> DataFrame:
    """Accuracy and spam-class precision, recall and F1; empty denominators give 0."""
    g = list(group_cols or [])
    require_columns(df, label_col, pred_col, *g)
    return _counts(df, g, label_col, F.col(pred_col)).select(*g, *_metric_cols())


def classification_report(df: DataFrame, group_cols: list[str] | None = None, label_col: str = "label",
                          pred_col: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy and averages."""
    g = list(group_cols or [])
    require_columns(df, label_col, pred_col, *g)
    c = _counts(df, g, label_col, F.col(pred_col))
    tp, tn, fp, fn, n = (F.col(x) for x in ("tp", "tn", "fp", "fn", "n"))
    p1, r1, f1 = _div0(tp, tp + fp), _div0(tp, tp + fn), _div0(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = _div0(tn, tn + fn), _div0(tn, tn + fp), _div0(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _div0(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    null = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", null, null, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", _div0(p0 * s0 + p1 * s1, n), _div0(r0 * s0 + r1 * s1, n),
            _div0(f0 * s0 + f1 * s1, n), n),
    )
    return c.select(*g, F.explode(rows).alias("r")).select(*g, "r.*")


def score_bucket(score: Column, buckets: int = SCORE_BUCKETS) -> Column:
    """A bucket number that rises with the score and is ever finer towards 0 and 1, where classifiers crowd.

    Each halving of the distance to 0 or 1 has ``buckets`` buckets.
    """
    far = 64 * buckets
    return (F.when(score <= 0, -far).when(score >= 1, far)
            .when(score < 0.5, F.greatest(F.floor(F.log2(score) * buckets), F.lit(-far)))
            .otherwise(F.floor(-F.log2(1 - score) * buckets))).cast("int")


def score_steps(df: DataFrame, group_cols: list[str], label_col: str = "label",
                score_col: str = "score", buckets: int = SCORE_BUCKETS) -> DataFrame:
    """One row per (group, distinct score) in descending score order.

    Columns: ``score``, ``pos`` / ``neg`` at that score, cumulative ``tp`` /
    ``fp`` of rows with score >= it, ``k`` (0-based position), ``n_steps``,
    the group totals ``P`` / ``N``, and the next step's ``next_pos`` /
    ``next_neg`` (NULL on the last step).

    The running sums are two-level: scores fall into ``buckets`` monotone
    buckets; a small per-bucket table gets exclusive offsets through a window
    per group, and rows get local running sums through a window per (group,
    bucket).  The per-score table is already aggregated, so each window holds
    at most one bucket's distinct scores.
    """
    g = list(group_cols)
    require_columns(df, label_col, score_col, *g)
    base = df.filter(F.col(label_col).isNotNull() & F.col(score_col).isNotNull())
    s = (base.groupBy(*g, F.col(score_col).cast("double").alias("score"))
         .agg(F.count_if(F.col(label_col) == 1).alias("pos"),
              F.count_if(F.col(label_col) != 1).alias("neg")))
    s = s.withColumn("b", score_bucket(F.col("score"), buckets))
    first_in_b = F.max_by(F.struct("pos", "neg"), F.col("score"))
    per_b = s.groupBy(*g, "b").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"),
                                    F.count(F.lit(1)).alias("bn"), first_in_b.alias("bfirst"))
    wg = Window.partitionBy(*g).orderBy(F.col("b").desc())
    wg_all = Window.partitionBy(*g)
    before = wg.rowsBetween(Window.unboundedPreceding, -1)
    per_b = per_b.select(
        *g, "b",
        F.coalesce(F.sum("bpos").over(before), F.lit(0)).alias("opos"),
        F.coalesce(F.sum("bneg").over(before), F.lit(0)).alias("oneg"),
        F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("on"),
        F.lead("bfirst").over(wg).alias("nfirst"),
        F.sum("bpos").over(wg_all).alias("P"),
        F.sum("bneg").over(wg_all).alias("N"),
        F.sum("bn").over(wg_all).alias("n_steps"),
    )
    wb = Window.partitionBy(*g, "b").orderBy(F.col("score").desc())
    upto = wb.rowsBetween(Window.unboundedPreceding, 0)
    local = s.select(
        *g, "b", "score", "pos", "neg",
        F.sum("pos").over(upto).alias("lpos"),
        F.sum("neg").over(upto).alias("lneg"),
        (F.row_number().over(wb) - 1).alias("lk"),
        F.lead(F.struct("pos", "neg")).over(wb).alias("lnext"),
    )
    j = local.join(per_b, [*g, "b"])
    nxt = F.coalesce(F.col("lnext"), F.col("nfirst"))
    return j.select(
        *g, "b", "score", "pos", "neg",
        (F.col("opos") + F.col("lpos")).alias("tp"),
        (F.col("oneg") + F.col("lneg")).alias("fp"),
        (F.col("on") + F.col("lk")).cast("int").alias("k"),
        F.col("n_steps").cast("int").alias("n_steps"), "P", "N",
        nxt["pos"].alias("next_pos"), nxt["neg"].alias("next_neg"),
    )


def roc_curve(df: DataFrame, group_cols: list[str] | None = None, label_col: str = "label",
              score_col: str = "score") -> DataFrame:
    """ROC points at distinct scores, collinear interior points dropped.

    Starts at (threshold +inf, 0, 0).  A point is interior-collinear exactly
    when the next score has the same positive and negative counts as its own.
    """
    g = list(group_cols or [])
    st = score_steps(df, g, label_col, score_col)
    keep = ((F.col("k") == 0) | (F.col("k") == F.col("n_steps") - 1)
            | (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg")))
    own = Window.partitionBy(*g, "b").orderBy(F.col("score").desc())
    kept = st.filter(keep).withColumn("_n", F.row_number().over(own))
    higher = Window.partitionBy(*g).orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = kept.groupBy(*g, "b").agg(F.count(F.lit(1)).alias("_c")).select(
        *g, "b", F.coalesce(F.sum("_c").over(higher), F.lit(0)).alias("_before"))
    pts = kept.join(offsets, [*g, "b"]).select(
        *g, (F.col("_before") + F.col("_n")).cast("int").alias("point"), F.col("score").alias("threshold"),
        _divnull(F.col("fp"), F.col("N")).alias("fpr"), _divnull(F.col("tp"), F.col("P")).alias("tpr"))
    start = st.filter(F.col("k") == 0).select(
        *g, F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return start.unionByName(pts)


def roc_auc(df: DataFrame, group_cols: list[str] | None = None, label_col: str = "label",
            score_col: str = "score") -> DataFrame:
    """Trapezoid area under the ROC curve; NULL when a class is absent.

    Each distinct score adds the trapezoid neg * (tp_before + tp_after) / 2,
    which counts tied positive/negative pairs as one half.
    """
    g = list(group_cols or [])
    st = score_steps(df, g, label_col, score_col)
    area = F.col("neg") * (2 * F.col("tp") - F.col("pos")) / 2.0
    a = st.groupBy(*g).agg(F.sum(area).alias("a"), F.first("P").alias("P"), F.first("N").alias("N"))
    return a.select(*g, F.when((F.col("P") > 0) & (F.col("N") > 0),
                               F.col("a") / (F.col("P") * F.col("N"))).alias("roc_auc"))


def pr_curve(df: DataFrame, group_cols: list[str] | None = None, label_col: str = "label",
             score_col: str = "score") -> DataFrame:
    """Precision and recall at every distinct score, plus the (1, 0) end point."""
    g = list(group_cols or [])
    st = score_steps(df, g, label_col, score_col)
    pts = st.select(*g, (F.col("k") + 1).cast("int").alias("point"), F.col("score").alias("threshold"),
                    _divnull(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    _divnull(F.col("tp"), F.col("P")).alias("recall"))
    end = (st.filter(F.col("k") == 0)
           .select(*g, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                   F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")))
    return end.unionByName(pts)


def average_precision(df: DataFrame, group_cols: list[str] | None = None, label_col: str = "label",
                      score_col: str = "score") -> DataFrame:
    """Step-wise sum of precision times recall gain, as ``pr_auc``."""
    g = list(group_cols or [])
    st = score_steps(df, g, label_col, score_col)
    term = F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))
    a = st.groupBy(*g).agg(F.sum(term).alias("s"), F.first("P").alias("P"))
    return a.select(*g, F.when(F.col("P") > 0, F.col("s") / F.col("P")).alias("pr_auc"))


def threshold_sweep(df: DataFrame, group_cols: list[str] | None = None, label_col: str = "label",
                    score_col: str = "score", thresholds: tuple[float, ...] = DEFAULT_THRESHOLDS
                    ) -> DataFrame:
    """Binary metrics at each cut-off, predicting spam when score >= cut-off.

    All cut-offs are counted in one aggregate (four ``count_if`` per cut-off),
    so the sweep is a single pass with partial aggregation.
    """
    g = list(group_cols or [])
    require_columns(df, label_col, score_col, *g)
    base = df.filter(F.col(label_col).isNotNull() & F.col(score_col).isNotNull())
    y, s = F.col(label_col), F.col(score_col)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, t in enumerate(thresholds):
        hit = s >= F.lit(t)
        aggs += [F.count_if((y == 1) & hit).alias(f"tp{i}"), F.count_if((y != 1) & ~hit).alias(f"tn{i}"),
                 F.count_if((y != 1) & hit).alias(f"fp{i}"), F.count_if((y == 1) & ~hit).alias(f"fn{i}")]
    a = base.groupBy(*g).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                              F.col(f"tn{i}").alias("tn"), F.col(f"fp{i}").alias("fp"),
                              F.col(f"fn{i}").alias("fn"))
                     for i, t in enumerate(thresholds)])
    return (a.select(*g, "n", F.explode(rows).alias("r"))
            .select(*g, "n", "r.*").select(*g, "threshold", *_metric_cols()))


def best_threshold(sweep: DataFrame, group_cols: list[str] | None = None, metric: str = "f1") -> DataFrame:
    """The sweep row with the largest metric; the smallest cut-off wins ties."""
    g = list(group_cols or [])
    w = Window.partitionBy(*g).orderBy(F.col(metric).desc(), F.col("threshold"))
    return (sweep.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select(*g, "threshold", "f1", "accuracy", "precision", "recall"))


FALSE_NEGATIVE = "위음성 (False Negative)"
FALSE_POSITIVE = "위양성 (False Positive)"


def misclassified(df: DataFrame, label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    """Rows whose prediction differs from the label, with their error type."""
    require_columns(df, label_col, pred_col)
    return (_labelled(df, label_col).filter(F.col(label_col) != F.col(pred_col))
            .withColumn("error_type", F.when(F.col(label_col) == 1, F.lit(FALSE_NEGATIVE))
                        .otherwise(F.lit(FALSE_POSITIVE))))


def error_counts(df: DataFrame, group_cols: list[str] | None = None, label_col: str = "label",
                 pred_col: str = "prediction") -> DataFrame:
    g = list(group_cols or [])
    require_columns(df, label_col, pred_col, *g)
    y, p = F.col(label_col), F.col(pred_col)
    return _labelled(df, label_col).groupBy(*g).agg(
        F.count_if(y != p).alias("total_count"),
        F.count_if((y != p) & (y == 0)).alias("false_positive_count"),
        F.count_if((y != p) & (y == 1)).alias("false_negative_count"))


def evaluation_metrics(df: DataFrame, group_cols: list[str], label_col: str = "label",
                       pred_col: str = "prediction", score_col: str = "score") -> DataFrame:
    """Headline metrics as (group..., metric, value) rows."""
    g = list(group_cols)
    bm = binary_metrics(df, g, label_col, pred_col)
    auc = roc_auc(df, g, label_col, score_col)
    ap = average_precision(df, g, label_col, score_col)
    best = best_threshold(threshold_sweep(df, g, label_col, score_col), g).select(
        *g, F.col("threshold").alias("best_threshold"), F.col("f1").alias("best_f1"))
    ec = error_counts(df, g, label_col, pred_col).select(
        *g, F.col("total_count").cast("double").alias("errors"),
        F.col("false_positive_count").cast("double").alias("false_positives"),
        F.col("false_negative_count").cast("double").alias("false_negatives"))
    wide = (bm.join(auc, g, "left").join(ap, g, "left").join(best, g, "left").join(ec, g, "left"))
    names = ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "best_threshold", "best_f1",
             "errors", "false_positives", "false_negatives"]
    wide = wide.select(*g, *[F.col(c).cast("double").alias(c) for c in names])
    return wide.unpivot(g, names, "metric", "value")


# ---- bindings to the stored scores ----------------------------------------------------

def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def confusion_matrix_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_matrix(_scores(spark, data_dir), ["model_name"])


def binary_metrics_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return binary_metrics(_scores(spark, data_dir), ["model_name"])


def classification_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_report(_scores(spark, data_dir), ["model_name"])


def roc_curve_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_curve(_scores(spark, data_dir), ["model_name"])


def roc_auc_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(_scores(spark, data_dir), ["model_name"])


def pr_curve_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr_curve(_scores(spark, data_dir), ["model_name"])


def average_precision_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_precision(_scores(spark, data_dir), ["model_name"])


def threshold_sweep_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_sweep(_scores(spark, data_dir), ["model_name"])


def best_threshold_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_threshold(threshold_sweep(_scores(spark, data_dir), ["model_name"]), ["model_name"])


def misclassified_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The misclassified scores, also written as CSV with a byte-order mark for spreadsheets."""
    rows = misclassified(_scores(spark, data_dir))
    write_table(rows, os.path.join(run_dir(spark, "misclassified"), "misclassified.csv"), bom=True)
    return rows


def error_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_counts(_scores(spark, data_dir), ["model_name"])


# ---- reference SQL (DuckDB, tables as views) -------------------------------------------

_COUNTS = """
WITH c AS (SELECT model_name,
                  count_if(label = 1 AND prediction = 1)::DOUBLE AS tp, count_if(label = 0 AND prediction = 0)::DOUBLE AS tn,
                  count_if(label = 0 AND prediction = 1)::DOUBLE AS fp, count_if(label = 1 AND prediction = 0)::DOUBLE AS fn,
                  count(*)::DOUBLE AS n
           FROM model_scores WHERE label IS NOT NULL GROUP BY model_name)
"""


def _d0(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a}) / ({b}) END"


CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT * FROM model_scores WHERE label IS NOT NULL),
m AS (SELECT DISTINCT model_name FROM s),
g AS (SELECT model_name, a.actual, p.predicted FROM m, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT g.model_name, g.actual::INT AS actual, g.predicted::INT AS predicted, count(s.label)::BIGINT AS count
FROM g LEFT JOIN s ON s.model_name = g.model_name AND s.label = g.actual AND s.prediction = g.predicted
GROUP BY g.model_name, g.actual, g.predicted
"""

BINARY_METRICS_SQL = _COUNTS + f"""
SELECT model_name, {_d0('tp + tn', 'n')} AS accuracy, {_d0('tp', 'tp + fp')} AS precision,
       {_d0('tp', 'tp + fn')} AS recall, {_d0('2 * tp', '2 * tp + fp + fn')} AS f1 FROM c
"""

CLASSIFICATION_REPORT_SQL = _COUNTS + f""",
r AS (SELECT model_name, n, tp + fn AS s1, tn + fp AS s0,
             {_d0('tn', 'tn + fn')} AS p0, {_d0('tn', 'tn + fp')} AS r0, {_d0('2 * tn', '2 * tn + fn + fp')} AS f0,
             {_d0('tp', 'tp + fp')} AS p1, {_d0('tp', 'tp + fn')} AS r1, {_d0('2 * tp', '2 * tp + fp + fn')} AS f1,
             {_d0('tp + tn', 'n')} AS acc FROM c)
SELECT model_name, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM r
UNION ALL SELECT model_name, '1', p1, r1, f1, s1::BIGINT FROM r
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, acc, n::BIGINT FROM r
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM r
UNION ALL SELECT model_name, 'weighted avg', {_d0('p0 * s0 + p1 * s1', 'n')}, {_d0('r0 * s0 + r1 * s1', 'n')},
                 {_d0('f0 * s0 + f1 * s1', 'n')}, n::BIGINT FROM r
"""

_STEPS = """
WITH s AS (SELECT model_name, score, count_if(label = 1)::DOUBLE AS pos, count_if(label <> 1)::DOUBLE AS neg
           FROM model_scores WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY model_name, score),
t AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY model_name) AS P, sum(neg) OVER (PARTITION BY model_name) AS N,
             row_number() OVER (PARTITION BY model_name ORDER BY score DESC) - 1 AS k,
             count(*) OVER (PARTITION BY model_name) AS steps,
             lead(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS npos,
             lead(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS nneg
      FROM s WINDOW w AS (PARTITION BY model_name ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

ROC_AUC_SQL = """
WITH s AS (SELECT model_name, score, count_if(label = 1)::DOUBLE AS pos, count_if(label <> 1)::DOUBLE AS neg
           FROM model_scores WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY model_name, score),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY score
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM s)
SELECT model_name, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                        THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM c GROUP BY model_name
"""

AVERAGE_PRECISION_SQL = _STEPS + """
SELECT model_name, CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS pr_auc
FROM t GROUP BY model_name
"""

PR_CURVE_SQL = _STEPS + """
SELECT model_name, (k + 1)::INT AS point, score AS threshold, tp / (tp + fp) AS precision,
       CASE WHEN P > 0 THEN tp / P END AS recall FROM t
UNION ALL
SELECT DISTINCT model_name, 0, NULL::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE FROM t
"""

ROC_CURVE_SQL = _STEPS + """,
kept AS (SELECT model_name, score, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
         FROM t WHERE k = 0 OR k = steps - 1 OR npos <> pos OR nneg <> neg
         UNION ALL
         SELECT DISTINCT model_name, 'Infinity'::DOUBLE, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END
         FROM t)
SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY score DESC) - 1)::INT AS point,
       score AS threshold, fpr, tpr FROM kept
"""

THRESHOLD_SWEEP_SQL = f"""
WITH th AS (SELECT 0.1::DOUBLE + i * 0.1::DOUBLE AS threshold FROM range(9) r(i)),
s AS (SELECT * FROM model_scores WHERE label IS NOT NULL AND score IS NOT NULL),
c AS (SELECT model_name, threshold,
             count_if(label = 1 AND score >= threshold)::DOUBLE AS tp, count_if(label <> 1 AND score < threshold)::DOUBLE AS tn,
             count_if(label <> 1 AND score >= threshold)::DOUBLE AS fp, count_if(label = 1 AND score < threshold)::DOUBLE AS fn,
             count(*)::DOUBLE AS n
      FROM s, th GROUP BY model_name, threshold)
SELECT model_name, threshold, {_d0('tp + tn', 'n')} AS accuracy, {_d0('tp', 'tp + fp')} AS precision,
       {_d0('tp', 'tp + fn')} AS recall, {_d0('2 * tp', '2 * tp + fp + fn')} AS f1 FROM c
"""

BEST_THRESHOLD_SQL = f"""
WITH sw AS ({THRESHOLD_SWEEP_SQL})
SELECT model_name, threshold, f1, accuracy, precision, recall FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) AS r FROM sw) WHERE r = 1
"""

MISCLASSIFIED_SQL = """
SELECT review_id, model_name, label, prediction, score, scored_at AT TIME ZONE 'UTC' AS scored_at,
       CASE WHEN label = 1 THEN '위음성 (False Negative)' ELSE '위양성 (False Positive)' END AS error_type
FROM model_scores WHERE label IS NOT NULL AND label <> prediction
"""

ERROR_COUNTS_SQL = """
SELECT model_name, count_if(label <> prediction)::BIGINT AS total_count,
       count_if(label <> prediction AND label = 0)::BIGINT AS false_positive_count,
       count_if(label <> prediction AND label = 1)::BIGINT AS false_negative_count
FROM model_scores WHERE label IS NOT NULL GROUP BY model_name
"""
