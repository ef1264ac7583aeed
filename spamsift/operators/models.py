"""Spam classifier: a saved Spark ML pipeline from raw text to spam probability.

Stages, all inside one ``PipelineModel`` so training and scoring cannot
drift:

1. ``MessageTerms`` - cleaning, lower-casing, accent folding and n-gram terms
   (JVM expressions plus one Arrow-batched fold);
2. ``CountVectorizerModel`` built from our vocabulary (sparse counts);
3. ``TfIdfWeights`` - sublinear or raw TF times IDF, L2-normalised, computed
   on the sparse vector's values in the JVM and rebuilt as a sparse vector;
4. a random forest (or any other classifier).

The vocabulary is fitted with DataFrame aggregates (``features``) and is
bounded by ``max_features``.  Only it, the fitted model and metrics ever
reach the driver.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean, stdev

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LinearSVC, NaiveBayes
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from spamsift.functions.text import binarize_label_expr
from spamsift.operators import evaluate as E
from spamsift.operators import features as FE
from spamsift.operators.forest import SparseForest
from spamsift.operators.split import holdout_split, stratified_folds, stratified_split
from spamsift.session import run_dir
from spamsift.sources.exports import write_metrics, write_report
from spamsift.sources.tables import one_per_key, read_table, require_columns


class MessageTerms(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Raw text to model terms.

    ``mode='ngram'``: cleaned, lower-cased, accent-folded text; unigrams of
    word runs (one character kept) then bigrams.  ``mode='unigram'``:
    lower-cased raw text, word runs of two or more characters.  NULL text is
    treated as "".
    """

    mode = Param(Params._dummy(), "mode", "ngram or unigram", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol="message", outputCol="terms", mode="ngram"):
        super().__init__()
        self._setDefault(mode="ngram")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        c = F.col(self.getInputCol())
        if self.getOrDefault(self.mode) == "unigram":
            terms = FE.unigram_terms_expr(c)
        else:
            terms = FE.ngram_terms_expr(FE.model_text_expr(c))
        return df.withColumn(self.getOutputCol(), terms)


_VECTOR_FIELD = Ty.StructType([Ty.StructField("v", VectorUDT())])


class TfIdfWeights(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Sparse counts to L2-normalised TF-IDF, staying sparse and in the JVM.

    The vector's ``values`` array is rewritten with ``transform`` (tf' * idf
    of its index) and the vector is rebuilt from JSON against a vector field,
    because no stock stage offers sublinear TF and densifying would cost
    ``max_features`` doubles per row.
    """

    idf = Param(Params._dummy(), "idf", "IDF per vocabulary index", typeConverter=TypeConverters.toListFloat)
    sublinear = Param(Params._dummy(), "sublinear", "use 1 + ln(tf)", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCol="tf", outputCol="features", idf=None, sublinear=True):
        super().__init__()
        self._setDefault(sublinear=True, idf=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        idf = F.from_json(F.lit(json.dumps(list(self.getOrDefault(self.idf)))), "array<double>")
        u = F.unwrap_udt(F.col(self.getInputCol()))
        if self.getOrDefault(self.sublinear):
            vals = F.transform(u["values"], lambda x, i: (F.lit(1.0) + F.log(x)) * F.element_at(idf, u["indices"][i] + 1))
        else:
            vals = F.transform(u["values"], lambda x, i: x * F.element_at(idf, u["indices"][i] + 1))
        # Columns of their own: inside one expression, the norm would be worked out again for every term.
        raw, length = f"{self.getOutputCol()}_raw", f"{self.getOutputCol()}_norm"
        df = df.withColumn(raw, vals)
        df = df.withColumn(length, F.sqrt(F.aggregate(raw, F.lit(0.0), lambda acc, x: acc + x * x)))
        vals = F.when(F.col(length) > 0, F.transform(raw, lambda x: x / F.col(length))).otherwise(F.col(raw))
        s = F.struct(F.lit(0).cast("tinyint").alias("type"), u["size"].alias("size"),
                     u["indices"].alias("indices"), vals.alias("values"))
        vec = F.from_json(F.to_json(F.struct(s.alias("v"))), _VECTOR_FIELD)["v"]
        return df.withColumn(self.getOutputCol(), vec).drop(raw, length)


#: When the caller names no count, training vectors lie in so many partitions at least, of so many rows at most.
#: Tree learners keep an integer per vocabulary term for every row: 5,000 rows of 5,000 terms take 100 MB.
FIT_PARTITIONS, FIT_ROWS = 8, 5000


def fit_partitions(rows: DataFrame) -> int:
    """Partitions for training on ``rows``: their number grows with the table, their size doesn't."""
    return max(FIT_PARTITIONS, -(-rows.count() // FIT_ROWS))


def fit_vocabulary(train: DataFrame, key_cols: list[str], text_col: str = "message", mode: str = "ngram",
                   max_features: int = FE.MAX_FEATURES, min_df: int = FE.MIN_DF) -> list[tuple[str, float]]:
    """The (term, IDF) pairs of ``train``, most frequent first, so a smaller vocabulary is a beginning of it."""
    terms = MessageTerms(inputCol=text_col, outputCol="_terms", mode=mode).transform(train).select(*key_cols, "_terms")
    # Every pass over the terms reads whole parts; dealt like this, a part stays small in a large table.
    docs = FE.with_copies(terms.repartition(fit_partitions(train), *key_cols), key_cols).cache()
    vocab = FE.fit_vocabulary(docs, key_cols, "_terms", "copies", max_features, min_df)
    rows = vocab.orderBy(F.col("tf_total").desc(), F.col("term")).collect()
    docs.unpersist()
    return [(r["term"], float(r["idf"])) for r in rows] or [("\u0000", 0.0)]


def feature_stages(vocabulary: list[tuple[str, float]], text_col: str = "message", mode: str = "ngram") -> list:
    """The stages from raw text to TF-IDF vectors over a fitted vocabulary."""
    words, idf = map(list, zip(*vocabulary))
    return [MessageTerms(inputCol=text_col, outputCol="_terms", mode=mode),
            CountVectorizerModel.from_vocabulary(words, inputCol="_terms", outputCol="_tf"),
            TfIdfWeights(inputCol="_tf", outputCol="features", idf=idf, sublinear=(mode == "ngram"))]


def with_class_weights(df: DataFrame, label_col: str, weight_col: str = "_weight") -> DataFrame:
    """Attach balanced class weights (a broadcast join of a per-class table)."""
    w = FE.class_weights(df, label_col).select(label_col, F.col("weight").alias(weight_col))
    return df.join(F.broadcast(w), label_col)


def forest(num_trees: int = 100, min_split: int = 5, seed: int = 42, weighted: bool = True,
           max_depth: int = 20) -> SparseForest:
    """The forest: sqrt feature sampling; scikit-style minimum split size mapped
    to at least ``max(1, min_split // 2)`` rows in each node."""
    return SparseForest(num_trees, max(1, min_split // 2), max_depth, seed, "_weight" if weighted else None)


def packed(df: DataFrame, key_cols: list[str], columns: list[str], partitions: int) -> DataFrame:
    """``columns`` of ``df``, cached in ``partitions`` parts that are dealt and ordered by the row key.

    Tree learners draw their samples partition by partition, so the fitted
    trees depend on the rows, the seed and ``partitions``, not on how the input
    was split.
    """
    return df.repartition(partitions, *key_cols).sortWithinPartitions(*key_cols).select(*columns).cache()


def fit_spam_pipeline(train: DataFrame, key_cols: list[str], text_col: str = "message",
                      label_col: str = "is_spam", mode: str = "ngram", max_features: int = FE.MAX_FEATURES,
                      min_df: int = FE.MIN_DF, classifier=None, weighted: bool = True,
                      partitions: int | None = None) -> PipelineModel:
    """Fit features and classifier on ``train``; returns the whole pipeline."""
    require_columns(train, text_col, label_col, *key_cols)
    stages = feature_stages(fit_vocabulary(train, key_cols, text_col, mode, max_features, min_df), text_col, mode)
    feat = PipelineModel(stages=stages)
    data = train.withColumn("label", F.col(label_col).cast("double"))
    if weighted:
        data = with_class_weights(data, label_col)
    data = packed(feat.transform(data), key_cols, ["features", "label", *(["_weight"] if weighted else [])],
                  partitions or fit_partitions(train))
    clf = classifier if classifier is not None else forest(weighted=weighted)
    model = clf.fit(data)
    data.unpersist()
    return PipelineModel(stages=[*stages, model])


def score(model: PipelineModel, df: DataFrame, prob_col: str = "spam_probability",
          pred_col: str = "prediction") -> DataFrame:
    """Append the class-1 probability and prediction = probability > 0.5.

    Rejects output names that the input already has.
    """
    for c in (prob_col, pred_col):
        if c in df.columns:
            raise ValueError(f"output column {c!r} already exists in the input")
    cols = df.columns
    out = model.transform(df)
    if "probability" in out.columns:
        p = vector_to_array("probability")[1]
    else:
        p = F.col("prediction").cast("double")
    out = out.select(*cols, p.alias(prob_col))
    return out.withColumn(pred_col, (F.col(prob_col) > 0.5).cast("int"))


def save_model(model: PipelineModel, path: str) -> str:
    if not isinstance(model, PipelineModel):
        raise ValueError("only a fitted PipelineModel can be saved")
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    try:
        return PipelineModel.load(path)
    except Exception as e:
        raise FileNotFoundError(f"no saved model at {path}: {e}") from e


def feature_importances(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """(term, importance) over the whole vocabulary; importances sum to 1."""
    cv = next(s for s in model.stages if isinstance(s, CountVectorizerModel))
    clf = model.stages[-1]
    imp = clf.featureImportances.toArray().tolist()
    rows = list(zip(cv.vocabulary, [float(x) for x in imp]))
    return spark.createDataFrame(rows, "term string, importance double")


def top_importances(imp: DataFrame, n: int) -> DataFrame:
    from pyspark.sql import Window
    w = Window.orderBy(F.col("importance").desc(), F.col("term"))
    return imp.orderBy(F.col("importance").desc(), F.col("term")).limit(n).select(
        F.row_number().over(w).cast("int").alias("rank"), "term", "importance")


def select_features(imp: DataFrame, share: float = 0.95) -> DataFrame:
    """Fewest terms (by importance, ties by term) whose sum reaches ``share``."""
    from pyspark.sql import Window
    w = Window.orderBy(F.col("importance").desc(), F.col("term"))
    total = imp.agg(F.sum("importance")).first()[0] or 0.0
    c = (imp.select("term", "importance", F.row_number().over(w).cast("int").alias("rank"),
                    (F.sum("importance").over(w.rowsBetween(Window.unboundedPreceding, 0)) / F.lit(total))
                    .alias("cumulative")))
    prev = F.coalesce(F.lag("cumulative").over(w), F.lit(0.0))
    return c.withColumn("_prev", prev).filter(F.col("_prev") < share).select("rank", "term", "importance",
                                                                              "cumulative")


# ---- the library model on the labelled message workbooks --------------------------------

TRAIN_KEY = ["source_file", "row_no"]


def labelled_split(df: DataFrame, key_cols: list[str] = TRAIN_KEY, text_col: str = "message",
                   label_col: str = "is_spam") -> DataFrame:
    """Labelled rows as (key, ``message``, ``is_spam``, ``split``); rows without a label take no part."""
    require_columns(df, text_col, label_col, *key_cols)
    rows = df.select(*key_cols, F.col(text_col).alias("message"), F.col(label_col).cast("int").alias("is_spam"))
    return stratified_split(rows.filter(F.col("is_spam").isNotNull()), "is_spam", key_cols)


def train_classifier(df: DataFrame, key_cols: list[str] = TRAIN_KEY, text_col: str = "message",
                     label_col: str = "is_spam", partitions: int | None = None) -> tuple[PipelineModel, DataFrame]:
    """Split a labelled table, fit the forest on its train part and score every row.

    Returns the model and the scored rows with their ``split``, ``label``,
    ``prediction`` and ``spam_probability``.  The model reads its text from a
    column named ``message``, whatever the training column was called.  Training
    vectors lie in ``partitions`` parts (default: as many as the table needs).
    """
    tagged = labelled_split(df, key_cols, text_col, label_col).cache()
    model = fit_spam_pipeline(tagged.filter(F.col("split") == "train"), key_cols, partitions=partitions)
    return model, score(model, tagged).withColumnRenamed("is_spam", "label").cache()


def sms_classifier(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """``train_classifier`` on the labelled message workbooks as they are now."""
    return train_classifier(read_table(spark, data_dir, "sms_train"))


def split_quality(scored: DataFrame) -> DataFrame:
    """Per split: rows, spam rows, counting metrics at 0.5 and ROC AUC."""
    g = ["split"]
    sizes = scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_if(F.col("label") == 1).alias("spam_rows"))
    bm = E.binary_metrics(scored, g)
    auc = E.roc_auc(scored, g, score_col="spam_probability")
    return sizes.join(bm, g).join(auc, g, "left")


def train_forest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out quality of the class-weighted n-gram forest per split; the pipeline is saved."""
    model, scored = sms_classifier(spark, data_dir)
    save_model(model, os.path.join(run_dir(spark, "train_forest"), "spam_model"))
    return split_quality(scored).select("split", "rows", "roc_auc", "f1")


def split_metrics_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class report on the train and validation sets, accuracy on every row."""
    _, scored = sms_classifier(spark, data_dir)
    s = scored.filter(F.col("split").isin("train", "validation"))
    rep = E.classification_report(s, ["split"])
    acc = rep.filter(F.col("class") == "accuracy").select("split", F.col("f1").alias("accuracy"))
    return (rep.filter(F.col("class") != "accuracy").join(acc, "split")
            .select("split", "class", "precision", "recall", "f1", "support", "accuracy"))


def score_messages(model: PipelineModel, traffic: DataFrame, key_col: str = "msg_id") -> DataFrame:
    """One row per distinct message id with prediction and spam probability."""
    t = "received_at" if "received_at" in traffic.columns else None
    base = one_per_key(traffic.select(key_col, "message", *([t] if t else [])), [key_col], t)
    return score(model, base.select(key_col, "message")).select(
        key_col, "prediction", "spam_probability")


def score_messages_at(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = sms_classifier(spark, data_dir)
    return score_messages(model, read_table(spark, data_dir, "sms_traffic"))


def train_baseline(reviews: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """The audit's baseline: unigram TF-IDF and an unweighted forest on 70/30; (model, scored rows)."""
    rows = reviews.select("id", F.coalesce(F.col("message"), F.lit("")).alias("message"),
                          binarize_label_expr("human_label").alias("is_spam"))
    tagged = holdout_split(rows, ["id"], 0.3).cache()
    model = fit_spam_pipeline(tagged.filter(F.col("split") == "train"), ["id"], mode="unigram", min_df=1,
                              weighted=False)
    return model, score(model, tagged).withColumnRenamed("is_spam", "label").cache()


def train_baseline_forest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sizes and test quality of the audit's baseline; the test part's class report is written as text."""
    _, scored = train_baseline(read_table(spark, data_dir, "spam_reviews"))
    write_report(E.classification_report(scored.filter(F.col("split") == "test")),
                 os.path.join(run_dir(spark, "train_baseline_forest"), "class_report"))
    return baseline_quality(scored)


def baseline_quality(s: DataFrame) -> DataFrame:
    """Split sizes and test metrics of scored rows, in one aggregate."""
    test = F.col("split") == "test"
    y, p = F.col("label"), F.col("prediction")
    a = s.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
              F.count_if(test).alias("test_rows"),
              F.count_if(test & (y == 1) & (p == 1)).alias("tp"),
              F.count_if(test & (y == 0) & (p == 0)).alias("tn"),
              F.count_if(test & (y == 0) & (p == 1)).alias("fp"),
              F.count_if(test & (y == 1) & (p == 0)).alias("fn"))
    return a.select("train_rows", "test_rows", *E._metric_cols(n="test_rows"))


def feature_importance_at(spark: SparkSession, data_dir: str) -> DataFrame:
    f = top_importances(feature_importances(sms_classifier(spark, data_dir)[0], spark), 20)
    b = top_importances(feature_importances(train_baseline(read_table(spark, data_dir, "spam_reviews"))[0], spark), 10)
    return (f.select(F.lit("forest").alias("model"), "*")
            .unionByName(b.select(F.lit("baseline").alias("model"), "*")))


def select_features_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_features(feature_importances(sms_classifier(spark, data_dir)[0], spark))


def model_roundtrip(spark: SparkSession, model: PipelineModel, traffic_path: str, path: str) -> DataFrame:
    """Save, reload in a new session and score with both; one row per message."""
    save_model(model, path)
    before = score(model, one_per_key(spark.read.parquet(traffic_path).select("msg_id", "message", "received_at"),
                                      ["msg_id"], "received_at").select("msg_id", "message")).select(
        "msg_id", F.col("prediction").alias("prediction_before"),
        F.col("spam_probability").alias("spam_probability_before"))
    other = spark.newSession()
    reloaded = load_model(path)
    after = score(reloaded, one_per_key(other.read.parquet(traffic_path).select("msg_id", "message", "received_at"),
                                        ["msg_id"], "received_at").select("msg_id", "message")).select(
        "msg_id", F.col("prediction").alias("prediction_after"),
        F.col("spam_probability").alias("spam_probability_after"))
    return before.join(after, "msg_id").select("msg_id", "prediction_before", "spam_probability_before",
                                               "prediction_after", "spam_probability_after")


def model_roundtrip_at(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = sms_classifier(spark, data_dir)
    path = os.path.join(run_dir(spark, "model_roundtrip"), "model")
    return model_roundtrip(spark, model, os.path.join(data_dir, "sms_traffic.parquet"), path)


# ---- alternatives and tuning ------------------------------------------------------------

def fold_features(folds: DataFrame, sizes: tuple[int, ...] = (FE.MAX_FEATURES,), k: int = 5,
                  key_cols: list[str] = TRAIN_KEY, partitions: int | None = None) -> dict:
    """Per (vocabulary size, fold): weighted training vectors, held-out vectors and the number of terms.

    Each fold's vocabulary is fitted once, on its training rows, at the largest
    size; smaller ones are its beginnings.  Sizes that the fold's terms don't
    fill share one entry.  All are cached; callers unpersist.
    """
    out, partitions = {}, partitions or fit_partitions(folds)
    for f in range(k):
        parts = folds.withColumn("label", F.col("is_spam").cast("double"))
        train, held_out = parts.filter(F.col("fold") != f), parts.filter(F.col("fold") == f)
        vocabulary = fit_vocabulary(train, key_cols, max_features=max(sizes))
        shared = {}
        for terms in {min(size, len(vocabulary)) for size in sizes}:
            features = PipelineModel(stages=feature_stages(vocabulary[:terms]))
            shared[terms] = (packed(features.transform(with_class_weights(train, "is_spam")), key_cols,
                                    ["features", "label", "_weight"], partitions),
                             packed(features.transform(held_out), key_cols, ["features", "label"], partitions), terms)
        out |= {(size, f): shared[min(size, len(vocabulary))] for size in sizes}
    return out


def _fold_counts(model, ted: DataFrame) -> dict:
    """Class-1 confusion counts of a fitted classifier on held-out vectors."""
    pred = model.transform(ted)
    if "probability" in pred.columns:
        yhat = (vector_to_array("probability")[1] > 0.5).cast("int")
    else:
        yhat = F.col("prediction").cast("int")
    y = F.col("label").cast("int")
    c = pred.agg(F.count_if((y == 1) & (yhat == 1)).alias("tp"), F.count_if((y == 0) & (yhat == 0)).alias("tn"),
                 F.count_if((y == 0) & (yhat == 1)).alias("fp"), F.count_if((y == 1) & (yhat == 0)).alias("fn")).first()
    return c.asDict()


def _metrics_of(c: dict) -> dict:
    n = sum(c.values())
    tp, tn, fp, fn = c["tp"], c["tn"], c["fp"], c["fn"]
    return {"accuracy": (tp + tn) / n if n else 0.0, "precision": tp / (tp + fp) if tp + fp else 0.0,
            "recall": tp / (tp + fn) if tp + fn else 0.0,
            "f1": 2 * tp / (2 * tp + fp + fn) if 2 * tp + fp + fn else 0.0}


COMPARED_MODELS = {
    "naive_bayes": lambda: NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                                      weightCol="_weight"),
    "forest": lambda: forest(),
    "linear_svm": lambda: LinearSVC(featuresCol="features", labelCol="label", weightCol="_weight",
                                    maxIter=25, regParam=0.01, tol=1e-4),
    "boosted": lambda: GBTClassifier(featuresCol="features", labelCol="label", maxDepth=5, maxIter=25,
                                     stepSize=0.1, subsamplingRate=0.8, featureSubsetStrategy="0.8",
                                     seed=42, weightCol="_weight"),
}


def compare_models(spark: SparkSession, rows: DataFrame, k: int = 5, parallelism: int = 8,
                   key_cols: list[str] = TRAIN_KEY, partitions: int | None = None) -> DataFrame:
    """Naive Bayes, forest, linear SVM and boosted trees on the same ``k`` folds.

    Features are refitted once per fold and shared by all models; the
    (model, fold) fits run from a thread pool, since Spark schedules jobs
    from several threads at once.  Mean and sample std of each metric.
    """
    folds = stratified_folds(rows, "is_spam", key_cols, k).cache()
    prepared = fold_features(folds, k=k, key_cols=key_cols, partitions=partitions)

    def run(job):
        name, f = job
        trd, ted, _ = prepared[FE.MAX_FEATURES, f]
        return name, f, _metrics_of(_fold_counts(COMPARED_MODELS[name]().fit(trd), ted))

    jobs = [(m, f) for m in COMPARED_MODELS for f in range(k)]
    with ThreadPoolExecutor(max_workers=parallelism) as ex:
        results = list(ex.map(run, jobs))
    for trd, ted, _ in prepared.values():
        trd.unpersist()
        ted.unpersist()
    long = [(name, f, metric, float(v)) for name, f, m in results for metric, v in m.items()]
    df = spark.createDataFrame(long, "model string, fold int, metric string, v double")
    return df.groupBy("model", "metric").agg(F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"))


def compare_models_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_models(spark, read_table(spark, data_dir, "sms_train").filter(F.col("is_spam").isNotNull()))


GRID_MAX_FEATURES = (3000, 5000, 10000)
GRID_TREES = (50, 100, 200)
GRID_MIN_SPLIT = (2, 5, 10)


def grid_search(spark: SparkSession, train: DataFrame, max_features=GRID_MAX_FEATURES, n_trees=GRID_TREES,
                min_split=GRID_MIN_SPLIT, k: int = 5, parallelism: int = 8,
                key_cols: list[str] = TRAIN_KEY, partitions: int | None = None) -> tuple[DataFrame, PipelineModel]:
    """Grid search ranked by mean spam-class F1 over ``k`` stratified folds.

    The vocabulary is refitted inside each fold and shared by all its forests;
    forests are fitted from a thread pool.  A smaller forest is the beginning of
    a larger one, so only the largest of ``n_trees`` is grown.  The best point (earliest in grid order on ties) is refitted on the
    whole of ``train``.
    """
    folds = stratified_folds(train, "is_spam", key_cols, k).cache()
    points = [(mf, nt, ms) for mf in max_features for nt in n_trees for ms in min_split]
    prepared = fold_features(folds, max_features, k, key_cols, partitions)

    # Points that differ only in a size their fold's terms don't fill have the same forest; it is fitted once.
    jobs = {(prepared[mf, f][2], ms, f): prepared[mf, f] for mf in max_features for ms in min_split for f in range(k)}

    def run(job):
        (terms, ms, f), (trd, ted, _) = job
        models = forest(num_trees=max(n_trees), min_split=ms).fit_sizes(trd, list(n_trees))
        return {(terms, nt, ms, f): _metrics_of(_fold_counts(model, ted))["f1"] for nt, model in zip(n_trees, models)}

    with ThreadPoolExecutor(max_workers=parallelism) as ex:
        found = {point: f1 for scores in ex.map(run, jobs.items()) for point, f1 in scores.items()}
    for trd, ted, _ in prepared.values():
        trd.unpersist()
        ted.unpersist()
    scores = {(mf, nt, ms): [found[prepared[mf, f][2], nt, ms, f] for f in range(k)] for mf, nt, ms in points}
    bkey = max(points, key=lambda p: fmean(scores[p]))  # the first of equals
    out = spark.createDataFrame([(*p, fmean(s), stdev(s), p == bkey) for p, s in scores.items()],
                                "max_features int, n_trees int, min_split int, mean_f1 double, std_f1 double, is_best boolean")
    refit = fit_spam_pipeline(train, key_cols, max_features=bkey[0],
                              classifier=forest(num_trees=bkey[1], min_split=bkey[2]), partitions=partitions)
    return out, refit


def grid_search_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every grid point; the refitted best model's term importances are written aside."""
    tagged = labelled_split(read_table(spark, data_dir, "sms_train"))
    out, best = grid_search(spark, tagged.filter(F.col("split") == "train"))
    write_metrics(feature_importances(best, spark), os.path.join(run_dir(spark, "grid_search"), "importances.json"))
    return out


#: Boosting rounds at most, rounds without a better validation loss after which it stops, and training rows per
#: partition: every level of every tree is a job over all partitions, so small tables are kept in few.
BOOST_ROUNDS, PATIENCE, BOOST_ROWS = 1000, 50, 20_000


def best_round(losses: list[float], patience: int = PATIENCE) -> tuple[int, bool]:
    """(round with the lowest loss, counted from 1; whether ``patience`` rounds after it brought nothing better).

    Rounds after such a stretch do not count: boosting would have stopped there.
    """
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            return best + 1, True
    return best + 1, False


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The boosted model as it was after its first ``rounds`` trees."""
    sc = SparkSession.active().sparkContext
    ml, trees = sc._jvm.org.apache.spark.ml, model._java_obj.trees()
    kept = sc._gateway.new_array(ml.regression.DecisionTreeRegressionModel, rounds)
    weights = sc._gateway.new_array(sc._jvm.double, rounds)
    for i in range(rounds):
        kept[i], weights[i] = trees[i], model.treeWeights[i]
    cut = GBTClassificationModel(ml.classification.GBTClassificationModel(model.uid, kept, weights, model.numFeatures, model.numClasses))
    return cut.setFeaturesCol(model.getFeaturesCol())


def boosted_trees(train: DataFrame, validation: DataFrame, rounds: int = BOOST_ROUNDS, patience: int = PATIENCE,
                  seed: int = 42) -> GBTClassificationModel:
    """Boosted trees on ``features`` and ``label``, cut back to the round with the lowest validation loss.

    Boosting stops after ``patience`` rounds without a better loss.  Spark can't
    go on from a fitted model, so the number of rounds doubles until the loss
    series holds such a stretch; rounds fitted before come out the same.  Depth 5
    keeps every tree within 32 leaves.
    """
    size = min(patience * 3 // 2, rounds)
    while True:
        model = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=5, maxIter=size, stepSize=0.1,
                              subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=seed).fit(train)
        best, stopped = best_round(model.evaluateEachIteration(validation), patience)
        if stopped or size == rounds:
            return first_rounds(model, best)
        size = min(2 * size, rounds)


def train_boosted(df: DataFrame, key_cols: list[str] = TRAIN_KEY, text_col: str = "message", label_col: str = "is_spam",
                  partitions: int | None = None, **options) -> tuple[PipelineModel, DataFrame]:
    """Boosted trees on a labelled table; returns the pipeline and its quality per split with the ``rounds`` it keeps."""
    tagged = labelled_split(df, key_cols, text_col, label_col).cache()
    stages = feature_stages(fit_vocabulary(tagged.filter(F.col("split") == "train"), key_cols))
    labelled = PipelineModel(stages=stages).transform(tagged.withColumn("label", F.col("is_spam").cast("double")))
    parts = partitions or -(-tagged.count() // BOOST_ROWS)
    fitted, checked = [packed(labelled.filter(F.col("split") == part), key_cols, ["features", "label"], max(parts, 1))
                       for part in ("train", "validation")]
    trees = boosted_trees(fitted, checked, **options)
    fitted.unpersist()
    checked.unpersist()
    model = PipelineModel(stages=[*stages, trees])
    scored = score(model, tagged).withColumnRenamed("is_spam", "label")
    return model, split_quality(scored).select("split", "rows", F.lit(trees.getNumTrees).cast("int").alias("rounds"), "roc_auc", "f1")


def train_boosted_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees with early stopping on the validation split."""
    return train_boosted(read_table(spark, data_dir, "sms_train"))[1]
