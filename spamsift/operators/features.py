"""Model terms and TF-IDF weights in long form.

Terms are word unigrams then bigrams of the cleaned, lower-cased,
accent-folded text.  The vocabulary keeps terms found in at least ``min_df``
messages and then the ``max_features`` most frequent ones, so its size is
bounded by ``max_features``; that bound is what makes broadcasting it safe.

Repeated rows count for document frequency.  Rather than inventing row ids,
rows are grouped by their key first and carry a ``copies`` weight, which
keeps every count exact and deterministic.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spamsift.functions import patterns as P
from spamsift.functions import text as T
from spamsift.sources.tables import read_table, require_columns

MAX_FEATURES = 5000
MIN_DF = 2


#: Texts of ASCII and whole Hangul syllables, which fold to themselves: nearly all messages.
_FOLDED = re.compile("[\x00-\x7f\uac00-\ud7a3]*").fullmatch


def _fold_one(s: str | None) -> str | None:
    if s is None or _FOLDED(s):
        return s
    d = unicodedata.normalize("NFKD", s)
    d = "".join(ch for ch in d if not unicodedata.combining(ch))
    return unicodedata.normalize("NFC", d)


@F.pandas_udf(StringType())
def fold_accents(s: pd.Series) -> pd.Series:
    """NFKD, drop combining marks, recompose to NFC (Hangul stays whole).

    Spark has no Unicode normalisation function, so this one step runs in
    Python over Arrow batches.
    """
    return s.map(_fold_one)


def model_text_expr(text: str | Column) -> Column:
    """Cleaned, lower-cased and accent-folded text: the model's input."""
    return fold_accents(F.lower(T.normalize_text_expr(text)))


def ngram_terms_expr(folded: str | Column) -> Column:
    """Unigrams of maximal WORD runs (one-character ones kept), then bigrams."""
    c = F.col(folded) if isinstance(folded, str) else folded
    toks = F.regexp_extract_all(c, F.lit(f"({P.WORD_RUN})"), 1)
    m = F.greatest(F.size(toks) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(toks, 1, m), F.slice(toks, 2, m),
                         lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(toks, bigrams)


def unigram_terms_expr(text: str | Column) -> Column:
    """The plain variant: lower-cased raw text, maximal runs of 2+ WORD chars."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(f"({P.WORD_RUN_2})"), 1)


def with_copies(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """One row per key with ``copies`` = how many input rows share it.

    Rows sharing a key must share their text (they are copies).
    """
    return df.groupBy(*key_cols).agg(F.first("_terms").alias("_terms"),
                                     F.count(F.lit(1)).alias("copies"))


def word_ngrams(df: DataFrame, key_cols: list[str], text_col: str = "message") -> DataFrame:
    require_columns(df, text_col, *key_cols)
    return (df.dropDuplicates(key_cols)
            .select(*key_cols, ngram_terms_expr(model_text_expr(text_col)).alias("terms")))


def term_counts(docs: DataFrame, key_cols: list[str], terms_col: str = "_terms", weight_col: str | None = None) -> DataFrame:
    """Each message's distinct terms with their counts: (key, term, tf) and the message's weight as ``_w``.

    ``docs`` has one row per key and is dealt by it already, so this aggregate needs no shuffle.
    """
    weight = [F.col(weight_col).alias("_w")] if weight_col else []
    ex = docs.select(*key_cols, *weight, F.explode(terms_col).alias("term"))
    return ex.groupBy(*key_cols, "term").agg(F.count(F.lit(1)).alias("tf"), *[F.first("_w").alias("_w") for _ in weight])


#: Counters in each row of the sketch, and the share of messages whose exact counts set the bar.
SKETCH_WIDTH, SKETCH_ROWS, BAR_SHARE = 1 << 18, 2, 10


def promising(counted: DataFrame, key_cols: list[str], max_features: int, min_df: int) -> DataFrame:
    """The rows (term, tf, _w) of ``counted`` whose term may still reach the vocabulary.

    A count-min sketch bounds every term's total from above.  From below, the
    counts in a tenth of the messages bound what the last term of the vocabulary
    must have at least.  A term whose upper bound stays under that, or under
    ``min_df``, is dropped before its text is shuffled.  The sketch has a fixed
    size, so it may be broadcast.
    """
    part = counted.where(F.pmod(F.xxhash64(*key_cols), F.lit(BAR_SHARE)) == 0).groupBy("term").agg(
        F.sum("_w").alias("df"), F.sum(F.col("tf") * F.col("_w")).alias("total")).where(F.col("df") >= min_df)
    last = part.orderBy(F.col("total").desc()).limit(max_features).agg(F.count("*").alias("n"), F.min("total").alias("least")).first()
    bar = max(min_df, last.least if last.n == max_features else 0)

    def place(row: int):
        return F.pmod(F.xxhash64("term", F.lit(row)), F.lit(SKETCH_WIDTH))

    places = F.explode(F.array(*[F.struct(F.lit(row).alias("row"), place(row).alias("place")) for row in range(SKETCH_ROWS)])).alias("at")
    sketch = (counted.select(places, (F.col("tf") * F.col("_w")).alias("n")).groupBy("at.row", "at.place")
              .agg(F.sum("n").alias("n")).where(F.col("n") >= bar).select("row", "place"))
    for row in range(SKETCH_ROWS):
        counted = counted.join(F.broadcast(sketch.where(F.col("row") == row).select("place")), place(row) == F.col("place"), "left_semi")
    return counted


def term_stats(counted: DataFrame) -> DataFrame:
    """Per term: ``df`` (weighted documents containing it) and ``tf_total``, from rows of (term, tf, _w)."""
    return counted.groupBy("term").agg(F.sum("_w").alias("df"), F.sum(F.col("tf") * F.col("_w")).alias("tf_total"))


def fit_vocabulary(docs: DataFrame, key_cols: list[str], terms_col: str = "_terms",
                   weight_col: str = "copies", max_features: int = MAX_FEATURES,
                   min_df: int = MIN_DF) -> DataFrame:
    """Vocabulary with smoothed IDF: ln((1 + n) / (1 + df)) + 1.

    Keeps terms with df >= ``min_df``, then the ``max_features`` largest by
    total count, ties by term (a top-k, never a full sort).  ``docs`` is read
    several times: pass it cached.
    """
    n = docs.agg(F.sum(weight_col)).first()[0] or 0
    counted = term_counts(docs, key_cols, terms_col, weight_col)
    st = term_stats(promising(counted, key_cols, max_features, min_df)).filter(F.col("df") >= min_df)
    top = st.orderBy(F.col("tf_total").desc(), F.col("term")).limit(max_features)
    return top.select("term", F.col("df").cast("bigint"), F.col("tf_total").cast("bigint"),
                      (F.log((1.0 + n) / (1.0 + F.col("df"))) + 1.0).alias("idf"))


def tfidf_long(docs: DataFrame, vocab: DataFrame, key_cols: list[str], terms_col: str = "_terms",
               sublinear: bool = True) -> DataFrame:
    """Per (key, term) weight = tf' * idf over vocabulary terms, L2-normalised.

    tf' is 1 + ln(count) when ``sublinear`` else the raw count.  The
    vocabulary is bounded by its ``max_features`` and broadcast.  Rows
    without vocabulary terms give no rows.
    """
    j = term_counts(docs, key_cols, terms_col).join(F.broadcast(vocab.select("term", "idf")), "term")
    tf = (1.0 + F.log(F.col("tf"))) if sublinear else F.col("tf").cast("double")
    j = j.withColumn("_w", tf * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(*key_cols)))
    return j.select(*key_cols, "term", (F.col("_w") / norm).alias("weight")).filter(F.col("weight") > 0)


def class_weights(df: DataFrame, label_col: str = "is_spam") -> DataFrame:
    """Balanced weights n / (classes * n_class), one row per class."""
    g = df.filter(F.col(label_col).isNotNull()).groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    return g.select(label_col, "rows",
                    (F.sum("rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("rows"))).alias("weight"))


# ---- bindings ---------------------------------------------------------------------

TRAIN_KEY = ["source_file", "row_no"]


def ngram_docs(df: DataFrame, key_cols: list[str], text_col: str = "message") -> DataFrame:
    """Distinct keys with their n-gram terms and copy counts."""
    t = df.select(*key_cols, ngram_terms_expr(model_text_expr(text_col)).alias("_terms"))
    return with_copies(t, key_cols)


def unigram_docs(df: DataFrame, key_cols: list[str], text_col: str = "message") -> DataFrame:
    t = df.select(*key_cols, unigram_terms_expr(text_col).alias("_terms"))
    return with_copies(t, key_cols)


def word_ngrams_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_ngrams(read_table(spark, data_dir, "sms_train"), TRAIN_KEY)


def fit_vocabulary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = ngram_docs(read_table(spark, data_dir, "sms_train"), TRAIN_KEY).cache()
    return fit_vocabulary(docs, TRAIN_KEY)


def tfidf_ngram_at(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = ngram_docs(read_table(spark, data_dir, "sms_train"), TRAIN_KEY).cache()
    vocab = fit_vocabulary(docs, TRAIN_KEY)
    return tfidf_long(docs, vocab, TRAIN_KEY)


def tfidf_unigram_at(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = unigram_docs(read_table(spark, data_dir, "spam_reviews"), ["id"]).cache()
    vocab = fit_vocabulary(docs, ["id"], min_df=1)
    return tfidf_long(docs, vocab, ["id"], sublinear=False)


def class_weights_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_weights(read_table(spark, data_dir, "sms_train"))


# ---- reference SQL (DuckDB, tables as views) -------------------------------------------

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT is_spam, count(*)::BIGINT AS rows FROM sms_train WHERE is_spam IS NOT NULL GROUP BY is_spam)
SELECT is_spam, rows, (SELECT sum(rows) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * rows) AS weight FROM c
"""
