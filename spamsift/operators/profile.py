"""Corpus profiling: sizes, label shares, length statistics and histograms.

All statistics are single ``agg`` or ``groupBy().agg`` calls.  Exact quantiles
use ``percentile``, whose partial aggregate is a map of distinct values to
counts, so its memory grows with the number of distinct lengths (bounded by
the longest message), not with the row count, and a label holding a third of
the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.functions import sql_patterns as Q
from spamsift.functions import text as T
from spamsift.sources.tables import one_per_key, read_table, require_columns

LENGTH_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def _time_of(df: DataFrame) -> str | None:
    """The delivery-time column of a traffic table, if any."""
    return "received_at" if "received_at" in df.columns and "msg_id" in df.columns else None


def _narrow(df: DataFrame, key_cols: list[str], text_col: str) -> DataFrame:
    """One row per key holding only the key, the text and the delivery time."""
    t = _time_of(df)
    return one_per_key(df.select(*key_cols, text_col, *([t] if t else [])), key_cols, t, text_col)


def with_sizes(df: DataFrame, text_col: str = "message") -> DataFrame:
    """Append ``length``, ``words`` and the three pattern flags of raw text."""
    require_columns(df, text_col)
    return df.select(
        "*",
        T.length_expr(text_col).alias("length"),
        T.words_expr(text_col).alias("words"),
        T.has_url_expr(text_col).alias("has_url"),
        T.has_phone_expr(text_col).alias("has_phone"),
        T.has_email_expr(text_col).alias("has_email"),
    )


def text_size(df: DataFrame, key_cols: list[str], text_col: str = "message") -> DataFrame:
    """Per distinct key: code-point length and whitespace word count."""
    return (_narrow(df, key_cols, text_col)
            .select(*key_cols, T.length_expr(text_col).alias("length"),
                    T.words_expr(text_col).cast("int").alias("words")))


def pattern_flags(df: DataFrame, key_cols: list[str], text_col: str = "message") -> DataFrame:
    """Per distinct key: case-sensitive link, phone and e-mail flags of raw text."""
    return (_narrow(df, key_cols, text_col)
            .select(*key_cols, T.has_url_expr(text_col).alias("has_url"),
                    T.has_phone_expr(text_col).alias("has_phone"),
                    T.has_email_expr(text_col).alias("has_email")))


def link_phone_flags(df: DataFrame, key_cols: list[str], text_col: str = "message") -> DataFrame:
    """Per distinct key: the audit's loose link flag and the phone flag."""
    return (_narrow(df, key_cols, text_col)
            .select(*key_cols, T.has_link_loose_expr(text_col).alias("has_link"),
                    T.has_phone_expr(text_col).alias("has_phone")))


def _size_stats(prefix: str, c: str) -> list:
    return [
        F.avg(c).alias(f"{prefix}_mean"),
        F.stddev_samp(c).alias(f"{prefix}_std"),
        F.min(c).cast("int").alias(f"{prefix}_min"),
        F.max(c).cast("int").alias(f"{prefix}_max"),
        F.median(c).cast("double").alias(f"{prefix}_median"),
    ]


def corpus_profile(df: DataFrame, text_col: str = "message") -> DataFrame:
    """One row: row, NULL and empty counts, and length / word statistics.

    NULL texts are skipped by the statistics; "" counts as length 0.
    """
    s = with_sizes(df, text_col)
    return s.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(text_col).isNull()).alias("null_texts"),
        F.count_if(F.col(text_col) == "").alias("empty_texts"),
        *_size_stats("length", "length"),
        *_size_stats("words", "words"),
    )


def pattern_counts(df: DataFrame, text_col: str = "message") -> DataFrame:
    """One row: how many messages carry a link, a phone and an e-mail."""
    s = with_sizes(df, text_col)
    return s.agg(
        F.count_if(F.col("has_url")).alias("url_count"),
        F.count_if(F.col("has_phone")).alias("phone_count"),
        F.count_if(F.col("has_email")).alias("email_count"),
    )


def label_distribution(df: DataFrame, label_col: str = "is_spam") -> DataFrame:
    """Count and percentage per non-NULL label; NULL labels stay in the total.

    The total is a window over the grouped rows (one row per label), so no
    message-level data meets a single partition.
    """
    require_columns(df, label_col)
    g = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return (g.withColumn("percentage", F.col("count") * 100.0 / total)
            .filter(F.col(label_col).isNotNull())
            .orderBy(F.col("count").desc(), F.col(label_col)))


def length_by_label(df: DataFrame, label_col: str = "is_spam", text_col: str = "message") -> DataFrame:
    """Mean, sample std and median length per non-NULL label."""
    s = with_sizes(df, text_col)
    return (s.filter(F.col(label_col).isNotNull()).groupBy(label_col)
            .agg(F.avg("length").alias("length_mean"),
                 F.stddev_samp("length").alias("length_std"),
                 F.median("length").cast("double").alias("length_median")))


def describe_by_label(df: DataFrame, label_col: str = "human_label",
                      text_col: str = "message") -> DataFrame:
    """Count, mean, std, min, quartiles and max of length per class."""
    require_columns(df, label_col, text_col)
    s = df.select(label_col, T.length_expr(text_col).alias("length"))
    q = F.percentile("length", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (s.filter(F.col(label_col).isNotNull()).groupBy(label_col)
            .agg(F.count("length").alias("count"),
                 F.avg("length").alias("mean"),
                 F.stddev_samp("length").alias("std"),
                 F.min("length").cast("double").alias("min"),
                 q.alias("_q"),
                 F.max("length").cast("double").alias("max"))
            .select(label_col, "count", "mean", "std", "min",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"), "max"))


def pattern_rate_by_label(df: DataFrame, label_col: str = "is_spam",
                          text_col: str = "message") -> DataFrame:
    """Share of each label's non-NULL messages that carry each flag."""
    s = with_sizes(df, text_col)
    return (s.filter(F.col(label_col).isNotNull()).groupBy(label_col)
            .agg(*[F.avg(F.col(f).cast("double")).alias(f"{f[4:]}_rate")
                   for f in ("has_url", "has_phone", "has_email")]))


def pattern_rate_long(df: DataFrame, label_col: str = "human_label",
                      text_col: str = "message") -> DataFrame:
    """Loose-link and phone rates per class as (class, feature, rate) rows."""
    require_columns(df, label_col, text_col)
    s = df.select(label_col, T.has_link_loose_expr(text_col).alias("has_link"),
                  T.has_phone_expr(text_col).alias("has_phone"))
    wide = (s.filter(F.col(label_col).isNotNull()).groupBy(label_col)
            .agg(F.avg(F.col("has_link").cast("double")).alias("has_link"),
                 F.avg(F.col("has_phone").cast("double")).alias("has_phone")))
    return wide.unpivot([label_col], ["has_link", "has_phone"], "feature", "rate")


def length_quantiles(df: DataFrame, text_col: str = "message") -> DataFrame:
    """Length summary with fixed quantiles; NULL text counts as length 0."""
    require_columns(df, text_col)
    s = df.select(F.coalesce(T.length_expr(text_col), F.lit(0)).alias("length"))
    q = F.percentile("length", F.array(*[F.lit(x) for x in LENGTH_QUANTILES]))
    a = s.agg(F.avg("length").alias("mean"), F.median("length").cast("double").alias("median"),
              F.min("length").cast("bigint").alias("min"), F.max("length").cast("bigint").alias("max"),
              F.stddev_samp("length").alias("std"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in LENGTH_QUANTILES]
    return a.select("mean", "median", "min", "max", "std",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_tokens(df: DataFrame, order_cols: list[str], text_col: str = "message",
               n: int = 20) -> DataFrame:
    """The ``n`` most frequent tokens; ties go to the token seen first.

    "First seen" is the smallest (order_cols..., position) at which a token
    occurs, kept as a ``min(struct)`` in the same aggregate as the count, so
    the tie-break costs no extra pass.  The final ordering is a top-k.
    """
    require_columns(df, text_col, *order_cols)
    ex = df.select(*order_cols, F.posexplode(T.tokenize_expr(text_col)).alias("pos", "token"))
    g = ex.groupBy("token").agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.struct(*order_cols, "pos")).alias("first_seen"))
    top = g.orderBy(F.col("count").desc(), F.col("first_seen")).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("first_seen"))
    return top.select(F.row_number().over(w).alias("rank"), "token", "count")


HISTOGRAM_BINS = 50


def size_histogram(df: DataFrame, text_col: str = "message",
                   bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins of length and word count over non-NULL messages.

    Bin i covers [lo + i*w, lo + (i+1)*w), the last bin closed; with a single
    distinct value the edges span value - 0.5 to value + 0.5.  Edges come from
    one tiny aggregate that is broadcast back; every bin appears, empty ones
    with count 0.
    """
    s = with_sizes(df, text_col).filter(F.col(text_col).isNotNull())
    long = s.select(F.explode(F.array(
        F.struct(F.lit("length").alias("measure"), F.col("length").cast("double").alias("x")),
        F.struct(F.lit("words").alias("measure"), F.col("words").cast("double").alias("x")),
    )).alias("v")).select("v.*")
    stats = (long.groupBy("measure").agg(F.min("x").alias("xmin"), F.max("x").alias("xmax"))
             .select("measure",
                     F.when(F.col("xmin") == F.col("xmax"), F.col("xmin") - 0.5).otherwise(F.col("xmin")).alias("lo"),
                     F.when(F.col("xmin") == F.col("xmax"), F.col("xmax") + 0.5).otherwise(F.col("xmax")).alias("hi")))
    stats = F.broadcast(stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins))
    raw = F.floor((F.col("x") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))).cast("int")
    b0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))

    def edge(i):
        return F.col("lo") + i * F.col("w")

    counted = (long.join(stats, "measure").withColumn("b0", b0)
               .withColumn("bin", F.when(F.col("x") < edge(F.col("b0")), F.col("b0") - 1)
                           .when((F.col("b0") < bins - 1) & (F.col("x") >= edge(F.col("b0") + 1)),
                                 F.col("b0") + 1)
                           .otherwise(F.col("b0")))
               .groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = stats.select("measure", "lo", "hi", "w",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(F.broadcast(counted), ["measure", "bin"], "left")
            .select("measure", "bin",
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    F.when(F.col("bin") == bins - 1, F.col("hi"))
                    .otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def length_box_stats(df: DataFrame, label_col: str = "is_spam",
                     text_col: str = "message") -> DataFrame:
    """Box-plot numbers per label: quartiles, 1.5 IQR whiskers, outliers.

    Quartiles come from a first aggregate (one row per label, broadcast back);
    whiskers and outliers from a second, conditional aggregate.
    """
    require_columns(df, label_col, text_col)
    s = (df.select(label_col, T.length_expr(text_col).alias("length"))
         .filter(F.col(label_col).isNotNull() & F.col("length").isNotNull()))
    q = (s.groupBy(label_col)
         .agg(F.percentile("length", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
         .select(label_col, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
         .withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("lf", F.col("q1") - 1.5 * F.col("iqr"))
         .withColumn("uf", F.col("q3") + 1.5 * F.col("iqr")))
    j = s.join(F.broadcast(q), label_col)
    return (j.groupBy(label_col, "q1", "median", "q3", "iqr")
            .agg(F.min(F.when(F.col("length") >= F.col("lf"), F.col("length"))).cast("bigint")
                 .alias("lower_whisker"),
                 F.max(F.when(F.col("length") <= F.col("uf"), F.col("length"))).cast("bigint")
                 .alias("upper_whisker"),
                 F.count_if((F.col("length") < F.col("lf")) | (F.col("length") > F.col("uf")))
                 .alias("outliers")))


def approx_length_quantiles(df: DataFrame, type_col: str = "message_type",
                            text_col: str = "message",
                            quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate length percentiles per upper-cased message type.

    ``percentile_approx`` keeps a fixed-size sketch per group, so it is cheap
    over the whole traffic history; rank error is at most n / accuracy.
    """
    require_columns(df, type_col, text_col)
    s = (df.select(F.upper(F.coalesce(F.col(type_col), F.lit("UNKNOWN"))).alias("message_type"),
                   T.length_expr(text_col).alias("length"))
         .filter(F.col("length").isNotNull()))
    qs = F.array(*[F.lit(q) for q in quantiles])
    a = s.groupBy("message_type").agg(F.percentile_approx("length", qs, accuracy).alias("_v"))
    return (a.select("message_type", F.posexplode("_v").alias("i", "length"))
            .select("message_type", qs[F.col("i")].alias("quantile"),
                    F.col("length").cast("bigint").alias("length")))


def approx_distinct_senders(df: DataFrame, sender_col: str = "sender",
                            time_col: str = "received_at", lg_size: int = 15) -> DataFrame:
    """Approximate distinct normalised senders per UTC day, from one HyperLogLog sketch of 2^``lg_size`` places a day.

    At 15 the standard error is 0.6%; a sketch is one binary value while it is merged.
    """
    require_columns(df, sender_col, time_col)
    return (df.select(F.to_date(F.col(time_col)).alias("day"),
                      T.normalize_sender_expr(sender_col).alias("s"))
            .groupBy("day").agg(F.hll_sketch_estimate(F.hll_sketch_agg("s", F.lit(lg_size))).cast("bigint").alias("senders")))


def analyze_metrics(df: DataFrame, text_col: str = "message", label_col: str = "is_spam") -> DataFrame:
    """The profile as one long table of (metric, label, value).

    ``label`` NULL marks corpus-wide metrics; label metrics cover each
    non-NULL label.  Computed with two aggregates over one narrow projection.
    """
    require_columns(df, text_col, label_col)
    s = with_sizes(df.select(text_col, label_col), text_col)
    corpus = s.agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.count_if(F.col(text_col).isNull()).cast("double").alias("null_texts"),
        F.count_if(F.col(text_col) == "").cast("double").alias("empty_texts"),
        *[e.cast("double") for e in _size_stats("length", "length")],
        *[e.cast("double") for e in _size_stats("words", "words")],
        F.count_if(F.col("has_url")).cast("double").alias("url_count"),
        F.count_if(F.col("has_phone")).cast("double").alias("phone_count"),
        F.count_if(F.col("has_email")).cast("double").alias("email_count"),
    )
    cnames = [c for c in corpus.columns]
    corpus_long = corpus.select(F.lit(None).cast("int").alias("label"), "*").unpivot(
        ["label"], cnames, "metric", "value")
    per = s.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("label_count"),
        F.avg("length").alias("length_mean"),
        F.stddev_samp("length").alias("length_std"),
        F.median("length").cast("double").alias("length_median"),
        F.avg(F.col("has_url").cast("double")).alias("url_rate"),
        F.avg(F.col("has_phone").cast("double")).alias("phone_rate"),
        F.avg(F.col("has_email").cast("double")).alias("email_rate"),
    )
    total = F.sum("label_count").over(Window.partitionBy())
    per = (per.withColumn("label_pct", F.col("label_count") * 100.0 / total)
           .filter(F.col(label_col).isNotNull())
           .withColumn("label_count", F.col("label_count").cast("double")))
    lnames = ["label_count", "label_pct", "length_mean", "length_std", "length_median",
              "url_rate", "phone_rate", "email_rate"]
    per_long = per.select(F.col(label_col).cast("int").alias("label"), *lnames).unpivot(
        ["label"], lnames, "metric", "value")
    return corpus_long.unionByName(per_long).select("metric", "label", F.col("value").cast("double"))


# ---- bindings to the message tables -------------------------------------------------

def corpus_profile_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size profile of the labelled message workbooks."""
    return corpus_profile(read_table(spark, data_dir, "sms_train"))


def pattern_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return pattern_counts(read_table(spark, data_dir, "sms_train"))


def label_distribution_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_distribution(read_table(spark, data_dir, "sms_train"), "is_spam")


def length_by_label_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_by_label(read_table(spark, data_dir, "sms_train"))


def describe_by_label_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_by_label(read_table(spark, data_dir, "spam_reviews"))


def pattern_rate_by_label_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return pattern_rate_by_label(read_table(spark, data_dir, "sms_train"))


def pattern_rate_long_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return pattern_rate_long(read_table(spark, data_dir, "spam_reviews"))


def length_quantiles_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_quantiles(read_table(spark, data_dir, "sms_train"))


def top_tokens_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tokens(read_table(spark, data_dir, "sms_train"), ["source_file", "row_no"])


def size_histogram_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return size_histogram(read_table(spark, data_dir, "sms_train"))


def length_box_stats_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_box_stats(read_table(spark, data_dir, "sms_train"))


def approx_length_quantiles_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_length_quantiles(read_table(spark, data_dir, "sms_traffic"))


def approx_distinct_senders_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_senders(read_table(spark, data_dir, "sms_traffic"))


def text_size_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_size(read_table(spark, data_dir, "sms_traffic"), ["msg_id"])


def pattern_flags_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return pattern_flags(read_table(spark, data_dir, "sms_traffic"), ["msg_id"])


def link_phone_flags_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_phone_flags(read_table(spark, data_dir, "spam_reviews"), ["id"])


def label_summary(df: DataFrame, label_col: str = "is_spam", text_col: str = "message") -> DataFrame:
    """How flagged messages differ from normal ones: per label, the row count,
    length statistics and the share of messages with each pattern flag."""
    s = with_sizes(df.select(label_col, text_col), text_col)
    return (s.filter(F.col(label_col).isNotNull()).groupBy(label_col)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("length").alias("length_mean"),
                 F.stddev_samp("length").alias("length_std"),
                 F.median("length").cast("double").alias("length_median"),
                 *[F.avg(F.col(f).cast("double")).alias(f"{f[4:]}_rate")
                   for f in ("has_url", "has_phone", "has_email")]))


def label_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_summary(read_table(spark, data_dir, "sms_train"))


# ---- reference SQL (DuckDB, tables as views) -------------------------------------------


_LEN = "length(message)"

CORPUS_PROFILE_SQL = f"""
WITH s AS (SELECT message, {_LEN} AS len, {Q.words('message')} AS words FROM sms_train)
SELECT count(*)::BIGINT AS rows, count_if(message IS NULL)::BIGINT AS null_texts,
       count_if(message = '')::BIGINT AS empty_texts,
       avg(len) AS length_mean, stddev_samp(len) AS length_std, min(len)::INT AS length_min,
       max(len)::INT AS length_max, median(len)::DOUBLE AS length_median,
       avg(words) AS words_mean, stddev_samp(words) AS words_std, min(words)::INT AS words_min,
       max(words)::INT AS words_max, median(words)::DOUBLE AS words_median
FROM s
"""

PATTERN_COUNTS_SQL = f"""
SELECT count_if(regexp_matches(message, '{Q.URL}'))::BIGINT AS url_count,
       count_if(regexp_matches(message, '{Q.PHONE}'))::BIGINT AS phone_count,
       count_if(regexp_matches(message, '{Q.EMAIL_STRICT}'))::BIGINT AS email_count
FROM sms_train
"""

LABEL_DISTRIBUTION_SQL = """
SELECT is_spam, count(*)::BIGINT AS count,
       100.0 * count(*) / (SELECT count(*) FROM sms_train) AS percentage
FROM sms_train WHERE is_spam IS NOT NULL GROUP BY is_spam
"""

LENGTH_BY_LABEL_SQL = f"""
SELECT is_spam, avg({_LEN}) AS length_mean, stddev_samp({_LEN}) AS length_std,
       median({_LEN})::DOUBLE AS length_median
FROM sms_train WHERE is_spam IS NOT NULL GROUP BY is_spam
"""

DESCRIBE_BY_LABEL_SQL = f"""
SELECT human_label, count({_LEN})::BIGINT AS count, avg({_LEN}) AS mean, stddev_samp({_LEN}) AS std,
       min({_LEN})::DOUBLE AS min, quantile_cont({_LEN}, 0.25) AS q25, quantile_cont({_LEN}, 0.5) AS q50,
       quantile_cont({_LEN}, 0.75) AS q75, max({_LEN})::DOUBLE AS max
FROM spam_reviews WHERE human_label IS NOT NULL GROUP BY human_label
"""

PATTERN_RATE_BY_LABEL_SQL = f"""
SELECT is_spam,
       avg(regexp_matches(message, '{Q.URL}')::INT::DOUBLE) AS url_rate,
       avg(regexp_matches(message, '{Q.PHONE}')::INT::DOUBLE) AS phone_rate,
       avg(regexp_matches(message, '{Q.EMAIL_STRICT}')::INT::DOUBLE) AS email_rate
FROM sms_train WHERE is_spam IS NOT NULL GROUP BY is_spam
"""

PATTERN_RATE_LONG_SQL = f"""
SELECT human_label, 'has_link' AS feature, avg(regexp_matches(message, '{Q.LINK_LOOSE}')::INT::DOUBLE) AS rate
FROM spam_reviews WHERE human_label IS NOT NULL GROUP BY human_label
UNION ALL
SELECT human_label, 'has_phone', avg(regexp_matches(message, '{Q.PHONE}')::INT::DOUBLE)
FROM spam_reviews WHERE human_label IS NOT NULL GROUP BY human_label
"""

LENGTH_QUANTILES_SQL = """
WITH s AS (SELECT coalesce(length(message), 0) AS len FROM sms_train)
SELECT avg(len) AS mean, median(len)::DOUBLE AS median, min(len)::BIGINT AS min, max(len)::BIGINT AS max,
       stddev_samp(len) AS std, quantile_cont(len, 0.25) AS p25, quantile_cont(len, 0.5) AS p50,
       quantile_cont(len, 0.75) AS p75, quantile_cont(len, 0.9) AS p90, quantile_cont(len, 0.95) AS p95,
       quantile_cont(len, 0.99) AS p99
FROM s
"""

LENGTH_BOX_STATS_SQL = """
WITH s AS (SELECT is_spam, length(message) AS len FROM sms_train
           WHERE is_spam IS NOT NULL AND message IS NOT NULL),
q AS (SELECT is_spam, quantile_cont(len, 0.25) AS q1, quantile_cont(len, 0.5) AS median,
             quantile_cont(len, 0.75) AS q3 FROM s GROUP BY is_spam)
SELECT q.is_spam, q1, median, q3, q3 - q1 AS iqr,
       min(len) FILTER (WHERE len >= q1 - 1.5 * (q3 - q1))::BIGINT AS lower_whisker,
       max(len) FILTER (WHERE len <= q3 + 1.5 * (q3 - q1))::BIGINT AS upper_whisker,
       count_if(len < q1 - 1.5 * (q3 - q1) OR len > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM s JOIN q USING (is_spam) GROUP BY q.is_spam, q1, median, q3
"""

TOP_TOKENS_SQL = f"""
WITH t AS (SELECT source_file, row_no,
                  list_filter(string_split({Q.cleaned('message')}, ' '), lambda x: length(x) >= 2) AS toks
           FROM sms_train),
e AS (SELECT source_file, row_no, unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS pos FROM t),
g AS (SELECT token, count(*)::BIGINT AS count, min(struct_pack(a := source_file, b := row_no, c := pos)) AS fs
      FROM e GROUP BY token)
SELECT row_number() OVER (ORDER BY count DESC, fs)::INT AS rank, token, count
FROM g ORDER BY count DESC, fs LIMIT 20
"""

TEXT_SIZE_SQL = f"""
WITH m AS (SELECT msg_id, arg_min(message, received_at) AS message FROM sms_traffic GROUP BY msg_id)
SELECT msg_id, length(message)::INT AS length, ({Q.words('message')})::INT AS words FROM m
"""

PATTERN_FLAGS_SQL = f"""
WITH m AS (SELECT msg_id, arg_min(message, received_at) AS message FROM sms_traffic GROUP BY msg_id)
SELECT msg_id, regexp_matches(message, '{Q.URL}') AS has_url, regexp_matches(message, '{Q.PHONE}') AS has_phone,
       regexp_matches(message, '{Q.EMAIL_STRICT}') AS has_email FROM m
"""

LINK_PHONE_FLAGS_SQL = f"""
WITH m AS (SELECT id, min(message) AS message FROM spam_reviews GROUP BY id)
SELECT id, regexp_matches(message, '{Q.LINK_LOOSE}') AS has_link, regexp_matches(message, '{Q.PHONE}') AS has_phone
FROM m
"""

APPROX_DISTINCT_SENDERS_SQL = f"""
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT {Q.sender_norm('sender')})::BIGINT AS senders
FROM sms_traffic GROUP BY 1
"""
