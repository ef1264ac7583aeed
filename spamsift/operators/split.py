"""Reproducible sampling and splitting.

Every operator orders rows by the seeded hash of their key, so results do not
depend on partitioning or on run order.  Exact per-class sizes need a rank of
each row inside its class; ``hash_rank`` computes it in two levels so that a
class holding most of the rows is still spread over many tasks:

1. count rows per (class, hash bucket), where the bucket is the top bits of
   the hash, and turn the counts into running offsets (a tiny table);
2. rank rows inside each (class, bucket) and add the bucket's offset.

Quotas are computed on the driver from per-class counts only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.functions import text as T
from spamsift.functions.hashing import hash_bucket, seeded_hash
from spamsift.sources.tables import read_table, require_columns

BUCKETS_LOG2 = 16  # 65,536 hash buckets: ~15k rows each at 1e9 rows per class


def _tiebreak(df: DataFrame) -> Column:
    """A deterministic order among rows that share a key (copies, re-reviews)."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def hash_rank(df: DataFrame, strata_cols: list[str], key_cols: list[str], seed: int = 42,
              rank_col: str = "_rank", buckets_log2: int = BUCKETS_LOG2) -> DataFrame:
    """Append a 1-based rank of each row inside its stratum, in seeded-hash order."""
    s = list(strata_cols)
    h = df.withColumn("_h", seeded_hash(*key_cols, seed=seed)).withColumn("_t", _tiebreak(df))
    h = h.withColumn("_b", hash_bucket(F.col("_h"), buckets_log2))
    per_b = h.groupBy(*s, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*s).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_b = per_b.select(*s, "_b", F.coalesce(F.sum("_bn").over(w), F.lit(0)).alias("_off"))
    wl = Window.partitionBy(*s, "_b").orderBy("_h", "_t")
    ranked = h.withColumn("_lr", F.row_number().over(wl))
    return (ranked.join(per_b, [*s, "_b"])
            .withColumn(rank_col, F.col("_off") + F.col("_lr"))
            .drop("_h", "_t", "_b", "_lr", "_off"))


def largest_remainder(total: int, weights: dict, order=None) -> dict:
    """Split ``total`` in proportion to ``weights`` with largest remainders.

    Equal remainders go to the smaller class key.
    """
    s = sum(weights.values())
    if s == 0 or total == 0:
        return {k: 0 for k in weights}
    exact = {k: total * v / s for k, v in weights.items()}
    base = {k: int(math.floor(x)) for k, x in exact.items()}
    left = total - sum(base.values())
    keys = sorted(weights, key=lambda k: (-(exact[k] - base[k]), k))
    for k in keys[:left]:
        base[k] += 1
    return base


def split_quotas(class_counts: dict, test_size: float = 0.2, val_size: float = 0.1) -> dict:
    """Per-class test and validation quotas of a stratified split."""
    n = sum(class_counts.values())
    n_test = math.ceil(test_size * n)
    test = largest_remainder(n_test, class_counts)
    rest = {k: class_counts[k] - test[k] for k in class_counts}
    val = {k: 0 for k in class_counts}
    if val_size:
        r = val_size / (1 - test_size)
        n_val = math.ceil(r * (n - n_test))
        val = largest_remainder(n_val, rest)
    return {k: (test[k], val[k]) for k in class_counts}


def stratified_split(df: DataFrame, label_col: str | None, key_cols: list[str],
                     test_size: float = 0.2, val_size: float = 0.1, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Tag every row with ``train``, ``validation`` or ``test``.

    Sizes are exact: test gets ceil(test_size * n) rows and validation
    ceil(val_size / (1 - test_size) * rest); with a label column each class
    keeps its share by largest remainders.  ``label_col=None`` splits without
    strata.
    """
    strata = [label_col] if label_col else []
    require_columns(df, *strata, *key_cols)
    if strata:
        counts = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    else:
        counts = {0: df.count()}
    quotas = split_quotas(counts, test_size, val_size)
    ranked = hash_rank(df, strata, key_cols, seed)
    if strata:
        test_q = F.lit(0)
        val_q = F.lit(0)
        for k, (t, v) in quotas.items():
            test_q = F.when(F.col(label_col) == F.lit(k), F.lit(t)).otherwise(test_q)
            val_q = F.when(F.col(label_col) == F.lit(k), F.lit(v)).otherwise(val_q)
    else:
        t, v = quotas[0]
        test_q, val_q = F.lit(t), F.lit(v)
    r = F.col("_rank")
    tag = (F.when(r <= test_q, F.lit("test")).when(r <= test_q + val_q, F.lit("validation"))
           .otherwise(F.lit("train")))
    return ranked.withColumn(split_col, tag).drop("_rank")


def holdout_split(df: DataFrame, key_cols: list[str], test_size: float = 0.3, seed: int = 42,
                  split_col: str = "split") -> DataFrame:
    """Unstratified train/test split; test gets ceil(test_size * n) rows."""
    return stratified_split(df, None, key_cols, test_size, 0.0, seed, split_col)


def stratified_folds(df: DataFrame, label_col: str, key_cols: list[str], k: int = 5,
                     seed: int = 42, fold_col: str = "fold") -> DataFrame:
    """Assign ``k`` class-balanced folds: fold = (rank in class - 1) mod k."""
    ranked = hash_rank(df, [label_col], key_cols, seed)
    return ranked.withColumn(fold_col, ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def sample_n(df: DataFrame, key_cols: list[str], n: int = 10, seed: int = 42) -> DataFrame:
    """``min(n, rows)`` rows without replacement, fixed by the seed (a top-k)."""
    cols = df.columns
    return (df.withColumn("_h", seeded_hash(*key_cols, seed=seed)).withColumn("_t", _tiebreak(df))
            .orderBy("_h", "_t").limit(n).select(*cols))


def resample_to_ratio(df: DataFrame, label_col: str, key_cols: list[str], num_samples: int = 100,
                      spam_ratio: float = 0.3, seed: int = 42, keep_label: bool = True) -> DataFrame:
    """Draw ``int(num_samples * spam_ratio)`` spam rows and the rest normal,
    with replacement, in shuffled order.

    Draw j of class c picks the row of rank ``H(c, j) mod n_c + 1`` in that
    class; draws and rows meet in an equi-join on (class, rank).
    """
    labelled = df.filter(F.col(label_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(label_col).count().collect()}
    n_spam = int(num_samples * spam_ratio)
    want = {1: n_spam, 0: num_samples - n_spam}
    for c, m in want.items():
        if m > 0 and counts.get(c, 0) == 0:
            raise ValueError(f"no rows of class {c} to draw from")
    spark = df.sparkSession
    draws = None
    for c, m in want.items():
        if m == 0:
            continue
        d = (spark.range(m).withColumnRenamed("id", "_j")
             .withColumn(label_col, F.lit(c).cast(labelled.schema[label_col].dataType))
             .withColumn("_rank", (F.pmod(seeded_hash(F.lit(c), F.col("_j"), seed=seed),
                                          F.lit(counts[c])) + 1)))
        draws = d if draws is None else draws.unionByName(d)
    ranked = hash_rank(labelled, [label_col], key_cols, seed)
    out = (draws.join(ranked, [label_col, "_rank"])
           .withColumn("_o", seeded_hash(F.col(label_col), F.col("_j"), seed=seed + 1))
           .orderBy("_o").drop("_j", "_rank", "_o"))
    return out if keep_label else out.drop(label_col)


def grouped_split(df: DataFrame, group_key: Column, label_col: str,
                  shares: tuple[float, float, float] = (0.7, 0.1, 0.2), seed: int = 42,
                  split_col: str = "split") -> DataFrame:
    """Split whole groups (e.g. identical cleaned texts) into train/validation/test.

    Groups are laid out in seeded-hash order and cut where the running row
    count crosses the target shares, so each split misses its target by less
    than one group.  Running counts are two-level, as in ``hash_rank``.
    Joining groups back is an equi-join on the key; a hot group is split by
    adaptive skew-join handling rather than landing in one task.
    """
    g = df.withColumn("_g", group_key)
    n = g.count()
    groups = g.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"))
    groups = groups.withColumn("_h", seeded_hash(F.col("_g"), seed=seed))
    groups = groups.withColumn("_b", hash_bucket(F.col("_h"), BUCKETS_LOG2))
    per_b = groups.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    wb = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_b = per_b.select("_b", F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_off"))
    wl = Window.partitionBy("_b").orderBy("_h", "_g").rowsBetween(Window.unboundedPreceding, -1)
    groups = (groups.withColumn("_lbefore", F.coalesce(F.sum("_n").over(wl), F.lit(0)))
              .join(F.broadcast(per_b), "_b")
              .withColumn("_start", F.col("_off") + F.col("_lbefore")))
    a, b = shares[0] * n, (shares[0] + shares[1]) * n
    tag = (F.when(F.col("_start") < F.lit(a), F.lit("train"))
           .when(F.col("_start") < F.lit(b), F.lit("validation")).otherwise(F.lit("test")))
    assign = groups.select("_g", tag.alias(split_col))
    return g.join(assign, "_g")


# ---- bindings ----------------------------------------------------------------------

TRAIN_KEY = ["source_file", "row_no"]


def labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_train").filter(F.col("is_spam").isNotNull())


def stratified_split_at(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stratified_split(labelled_messages(spark, data_dir), "is_spam", TRAIN_KEY)
    return s.groupBy("split", "is_spam").agg(F.count(F.lit(1)).alias("rows"))


def holdout_split_at(spark: SparkSession, data_dir: str) -> DataFrame:
    s = holdout_split(read_table(spark, data_dir, "spam_reviews"), ["id"])
    return s.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def stratified_folds_at(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stratified_folds(labelled_messages(spark, data_dir), "is_spam", TRAIN_KEY)
    return s.groupBy("fold", "is_spam").agg(F.count(F.lit(1)).alias("rows"))


def sample_n_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_n(read_table(spark, data_dir, "spam_reviews"), ["id"], 10)


def resample_to_ratio_at(spark: SparkSession, data_dir: str) -> DataFrame:
    r = resample_to_ratio(labelled_messages(spark, data_dir), "is_spam", TRAIN_KEY, 100, 0.3)
    return r.groupBy("is_spam").agg(F.count(F.lit(1)).alias("rows"))


def grouped_split_at(spark: SparkSession, data_dir: str) -> DataFrame:
    df = labelled_messages(spark, data_dir)
    s = grouped_split(df, T.normalize_text_expr("message"), "is_spam")
    return s.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                  F.countDistinct("_g").alias("groups"),
                                  F.count_if(F.col("is_spam") == 1).alias("spam_rows"))


# ---- reference SQL (DuckDB, tables as views) -------------------------------------------

STRATIFIED_FOLDS_SQL = """
WITH c AS (SELECT is_spam, count(*) AS n FROM sms_train WHERE is_spam IS NOT NULL GROUP BY is_spam)
SELECT f.fold::INT AS fold, c.is_spam, (n // 5 + CASE WHEN f.fold < n % 5 THEN 1 ELSE 0 END)::BIGINT AS rows
FROM c, range(5) f(fold)
"""

HOLDOUT_SPLIT_SQL = """
WITH c AS (SELECT count(*) AS n FROM spam_reviews)
SELECT 'test' AS split, ceil(0.3::DOUBLE * n)::BIGINT AS rows FROM c
UNION ALL SELECT 'train', (n - ceil(0.3::DOUBLE * n))::BIGINT FROM c
"""

# Largest-remainder quotas: test from all rows, validation from the rest.
STRATIFIED_SPLIT_SQL = """
WITH c AS (SELECT is_spam, count(*)::BIGINT AS n FROM sms_train WHERE is_spam IS NOT NULL GROUP BY is_spam),
tot AS (SELECT sum(n) AS n, ceil(0.2::DOUBLE * sum(n))::BIGINT AS nt FROM c),
te AS (SELECT c.is_spam, c.n, tot.nt * c.n::DOUBLE / tot.n AS x, tot.nt FROM c, tot),
te2 AS (SELECT *, floor(x)::BIGINT AS b, row_number() OVER (ORDER BY x - floor(x) DESC, is_spam) AS r FROM te),
te3 AS (SELECT is_spam, n, b + CASE WHEN r <= nt - sum(b) OVER () THEN 1 ELSE 0 END AS t FROM te2),
rest AS (SELECT is_spam, n - t AS m, t FROM te3),
rt AS (SELECT sum(m) AS m, ceil((0.1::DOUBLE / (1 - 0.2::DOUBLE)) * sum(m))::BIGINT AS nv FROM rest),
va AS (SELECT rest.is_spam, rest.m, rest.t, rt.nv * rest.m::DOUBLE / rt.m AS x, rt.nv FROM rest, rt),
va2 AS (SELECT *, floor(x)::BIGINT AS b, row_number() OVER (ORDER BY x - floor(x) DESC, is_spam) AS r FROM va),
va3 AS (SELECT is_spam, m, t, b + CASE WHEN r <= nv - sum(b) OVER () THEN 1 ELSE 0 END AS v FROM va2)
SELECT 'test' AS split, is_spam, t::BIGINT AS rows FROM va3
UNION ALL SELECT 'validation', is_spam, v::BIGINT FROM va3
UNION ALL SELECT 'train', is_spam, (m - v)::BIGINT FROM va3
"""
