"""Quality classifier by importance resampling.

Two generative models of hashed n-grams are compared: one of texts known to be
good, one of the raw corpus.  The ratio of the two likelihoods is a document's
importance weight, and a sample is drawn by these weights without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.tables import checkpointed
from spamsift.sources.tables import read_table

#: Buckets for byte trigrams and, after them, for word pairs.
BUCKETS = 1 << 16
#: Added to every bucket's count, so that unseen n-grams stay possible.
SMOOTHING = 8.0
#: Labelled good documents the target model is fitted on, at most.
MOST_GOOD = 20_000
_CHUNK = 1 << 20


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of a whole text's byte trigrams and word pairs, some at a time.

    A pair's bucket comes from the difference of its words' hashes, so that all
    words repeated at once share a bucket.
    """
    data = (text or "").encode()
    for i in range(0, len(data), _CHUNK):
        codes = np.frombuffer(data, np.uint8, min(_CHUNK + 2, len(data) - i), i).astype(np.uint32)
        mixed = (codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16) * np.uint32(0x9E3779B1)
        yield mixed >> 16
        words = data[i:i + _CHUNK].split()
        hashes = np.fromiter(map(crc32, words), np.uint32, len(words))
        yield ((hashes[1:] - hashes[:-1]) * np.uint32(0x85EBCA6B) >> 16) + BUCKETS


def counted(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts (one column) of a table."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(2 * BUCKETS, np.int64)
        for batch in batches:
            for text in batch.iloc[:, 0]:
                for found in ngrams(text):
                    np.add.at(counts, found, 1)
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": seen, "n": counts[seen]})

    total = np.zeros(2 * BUCKETS)
    found = texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).toPandas()
    total[found.iloc[:, 0].to_numpy(np.int64)] = found.iloc[:, 1].to_numpy(float)
    return total


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of each bucket's chance under the target model by that under the raw one."""
    parts = []
    for own in (slice(0, BUCKETS), slice(BUCKETS, None)):
        chances = [(c[own] + SMOOTHING * max(1.0, c[own].sum()) / max(1.0, raw[own].sum())) for c in (target, raw)]
        parts.append(np.log(chances[0] / chances[0].sum()) - np.log(chances[1] / chances[1].sum()))
    return np.concatenate(parts)


def weighed(df: DataFrame, ratios: np.ndarray, text: str = "text", into: str = "log_weight") -> DataFrame:
    """Add the log importance weight of each whole text; blank texts and those too short for an n-gram have none (null)."""
    sent = df.sparkSession.sparkContext.broadcast(ratios)

    def weigh(text: str | None) -> float | None:
        total, seen = 0.0, 0
        for found in ngrams(text):
            total, seen = total + float(sent.value[found].sum()), seen + len(found)
        return total if seen and text.strip() else None

    def weight(texts: pd.Series) -> pd.Series:
        return pd.Series(map(weigh, texts), dtype=object)

    return df.withColumn(into, F.pandas_udf(weight, "double")(df[text]))


def kth_largest(df: DataFrame, value: str, k: int, bins: int = 4096) -> float:
    """The ``k``-th largest value of a column, found by counting in ever narrower bins."""
    low, high = df.agg(F.min(value), F.max(value)).first()
    while k > 0 and low < high and (width := (high - low) / bins) > 0 and low + width > low:
        inside = df.where(F.col(value).between(low, high))
        at = F.least(F.floor((F.col(value) - low) / width), F.lit(bins - 1))
        for _, count, least, most in inside.groupBy(at.alias("bin")).agg(
                F.count("*"), F.min(value), F.max(value)).orderBy(F.desc("bin")).collect():
            if count >= k:
                low, high = least, most
                break
            k -= count
    return high


def resampled(df: DataFrame, key: tuple[str, ...], weight: str = "log_weight", seed: int = 42) -> DataFrame:
    """Draw rows by their importance weights without replacement (Gumbel top-k).

    The sample is as large as rejection sampling would make it on average: a row
    counts for its weight, at most 1.  Each row's log weight gets Gumbel noise
    from a seeded hash of ``key``, and the largest sums stay, ties included.
    Rows without a weight are never drawn.
    ``df`` is read more than once and must give the same rows each time.
    """
    df = df.where(F.col(weight).isNotNull())
    chance = (F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = df.withColumn("drawn_at", F.col(weight) - F.log(-F.log(chance)))
    size = df.agg(F.sum(F.exp(F.least(F.col(weight), F.lit(0.0))))).first()[0]
    k = round(size or 0)
    return noisy.where(F.col("drawn_at") >= kth_largest(noisy, "drawn_at", k)) if k else noisy.where("false")


def good_texts(docs: DataFrame, labels: DataFrame, most: int = MOST_GOOD) -> DataFrame:
    """Texts of at most ``most`` documents labelled as good, chosen by a hash of their id."""
    chosen = labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")


def quality_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with their log importance weights, by models fitted on ``labels`` and all of ``docs``."""
    return weighed(docs, log_ratios(counted(good_texts(docs, labels)), counted(docs.select("text"))))


def quality_sample_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that stay when the corpus is resampled towards good ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    rated = checkpointed(quality_weights(docs, labels).select("doc_id", F.xxhash64("text").alias("text_hash"), "log_weight"))
    return resampled(rated, ("doc_id", "text_hash")).select("doc_id", "log_weight", "drawn_at", F.lit(True).alias("kept"))
