"""From raw documents to token ids: filter, drop near copies, mix the sources and encode.

Each stage takes (spark, docs, sf_dir) and works on all documents that the one
before it kept; its result is written before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.byte_bpe import default_vocabulary, with_tokens
from spamsift.llm.mixing import emitted, mixed, word_count
from spamsift.llm.near_copies import near_copies
from spamsift.llm.repetition import with_repetition
from spamsift.llm.resampling import quality_weights, resampled
from spamsift.llm.tables import checkpointed
from spamsift.session import run_dir
from spamsift.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat themselves too much or have too few words."""
    return with_repetition(docs).where("repetition.kept").drop("repetition")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample towards documents like those labelled as good; the others go."""
    rated = quality_weights(docs, read_table(spark, sf_dir, "labels")).withColumn("text_hash", F.xxhash64("text"))
    scores = checkpointed(rated.select("doc_id", "text_hash", "log_weight"))
    kept = resampled(scores, ("doc_id", "text_hash")).select("doc_id", "text_hash").distinct()
    return _only(docs, kept)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once."""
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    first = near_copies(hashed, ["doc_id", "text_hash"]).select("first.*").distinct()
    return _only(docs, first).dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them repeatedly, so that sources have their target shares of words."""
    sized = docs.withColumn("_size", word_count("text")).withColumn("_text_hash", F.xxhash64("text"))
    taken = mixed(sized, size="_size", key=("doc_id", "_text_hash"))
    return emitted(taken).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into token ids."""
    return with_tokens(docs, default_vocabulary()).select("doc_id", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id and text hash are in ``kept``."""
    kept = kept.toDF("_id", "_hash")
    match = docs["doc_id"].eqNullSafe(kept["_id"]) & F.xxhash64(docs["text"]).eqNullSafe(kept["_hash"])
    return docs.join(kept, match, "left_semi")


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result to this run's folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage_{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
