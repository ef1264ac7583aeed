"""Shards in which every source has its share of the whole mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.tables import checkpointed, running_sum
from spamsift.sources.tables import read_table

#: Buckets among which the rows of one ranking are dealt; each is sorted on its own.
BUCKETS = 1 << 12


def interleaved(df: DataFrame, shards: int, source: str = "source", key: tuple[str, ...] = ("doc_id",),
                seed: int = 42) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's gapless place in its shard.

    Rows are shuffled within their source by a seeded hash of ``key``, then all
    are put in the order of their fractional rank (rank by size of the source, with
    a phase of its own so that small sources don't bunch) and cut into runs whose lengths differ by one row at most.  So each shard,
    and each stretch of it, holds every source in proportion.  Null is a source
    of its own; repeated rows have places of their own.  ``df`` is read more
    than once and must give the same rows each time.
    """
    shuffled = df.withColumn("_hash", F.xxhash64(F.lit(seed), *key)).withColumn("_one", F.lit(1).cast("long"))
    shuffled = shuffled.withColumn("_bucket", F.shiftright("_hash", 64 - BUCKETS.bit_length() + 1))
    ranked = running_sum(shuffled, [source], "_bucket", ["_hash", *key], "_one", "_rank", "_size")
    phase = (F.pmod(F.xxhash64(F.lit(seed), source), F.lit(1 << 20)) + 0.5) / float(1 << 20)
    ranked = ranked.withColumn("_place", (F.col("_rank") - phase) / F.col("_size"))
    ranked = ranked.withColumn("_bucket", F.floor(F.col("_place") * BUCKETS))
    placed = running_sum(ranked.drop("_rank", "_size"), [], "_bucket", ["_place", source, "_hash", *key],
                         "_one", "_at", "_all")
    shard = F.expr(f"cast((_at - 1) * {shards} div _all as int)")
    return (placed.withColumn("shard", shard)
                  .withColumn("slot", F.expr(f"_at - 1 - (shard * _all + {shards - 1}) div {shards}"))
                  .drop("_hash", "_one", "_bucket", "_place", "_at", "_all"))


def shards_at(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = interleaved(checkpointed(docs), shards, key=("doc_id", "text_crc32", "size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")
