"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.llm.tables import checkpointed, running_sum
from spamsift.sources.tables import read_table

#: Expected copies are counted in whole parts of a copy, so that sums are exact.
PARTS = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3


def word_count(text: str | Column) -> Column:
    """Words of a text, null counting as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    The sources, in code-point order with null last, weigh ``weights`` in turn
    and share the total of all sizes.  A source gets at most ``most`` times its
    size; what that leaves over goes to the others by weight.  Sources fill up
    in the order of size by weight, so one pass over them finds the level at
    which the others stay open.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("_most", F.col("source_size") * most)
    everything = Window.partitionBy()
    full_first = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier = full_first.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(earlier), F.lit(0))
    weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0))
    levels = weighed.withColumn("_level", left / weight)
    is_open = F.col("_most") > F.col("_level") * F.col("_weight")
    level = F.min_by("_level", F.when(is_open, F.col("_most") / F.col("_weight"))).over(everything)
    return levels.withColumn("target", F.coalesce(F.least(F.col("_most").cast("double"), level * F.col("_weight")),
                                                  F.col("_most").cast("double"))).drop("_weight", "_most", "_level")


def mixed(df: DataFrame, size: str = "size", source: str = "source", key: tuple[str, ...] = ("doc_id",),
          weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 42) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each row.

    Each row expects target by size of its source in copies.  These are summed
    up within the source, a random offset is added once, and the row is taken
    once for each whole number its sum passes.  Rows are summed in the order of
    their size, so what a source yields differs from its target by little more
    than its largest row.  Null is a source of its own; rows of size 0 are taken
    at their source's rate, and not at all if the whole source has size 0.
    ``df`` is read more than once and must give the same rows each time.
    """
    sizes = df.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    rates = targets(sizes, weights, most).select(
        F.col("source").alias("_source"), "source_size", "target",
        F.coalesce(F.round(F.try_divide("target", F.col("source_size")) * PARTS), F.lit(0)).cast("long").alias("_parts"))
    hashed = F.xxhash64(F.lit(seed), *key)
    level = F.floor(F.log2(F.col(size) + 1) * 32)
    rated = df.join(rates, df[source].eqNullSafe(rates["_source"])).withColumn("_hash", hashed)
    rated = rated.withColumn("_bucket", level * 256 + F.pmod("_hash", F.lit(256)))
    summed = running_sum(rated, ["_source"], "_bucket", ["_hash", *key], "_parts", "_sum", "_total")
    offset = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(PARTS))
    passed = summed.withColumn("_sum", F.col("_sum") + offset)
    copies = F.expr(f"_sum div {PARTS} - (_sum - _parts) div {PARTS}")
    return passed.withColumn("copies", copies).drop("_source", "_parts", "_hash", "_bucket", "_sum", "_total")


def emitted(df: DataFrame) -> DataFrame:
    """The mix itself: each row as often as its ``copies`` say."""
    return df.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("_copy", "copies")


def mixture_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("text_hash"))
    return mixed(checkpointed(docs), key=("doc_id", "text_hash")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
