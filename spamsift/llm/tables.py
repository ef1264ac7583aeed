"""Small helpers shared by the corpus operators: checkpoints and exact running sums."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spamsift.session import work_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation and
    every step sees the same rows.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


def same(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition on equal columns in which null equals null."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def running_sum(df: DataFrame, groups: list[str], bucket: str, order: list[str],
                value: str, into: str, total: str) -> DataFrame:
    """Add the exact running sum of ``value`` inside each group, and its total.

    Rows count in the order (``bucket``, ``order``); the sum includes the row.
    Only one bucket of one group is ever sorted together: a table of sums per
    bucket gives each bucket its start, so a group holding a third of all rows
    is spread over as many tasks as it has buckets.
    """
    keys = [*groups, bucket]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
        F.sum("_sum").over(whole).alias(total))
    own = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    match = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return (df.withColumn("_own", F.sum(value).over(own)).join(starts, match)
            .withColumn(into, F.col("_own") + F.col("_start"))
            .drop("_own", "_start", *[f"_{k}" for k in keys]))
