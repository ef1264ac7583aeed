"""Parquet table access and column checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections push down."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; errors of the file system are raised, not taken for absence."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def require_columns(df: DataFrame, *cols: str) -> None:
    """Raise ``ValueError`` naming every listed column the frame lacks."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")


def one_per_key(df: DataFrame, key_cols: list[str], time_col: str | None = None,
                text_col: str | None = "message") -> DataFrame:
    """One row per key, chosen deterministically: a row whose text is
    present, then the earliest ``time_col`` (a first delivery).

    Rows sharing a key are copies or redeliveries, so any choice would do when
    they agree; this choice also holds when they do not.  One aggregate with
    partial aggregation, so a hot key costs no more than any other.
    """
    rest = [c for c in df.columns if c not in key_cols]
    order = []
    if text_col and text_col in df.columns:
        order.append(F.col(text_col).isNull())
    if time_col:
        order.append(F.col(time_col))
    if text_col and text_col in df.columns:
        order.append(F.col(text_col))
    if not rest:
        return df.select(*key_cols).distinct()
    if not order:
        order = [F.lit(0)]
    pick = F.min_by(F.struct(*rest), F.struct(*order))
    return df.groupBy(*key_cols).agg(pick.alias("_r")).select(*key_cols, "_r.*")
