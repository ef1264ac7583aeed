"""Ingest job: a folder of labelled message workbooks into one Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spamsift.sources.workbooks import read_message_dir


def ingest_message_workbooks(spark: SparkSession, folder: str | list[str], out_path: str, pattern: str = "*.xlsx",
                             relative_to: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read every matching workbook of ``folder``, or of several, write the rows as Parquet.

    Returns (the written table read back, unreadable files with reasons).
    Fails when nothing matches or nothing loads.
    """
    rows, errors = read_message_dir(spark, folder, pattern, relative_to)
    rows.write.mode("error").parquet(out_path)
    return spark.read.parquet(out_path), errors
