"""Writers for result tables and metric documents, and their readers.

Every output of one run goes under one run-stamped folder.  CSV keeps NULL
apart from "" (NULL is an empty field, "" a quoted empty field), quotes any
field with commas, quotes or line breaks, and writes timestamps with
microseconds and an offset, so a read with the same schema gives back the
same rows.  Exports meant for spreadsheet users can start with a UTF-8
byte-order mark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spamsift.sources.tables import read_table

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
BOM = "\ufeff"  # UTF-8 byte-order mark
NULL_MARKER_IN_READ = "\u0000"  # a value no text field holds
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "nullValue": None,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: Fields may hold line breaks, so one task reads a whole CSV file: longer tables are written as more files.
CSV_ROWS = 200_000


def union_batches(*batches: DataFrame) -> DataFrame:
    """Append tables by column name; absent columns are NULL, repeats kept."""
    if not batches:
        raise ValueError("no batches to union")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def output_path(base_dir: str, name: str, stamp: str | None = None, ext: str = "csv") -> str:
    """``<base>/<name>_<stamp>.<ext>`` (the stamp appears once, or not at all)."""
    leaf = f"{name}_{stamp}" if stamp else name
    return os.path.join(base_dir, f"{leaf}.{ext}")


def write_table(df: DataFrame, path: str, bom: bool = False, mode: str = "error") -> str:
    """Write ``df`` as Parquet when ``path`` ends in .parquet, else as CSV.

    With ``bom`` the CSV header starts with a UTF-8 byte-order mark.
    """
    if path.endswith(".parquet"):
        df.write.mode(mode).parquet(path)
        return path
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    w = out.write.mode(mode).option("maxRecordsPerFile", CSV_ROWS)
    for k, v in CSV_OPTIONS.items():
        if v is not None:
            w = w.option(k, v)
    w.csv(path)
    return path


def read_written_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_table`` back with its original schema."""
    if path.endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    names = [f.name for f in schema.fields]
    r = spark.read.option("multiLine", "true")
    for k, v in CSV_OPTIONS.items():
        if v is not None and k not in ("quoteAll",):
            r = r.option(k, v)
    # Unquoted empty fields are NULL and quoted "" fields are "": the reader's
    # NULL marker must not be "" or both would read as NULL.
    r = r.option("nullValue", NULL_MARKER_IN_READ)
    raw = r.option("enforceSchema", "true").schema(schema).csv(path)
    return raw.toDF(*names)


def write_metrics(df: DataFrame, path: str, mode: str = "error", one_file: bool = True) -> str:
    """Write a metrics table as JSON lines; numbers stay JSON numbers.

    Tables with one row per metric and group make a single document.  For
    tables that grow with the data, such as curves, pass ``one_file=False``.
    """
    (df.coalesce(1) if one_file else df).write.mode(mode).json(path)
    return path


def write_report(df: DataFrame, path: str) -> str:
    """Write a small table as tab-separated text for reading, one line per row under a line of names."""
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    lines = df.coalesce(1).select(F.concat_ws("\t", *cells).alias("value"))
    header = df.sparkSession.createDataFrame([("\t".join(df.columns),)], "value string")
    header.union(lines).coalesce(1).write.text(path)
    return path


def read_metrics(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


# ---- bindings ---------------------------------------------------------------------

def write_table_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the traffic table through a run-stamped CSV export."""
    from spamsift.session import run_dir, run_stamp
    stamp = run_stamp()
    df = read_table(spark, data_dir, "sms_traffic")
    path = write_table(df, output_path(run_dir(spark, "write_table", stamp), "sms_traffic"))
    return read_written_table(spark, path, df.schema)


def write_metrics_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of per-model binary metrics through a JSON metrics document."""
    from spamsift.operators.evaluate import binary_metrics
    from spamsift.session import run_dir, run_stamp
    stamp = run_stamp()
    m = binary_metrics(read_table(spark, data_dir, "model_scores"), ["model_name"])
    path = write_metrics(m, output_path(run_dir(spark, "write_metrics", stamp), "binary_metrics", ext="json"))
    return read_metrics(spark, path, m.schema)


def union_batches_at(spark: SparkSession, data_dir: str) -> DataFrame:
    a = read_table(spark, data_dir, "sms_train").select("source_file", "row_no", "timestamp", "message", "is_spam")
    b = read_table(spark, data_dir, "spam_reviews").select("id", "message", "human_label")
    return union_batches(a, b).select("source_file", "row_no", "timestamp", "message", "is_spam", "id",
                                      "human_label")


# ---- reference SQL (DuckDB, tables as views) -------------------------------------------

UNION_BATCHES_SQL = """
SELECT source_file, row_no, timestamp, message, is_spam, NULL::BIGINT AS id, NULL::VARCHAR AS human_label
FROM sms_train
UNION ALL
SELECT NULL, NULL, NULL, message, NULL, id, human_label FROM spam_reviews
"""
