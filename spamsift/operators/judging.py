"""Judging runs: hosted-model calls that are paid for once.

Every call is written to the run's log by the task that makes it, before the
next call starts.  A task that Spark starts again reads what its predecessor
logged, and a run that was stopped goes on where it ended, so no successful
call is repeated.  Results are only ever read from the log.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.functions.hashing import seeded_hash
from spamsift.operators.audit import ask, call_ok, connected, judge_all, reason_expr, request_expr, sample_for_judging, verdict_expr
from spamsift.session import run_stamp, work_root
from spamsift.sources.shared_files import shared_folder
from spamsift.sources.tables import path_exists, require_columns

#: One line of the call log; ``text_hash`` tells apart the texts of an id that has several.
CALL_LOG = ("review_id bigint, text_hash string, attempt int, requested_at timestamp, judge_model string, detailed boolean, "
            "reply string, error string, latency_s double")
NO_TEXT = "no text"


class CallLog:
    """What the tasks of one run write for one partition: a line for every call as soon as it is answered.

    Storage that can append gets one file per task, flushed after each line;
    object stores, where a file appears only when it is closed, get one per call.
    """

    def __init__(self, folder: str, partition: int):
        self.files, root = shared_folder(folder)
        self.folder = f"{root}/partition={partition}"
        self.files.create_dir(self.folder, recursive=True)
        self.known = {(line["review_id"], line["text_hash"]) for line in self._lines()}
        self.name, self.written = f"{self.folder}/{run_stamp()}", 0
        self.stream = self.files.open_append_stream(f"{self.name}.json") if self.files.type_name in ("local", "hdfs") else None

    def _lines(self) -> Iterator[dict]:
        for info in self.files.get_file_info(fs.FileSelector(self.folder)):
            with self.files.open_input_stream(info.path) as file:
                for line in file.read().decode("utf-8", "replace").splitlines():
                    try:
                        yield json.loads(line)
                    except ValueError:
                        continue  # the line that a lost task was writing

    def add(self, call: dict) -> None:
        line = (json.dumps(call) + "\n").encode()
        if self.stream:
            self.stream.write(line)
            self.stream.flush()
        else:
            self.written += 1
            with self.files.open_output_stream(f"{self.name}-{self.written}.json") as file:
                file.write(line)

    def close(self) -> None:
        if self.stream:
            self.stream.close()


def text_key(text: str | Column = "message") -> Column:
    """Hash of a text, or '' for null."""
    return F.coalesce(F.sha2(F.col(text) if isinstance(text, str) else text, 256), F.lit(""))


def logged_calls(spark: SparkSession, log_path: str) -> DataFrame:
    """All calls in a log; empty before the first one.  Half-written lines are left out."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], CALL_LOG + ", call_id bigint")
    lines = spark.read.schema(CALL_LOG).option("recursiveFileLookup", "true").json(log_path)
    return lines.where("review_id is not null and text_hash is not null").withColumn(
        "call_id", seeded_hash("review_id", "text_hash", "attempt"))


def judge_pending(spark: SparkSession, reviews: DataFrame, log_path: str, client_factory: Callable[[], object],
                  judge_model: str, detailed: bool = False, sample: int | None = None, recorded: DataFrame | None = None,
                  concurrency: int | None = None) -> DataFrame:
    """Call the judge for every (id, message) without a successful call; return all calls in the log.

    ``recorded`` has calls made elsewhere (review_id, attempt, reply, error): ids
    with a success there are left out, and attempts count on.  A null message is
    logged as a failed call without asking anyone.  ``concurrency`` is the number
    of calls under way at once.  Turn Spark's speculation off for such runs: it
    would start a second task, and its calls, while the first still runs.
    """
    require_columns(reviews, "id", "message")
    ok, own = call_ok(F.col("reply"), F.col("error")), logged_calls(spark, log_path)
    attempts = own.select("review_id", "attempt")
    todo = (reviews if sample is None else sample_for_judging(reviews, sample)).select("id", "message").distinct()
    if recorded is not None:
        attempts = attempts.unionByName(recorded.select("review_id", "attempt"))
        todo = todo.join(recorded.where(ok).select(F.col("review_id").alias("id")), "id", "left_anti")
    answered = own.where(ok).select(F.col("review_id").alias("id"), "text_hash")
    last = attempts.groupBy(F.col("review_id").alias("id")).agg(F.max("attempt").alias("last"))
    todo = (todo.withColumn("text_hash", text_key()).join(answered, ["id", "text_hash"], "left_anti").join(last, "id", "left")
                .select("id", "text_hash", (F.coalesce("last", F.lit(0)) + 1).cast("int").alias("attempt"),
                        F.when(F.col("message").isNotNull(), request_expr("message", detailed)).alias("request")))
    # Fixed in storage, so a task that is started again finds the same requests and its predecessor's log.
    work_root(spark)
    todo = todo.repartition(concurrency or spark.sparkContext.defaultParallelism, "id", "text_hash").checkpoint()
    folder = os.path.join(log_path, run_stamp())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        log, client = CallLog(folder, TaskContext.get().partitionId()), None
        try:
            for batch in batches:
                for key, text_hash, attempt, request in zip(*[batch[c] for c in ("id", "text_hash", "attempt", "request")]):
                    if (key, text_hash) in log.known:
                        continue
                    client = client or connected(client_factory)
                    stamp, reply, error, seconds = ask(client, request) if request is not None else (pd.Timestamp.now(tz="UTC"), None, NO_TEXT, 0.0)
                    log.add(dict(review_id=int(key), text_hash=text_hash, attempt=int(attempt), requested_at=stamp.isoformat(),
                                 judge_model=judge_model, detailed=detailed, reply=reply, error=error, latency_s=seconds))
                yield pd.DataFrame({"read": [len(batch)]})
        finally:
            log.close()

    todo.mapInPandas(run, "read long").agg(F.sum("read")).collect()
    return logged_calls(spark, log_path)


RECORDED = ["call_id", "review_id", "attempt", "requested_at", "reply", "error"]


def judging_run(spark: SparkSession, reviews: DataFrame, recorded: DataFrame, folder: str,
                client_factory: Callable[[], object], judge_model: str, **options) -> DataFrame:
    """Judge what no call in ``recorded`` has judged, write the judged table, return the run's calls with their verdicts.

    The log is ``<folder>/calls``; running again with the same folder resumes.
    The judged table, reviews with their final verdict, reason and filled note,
    goes to a new folder under ``<folder>/judged`` each time.
    """
    calls = judge_pending(spark, reviews, os.path.join(folder, "calls"), client_factory, judge_model, recorded=recorded, **options)
    everything = recorded.select(RECORDED).unionByName(calls.select(RECORDED))
    judge_all(reviews, everything).write.parquet(os.path.join(folder, "judged", run_stamp()))
    texts = reviews.select("id", "message").distinct().withColumn("text_hash", text_key())
    return (texts.join(calls.withColumnRenamed("review_id", "id"), ["id", "text_hash"])
                 .select("id", "message", "attempt", "reply", "error", verdict_expr().alias("verdict"), reason_expr().alias("reason")))


def judge_all_run(spark: SparkSession, reviews: DataFrame, recorded: DataFrame, folder: str,
                  client_factory: Callable[[], object], judge_model: str) -> DataFrame:
    """Judge all reviews: missing calls are made and logged, and the judged table holds every review.

    Returned are the reviews that ``recorded`` had calls for, as they stood before this run.
    """
    judging_run(spark, reviews, recorded, folder, client_factory, judge_model)
    return judge_all(reviews, recorded)
