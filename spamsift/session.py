"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "spamsift",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    The session time zone is UTC because event times are UTC instants.
    """
    b = SparkSession.builder.master(master).appName(app)
    merged = dict(DEFAULT_CONF)
    merged["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    merged.update(conf or {})
    for k, v in merged.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    This is ``spark.checkpoint.dir`` as the cluster configures it.  Only a
    local-mode session without that setting gets a fresh private folder, so
    single-machine runs work out of the box while cluster runs never fall back
    to a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="spamsift-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_stamp() -> str:
    """One stamp per run, used once in every output path of that run."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{now}_{uuid.uuid4().hex[:6]}"


def run_dir(spark: SparkSession, job: str, stamp: str | None = None) -> str:
    """A new output folder for one run of ``job`` under the work root."""
    return os.path.join(work_root(spark), "runs", job, stamp or run_stamp())
