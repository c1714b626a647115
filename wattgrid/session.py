"""Session settings and the shared work folder.

Jobs that cut lineage or write tables use the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is missing (a laptop or a test)
does :func:`work_dir` create a private folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every job relies on: zone-less timestamps in UTC, adaptive execution
# (runtime broadcast of small sides, skew splitting, partition coalescing).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "wattgrid", **conf: str) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs assume (time zone, AQE)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session, then any checkpoint folder
    already registered with the context.  Only if both are unset is a private
    folder created once and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_KEY, None)
    if not path:
        try:
            path = spark.conf.get(CHECKPOINT_KEY, None)
        except Exception:
            path = None
    if not path:
        path = sc.getCheckpointDir()
        if path:
            return path
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="wattgrid-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh sub-folder of the work folder for one run of one job."""
    return os.path.join(work_dir(spark), purpose, uuid.uuid4().hex)
