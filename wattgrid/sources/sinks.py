"""Sinks: CSV files with a header, and append-only run manifests.

Writers never delete: each run writes into its own folder and a manifest table
(append-only JSON) records which folder holds the current result and which
input produced it.  A rerun over the same input finds its entry and writes
nothing, so reruns leave written tables unchanged.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.sources.tables import CSV_FORM

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("info", T.StringType()),
    ]
)


def by_day_ranges(df: DataFrame, order_key: list[str]) -> DataFrame:
    """Rows range-partitioned on ``day`` then ``order_key``, ready for a by-day write.

    Each task then writes the few days its range covers instead of a file for
    every day, so the file count stays near tasks + days.  ``order_key`` should
    make rows (nearly) unique, so a hot building or day is split across tasks by
    the sampled bounds.  The sampling runs the rows above it once more, so
    observations belong after this step.
    """
    return df.repartitionByRange("day", *order_key)


def write_by_day(df: DataFrame, path: str) -> str:
    """Parquet partitioned by the ``day`` column; never overwrites."""
    df.write.partitionBy("day").mode("errorifexists").parquet(path)
    return path


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> str:
    """Headed CSV without an index column; ordered rows when ``order_by`` is given.

    Timestamps are written as text, with the fraction of a second only where there is one.
    """
    out = df.orderBy(*order_by) if order_by else df
    out = out.withColumns({name: F.col(name).cast("string") for name, kind in df.dtypes if kind == "timestamp_ntz"})
    out.write.options(**CSV_FORM).mode("errorifexists").csv(path)
    return path


def input_fingerprint(*inputs: DataFrame) -> str:
    """Digest of the files that the inputs read: their paths, sizes and modification times.

    A file replaced at the same path gives another digest.  Only the files' listing is read.
    """
    files = [f for df in inputs for f in df.inputFiles()]
    if not files:
        return "no files"
    spark = inputs[0].sparkSession
    listed = spark.read.format("binaryFile").load(files).select(F.xxhash64("path", "length", "modificationTime").alias("h"))
    n, total, mixed = listed.agg(F.count("h"), F.sum(F.col("h").cast("decimal(38,0)")), F.bit_xor("h")).first()
    return f"{n}:{total}:{mixed}"


def _manifest_path(target: str) -> str:
    return os.path.join(target, "_manifest")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote in this run and has replaced since."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_manifest(spark: SparkSession, target: str) -> list[dict]:
    path = _manifest_path(target)
    if not path_exists(spark, path):
        return []
    rows = spark.read.schema(_MANIFEST_SCHEMA).json(path).collect()
    return sorted([r.asDict() for r in rows], key=lambda r: r["seq"])


def find_run(spark: SparkSession, target: str, fingerprint: str) -> dict | None:
    """The latest manifest entry written for this input, if any."""
    entries = [e for e in read_manifest(spark, target) if e["fingerprint"] == fingerprint]
    return entries[-1] if entries else None


def latest_run(spark: SparkSession, target: str) -> dict | None:
    entries = read_manifest(spark, target)
    return entries[-1] if entries else None


def run_id() -> str:
    return uuid.uuid4().hex


def new_run_path(target: str) -> str:
    return os.path.join(target, "runs", run_id())


def record_run(spark: SparkSession, target: str, fingerprint: str, path: str, info: dict | None = None) -> None:
    """Append one manifest entry (never rewrites earlier ones)."""
    seq = len(read_manifest(spark, target))
    row = [(seq, fingerprint, path, json.dumps(info or {}))]
    spark.createDataFrame(row, _MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(_manifest_path(target))


