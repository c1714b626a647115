"""Steps that several operators share: written intermediate tables, joins to groups of very
uneven size, and gapless numbering."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.session import work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
HOT_GROUPS = 1000


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of 1,000 rows; ten times that would fill a worker's memory."""
    spark.conf.set(_BATCH_ROWS, "1000")


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    This cuts the lineage, survives lost executors, and gives Spark the table's real
    size, on which it decides whether a join may broadcast it.  The shuffle files
    behind the write are released as soon as it ends.
    """
    spark = df.sparkSession
    bound_batches(spark)
    path = f"{work_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        (df.coalesce(partitions) if partitions else df).write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left join of ``rows`` to one row per group, whatever the groups' sizes.

    A group with over a thousandth of the ``total`` rows would crowd one task, but
    there are at most ``HOT_GROUPS`` of these, so they are broadcast; the others meet
    their rows by a shuffle.  Both inputs are read more than once: pass written tables.
    """
    hot = F.col(size) > total / HOT_GROUPS
    large = F.broadcast(groups.filter(hot))
    rest = rows.join(F.broadcast(groups.filter(hot).select(key)), key, "left_anti")
    return rows.join(large, key).unionByName(rest.join(groups.filter(~hot), key, "left"))


def number_rows(df: DataFrame, groups: list[str], order: list[str], name: str, total: int, rows_per_task: int = 200_000) -> DataFrame:
    """Add ``name``: positions from 0 without gaps within each group.

    A group is cut by a hash of its ordering columns into parts of bounded size, which
    are numbered on their own and shifted by the sizes of the parts before them.
    """
    parts = max(1, -(-total // rows_per_task))
    cut = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    keys = [*groups, "_part"]
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = cut.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return cut.withColumn(name, within).join(shifts, keys).withColumn(name, (F.col(name) - 1 + F.col("_shift")).cast("long")).drop("_part", "_shift")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))
