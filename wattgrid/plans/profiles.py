"""Profiling and data-quality reports over the raw and model tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.config import DEFAULT_CONFIG, ProjectConfig
from wattgrid.functions.text import tidy_name
from wattgrid.operators.profiling import apply_narrowing, column_ranges, narrow_table, narrowing_plan
from wattgrid.operators.quality import duplicate_keys, meter_quality_profile
from wattgrid.plans import preparation as prep
from wattgrid.session import work_dir
from wattgrid.sources import sinks, tables

PROFILED_TABLES = ("meter_readings", "building_metadata", "weather_train")


def numeric_column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and non-NULL count of every numeric column of the three raw tables."""
    parts = [column_ranges(tables.read_table(spark, data_dir, t), t) for t in PROFILED_TABLES]
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", "min_value", "max_value", "n_non_null")


def narrow_numeric_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest type holding each numeric column's observed range.

    Each table is also written, cast to these types, beside the returned one: in a new folder
    of each run under ``narrowed`` in the work folder.
    """
    raw = {t: tables.read_table(spark, data_dir, t) for t in PROFILED_TABLES}
    folder = sinks.new_run_path(os.path.join(work_dir(spark), "narrowed"))
    plan = reduce(DataFrame.unionByName, [narrowing_plan(column_ranges(df, t)) for t, df in raw.items()])
    plan.coalesce(1).write.parquet(os.path.join(folder, "types"))
    plan = spark.read.schema(plan.schema).parquet(os.path.join(folder, "types"))
    types = plan.collect()  # one row for each numeric column
    for name, df in raw.items():
        narrowed = apply_narrowing(df, {r["column_name"]: r["new_type"] for r in types if r["table_name"] == name})
        narrowed.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return plan


def narrowed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Each profiled table cast to its narrowed types."""
    return {t: narrow_table(tables.read_table(spark, data_dir, t), t)[0] for t in PROFILED_TABLES}


def building_metadata_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building ids listed more than once, and whether their rows disagree."""
    dups = duplicate_keys(tables.buildings(spark, data_dir), ["building_id"])
    return dups.select("building_id", "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting"))


def one_row_per_building(buildings: DataFrame) -> DataFrame:
    """Metadata with one row for each building_id and one spelling for each building use.

    Uses that differ only in case, spaces or Unicode form get their most frequent spelling, or
    the smallest of equally frequent ones; an empty use is NULL.  If a building's rows still
    differ (``conflicting``), the one with the largest floor area counts as a whole; ties go to
    the smallest use, site, year and floor count, NULLs last.  ``n_rows`` counts its source rows.
    """
    columns = ["site_id", "primary_use", "square_feet", "year_built", "floor_count"]
    use = tidy_name(F.col("primary_use"))
    versions = buildings.withColumn("primary_use", F.when(use != "", use)).groupBy("building_id", *columns).agg(F.count("*").alias("n"))
    spellings = versions.filter("primary_use is not null").groupBy("primary_use").agg(F.sum("n").alias("n"))
    spellings = spellings.groupBy(F.lower("primary_use").alias("use")).agg(F.min_by("primary_use", F.struct(-F.col("n"), "primary_use")).alias("spelling"))

    versions = versions.withColumn("use", F.lower("primary_use")).join(spellings, "use", "left").withColumn("primary_use", F.col("spelling"))
    versions = versions.groupBy("building_id", *columns).agg(F.sum("n").alias("n"))
    order = [F.struct(F.col(c).isNull(), c) for c in ("primary_use", "site_id", "year_built", "floor_count")]
    largest = F.struct(F.col("square_feet").isNull(), -F.col("square_feet").cast("long"))
    best = versions.groupBy("building_id").agg(
        F.min_by(F.struct(*columns), F.struct(largest, *order)).alias("row"), F.sum("n").alias("n_rows"), (F.count("*") > 1).alias("conflicting")
    )
    return best.select("building_id", "row.*", "n_rows", "conflicting")


def building_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row for each building, so that joins keep the number of readings."""
    return one_row_per_building(tables.buildings(spark, data_dir))


def meter_data_quality(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per building meter: rows, repeats, corrections, missing, negative, zero, late, off-hour."""
    return meter_quality_profile(tables.readings(spark, data_dir), cfg.late_after_hours)


def _null_counts(df: DataFrame, source: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return wide.selectExpr(
        f"'{source}' AS source", f"stack({len(df.columns)}, {stacked}) AS (column_name, n_null)", "__rows AS n_rows"
    ).select("source", "column_name", "n_rows", F.col("n_null").cast("long").alias("n_null"))


def training_feature_nulls(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Missing values per column of the training and scoring tables."""
    inputs = prep.model_inputs(spark, data_dir, cfg)
    return _null_counts(inputs.training, "training").unionByName(_null_counts(inputs.scoring, "scoring"))


def request_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: requests, those without building metadata, those without filled weather."""
    reqs = tables.requests(spark, data_dir).select("row_id", "building_id", "meter", "timestamp")
    sites = tables.buildings(spark, data_dir).select("building_id", "site_id").distinct()
    hours = prep.filled_weather(spark, data_dir, "test").select("site_id", "timestamp").distinct().withColumn("__w", F.lit(True))
    per_site = reqs.join(sites, "building_id", "left").join(hours, ["site_id", "timestamp"], "left")
    per_request = per_site.groupBy("row_id", "meter").agg(
        F.max(F.col("site_id").isNotNull()).alias("__known"),
        F.max(F.col("site_id").isNotNull() & F.col("__w").isNull()).alias("__lacks"),
    )
    return per_request.groupBy("meter").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(~F.col("__known"), F.lit(1))).alias("n_no_building"),
        F.count(F.when(F.col("__known") & F.col("__lacks"), F.lit(1))).alias("n_no_weather"),
    )
