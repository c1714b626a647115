"""Jobs over the site weather tables: grids, gap filling, profiles and checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.config import CARRIED_MEAN_MEASURES, MEAN_FILLED_MEASURES, WEATHER_MEASURES
from wattgrid.functions.calendar import day_start
from wattgrid.operators.cleaning import select_entity
from wattgrid.operators.imputation import (
    forward_fill_by_key,
    group_means,
    hidden_value_estimates,
    impute_group_mean,
    impute_group_mean_ffill,
)
from wattgrid.operators.quality import duplicate_keys
from wattgrid.operators.resample import resample_mean
from wattgrid.operators.timegrid import densify, missing_timestamps, time_bounds, time_grid
from wattgrid.plans import preparation as prep
from wattgrid.sources import tables

WEATHER_TABLES = ("weather_train", "weather_test")


def _weather(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, data_dir, name)


def weather_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last timestamp of each weather table and the inclusive hour count."""
    parts = [time_bounds(_weather(spark, data_dir, n)).select(F.lit(n).alias("source"), "*") for n in WEATHER_TABLES]
    return reduce(DataFrame.unionByName, parts)


def site_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid hour of the training weather's bounds for every observed site."""
    return time_grid(tables.weather_train(spark, data_dir), ("site_id",))


def missing_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid hours each site lacks in the training weather."""
    weather = tables.weather_train(spark, data_dir)
    return missing_timestamps(weather, time_grid(weather, ("site_id",)), ("site_id",))


def densify_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weather plus one all-NULL row per missing site and hour."""
    return densify(tables.weather_train(spark, data_dir), ("site_id",))


def impute_weather_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densified training weather; air and dew temperature and wind filled from date means."""
    return impute_group_mean(densify(tables.weather_train(spark, data_dir)), MEAN_FILLED_MEASURES)


def impute_weather_group_mean_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densified training weather; cloud, pressure and precipitation from carried date means."""
    return impute_group_mean_ffill(densify(tables.weather_train(spark, data_dir)), CARRIED_MEAN_MEASURES)


def fill_weather_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2016 weather densified and imputed (all seven measures)."""
    return prep.filled_weather(spark, data_dir, "train")


def fill_weather_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring-period weather densified and imputed by the same rule."""
    return prep.filled_weather(spark, data_dir, "test")


def site_day_month_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each measure per (site, day of month, month) of the stored scoring weather."""
    return group_means(tables.weather_test(spark, data_dir), WEATHER_MEASURES).select(
        "site_id", "day", "month", *WEATHER_MEASURES
    )


def forward_fill_site_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, NULL measures take the latest earlier observed value."""
    return forward_fill_by_key(tables.weather_train(spark, data_dir), WEATHER_MEASURES, "site_id")


def _null_profile(df: DataFrame, rows_col: str, nulls_col: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.when(F.col(m).isNull(), F.lit(1))).alias(m) for m in WEATHER_MEASURES]
    wide = df.groupBy("site_id").agg(*aggs)
    stacked = ", ".join(f"'{m}', `{m}`" for m in WEATHER_MEASURES)
    return wide.selectExpr(
        "site_id", f"__rows AS {rows_col}", f"stack({len(WEATHER_MEASURES)}, {stacked}) AS (measure, {nulls_col})"
    )


def weather_fill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and measure, NULLs in the training weather before and after filling."""
    before = _null_profile(tables.weather_train(spark, data_dir), "n_rows_before", "n_null_before")
    after = _null_profile(prep.filled_weather(spark, data_dir, "train"), "n_rows_after", "n_null_after")
    out = before.join(after, ["site_id", "measure"], "left")
    return out.select(
        "site_id", "measure",
        *[F.col(c).cast("long").alias(c) for c in ("n_rows_before", "n_null_before", "n_rows_after", "n_null_after")],
    )


def weather_fill_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure, the error of the gap filling on observed values hidden one at a time.

    Wind direction is compared as a plain number.  A measure without values has NULL errors.
    """
    error, n = F.col("estimate") - F.col("value"), F.col("n")
    tried = hidden_value_estimates(tables.weather_train(spark, data_dir)).groupBy("measure").agg(
        F.sum("n").alias("n_hidden"),
        F.sum(F.when(error.isNotNull(), n)).alias("n_estimated"),
        F.sum(F.abs(error) * n).alias("absolute"),
        F.sum(error * error * n).alias("squared"),
    )
    measures = spark.createDataFrame([(m,) for m in WEATHER_MEASURES], "measure string")
    return measures.join(tried, "measure", "left").select(
        "measure",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("n_hidden", "n_estimated")],
        (F.col("absolute") / F.col("n_estimated")).alias("mae"),
        F.sqrt(F.col("squared") / F.col("n_estimated")).alias("rmse"),
    )


def weather_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, site, timestamp) reported more than once, with the number of distinct versions."""
    parts = [
        duplicate_keys(_weather(spark, data_dir, n), ["site_id", "timestamp"]).select(F.lit(n).alias("source"), "*")
        for n in WEATHER_TABLES
    ]
    return reduce(DataFrame.unionByName, parts).select("source", "site_id", "timestamp", "n_rows", "n_versions")


def site_air_temperature_profile(spark: SparkSession, data_dir: str, site: int = 0) -> DataFrame:
    """Hourly and daily mean air temperature of one site from unfilled scoring weather."""
    rows = select_entity(tables.weather_test(spark, data_dir), "site_id", site).select("timestamp", "air_temperature")
    return _profile(rows, "air_temperature", "mean_air_temperature")


def _profile(rows: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Hourly and daily means over complete spines, stacked with a ``grain`` column."""
    hourly = resample_mean(rows, {out_col: F.col(value_col)}, "hour", bucket_col="period_start", count_col=None)
    daily = resample_mean(rows, {out_col: F.col(value_col)}, "day", bucket_col="period_start", count_col=None)
    hourly = hourly.select(F.lit("hour").alias("grain"), "period_start", out_col)
    daily = daily.select(F.lit("day").alias("grain"), day_start(F.col("period_start")).alias("period_start"), out_col)
    return hourly.unionByName(daily)
