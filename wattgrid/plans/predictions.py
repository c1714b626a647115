"""Jobs over ensemble scores: averaging, file checks and profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.config import DEFAULT_CONFIG, ProjectConfig
from wattgrid.models.ensemble import average_fold_scores
from wattgrid.operators.cleaning import select_entity_range
from wattgrid.plans.preparation import clean_readings_table
from wattgrid.plans.weather import _profile
from wattgrid.session import work_dir
from wattgrid.sources import sinks, tables
from wattgrid.sources.schemas import PREDICTIONS


def ensemble_average(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """One non-negative reading per request from the fold models' log-scale scores."""
    return average_fold_scores(tables.fold_predictions(spark, data_dir), cfg.n_folds)


def predictions_file_check(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """actual vs expected prediction rows; reports, never raises."""
    actual = ensemble_average(spark, data_dir, cfg).select(F.lit(1).alias("a"), F.lit(0).alias("e"))
    expected = tables.requests(spark, data_dir).select(F.lit(0).alias("a"), F.lit(1).alias("e"))
    counts = actual.unionByName(expected).agg(
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("actual"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("expected"),
    )
    return counts.withColumn("valid", F.col("actual") == F.col("expected"))


def predictions_with_requests(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each ensemble prediction with its request's building, meter and hour."""
    preds = ensemble_average(spark, data_dir, cfg)
    reqs = tables.requests(spark, data_dir).select("row_id", "building_id", "meter", "timestamp")
    return preds.join(reqs, "row_id", "left").select("row_id", "meter_reading", "building_id", "meter", "timestamp")


def prediction_profile(spark: SparkSession, data_dir: str, max_building: int = 104, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hourly and daily mean prediction for buildings with id up to ``max_building``."""
    preds = ensemble_average(spark, data_dir, cfg)
    reqs = select_entity_range(tables.requests(spark, data_dir), "building_id", max_building).select("row_id", "timestamp")
    rows = preds.join(reqs, "row_id", "inner")
    return _profile(rows, "meter_reading", "mean_prediction")


def predictions_csv_round_trip(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ensemble predictions written as a headed CSV (row_id, meter_reading, no
    index) and read back with the declared schema: the file the forecast hands on."""
    path = os.path.join(work_dir(spark), "predictions_csv", sinks.run_id())
    sinks.write_csv(ensemble_average(spark, data_dir, cfg), path, order_by=["row_id"])
    return tables.read_csv(spark, path, PREDICTIONS)


SEASONAL_LEVELS = (
    ("building_id", "meter", "month", "weekday", "hour"),
    ("building_id", "meter", "month", "hour"),
    ("building_id", "meter", "hour"),
    ("building_id", "meter"),
    ("meter",),
)


def seasonal_forecast(history: DataFrame, requests: DataFrame) -> DataFrame:
    """row_id, meter_reading and level of every request, from past readings of like hours.

    A request takes the mean (of log(1 + reading)) of the first of ``SEASONAL_LEVELS`` that
    has any reading of 0 or more.  The readings are reduced once to sums per building, meter
    and hour of the week and month; all levels add these up, and forecasts are made per such
    hour before the requests are joined.
    """
    slot = list(SEASONAL_LEVELS[0])
    parts = {"month": F.month("timestamp"), "weekday": F.weekday("timestamp"), "hour": F.hour("timestamp")}
    sums = history.filter("meter_reading >= 0").withColumns(parts).groupBy(*slot).agg(F.sum(F.log1p("meter_reading")).alias("total"), F.count("*").alias("n"))
    requests = requests.withColumns(parts).select("row_id", *slot)
    slots = requests.select(*slot).distinct()
    for level, keys in enumerate(SEASONAL_LEVELS, 1):
        means = sums.groupBy(*keys).agg((F.sum("total") / F.sum("n")).alias(f"mean_{level}"))
        slots = slots.join(means, list(keys), "left")
    found = [F.when(F.col(f"mean_{i}").isNotNull(), F.struct(F.expm1(f"mean_{i}").alias("meter_reading"), F.lit(i).alias("level"))) for i in range(1, len(SEASONAL_LEVELS) + 1)]
    slots = slots.select(*slot, F.coalesce(*found).alias("forecast"))
    return requests.join(slots, slot, "left").select("row_id", "forecast.meter_reading", "forecast.level")


def seasonal_profile_forecast(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forecast of every request without a trained model: a benchmark and fallback for the ensemble.

    Also writes the forecasts as a headed CSV (row_id, meter_reading), and beside it the table
    ``row_counts`` with the CSV's actual and expected number of rows.
    """
    requests = tables.requests(spark, data_dir)
    folder = os.path.join(work_dir(spark), "seasonal_forecast", sinks.run_id())
    made = seasonal_forecast(clean_readings_table(spark, data_dir, cfg), requests)
    made.write.parquet(os.path.join(folder, "table"))
    made = spark.read.schema(made.schema).parquet(os.path.join(folder, "table"))
    path = sinks.write_csv(made.select("row_id", "meter_reading"), os.path.join(folder, "csv"), order_by=["row_id"])
    actual, expected = tables.read_csv(spark, path, PREDICTIONS).count(), requests.count()
    counts = spark.createDataFrame([(actual, expected)], "actual_rows BIGINT, expected_rows BIGINT")
    counts.coalesce(1).write.parquet(os.path.join(folder, "row_counts"))
    return made
