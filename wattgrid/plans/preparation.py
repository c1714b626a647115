"""Shared preparation steps: clean readings, filled weather, model tables.

These are the building blocks the report, quality and model jobs compose.  They
build lazy plans; nothing is collected except the few scalars a grid or a
vocabulary needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.config import DEFAULT_CONFIG, WEATHER_MEASURES, ProjectConfig
from wattgrid.functions.calendar import hour_of_day, weekday_monday0
from wattgrid.functions.numeric import safe_log1p
from wattgrid.operators.cleaning import clean_readings
from wattgrid.operators.encoding import Vocabulary, apply_vocabulary, fit_vocabulary
from wattgrid.operators.imputation import fill_weather
from wattgrid.operators.joins import join_dimension
from wattgrid.sources import tables

READING_COLUMNS = ["building_id", "meter", "timestamp", "meter_reading", "received_at"]
BUILDING_ATTRIBUTES = ["site_id", "primary_use", "square_feet", "year_built", "floor_count"]
MODEL_WEATHER = ["air_temperature", "cloud_coverage", "dew_temperature", "precip_depth_1_hr"]
TRAINING_COLUMNS = [
    "building_id", "meter", "site_id", "timestamp", "primary_use", "square_feet",
    *MODEL_WEATHER, "hour", "weekday", "label",
]
SCORING_COLUMNS = [
    "row_id", "building_id", "meter", "site_id", "primary_use", "square_feet",
    *MODEL_WEATHER, "hour", "weekday",
]


def clean_readings_table(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw readings minus the outlier building and the bad segment."""
    return clean_readings(tables.readings(spark, data_dir), cfg)


def with_buildings(readings: DataFrame, buildings: DataFrame, attributes=BUILDING_ATTRIBUTES) -> DataFrame:
    """Left-join building attributes; repeated buildings multiply rows."""
    dim = buildings.select("building_id", *attributes)
    return join_dimension(readings, dim, "building_id", "left")


def readings_with_buildings_table(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    clean = clean_readings_table(spark, data_dir, cfg).select("building_id", "meter", "timestamp", "meter_reading")
    return with_buildings(clean, tables.buildings(spark, data_dir))


def filled_weather(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    """Weather of one period densified to every site and hour and imputed."""
    raw = tables.weather_train(spark, data_dir) if period == "train" else tables.weather_test(spark, data_dir)
    return fill_weather(raw)


def with_weather(facts: DataFrame, weather: DataFrame, measures=WEATHER_MEASURES) -> DataFrame:
    """Left-join weather on site and exact timestamp; several matches multiply."""
    return facts.join(weather.select("site_id", "timestamp", *measures), ["site_id", "timestamp"], "left")


def readings_with_weather_table(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    joined = with_weather(readings_with_buildings_table(spark, data_dir, cfg), filled_weather(spark, data_dir, "train"))
    return joined.select(
        "building_id", "meter", "timestamp", "meter_reading", *BUILDING_ATTRIBUTES, *WEATHER_MEASURES
    )


def primary_use_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Vocabulary of building uses, fitted once on the building table."""
    return fit_vocabulary(tables.buildings(spark, data_dir), "primary_use")


def _featurize(df: DataFrame, vocab: Vocabulary) -> DataFrame:
    coded = apply_vocabulary(df, vocab, "primary_use")
    return (
        coded.withColumn("square_feet", safe_log1p("square_feet"))
        .withColumn("hour", hour_of_day("timestamp"))
        .withColumn("weekday", weekday_monday0("timestamp"))
    )


@dataclass
class ModelInputs:
    """Training rows, scoring rows and the vocabulary both were coded with."""

    training: DataFrame
    scoring: DataFrame
    vocabulary: Vocabulary


def training_table(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG, vocab: Vocabulary | None = None) -> DataFrame:
    """Clean readings with building attributes, filled weather, features and log label."""
    vocab = vocab or primary_use_vocabulary(spark, data_dir)
    clean = clean_readings_table(spark, data_dir, cfg).select("building_id", "meter", "timestamp", "meter_reading")
    dim = tables.buildings(spark, data_dir).select("building_id", "site_id", "primary_use", "square_feet")
    joined = with_weather(join_dimension(clean, dim, "building_id"), filled_weather(spark, data_dir, "train"), MODEL_WEATHER)
    feats = _featurize(joined, vocab).withColumn("label", safe_log1p("meter_reading"))
    return feats.select(*TRAINING_COLUMNS)


def scoring_table(spark: SparkSession, data_dir: str, vocab: Vocabulary | None = None) -> DataFrame:
    """Every request with the training features; the training vocabulary is reused."""
    vocab = vocab or primary_use_vocabulary(spark, data_dir)
    reqs = tables.requests(spark, data_dir)
    dim = tables.buildings(spark, data_dir).select("building_id", "site_id", "primary_use", "square_feet")
    joined = with_weather(join_dimension(reqs, dim, "building_id"), filled_weather(spark, data_dir, "test"), MODEL_WEATHER)
    return _featurize(joined, vocab).select(*SCORING_COLUMNS)


def model_inputs(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> ModelInputs:
    vocab = primary_use_vocabulary(spark, data_dir)
    return ModelInputs(training_table(spark, data_dir, cfg, vocab), scoring_table(spark, data_dir, vocab), vocab)


def label_rows(training: DataFrame) -> DataFrame:
    return training.filter(F.col("label").isNotNull())
