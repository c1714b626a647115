"""Declared schemas of the project's tables.

Reading with a declared schema keeps the plan stable across files and lets the
scan skip inference; timestamps are zone-less.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()

METER_READINGS = T.StructType(
    [
        T.StructField("building_id", T.LongType()),
        T.StructField("meter", T.IntegerType()),
        T.StructField("timestamp", _TS),
        T.StructField("meter_reading", T.DoubleType()),
        T.StructField("received_at", _TS),
    ]
)

BUILDING_METADATA = T.StructType(
    [
        T.StructField("site_id", T.IntegerType()),
        T.StructField("building_id", T.LongType()),
        T.StructField("primary_use", T.StringType()),
        T.StructField("square_feet", T.IntegerType()),
        T.StructField("year_built", T.IntegerType()),
        T.StructField("floor_count", T.IntegerType()),
    ]
)

WEATHER = T.StructType(
    [
        T.StructField("site_id", T.IntegerType()),
        T.StructField("timestamp", _TS),
        T.StructField("air_temperature", T.DoubleType()),
        T.StructField("cloud_coverage", T.DoubleType()),
        T.StructField("dew_temperature", T.DoubleType()),
        T.StructField("precip_depth_1_hr", T.DoubleType()),
        T.StructField("sea_level_pressure", T.DoubleType()),
        T.StructField("wind_direction", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
    ]
)

METER_REQUESTS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("building_id", T.LongType()),
        T.StructField("meter", T.IntegerType()),
        T.StructField("timestamp", _TS),
    ]
)

FOLD_PREDICTIONS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("log_prediction", T.DoubleType()),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("meter_reading", T.DoubleType()),
    ]
)

TUNING_RESULTS = T.StructType(
    [
        T.StructField("iteration", T.IntegerType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("num_leaves", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("bagging_fraction", T.DoubleType()),
        T.StructField("feature_fraction", T.DoubleType()),
        T.StructField("lambda_l1", T.DoubleType()),
        T.StructField("lambda_l2", T.DoubleType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("min_child_weight", T.DoubleType()),
        T.StructField("min_split_gain", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "meter_readings": METER_READINGS,
    "building_metadata": BUILDING_METADATA,
    "weather_train": WEATHER,
    "weather_test": WEATHER,
    "meter_requests": METER_REQUESTS,
    "fold_predictions": FOLD_PREDICTIONS,
}
