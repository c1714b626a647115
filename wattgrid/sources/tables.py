"""Readers for the project's tables.

Tables live in one folder, one Parquet file (or folder) per table, or as CSV files
with a header.  Every reader applies the declared schema, so filters and column
selections reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.sources.schemas import TABLE_SCHEMAS

# Quotes inside a text are doubled, and blanks around it belong to it.
CSV_FORM = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_EMPTY = "\x00empty\x00"  # marks quoted empty fields while a file is read


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Parquet is the default format; ``read_csv`` says what CSV files look like.
    """
    pin_time_zone(spark)
    schema = TABLE_SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    raise ValueError(f"unsupported format: {fmt}")


def pin_time_zone(spark: SparkSession) -> None:
    """Hour and day arithmetic on zone-less timestamps assumes a UTC session (no
    daylight-saving gaps); reading a table pins it."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with a declared schema; text that doesn't fit its type is an error.

    An empty field is NULL and a quoted empty one the empty string.  Timestamps look like
    ``2016-05-20 13:00:00``, with a fraction of a second where there is one.  Texts may hold
    line breaks, which keeps Spark from splitting a file between tasks; files without text
    columns are split.
    """
    pin_time_zone(spark)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    reader = spark.read.options(**CSV_FORM).option("mode", "FAILFAST").option("enforceSchema", False).option("multiLine", bool(texts))
    df = reader.option("emptyValue", _EMPTY).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").schema(schema).csv(path)
    return df.withColumns({c: F.when(F.col(c) != _EMPTY, F.col(c)).when(F.col(c) == _EMPTY, "") for c in texts})


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "building_metadata")


def weather_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_train")


def weather_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_test")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_requests")


def fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fold_predictions")
