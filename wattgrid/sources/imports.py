"""Import of text files into typed tables, and a profile of what was loaded."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.sources.tables import read_table

INPUT_TABLES = ("meter_readings", "building_metadata", "weather_train", "weather_test", "meter_requests")


def import_csv_tables(spark: SparkSession, csv_dir: str, target: str, names: tuple[str, ...] = INPUT_TABLES) -> dict[str, DataFrame]:
    """Load headed CSV files with the declared types and keep them as Parquet tables in ``target``.

    Every row and value is parsed; text that doesn't fit its column's type ends the import
    with an error.  ``target`` then serves as the data folder of all jobs.
    """
    for name in names:
        read_table(spark, csv_dir, name, fmt="csv").write.parquet(os.path.join(target, f"{name}.parquet"))
    return {name: read_table(spark, target, name) for name in names}


def _column_profile(name: str, table: DataFrame, field: T.StructField) -> DataFrame:
    """The profile row of one column, from the number of rows that each of its values has."""
    value = F.col("value")
    bound = lambda f: f(value) if isinstance(field.dataType, T.TimestampNTZType) else F.max(F.lit(None).cast("timestamp_ntz"))
    return table.select(F.col(field.name).alias("value")).groupBy("value").count().agg(
        F.lit(name).alias("table_name"),
        F.lit(field.name).alias("column_name"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("count"))), F.lit(0)).alias("n_null"),
        F.count(value).alias("n_distinct"),
        bound(F.min).alias("first_ts"),
        bound(F.max).alias("last_ts"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, distinct values, and the time span of timestamps.

    Each column is read and grouped on its own: a task then holds one value for each of its
    rows at most, where distinct counts of all columns at once hold a whole row for each value.
    """
    return reduce(DataFrame.unionByName, [_column_profile(name, table, field) for name, table in tables.items() for field in table.schema.fields])
