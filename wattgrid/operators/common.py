"""Small helpers shared by the operators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ntz_literal(value: _dt.datetime) -> Column:
    """A zone-less timestamp literal that the Parquet scan can push down."""
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S}'")


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating-point columns, in table order."""
    kinds = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in kinds]
