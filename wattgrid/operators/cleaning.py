"""Row filters that remove bad data, written so the predicates reach the scan.

Each filter is null-safe: a row whose key is unknown is never treated as a match,
so it stays (a plain ``!=`` or ``NOT (...)`` would drop it under SQL's three-valued
logic).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.config import DEFAULT_CONFIG, ProjectConfig
from wattgrid.operators.common import ntz_literal


def exclude_entity(df: DataFrame, key: str, value) -> DataFrame:
    """Drop rows whose ``key`` equals ``value``; rows with a NULL key stay."""
    return df.filter(F.col(key).isNull() | (F.col(key) != F.lit(value)))


def select_entity(df: DataFrame, key: str, value) -> DataFrame:
    return df.filter(F.col(key) == F.lit(value))


def select_entity_range(df: DataFrame, key: str, upper) -> DataFrame:
    return df.filter(F.col(key) <= F.lit(upper))


def segment_condition(
    max_id: int,
    meter: int,
    cutoff: _dt.datetime,
    id_col: str = "building_id",
    meter_col: str = "meter",
    ts_col: str = "timestamp",
):
    """Ids up to ``max_id`` on ``meter`` strictly before ``cutoff``."""
    return (F.col(id_col) <= max_id) & (F.col(meter_col) == meter) & (F.col(ts_col) < ntz_literal(cutoff))


def exclude_segment(
    df: DataFrame,
    max_id: int,
    meter: int,
    cutoff: _dt.datetime,
    id_col: str = "building_id",
    meter_col: str = "meter",
    ts_col: str = "timestamp",
) -> DataFrame:
    """Drop the rows of a bad segment; a row with any NULL part never matches.

    Written as a disjunction of simple comparisons rather than ``NOT (a AND b AND c)``
    so that Parquet can use it as a pushed filter.
    """
    keep = (
        F.col(id_col).isNull()
        | (F.col(id_col) > max_id)
        | F.col(meter_col).isNull()
        | (F.col(meter_col) != meter)
        | F.col(ts_col).isNull()
        | (F.col(ts_col) >= ntz_literal(cutoff))
    )
    return df.filter(keep)


def clean_readings(readings: DataFrame, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings without the outlier building and without the bad segment."""
    out = exclude_entity(readings, "building_id", cfg.outlier_building)
    return exclude_segment(out, cfg.segment_max_building, cfg.segment_meter, cfg.segment_cutoff)


def label_segment_side(
    readings: DataFrame, cfg: ProjectConfig = DEFAULT_CONFIG, side_col: str = "side"
) -> DataFrame:
    """Rows of the segment's ids and meter, labelled 'before' or 'after' the cutoff.

    The cutoff is strict: a reading at the cutoff instant is on the 'after' side.
    """
    seg = readings.filter(
        (F.col("building_id") <= cfg.segment_max_building) & (F.col("meter") == cfg.segment_meter)
    )
    side = F.when(F.col("timestamp") < ntz_literal(cfg.segment_cutoff), F.lit("before")).otherwise(F.lit("after"))
    return seg.withColumn(side_col, side)


def flag_holdout(df: DataFrame, start: _dt.datetime, ts_col: str = "timestamp", flag_col: str = "is_holdout") -> DataFrame:
    """Mark rows from ``start`` on as holdout; rows before it are for training."""
    return df.withColumn(flag_col, F.col(ts_col) >= ntz_literal(start))
