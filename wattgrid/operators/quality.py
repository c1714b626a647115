"""Feed validation, repeats, corrections and gaps.

Everything here is built from aggregates with map-side combine, so a key that
holds a large share of the rows, or a row copied many times, collapses before the
shuffle.  Windows run only over per-(key, hour) tables, whose size is bounded by
the time span rather than by the number of rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.config import DEFAULT_CONFIG, ProjectConfig
from wattgrid.functions.calendar import is_whole_hour
from wattgrid.operators.common import ntz_literal

# Validation rules in the order they are checked; a row reports the first it breaks.
REASONS = ("null_building", "unknown_building", "bad_meter", "null_reading", "negative_reading", "off_hour", "out_of_range")

_HOUR_US = 3_600_000_000


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one."""
    return df.dropDuplicates()


def with_known_flag(readings: DataFrame, buildings: DataFrame, key: str = "building_id", flag: str = "__known") -> DataFrame:
    """Add a boolean: does the key appear in ``buildings``?  (Semi-join as a left join
    against the distinct key set, which adaptive execution broadcasts when small.)"""
    known = buildings.select(key).distinct().withColumn(flag, F.lit(True))
    return readings.join(known, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def rejection_reason(cfg: ProjectConfig = DEFAULT_CONFIG, known_flag: str = "__known") -> Column:
    """The first failing rule of a reading row, NULL for a valid row."""
    ts = F.col("timestamp")
    year_start = ntz_literal(_dt.datetime(cfg.ingest_year, 1, 1))
    next_year = ntz_literal(_dt.datetime(cfg.ingest_year + 1, 1, 1))
    return (
        F.when(F.col("building_id").isNull(), F.lit("null_building"))
        .when(~F.col(known_flag), F.lit("unknown_building"))
        .when(F.col("meter").isNull() | ~F.col("meter").isin(*cfg.valid_meters), F.lit("bad_meter"))
        .when(F.col("meter_reading").isNull(), F.lit("null_reading"))
        .when(F.col("meter_reading") < 0, F.lit("negative_reading"))
        .when(~is_whole_hour(ts), F.lit("off_hour"))
        .when((ts < year_start) | (ts >= next_year), F.lit("out_of_range"))
    )


def classify_readings(readings: DataFrame, buildings: DataFrame, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every feed row with a ``reason`` column (NULL when valid)."""
    flagged = with_known_flag(readings, buildings)
    return flagged.select(*readings.columns, rejection_reason(cfg).alias("reason"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (NULL lowest), then by the
    remaining columns.

    ``max`` over a struct compares field by field, so this is one hash aggregate
    with partial aggregation; it is associative and idempotent, so merging input
    in any order or in several batches gives the same table.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in [*order, *rest]])
    out = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def duplicate_keys(df: DataFrame, keys: Sequence[str], n_rows: str = "n_rows", n_versions: str = "n_versions") -> DataFrame:
    """Keys with more than one row: their row count and number of distinct rows.

    Two aggregates: rows -> distinct rows with counts (NULLs equal), then per key.
    """
    per_version = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c"))
    per_key = per_version.groupBy(*keys).agg(F.sum("__c").alias(n_rows), F.count(F.lit(1)).alias(n_versions))
    return per_key.filter(F.col(n_rows) > 1)


def meter_quality_profile(readings: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per (building_id, meter), a profile of the raw feed.

    Level 1 groups identical rows, level 2 groups per timestamp (to count keys
    with several distinct versions), level 3 per building meter.
    """
    keys = ["building_id", "meter"]
    ts = F.col("timestamp")
    late = F.col("received_at") > F.timestamp_add("HOUR", F.lit(late_hours), ts)
    reading = F.col("meter_reading")
    lvl1 = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("c"))
    c = F.col("c")
    lvl2 = lvl1.groupBy(*keys, "timestamp").agg(
        F.sum(c).alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.when(reading.isNull(), c).otherwise(0)).alias("nulls"),
        F.sum(F.when(reading < 0, c).otherwise(0)).alias("negatives"),
        F.sum(F.when(reading == 0, c).otherwise(0)).alias("zeros"),
        F.sum(F.when(late, c).otherwise(0)).alias("lates"),
    )
    off_hour = ~is_whole_hour(ts)
    return lvl2.groupBy(*keys).agg(
        F.sum("rows").cast("long").alias("n_rows"),
        (F.sum("rows") - F.sum("versions")).cast("long").alias("n_repeats"),
        F.count(F.when(F.col("versions") > 1, F.lit(1))).cast("long").alias("n_corrected_keys"),
        F.sum("nulls").cast("long").alias("n_null"),
        F.sum("negatives").cast("long").alias("n_negative"),
        F.sum("zeros").cast("long").alias("n_zero"),
        F.sum("lates").cast("long").alias("n_late"),
        F.sum(F.when(off_hour, F.col("rows")).otherwise(0)).cast("long").alias("n_off_hour"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def _hour_index(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(_HOUR_US)).cast("long")


def hourly_runs(df: DataFrame, keys: Sequence[str], ts_col: str = "timestamp") -> DataFrame:
    """Maximal runs of consecutive hours per key over rows with one row per (key, hour).

    Gaps-and-islands: the hour index minus the row number is constant along a run.
    Columns: *keys, run_start, run_end, n_hours.
    """
    w = Window.partitionBy(*keys).orderBy(ts_col)
    island = _hour_index(F.col(ts_col)) - F.row_number().over(w)
    tagged = df.select(*keys, ts_col).withColumn("__island", island)
    return tagged.groupBy(*keys, "__island").agg(
        F.min(ts_col).alias("run_start"), F.max(ts_col).alias("run_end"), F.count(F.lit(1)).alias("n_hours")
    ).drop("__island")


def hourly_gaps(df: DataFrame, keys: Sequence[str], ts_col: str = "timestamp") -> DataFrame:
    """Hours with no row between each key's first and last hourly row, as intervals.

    Rows are first reduced to distinct (key, hour) pairs, so the window's
    partitions are bounded by the span.  Columns: *keys, gap_start, gap_end, n_hours.
    """
    hours = df.select(*keys, ts_col).distinct()
    w = Window.partitionBy(*keys).orderBy(ts_col)
    prev = F.lag(ts_col).over(w)
    with_prev = hours.withColumn("__prev", prev).filter(F.col("__prev").isNotNull())
    step = _hour_index(F.col(ts_col)) - _hour_index(F.col("__prev"))
    gaps = with_prev.filter(step > 1)
    return gaps.select(
        *keys,
        F.timestamp_add("HOUR", F.lit(1), F.col("__prev")).alias("gap_start"),
        F.timestamp_add("HOUR", F.lit(-1), F.col(ts_col)).alias("gap_end"),
        (step - 1).cast("long").alias("n_hours"),
    )
