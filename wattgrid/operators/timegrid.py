"""Time bounds, hourly grids and densification of keyed series.

The grid is anchored at the latest timestamp and runs back in whole steps to the
earliest one, for every key.  Bounds are two scalars fetched with one aggregate;
the grid itself is generated on the executors by exploding days first and hours
within the day, so no array grows with the length of the span.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.operators.common import ntz_literal


def time_bounds(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """One row: first_ts, last_ts and n_hours = whole hours between them + 1."""
    return df.agg(F.min(ts_col).alias("first_ts"), F.max(ts_col).alias("last_ts")).withColumn(
        "n_hours",
        (F.floor((F.unix_micros(F.col("last_ts").cast("timestamp")) - F.unix_micros(F.col("first_ts").cast("timestamp"))) / F.lit(3_600_000_000)) + 1).cast("long"),
    )


def fetch_bounds(df: DataFrame, ts_col: str = "timestamp") -> tuple[_dt.datetime | None, _dt.datetime | None, int]:
    """The grid bounds as driver-side scalars (one small aggregate job)."""
    row = time_bounds(df, ts_col).first()
    if row is None or row["first_ts"] is None:
        return None, None, 0
    return row["first_ts"], row["last_ts"], int(row["n_hours"])


def hour_grid(keys: DataFrame, last_ts: _dt.datetime, n_hours: int, ts_col: str = "timestamp") -> DataFrame:
    """For each key row, the hours ``last_ts - k h`` for ``k = 0 .. n_hours - 1``."""
    if n_hours <= 0:
        return keys.withColumn(ts_col, F.lit(None).cast("timestamp_ntz")).limit(0)
    n_days = (n_hours + 23) // 24
    k = F.col("__d") * 24 + F.col("__h")
    return (
        keys.withColumn("__d", F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))))
        .withColumn("__h", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .filter(k < n_hours)
        .withColumn(ts_col, F.timestamp_add("HOUR", -k, ntz_literal(last_ts)))
        .drop("__d", "__h")
    )


def time_grid(df: DataFrame, key_cols: Sequence[str] = ("site_id",), ts_col: str = "timestamp", key_domain: DataFrame | None = None) -> DataFrame:
    """Every grid hour of ``df``'s global bounds for every key.

    The key domain defaults to the keys observed in ``df``.
    """
    _, last_ts, n_hours = fetch_bounds(df, ts_col)
    keys = key_domain if key_domain is not None else df.select(*key_cols).distinct()
    return hour_grid(keys, last_ts, n_hours, ts_col)


def missing_timestamps(df: DataFrame, grid: DataFrame, key_cols: Sequence[str] = ("site_id",), ts_col: str = "timestamp") -> DataFrame:
    """Grid points with no row at exactly that key and timestamp (each once)."""
    seen = df.select(*key_cols, ts_col)
    return grid.join(seen, [*key_cols, ts_col], "left_anti")


def append_by_name(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union aligned by column name; columns absent from ``b`` become NULL."""
    return a.unionByName(b, allowMissingColumns=True)


def densify(df: DataFrame, key_cols: Sequence[str] = ("site_id",), ts_col: str = "timestamp", key_domain: DataFrame | None = None) -> DataFrame:
    """All rows of ``df`` plus one all-NULL row per missing grid point.

    Existing rows (repeats and off-grid rows too) are kept unchanged, so running it
    again adds nothing.
    """
    grid = time_grid(df, key_cols, ts_col, key_domain)
    missing = missing_timestamps(df, grid, key_cols, ts_col)
    return append_by_name(df, missing).select(*df.columns)
