"""Tumbling-window means over a complete spine of buckets.

A bare ``groupBy`` omits empty buckets; these operators left-join the aggregate
to a spine that runs from the first to the last bucket, so empty buckets appear
with a NULL mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.calendar import hour_start


def bucket_expr(ts_col: str, grain: str) -> Column:
    if grain == "hour":
        return hour_start(ts_col)
    if grain == "day":
        return F.to_date(F.col(ts_col))
    raise ValueError(f"unknown grain: {grain}")


def spine_from(agg: DataFrame, bucket_col: str, grain: str) -> DataFrame:
    """Every bucket from the first to the last bucket of ``agg``.

    Built lazily from the aggregate's own bounds with ``sequence``, so the
    aggregate is computed once (its exchange is reused) and nothing goes through
    the driver.  The spine is as long as the span, not the data.
    """
    step = F.expr("INTERVAL 1 DAY") if grain == "day" else F.expr("INTERVAL 1 HOUR")
    bounds = agg.agg(F.min(bucket_col).alias("__lo"), F.max(bucket_col).alias("__hi"))
    return bounds.filter(F.col("__lo").isNotNull()).select(
        F.explode(F.sequence(F.col("__lo"), F.col("__hi"), step)).alias(bucket_col)
    )


def resample_mean(
    df: DataFrame,
    value_cols: Sequence[str] | dict[str, Column],
    grain: str = "day",
    ts_col: str = "timestamp",
    bucket_col: str = "day",
    count_col: str | None = "n",
) -> DataFrame:
    """Mean per bucket, every bucket from first to last present, empty ones NULL.

    ``value_cols`` is a list of columns (output name = column name) or a mapping of
    output name to a value expression (for conditional means).  ``count_col`` adds
    the non-NULL count of the first value.
    """
    exprs = {c: F.col(c) for c in value_cols} if not isinstance(value_cols, dict) else dict(value_cols)
    bucketed = df.withColumn(bucket_col, bucket_expr(ts_col, grain))
    aggs = [F.avg(e).alias(name) for name, e in exprs.items()]
    if count_col:
        aggs.append(F.count(next(iter(exprs.values()))).alias(count_col))
    agg = bucketed.groupBy(bucket_col).agg(*aggs)
    out = spine_from(agg, bucket_col, grain).join(agg, bucket_col, "left")
    if count_col:
        out = out.withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("long"))
    return out
