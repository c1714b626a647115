"""Error metrics as aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rmsle_expr(actual: str | Column, predicted: str | Column) -> Column:
    """sqrt(mean((ln(1 + y) - ln(1 + max(p, 0)))^2)) as an aggregate expression."""
    y = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    p = F.when(p < 0, F.lit(0.0)).otherwise(p)
    return F.sqrt(F.avg(F.pow(F.log1p(y) - F.log1p(p), 2)))


def rmse_expr(actual: str | Column, predicted: str | Column) -> Column:
    y = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    return F.sqrt(F.avg(F.pow(y - p, 2)))
