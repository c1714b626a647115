"""Numeric transforms of readings and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_log1p(col: str | Column) -> Column:
    """ln(1 + x); NULL when x is NULL or x <= -1 (outside the domain)."""
    c = _c(col)
    return F.when(c > -1, F.log1p(c))


def expm1_col(col: str | Column) -> Column:
    """exp(x) - 1, back from the log scale."""
    return F.expm1(_c(col))


def clip_lower(col: str | Column, floor: float = 0.0) -> Column:
    """Floor at ``floor``; NULL stays NULL (``greatest`` would turn it into the floor)."""
    c = _c(col)
    return F.when(c < floor, F.lit(floor)).otherwise(c)
