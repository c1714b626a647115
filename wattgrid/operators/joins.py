"""Enrichment joins.

Joins keep the fan-out of repeated dimension rows and never match NULL keys.
Small dimension sides are broadcast by Spark's own size check (statistics at plan
time, shuffle sizes under adaptive execution); larger ones fall back to a
sort-merge join, and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(facts: DataFrame, dim: DataFrame, keys: Sequence[str] | str, how: str = "left") -> DataFrame:
    """Left equi-join of facts to a dimension; duplicate dimension rows multiply facts."""
    return facts.join(dim, list([keys] if isinstance(keys, str) else keys), how)


def fill_from_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Fill only the NULL cells of ``cols`` from a lookup keyed by ``keys``.

    The lookup must have one row per key; observed values are never replaced and
    the row count is unchanged.
    """
    renamed = lookup.select(*keys, *[F.col(c).alias(f"__fill_{c}") for c in cols])
    joined = df.join(renamed, list(keys), "left")
    out = [F.coalesce(F.col(c), F.col(f"__fill_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns]
    return joined.select(*out)
