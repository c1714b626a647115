"""Column profiles and type narrowing.

One aggregate per table computes min, max and non-NULL count of every numeric
column; ``stack`` turns the single wide row into one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.operators.common import numeric_columns

_INTEGER_LADDER = (
    ("TINYINT", -128, 127),
    ("SMALLINT", -32768, 32767),
    ("INT", -(2**31), 2**31 - 1),
)
_FLOAT_MAX = 3.4028235e38
_INTEGER_TYPES = {"TINYINT", "SMALLINT", "INT", "BIGINT"}


def column_ranges(df: DataFrame, table_name: str) -> DataFrame:
    """table_name, column_name, old_type (SQL type name), min_value, max_value (DOUBLE), n_non_null."""
    cols = numeric_columns(df)
    types = {f.name: f.dataType.simpleString().upper() for f in df.schema.fields}
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max"), F.count(c).alias(f"{c}__n")]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', '{types[c]}', `{c}__min`, `{c}__max`, `{c}__n`" for c in cols
    )
    return wide.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(cols)}, {parts}) AS (column_name, old_type, min_value, max_value, n_non_null)",
    )


def _integer_target(lo, hi) -> Column:
    expr = F.lit("BIGINT")
    for name, tmin, tmax in reversed(_INTEGER_LADDER):
        expr = F.when((lo > tmin) & (hi < tmax), F.lit(name)).otherwise(expr)
    return expr


def narrowing_plan(ranges: DataFrame) -> DataFrame:
    """The smallest type holding each column's observed range (strict bounds).

    Integers climb TINYINT -> SMALLINT -> INT -> BIGINT, so 127 needs SMALLINT.
    Floating point becomes FLOAT when inside float's range, else DOUBLE.  A column
    with no values keeps its type.
    """
    lo, hi = F.col("min_value"), F.col("max_value")
    is_int = F.col("old_type").isin(*_INTEGER_TYPES)
    float_target = F.when((lo > -_FLOAT_MAX) & (hi < _FLOAT_MAX), F.lit("FLOAT")).otherwise(F.lit("DOUBLE"))
    target = F.when(lo.isNull(), F.col("old_type")).when(is_int, _integer_target(lo, hi)).otherwise(float_target)
    return ranges.select("table_name", "column_name", "old_type", target.alias("new_type"))


def apply_narrowing(df: DataFrame, plan: Mapping[str, str]) -> DataFrame:
    """Cast each column named in ``plan`` to its new type (one projection)."""
    return df.select(*[F.col(c).cast(plan[c]).alias(c) if c in plan else F.col(c) for c in df.columns])


def narrow_table(df: DataFrame, table_name: str) -> tuple[DataFrame, DataFrame]:
    """Profile, plan and cast: returns (narrowed table, plan table).

    The plan is valid for the data it profiled: under ANSI casts, a later value
    outside the range raises instead of wrapping.
    """
    plan = narrowing_plan(column_ranges(df, table_name))
    mapping = {r["column_name"]: r["new_type"] for r in plan.collect()}
    return apply_narrowing(df, mapping), plan
