"""Least squares for many groups at once.

One aggregate gathers each group's sums, squares and products; the coefficients then follow
from these few numbers, in plain column expressions.  No group is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two regressors count as dependent when 1 minus their squared correlation is below this.
DEPENDENT = 1e-9


def fit_two_slopes(rows: DataFrame, keys: Sequence[str], y: str, first: str, second: str) -> DataFrame:
    """Per group: n, intercept, slope_first, slope_second and r2 of y = intercept + slopes.

    A regressor that is zero in all of a group's rows is dropped and its slope is NULL.  If the
    rest still doesn't determine the coefficients, all of them and r2 are NULL.  r2 is also
    NULL when y never varies.  Rows must have no NULLs in the three columns.

    Products are taken around the group's means, which a first aggregate finds, so that large
    readings don't cost precision.
    """
    names = (y, first, second)
    means = rows.groupBy(*keys).agg(*[F.avg(c).alias(f"mean_{c}") for c in names])
    apart = rows.join(means, list(keys)).select(*keys, *names, *[(F.col(c) - F.col(f"mean_{c}")).alias(f"d_{c}") for c in names], *[f"mean_{c}" for c in names])
    product = lambda a, b: F.sum(F.col(f"d_{a}") * F.col(f"d_{b}"))
    sums = apart.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.first(f"mean_{c}").alias(f"mean_{c}") for c in names],
        *[F.max(F.abs(c)).alias(f"largest_{c}") for c in (first, second)],
        F.min(y).alias("low"),
        F.max(y).alias("high"),
        product(first, first).alias("aa"),
        product(second, second).alias("bb"),
        product(first, second).alias("ab"),
        product(first, y).alias("ay"),
        product(second, y).alias("by"),
        product(y, y).alias("yy"),
    )
    has_a, has_b = F.col(f"largest_{first}") > 0, F.col(f"largest_{second}") > 0

    def varies(name: str, squares: str) -> Column:
        """Whether a regressor varies by more than rounding."""
        return F.col(squares) > DEPENDENT**2 * F.col("n") * F.pow(F.col(f"largest_{name}"), 2)

    determinant = F.col("aa") * F.col("bb") - F.col("ab") * F.col("ab")
    both = has_a & has_b
    solvable = (
        F.when(both, varies(first, "aa") & varies(second, "bb") & (determinant > DEPENDENT * F.col("aa") * F.col("bb")))
        .when(has_a, varies(first, "aa"))
        .when(has_b, varies(second, "bb"))
        .otherwise(True)
    )
    slope_a = F.when(both, (F.col("ay") * F.col("bb") - F.col("by") * F.col("ab")) / determinant).when(has_a, F.col("ay") / F.col("aa"))
    slope_b = F.when(both, (F.col("by") * F.col("aa") - F.col("ay") * F.col("ab")) / determinant).when(has_b, F.col("by") / F.col("bb"))
    fits = sums.withColumn("solvable", solvable).withColumns({"a": F.when(F.col("solvable"), slope_a), "b": F.when(F.col("solvable"), slope_b)})
    a, b = F.coalesce("a", F.lit(0.0)), F.coalesce("b", F.lit(0.0))
    explained = a * F.col("ay") + b * F.col("by")
    return fits.select(
        *keys,
        "n",
        F.when(F.col("solvable"), F.col(f"mean_{y}") - a * F.col(f"mean_{first}") - b * F.col(f"mean_{second}")).alias("intercept"),
        F.col("a").alias("slope_first"),
        F.col("b").alias("slope_second"),
        F.when(F.col("solvable") & (F.col("low") < F.col("high")), explained / F.col("yy")).alias("r2"),
    )
