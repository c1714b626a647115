"""Gap filling of keyed weather series.

* group means per (site, day of month, month), years pooled;
* the carried variant orders those groups and lets an empty group take the
  nearest earlier group's mean;
* forward fill in time per key.

Aggregates are computed once for all measures and joined back once.  Windows run
only over aggregated tables whose size is bounded by keys x dates (or keys x
hours), never over raw rows, so a key holding a large share of the rows, or many
copies of one row, cannot overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.config import CARRIED_MEAN_MEASURES, MEAN_FILLED_MEASURES, WEATHER_MEASURES
from wattgrid.operators.joins import fill_from_lookup
from wattgrid.operators.timegrid import densify
from wattgrid.session import work_dir

DATE_GROUP = ("site_id", "day", "month")


def with_date_parts(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    return df.withColumn("day", F.dayofmonth(ts_col)).withColumn("month", F.month(ts_col))


def group_means(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = DATE_GROUP, ts_col: str = "timestamp") -> DataFrame:
    """Mean of each column per group, skipping NULLs (one partial + final aggregate)."""
    base = df if all(k in df.columns for k in keys) else with_date_parts(df, ts_col)
    return base.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in cols])


def carry_forward_groups(
    means: DataFrame,
    cols: Sequence[str],
    key_col: str = "site_id",
    order: str = "table",
    strict: bool = False,
) -> DataFrame:
    """Forward-fill group means over ordered groups.

    ``order='table'`` sorts groups by (site, day, month) and carries across from one
    site into the next; ``order='chronological'`` sorts by (month, day) within each
    site and never crosses sites.  Leading empty groups stay NULL.  With ``strict``,
    every group takes the nearest earlier mean, also where it has one of its own.

    The fill runs per site (bounded by the number of dates); the carry-in from
    earlier sites comes from a one-row-per-site table.
    """
    within_order = ("day", "month") if order == "table" else ("month", "day")
    w_site = Window.partitionBy(key_col).orderBy(*within_order).rowsBetween(Window.unboundedPreceding, -1 if strict else 0)
    filled = means.select(
        *[c for c in means.columns if c not in cols],
        *[F.last(c, ignorenulls=True).over(w_site).alias(c) for c in cols],
    )
    if order != "table":
        return filled
    # Last known mean of each site, in group order, and the carry-in from earlier sites.
    last_per_site = means.groupBy(key_col).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(*within_order))).alias(f"__last_{c}") for c in cols]
    )
    w_sites = Window.orderBy(key_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_per_site.select(
        key_col, *[F.last(f"__last_{c}", ignorenulls=True).over(w_sites).alias(f"__carry_{c}") for c in cols]
    )
    out = filled.join(carry, key_col, "left")
    return out.select(
        *[c for c in filled.columns if c not in cols],
        *[F.coalesce(F.col(c), F.col(f"__carry_{c}")).alias(c) for c in cols],
    )


def _fill_with_means(df: DataFrame, means: DataFrame, cols: Sequence[str], keys: Sequence[str], ts_col: str) -> DataFrame:
    """Fill NULLs from the one-row-per-group means, joined on the date parts."""
    return fill_from_lookup(with_date_parts(df, ts_col), means, keys, cols).select(*df.columns)


def impute_group_mean(df: DataFrame, cols: Sequence[str] = MEAN_FILLED_MEASURES, keys: Sequence[str] = DATE_GROUP, ts_col: str = "timestamp") -> DataFrame:
    """NULLs take the mean of their (site, day, month) group; empty groups stay NULL."""
    means = group_means(df, cols, keys, ts_col)
    return _fill_with_means(df, means, cols, keys, ts_col)


def impute_group_mean_ffill(
    df: DataFrame,
    cols: Sequence[str] = CARRIED_MEAN_MEASURES,
    keys: Sequence[str] = DATE_GROUP,
    ts_col: str = "timestamp",
    order: str = "table",
) -> DataFrame:
    """NULLs take their group's mean, an empty group the nearest earlier group's mean."""
    means = carry_forward_groups(group_means(df, cols, keys, ts_col), cols, keys[0], order)
    return _fill_with_means(df, means, cols, keys, ts_col)


def fill_weather(
    weather: DataFrame,
    mean_cols: Sequence[str] = MEAN_FILLED_MEASURES,
    carried_cols: Sequence[str] = CARRIED_MEAN_MEASURES,
    key_col: str = "site_id",
    ts_col: str = "timestamp",
    order: str = "table",
) -> DataFrame:
    """Densify to every site and hour, then impute all measures from date means.

    The densified table (sites x hours) is checkpointed once, so the grid and its
    anti join are not recomputed by each consumer and the lineage is cut.  One
    aggregate produces every measure's group mean; the carried measures are
    forward-filled over the groups; one join fills the NULLs.  Same columns out.
    """
    work_dir(weather.sparkSession)
    dense = densify(weather, (key_col,), ts_col).checkpoint(eager=True)
    keys = (key_col, "day", "month")
    means = group_means(dense, [*mean_cols, *carried_cols], keys, ts_col)
    means = carry_forward_groups(means, carried_cols, key_col, order)
    return _fill_with_means(dense, means, [*mean_cols, *carried_cols], keys, ts_col)


def _stacked(df: DataFrame, cols: Sequence[str], keys: Sequence[str], value_col: str) -> DataFrame:
    """One row per row of ``df`` and measure that has a value."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    return df.selectExpr(*keys, f"stack({len(cols)}, {pairs}) AS (measure, {value_col})").filter(F.col(value_col).isNotNull())


def hidden_value_estimates(
    weather: DataFrame,
    cols: Sequence[str] = WEATHER_MEASURES,
    carried_cols: Sequence[str] = CARRIED_MEAN_MEASURES,
    ts_col: str = "timestamp",
) -> DataFrame:
    """Every observed value beside what :func:`fill_weather` would put there without it.

    Hiding a value hides all reports of that measure, site and instant.  The mean of the
    rest follows from the date group's sum and count less the instant's, so each value is
    hidden in turn without a pass for each.  Returns measure, site_id, ``ts_col``, value,
    ``n`` (how often this value was reported) and estimate (NULL if there is none).
    """
    dated = with_date_parts(weather, ts_col)
    values = _stacked(dated, cols, [*DATE_GROUP, ts_col], "value")
    values = values.groupBy("measure", *DATE_GROUP, ts_col, "value").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("measure", *DATE_GROUP)
    instant = Window.partitionBy("measure", *DATE_GROUP, ts_col)
    total = F.col("value") * F.col("n")
    values = values.withColumn("left_n", F.sum("n").over(group) - F.sum("n").over(instant))
    values = values.withColumn("left_sum", F.sum(total).over(group) - F.sum(total).over(instant))
    earlier = carry_forward_groups(group_means(dated, carried_cols), carried_cols, strict=True)
    earlier = _stacked(earlier, carried_cols, DATE_GROUP, "earlier")
    estimate = F.when(F.col("left_n") > 0, F.col("left_sum") / F.col("left_n")).otherwise(F.col("earlier"))
    joined = values.join(earlier, ["measure", *DATE_GROUP], "left")
    return joined.select("measure", "site_id", ts_col, "value", "n", estimate.alias("estimate"))


def forward_fill_by_key(
    df: DataFrame,
    cols: Sequence[str] = WEATHER_MEASURES,
    key_col: str = "site_id",
    ts_col: str = "timestamp",
) -> DataFrame:
    """Per key, each NULL takes the latest non-NULL value of a strictly earlier timestamp.

    Rows are first reduced to one per (key, timestamp) (where equal timestamps
    disagree, the greatest value represents the instant), the carry runs over that
    bounded table, and one join brings the carried values back to every row.
    Leading NULLs stay NULL and nothing crosses between keys.
    """
    per_instant = df.groupBy(key_col, ts_col).agg(*[F.max(c).alias(c) for c in cols])
    w = Window.partitionBy(key_col).orderBy(ts_col).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_instant.select(
        key_col, ts_col, *[F.last(c, ignorenulls=True).over(w).alias(f"__prev_{c}") for c in cols]
    )
    joined = df.join(carried, [key_col, ts_col], "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"__prev_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns]
    )
