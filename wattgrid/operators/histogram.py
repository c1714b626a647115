"""Equal-width histograms as tables.

Per group: lo = min, hi = max (widened by 0.5 on each side when equal), width
(hi - lo) / bins; value v lands in bin min(bins - 1, floor((v - lo) / width)), so the
maximum falls in the last bin.  The per-group bounds are a one-row-per-group
table; the counting is a partial + final aggregate; empty bins come from a spine
exploded from the bounds, so every group has all its bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, value_col: str, by: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """Columns: *by, bin, bin_start, bin_end, n.  NULL values are skipped."""
    out_by = list(by)
    vals = df.filter(F.col(value_col).isNotNull()).select(*out_by, F.col(value_col).alias("__v"))
    by = out_by or ["__all"]
    if not out_by:
        vals = vals.withColumn("__all", F.lit(0))
    raw = vals.groupBy(*by).agg(F.min("__v").alias("__min"), F.max("__v").alias("__max"))
    same = F.col("__min") == F.col("__max")
    stats = raw.select(
        *by,
        F.when(same, F.col("__min") - 0.5).otherwise(F.col("__min")).alias("__lo"),
        F.when(same, F.col("__max") + 0.5).otherwise(F.col("__max")).alias("__hi"),
    ).withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(float(bins)))
    binned = vals.join(F.broadcast(stats), by, "inner")  # one row for each group
    counts = binned.groupBy(*by, F.least(F.floor((F.col("__v") - F.col("__lo")) / F.col("__w")), F.lit(bins - 1)).cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spine = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = spine.join(counts, [*by, "bin"], "left")
    return out.select(
        *out_by,
        "bin",
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("bin_start"),
        (F.col("__lo") + (F.col("bin") + 1) * F.col("__w")).alias("bin_end"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
