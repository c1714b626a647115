"""Comparison of feature distributions between training and scoring data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.config import CATEGORICAL_FEATURES, DEFAULT_CONFIG, FEATURES, ProjectConfig
from wattgrid.plans import preparation as prep
from wattgrid.session import work_dir

BINS = 10
LEAST_SHARE = 0.0001


def _binned(rows: DataFrame, ranges: dict[str, tuple[float | None, float | None]], categorical: list[str]) -> DataFrame:
    """Rows per feature and bin (a text; NULL for NULLs), with ``outside`` for values beyond the range."""

    def entry(name: str) -> Column:
        value = F.col(name)
        if name in categorical:
            bin_, outside = value.cast("string"), F.lit(False)
        else:
            low, high = ranges[name]
            value = value.cast("double")
            if low is None or low == high:
                place = F.lit(0)
            else:
                place = F.greatest(F.lit(0), F.least(F.lit(BINS - 1), F.floor((value - F.lit(low)) / F.lit((high - low) / BINS)).cast("int")))
            bin_ = F.when(value.isNotNull(), place.cast("string"))
            outside = F.lit(True) if low is None else (value < low) | (value > high)
            outside = value.isNotNull() & outside
        return F.struct(F.lit(name).alias("feature"), bin_.alias("bin"), outside.alias("outside"))

    entries = rows.select(F.explode(F.array(*[entry(name) for name in [*ranges, *categorical]])).alias("e")).select("e.*")
    return entries.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"), F.count_if("outside").alias("outside"))


def compare_features(training: DataFrame, scoring: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Per feature: population stability index, share of unseen values and of NULLs.

    Categories have a bin for each value; numbers have ten between the smallest and greatest
    training value, which beyond values join at the ends.  NULLs are a bin of their own.  A
    value is unseen if training has no such category, or if it lies beyond the training range.
    """
    bounds = training.agg(*[f(c).cast("double").alias(f"{name}_{c}") for c in numeric for name, f in (("low", F.min), ("high", F.max))]).first()
    ranges = {c: (bounds[f"low_{c}"], bounds[f"high_{c}"]) for c in numeric}
    old = _binned(training, ranges, categorical).select("feature", "bin", F.col("n").alias("trained"))
    new = _binned(scoring, ranges, categorical).select("feature", "bin", F.col("n").alias("scored"), "outside")
    same = (F.col("o.feature") == F.col("s.feature")) & F.col("o.bin").eqNullSafe(F.col("s.bin"))
    bins = old.alias("o").join(new.alias("s"), same, "full").select(
        F.coalesce("o.feature", "s.feature").alias("feature"),
        F.coalesce("o.bin", "s.bin").alias("bin"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("trained", "scored", "outside")],
    )
    totals = bins.groupBy("feature").agg(F.sum("trained").alias("all_trained"), F.sum("scored").alias("all_scored"))
    share = lambda n, total: F.when(F.col(total) > 0, F.col(n) / F.col(total)).otherwise(0.0)
    bins = bins.join(totals, "feature").withColumns({"p": share("trained", "all_trained"), "q": share("scored", "all_scored")})
    p, q = (F.greatest(F.col(c), F.lit(LEAST_SHARE)) for c in "pq")
    unseen = F.when(F.col("feature").isin(categorical), (F.col("trained") == 0) & F.col("bin").isNotNull()).otherwise(False)
    missing = F.col("bin").isNull()
    return bins.groupBy("feature").agg(
        F.sum((q - p) * F.log(q / p)).alias("psi"),
        F.sum(F.when(unseen, F.col("q")).otherwise(share("outside", "all_scored"))).alias("unseen_share"),
        F.sum(F.when(missing, F.col("p")).otherwise(0.0)).alias("train_null_share"),
        F.sum(F.when(missing, F.col("q")).otherwise(0.0)).alias("scoring_null_share"),
    )


def feature_drift_report(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Where the scoring data differ from what the model learns from, feature by feature."""
    work_dir(spark)
    training = prep.training_table(spark, data_dir, cfg).select(*FEATURES)
    scoring = prep.scoring_table(spark, data_dir).select(*FEATURES)
    return compare_features(training, scoring, [c for c in FEATURES if c not in CATEGORICAL_FEATURES], list(CATEGORICAL_FEATURES))
