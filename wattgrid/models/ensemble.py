"""Combining fold models' log-scale scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.numeric import clip_lower


def average_fold_scores(scores: DataFrame, k: int = 3, score_col: str = "log_prediction", out_col: str = "meter_reading") -> DataFrame:
    """Per row_id: max(0, sum(exp(score) - 1) / k).

    Each score goes back to the reading scale first, then the mean, then one clip
    at zero.  Any NULL score of a row makes its result NULL.  One partial + final
    aggregate keyed by row_id.
    """
    agg = scores.groupBy("row_id").agg(
        F.sum(F.expm1(score_col)).alias("__s"),
        F.count(F.lit(1)).alias("__n"),
        F.count(score_col).alias("__nn"),
    )
    mean = F.when(F.col("__n") == F.col("__nn"), F.col("__s") / F.lit(float(k)))
    return agg.select("row_id", clip_lower(mean, 0.0).alias(out_col))
