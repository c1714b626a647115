"""Hyper-parameter search: a bounded space, points drawn by hashes, and a Gaussian-process
surrogate ranked by an upper confidence bound.

The expensive part of a trial is its cross-validation, which runs on Spark.  The surrogate
sees only the handful of finished trials (points and scores) and a fixed number of
candidates, a few NumPy solves on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.models.boosting import BoostingParams

# The searched ranges (low, high) of the nine tree settings.
SEARCH_SPACE = {
    "num_leaves": (1000.0, 1280.0),
    "feature_fraction": (0.7, 0.9),
    "bagging_fraction": (0.8, 1.0),
    "max_depth": (10.0, 11.0),
    "lambda_l1": (2.0, 5.0),
    "lambda_l2": (2.0, 5.0),
    "min_split_gain": (0.001, 0.1),
    "min_child_weight": (5.0, 50.0),
    "learning_rate": (0.05, 0.07),
}
PARAM_ORDER = tuple(SEARCH_SPACE)


@dataclass
class SearchSettings:
    init_points: int = 2
    guided_points: int = 5
    n_candidates: int = 4096
    kappa: float = 2.576
    length_scale: float = 0.35
    noise: float = 1e-6
    seed: int = 2021


def to_params(point: dict, budget: int, patience: int | None, seed: int = 42, depth_cap: int | None = None) -> BoostingParams:
    """Turn a search point into fit settings: integers rounded, fractions clamped to
    [0, 1], non-negative settings floored at 0.  Trials grow without leaf penalties,
    so the lambdas stay unset."""
    depth = int(round(point["max_depth"]))
    if depth_cap:
        depth = min(depth, depth_cap)
    return BoostingParams(
        max_rounds=int(budget),
        patience=patience,
        learning_rate=float(point["learning_rate"]),
        num_leaves=int(round(point["num_leaves"])),
        max_depth=depth,
        feature_fraction=float(min(max(point["feature_fraction"], 0.0), 1.0)),
        bagging_fraction=float(min(max(point["bagging_fraction"], 0.0), 1.0)),
        min_child_weight=float(max(point["min_child_weight"], 0.0)),
        min_split_gain=float(max(point["min_split_gain"], 0.0)),
        lambda_l1=None,
        lambda_l2=None,
        seed=seed,
    )


def _unit(points: np.ndarray) -> np.ndarray:
    lo = np.array([SEARCH_SPACE[k][0] for k in PARAM_ORDER])
    hi = np.array([SEARCH_SPACE[k][1] for k in PARAM_ORDER])
    return (points - lo) / (hi - lo)


def search_candidates(spark: SparkSession, seed: int, trial: int, many: int) -> DataFrame:
    """``candidate`` and one column per setting: points drawn evenly from the search space.

    Each value follows from the MD5 of seed, trial, candidate and setting alone, so the points
    are the same however Spark deals the rows.
    """
    def draw(name: str):
        digest = F.md5(F.concat_ws(":", F.lit(seed), F.lit(trial), F.col("candidate"), F.lit(name)).cast("binary"))
        low, high = SEARCH_SPACE[name]
        share = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(2.0**52)
        return (F.lit(low) + share * F.lit(high - low)).alias(name)

    return spark.range(many).select(F.col("id").alias("candidate")).select("candidate", *[draw(name) for name in PARAM_ORDER])


def starting_point(spark: SparkSession, s: SearchSettings, trial: int) -> dict:
    """The point of a trial that no earlier one guides."""
    return search_candidates(spark, s.seed, trial, 1).drop("candidate").first().asDict()


def _kernel(a: np.ndarray, b: np.ndarray, length_scale: float) -> np.ndarray:
    d2 = ((a[:, None, :] - b[None, :, :]) ** 2).sum(-1)
    return np.exp(-0.5 * d2 / length_scale**2)


def propose(spark: SparkSession, done: list[tuple[dict, float]], s: SearchSettings) -> dict:
    """The candidate with the highest upper confidence bound of -rmse under a GP
    fitted to the finished trials; never a point already tried."""
    x = _unit(np.array([[p[k] for k in PARAM_ORDER] for p, _ in done]))
    y = -np.array([v for _, v in done], dtype=float)
    mu_y, sd_y = y.mean(), y.std() or 1.0
    z = (y - mu_y) / sd_y
    k = _kernel(x, x, s.length_scale) + s.noise * np.eye(len(x))
    chol = np.linalg.cholesky(k)
    alpha = np.linalg.solve(chol.T, np.linalg.solve(chol, z))
    drawn = search_candidates(spark, s.seed, len(done), s.n_candidates).orderBy("candidate").toPandas()  # a fixed number
    cand = _unit(drawn[list(PARAM_ORDER)].to_numpy(float))
    ks = _kernel(cand, x, s.length_scale)
    mean = ks @ alpha
    v = np.linalg.solve(chol, ks.T)
    var = np.clip(1.0 - (v**2).sum(0), 1e-12, None)
    ucb = mean + s.kappa * np.sqrt(var)
    for i in np.argsort(-ucb):
        if not np.any(np.all(np.isclose(cand[i], x), axis=1)):
            return {name: float(drawn[name][i]) for name in PARAM_ORDER}
    raise ValueError("every candidate has been tried")
