"""Model jobs: fold ensemble, curves, scoring, importance, holdout evaluation,
cross-validated tuning and the end-to-end forecast.

The labelled training rows are written once, in folds and in the form the models learn from,
to the shared folder.  Models grow over that table in blocks of rounds and keep what they
have grown, so a stopped fit or search goes on where it was, and a longer budget continues
the curves of a shorter one.  Fitted ensembles are reused by the jobs that score or explain
them.

Settings come in presets: ``reference`` (up to 1,000 rounds, patience 50, learning rate
0.05, 1,280 leaves) and ``compact`` (few shallow rounds for a quick turnaround).  The session
setting ``spark.wattgrid.modelPreset`` picks one; ``reference`` when unset.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.config import DEFAULT_CONFIG, FEATURES, ProjectConfig
from wattgrid.models.boosting import BoostingParams, patience_stop
from wattgrid.models.features import FoldFeatures, fit_fold_features
from wattgrid.models.growth import Growth, in_chunks, load_trees, regressor, save_trees
from wattgrid.models.trees import Tree
from wattgrid.models.tuning import SearchSettings, propose, starting_point, to_params
from wattgrid.operators.common import ntz_literal
from wattgrid.plans import preparation as prep
from wattgrid.plans.features import with_contiguous_folds, with_shuffled_folds
from wattgrid.session import work_dir
from wattgrid.sources import sinks, tables
from wattgrid.sources.schemas import PREDICTIONS, TUNING_RESULTS

PRESET_KEY = "spark.wattgrid.modelPreset"
# Part of every saved-model key, so models saved by an older layout are not reused.
MODEL_LAYOUT = 5
# Training rows per task: fewer would mostly shuffle tree statistics.
ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class TrainingPreset:
    name: str
    ensemble: BoostingParams
    single: BoostingParams
    budgets: tuple[int, ...] = (1000, 1500, 2000)
    round_scale: float = 1.0
    depth_cap: int | None = None

    def budget_rounds(self, budget: int) -> int:
        return max(2, int(round(budget * self.round_scale)))


REFERENCE = TrainingPreset(
    "reference",
    ensemble=BoostingParams(),
    single=BoostingParams(max_rounds=100, patience=None, learning_rate=0.1, num_leaves=31, max_depth=5, lambda_l2=None),
)
COMPACT = TrainingPreset(
    "compact",
    ensemble=BoostingParams(max_rounds=30, patience=6, learning_rate=0.25, num_leaves=None, max_depth=5, lambda_l2=None),
    single=BoostingParams(max_rounds=20, patience=None, learning_rate=0.3, num_leaves=None, max_depth=5, lambda_l2=None),
    round_scale=0.01,
    depth_cap=4,
)
PRESETS = {p.name: p for p in (REFERENCE, COMPACT)}


def session_preset(spark: SparkSession) -> TrainingPreset:
    try:
        name = spark.conf.get(PRESET_KEY, "reference")
    except Exception:
        name = "reference"
    return PRESETS[name]


def _key(*parts) -> str:
    return hashlib.sha1(json.dumps([MODEL_LAYOUT, *parts], sort_keys=True, default=str).encode()).hexdigest()[:16]


def _data_key(spark: SparkSession, data_dir: str) -> str:
    return sinks.input_fingerprint(*(read(spark, data_dir) for read in (tables.readings, tables.buildings, tables.weather_train)))


def _session_key(spark: SparkSession, *parts) -> str:
    """Key of results that live only as long as the Spark application."""
    return _key(spark.sparkContext.applicationId, *parts)


# ---------------------------------------------------------------- fold ensemble


@dataclass
class FoldTable:
    """The labelled training rows in folds, as the fold models learn from them."""

    rows: DataFrame
    features: FoldFeatures
    counts: list[int]
    root: str

    def growth(self, params: BoostingParams) -> Growth:
        """Models with these settings over this table, with all the rounds grown earlier."""
        settings = {k: v for k, v in params.as_dict().items() if k not in ("max_rounds", "patience", "lambda_l1")}
        return Growth(self.rows.sparkSession, self.rows, self.features, params, os.path.join(self.root, "growth", _key(settings)))


def fold_table(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG, shuffled: bool = False) -> FoldTable:
    """Write the training rows in contiguous or shuffled folds, or find them written."""
    root = os.path.join(work_dir(spark), "models", "folds", _key(_data_key(spark, data_dir), cfg, shuffled))
    done = sinks.latest_run(spark, root)
    if done is None:
        training = prep.training_table(spark, data_dir, cfg)
        assigned = prep.label_rows(with_shuffled_folds(training, cfg) if shuffled else with_contiguous_folds(training, cfg))
        path = sinks.new_run_path(root)
        features = fit_fold_features(assigned, cfg.n_folds, path)
        counts = {r["fold"]: r["count"] for r in assigned.groupBy("fold").count().collect()}
        tasks = max(1, sum(counts.values()) // ROWS_PER_TASK)
        features.transform(assigned).select("fold", "label", *features.columns()).coalesce(tasks).write.parquet(os.path.join(path, "rows"))
        info = {"features": features.to_dict(), "counts": [counts.get(f, 0) for f in range(cfg.n_folds)]}
        sinks.record_run(spark, root, "folds", path, info)
        done = sinks.latest_run(spark, root)
    info = json.loads(done["info"])
    return FoldTable(spark.read.parquet(os.path.join(done["path"], "rows")), FoldFeatures(**info["features"]), info["counts"], root)


@dataclass
class FoldEnsemble:
    """One model per fold, each with its trees up to its best round."""

    features: FoldFeatures
    models: list[list[Tree]]
    fits: list[dict]
    path: str
    learning_rate: float

    def scores(self, rows: DataFrame, *keep: str) -> DataFrame:
        """The columns ``keep`` and each model's log-scale score, ``p0`` and so on, in one pass."""
        features, rate = self.features, self.learning_rate
        models = rows.sparkSession.sparkContext.broadcast(self.models)
        table = features.transform(rows).select(*keep, *features.columns())

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in in_chunks(batches):
                bins, out = features.bins(chunk), chunk.select(keep)
                for f, trees in enumerate(models.value):
                    total = np.full(chunk.num_rows, features.base[f])
                    for tree in trees:
                        total += rate * tree.value[tree.nodes_of(bins, features.places(f))]
                    out = out.append_column(f"p{f}", pa.array(total))
                yield from out.to_batches()

        scores = [T.StructField(f"p{f}", T.DoubleType()) for f in range(len(self.models))]
        return table.mapInArrow(score, T.StructType([*table.select(*keep).schema.fields, *scores]))


def fit_fold_ensemble(
    spark: SparkSession,
    data_dir: str,
    params: BoostingParams | None = None,
    cfg: ProjectConfig = DEFAULT_CONFIG,
    preset: TrainingPreset | None = None,
) -> FoldEnsemble:
    """One early-stopped model per contiguous fold, validated on its own block.

    The ensemble is saved under the work folder (models up to their best rounds, curves and
    counts) and loaded when asked for again.
    """
    params = params or (preset or session_preset(spark)).ensemble
    root = os.path.join(work_dir(spark), "models", "fold_ensemble", _key(_data_key(spark, data_dir), params.as_dict(), cfg))
    done = sinks.latest_run(spark, root)
    if done is None:
        table = fold_table(spark, data_dir, cfg)
        growth = table.growth(params)
        growth.grow_each(params.max_rounds, params.patience)
        path = sinks.new_run_path(root)
        fits = []
        for f, model in enumerate(growth.models):
            best, stop = patience_stop(model.valid_rmse[: params.max_rounds], params.patience)
            grown = stop or min(len(model.trees), params.max_rounds)
            fits.append(
                {
                    "fold": f,
                    "n_train": sum(table.counts) - table.counts[f],
                    "n_valid": table.counts[f],
                    "best_round": best,
                    "best_valid_rmse": model.valid_rmse[best - 1],
                    "train_rmse": model.train_rmse[:grown],
                    "valid_rmse": model.valid_rmse[:grown],
                }
            )
        best_trees = {f: model.trees[: max(fit["best_round"], 1)] for f, (model, fit) in enumerate(zip(growth.models, fits))}
        save_trees(spark, best_trees, path)
        sinks.record_run(spark, root, "fold_ensemble", path, {"features": table.features.to_dict(), "fits": fits})
        done = sinks.latest_run(spark, root)
    info = json.loads(done["info"])
    features = FoldFeatures(**info["features"])
    models = load_trees(spark, done["path"], features.max_bins)
    return FoldEnsemble(features, [models[f] for f in range(len(info["fits"]))], info["fits"], done["path"], params.learning_rate)


def kfold_ensemble_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold model: training and validation row counts, best round and its RMSE."""
    ens = fit_fold_ensemble(spark, data_dir)
    rows = [(f["fold"], f["n_train"], f["n_valid"], f["best_round"], float(f["best_valid_rmse"])) for f in ens.fits]
    return spark.createDataFrame(rows, "fold INT, n_train BIGINT, n_valid BIGINT, best_round INT, best_valid_rmse DOUBLE")


def fold_training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold model and round grown, training and validation RMSE of the log label."""
    ens = fit_fold_ensemble(spark, data_dir)
    rows = [
        (f["fold"], r + 1, float(t), float(v))
        for f in ens.fits
        for r, (t, v) in enumerate(zip(f["train_rmse"], f["valid_rmse"]))
    ]
    return spark.createDataFrame(rows, "fold INT, round INT, train_rmse DOUBLE, valid_rmse DOUBLE")


def score_with_ensemble(ens: FoldEnsemble, scoring: DataFrame) -> DataFrame:
    """Log-scale score of every scoring row by every fold model, averaged per request.

    All models are applied in one pass; the scores are then stacked into (row_id, fold,
    log_prediction).
    """
    stacked = ", ".join(f"{f}, p{f}" for f in range(len(ens.models)))
    long = ens.scores(scoring, "row_id").selectExpr("row_id", f"stack({len(ens.models)}, {stacked}) AS (fold, log_prediction)")
    return long.groupBy("row_id", F.col("fold").cast("int").alias("fold")).agg(F.avg("log_prediction").alias("log_prediction"))


def forecast_readings(ens: FoldEnsemble, scoring: DataFrame) -> DataFrame:
    """(row_id, meter_reading): the mean over a request's scoring rows of the ensemble's reading.

    Each row's reading is the mean of the models' readings, not below zero; logs are never averaged.
    """
    total = sum((F.expm1(f"p{f}") for f in range(len(ens.models))), F.lit(0.0))
    reading = F.greatest(total / len(ens.models), F.lit(0.0))
    return ens.scores(scoring, "row_id").select("row_id", reading.alias("r")).groupBy("row_id").agg(F.avg("r").alias("meter_reading"))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's log-scale score by each saved fold model at its best round."""
    ens = fit_fold_ensemble(spark, data_dir)
    return score_with_ensemble(ens, prep.scoring_table(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split counts and gain shares of the eleven features per fold model.

    Read from the saved trees, which end at each model's best round: every internal node
    is one split on its feature; its gain is by how much it lowers the squared error of
    the rows it saw.
    """
    ens = fit_fold_ensemble(spark, data_dir)
    names = ens.features.names()
    index = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "featureIndex INT, feature STRING")
    nodes = spark.read.parquet(ens.path).select(F.col("model").alias("fold"), F.explode(F.arrays_zip("feature", "gain")).alias("node"))
    per = nodes.filter("node.feature >= 0").groupBy("fold", F.col("node.feature").alias("featureIndex")).agg(F.count(F.lit(1)).alias("splits"), F.sum("node.gain").alias("g"))
    folds = spark.range(len(ens.models)).select(F.col("id").cast("int").alias("fold"))
    allf = folds.crossJoin(index).join(per, ["fold", "featureIndex"], "left").select("fold", "feature", "splits", "g")
    allf = allf.fillna({"splits": 0, "g": 0.0})
    tot = Window.partitionBy("fold")
    ranked = allf.withColumn("gain", F.when(F.sum("g").over(tot) > 0, F.col("g") / F.sum("g").over(tot)).otherwise(F.lit(0.0)))
    order = Window.partitionBy("fold").orderBy(F.col("splits").desc(), F.col("gain").desc(), F.col("feature").asc())
    return ranked.select(
        F.col("fold").cast("int").alias("fold"),
        "feature",
        F.col("splits").cast("long").alias("splits"),
        "gain",
        F.row_number().over(order).cast("int").alias("rank"),
    )


def forecast(spark: SparkSession, data_dir: str, out_path: str | None = None, params: BoostingParams | None = None, cfg: ProjectConfig = DEFAULT_CONFIG) -> tuple[DataFrame, dict]:
    """Train the fold ensemble, score every request, write the predictions CSV and
    check its row count against the requests.  Returns (predictions, report)."""
    ens = fit_fold_ensemble(spark, data_dir, params, cfg)
    preds = forecast_readings(ens, prep.scoring_table(spark, data_dir))
    out_path = out_path or os.path.join(work_dir(spark), "predictions", _key(ens.path, data_dir), sinks.run_id())
    sinks.write_csv(preds, out_path)
    written = tables.read_csv(spark, out_path, PREDICTIONS)
    actual = written.count()
    expected = tables.requests(spark, data_dir).count()
    report = {"path": out_path, "actual": actual, "expected": expected, "valid": actual == expected}
    return written, report


def forecast_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """One non-negative predicted reading per request, read back from the written CSV."""
    preds, _ = forecast(spark, data_dir)
    return preds


# ---------------------------------------------------------------- holdout model


@dataclass
class HoldoutModel:
    scored: DataFrame  # building_id, meter, site_id, month, label, p
    n_train: int
    n_holdout: int


_HOLDOUT: dict[str, HoldoutModel] = {}


def holdout_model(spark: SparkSession, data_dir: str, params: BoostingParams | None = None, cfg: ProjectConfig = DEFAULT_CONFIG) -> HoldoutModel:
    """One model on the training rows before the holdout start, scored on the rest.

    Rows with a negative reading (label < 0) are left out of both sides.
    """
    params = params or session_preset(spark).single
    key = _session_key(spark, _data_key(spark, data_dir), params.as_dict(), cfg)
    if key in _HOLDOUT:
        return _HOLDOUT[key]
    path = sinks.new_run_path(os.path.join(work_dir(spark), "models", "holdout"))
    is_holdout = F.col("timestamp") >= ntz_literal(cfg.holdout_start)
    used = prep.training_table(spark, data_dir, cfg).filter(F.col("label") >= 0)
    used.select(*FEATURES, "label", F.month("timestamp").alias("month"), is_holdout.alias("held")).write.parquet(os.path.join(path, "rows"))
    rows = spark.read.parquet(os.path.join(path, "rows"))
    # One fold, which no training row is in: the building's code is the mean label of its training rows.
    features = fit_fold_features(rows.filter(~F.col("held")).withColumn("fold", F.lit(-1)), 1, path)
    train = features.transform(rows.filter(~F.col("held"))).select(F.lit(-1).alias("fold"), "label", *features.columns())
    model = regressor(params, features.max_bins).fit(train, features, os.path.join(path, "growth"))
    n_train = rows.filter(~F.col("held")).count()
    scores = FoldEnsemble(features, [model.trees], [], path, params.learning_rate).scores(rows.filter("held"), "building_id", "meter", "site_id", "month", "label")
    scored = scores.select("building_id", "meter", "site_id", "month", "label", F.greatest(F.expm1("p0"), F.lit(0.0)).alias("p")).checkpoint(eager=True)
    out = HoldoutModel(scored, n_train, scored.count())
    _HOLDOUT[key] = out
    return out


def _sq_log_error() -> Column:
    return F.pow(F.col("label") - F.log1p("p"), 2)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows used on each side and the holdout RMSLE of the time-split model."""
    hm = holdout_model(spark, data_dir)
    return hm.scored.agg(F.sqrt(F.avg(_sq_log_error())).alias("rmsle")).select(
        F.lit(hm.n_train).cast("long").alias("n_train"), F.lit(hm.n_holdout).cast("long").alias("n_holdout"), "rmsle"
    )


def holdout_error_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSLE of the time-split model per building and meter."""
    hm = holdout_model(spark, data_dir)
    return hm.scored.groupBy("building_id", "meter").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(_sq_log_error())).alias("rmsle")
    )


def holdout_error_by_site_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSLE of the time-split model per site and calendar month.

    Shows the seasons and places where forecasts fail.  The n-weighted mean of
    the squared errors equals the overall holdout RMSLE squared.
    """
    hm = holdout_model(spark, data_dir)
    return hm.scored.groupBy("site_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(_sq_log_error())).alias("rmsle")
    )


# ---------------------------------------------------------------- tuning

DEFAULT_POINT = {
    "num_leaves": 1280.0,
    "feature_fraction": 0.85,
    "bagging_fraction": 0.9,
    "max_depth": 11.0,
    "lambda_l1": 2.0,
    "lambda_l2": 2.0,
    "min_split_gain": 0.001,
    "min_child_weight": 20.0,
    "learning_rate": 0.05,
}


def cv_objective(spark: SparkSession, data_dir: str, point: dict | None = None, budget: int = 1000, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """(round, mean_rmse) of one setting's shuffled 3-fold cross-validation.

    The objective is the minimum of ``mean_rmse``; patience is a fifth of the budget.
    """
    preset = session_preset(spark)
    rounds = preset.budget_rounds(budget)
    params = to_params(point or DEFAULT_POINT, rounds, max(1, rounds // 5), depth_cap=preset.depth_cap)
    curve = fold_table(spark, data_dir, cfg, shuffled=True).growth(params).grow_together(rounds, params.patience)
    return spark.createDataFrame([(r + 1, float(v)) for r, v in enumerate(curve)], "round INT, mean_rmse DOUBLE")


TRIAL_SCHEMA = T.StructType(
    [T.StructField("trial", T.IntegerType())]
    + [
        T.StructField(c, T.IntegerType() if c in ("num_leaves", "max_depth") else T.DoubleType())
        for c in ("num_leaves", "feature_fraction", "bagging_fraction", "max_depth", "lambda_l1", "lambda_l2", "min_split_gain", "min_child_weight", "learning_rate")
    ]
    + [T.StructField("rmse", T.DoubleType()), T.StructField("is_best", T.BooleanType())]
)


def run_search(spark: SparkSession, data_dir: str, budget: int = 1000, settings: SearchSettings | None = None, cfg: ProjectConfig = DEFAULT_CONFIG) -> list[dict]:
    """Starting trials, then guided ones; each trial's score is its cross-validated minimum.

    Every finished trial is written at once, and a search that was stopped goes on after the
    last of them.  The starting points don't depend on the budget, so a search with a longer
    budget continues their curves instead of fitting them again.
    """
    settings = settings or SearchSettings(seed=cfg.search_seed)
    preset = session_preset(spark)
    table = fold_table(spark, data_dir, cfg, shuffled=True)
    rounds = preset.budget_rounds(budget)
    root = os.path.join(table.root, "search", _key(rounds, settings.__dict__, preset.depth_cap))
    trials = [json.loads(entry["info"]) for entry in sinks.read_manifest(spark, root)]
    for t in range(len(trials), settings.init_points + settings.guided_points):
        done = [(trial["point"], trial["rmse"]) for trial in trials]
        point = starting_point(spark, settings, t) if t < settings.init_points else propose(spark, done, settings)
        params = to_params(point, rounds, max(1, rounds // 5), depth_cap=preset.depth_cap)
        trial = {"trial": t, "point": point, "rmse": min(table.growth(params).grow_together(rounds, params.patience))}
        sinks.record_run(spark, root, f"trial {t}", root, trial)
        trials.append(trial)
    best = min(range(len(trials)), key=lambda i: (trials[i]["rmse"], i))
    settled = lambda trial: to_params(trial["point"], rounds, max(1, rounds // 5), depth_cap=preset.depth_cap)
    return [{**trial, "params": settled(trial), "is_best": i == best} for i, trial in enumerate(trials)]


def _trial_row(tr: dict) -> tuple:
    p: BoostingParams = tr["params"]
    return (
        tr["trial"], int(p.num_leaves), p.feature_fraction, p.bagging_fraction, int(p.max_depth),
        p.lambda_l1, p.lambda_l2, p.min_split_gain, float(max(1, round(p.min_child_weight))), p.learning_rate, tr["rmse"], tr["is_best"],
    )


def bayesian_search(spark: SparkSession, data_dir: str, budget: int = 1000) -> DataFrame:
    """Every trial of one guided search: the settings used, its RMSE and the best flag."""
    trials = run_search(spark, data_dir, budget)
    return spark.createDataFrame([_trial_row(t) for t in trials], TRIAL_SCHEMA)


def sweep(spark: SparkSession, data_dir: str, budgets: tuple[int, ...] | None = None, out_path: str | None = None, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Best trial per round budget, written as a 12-column CSV with a header."""
    budgets = budgets or session_preset(spark).budgets
    rows = []
    for b in budgets:
        best = next(t for t in run_search(spark, data_dir, b, cfg=cfg) if t["is_best"])
        p: BoostingParams = best["params"]
        rows.append(
            (int(b), cfg.n_folds, int(p.num_leaves), p.learning_rate, p.bagging_fraction, p.feature_fraction,
             p.lambda_l1, p.lambda_l2, int(p.max_depth), float(max(1, round(p.min_child_weight))), p.min_split_gain, best["rmse"])
        )
    table = spark.createDataFrame(rows, TUNING_RESULTS)
    out_path = out_path or os.path.join(work_dir(spark), "tuning", sinks.run_id())
    sinks.write_csv(table.select(*[f.name for f in TUNING_RESULTS.fields]), out_path, order_by=["iteration"])
    return tables.read_csv(spark, out_path, TUNING_RESULTS)


def hyperparameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each round budget, the settings of the best cross-validated trial."""
    return sweep(spark, data_dir)


def tuned_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the fold ensemble with the best swept settings and score the requests.

    Uses the best trial over all round budgets; rows are (row_id, meter_reading).
    """
    preset = session_preset(spark)
    trials = [(t["rmse"], b, t) for b in preset.budgets for t in run_search(spark, data_dir, b) if t["is_best"]]
    _, budget, best = min(trials, key=lambda found: found[:2])
    rounds = preset.budget_rounds(budget)
    params = replace(best["params"], patience=max(1, rounds // 5))
    preds, _ = forecast(spark, data_dir, params=params)
    return preds
