"""Laws of the model jobs on the regular tables (compact preset)."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, duck
from wattgrid.models import tuning, tuning_sql
from wattgrid.plans import modeling, readings
from wattgrid.sources import tables


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_fold_ensemble_counts_and_rounds(spark, small):
    fits = modeling.kfold_ensemble_fit(spark, small).orderBy("fold").collect()
    assert [r.fold for r in fits] == [0, 1, 2]
    total = {r.n_train + r.n_valid for r in fits}
    assert len(total) == 1
    assert sum(r.n_valid for r in fits) == total.pop()
    assert all(1 <= r.best_round and r.best_valid_rmse > 0 for r in fits)
    curves = modeling.fold_training_curves(spark, small)
    for f in fits:
        rows = curves.filter(F.col("fold") == f.fold).orderBy("round").collect()
        best = min(rows, key=lambda r: (r.valid_rmse, r.round))
        assert best.round == f.best_round
        assert all(b.train_rmse <= a.train_rmse + 1e-9 for a, b in zip(rows, rows[1:]))


def test_scores_and_submission_cover_every_request(spark, small):
    scores = modeling.score_requests(spark, small)
    n_req = tables.requests(spark, small).count()
    assert scores.count() == 3 * n_req
    assert scores.groupBy("row_id", "fold").count().filter("count > 1").count() == 0
    sub = modeling.forecast_submission(spark, small)
    assert sub.count() == n_req
    assert sub.filter(F.col("meter_reading") < 0).count() == 0
    assert sub.select("row_id").distinct().count() == n_req


def test_importance_shares(spark, small):
    imp = modeling.feature_importance(spark, small)
    assert imp.count() == 33
    for r in imp.groupBy("fold").agg(F.sum("gain").alias("g"), F.min("rank").alias("lo"), F.max("rank").alias("hi")).collect():
        assert r.g == pytest.approx(1.0) and (r.lo, r.hi) == (1, 11)


def test_holdout_model_beats_constant_and_decomposes(spark, small):
    ev = modeling.holdout_evaluation(spark, small).first()
    base = readings.constant_baseline_rmsle(spark, small).first()
    assert ev.rmsle < base.rmsle
    per = modeling.holdout_error_by_building(spark, small).collect()
    assert sum(r.n for r in per) == ev.n_holdout
    mse = sum(r.n * r.rmsle**2 for r in per) / ev.n_holdout
    assert math.isclose(mse, ev.rmsle**2, rel_tol=1e-6)
    seasons = modeling.holdout_error_by_site_month(spark, small).collect()
    assert len({(r.site_id, r.month) for r in seasons}) == len(seasons)
    assert all(r.month >= 10 for r in seasons)
    assert sum(r.n for r in seasons) == ev.n_holdout
    mse = sum(r.n * r.rmsle**2 for r in seasons) / ev.n_holdout
    assert math.isclose(mse, ev.rmsle**2, rel_tol=1e-6)


def test_candidates_equal_sql(spark, data_root):
    con = duck(os.path.join(data_root, "odd"))
    values = {"seed": 7, "trial": 3, "many": 50}
    sql = tuning_sql.SEARCH_CANDIDATES
    for name, value in values.items():
        sql = sql.replace(f"${name}", str(value))
    drawn = tuning.search_candidates(spark, 7, 3, 50)
    assert_same(drawn, con, sql, rel=1e-12)
    for name, (low, high) in tuning.SEARCH_SPACE.items():
        found = [r[name] for r in drawn.collect()]
        assert low <= min(found) < max(found) <= high


def test_search_resumes_after_a_stop(spark, data_root, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.001")
    settings = tuning.SearchSettings(init_points=2, guided_points=2, n_candidates=64, seed=6)
    propose = modeling.propose
    monkeypatch.setattr(modeling, "propose", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        modeling.run_search(spark, data_dir, 300, settings)
    monkeypatch.setattr(modeling, "propose", propose)
    resumed = modeling.run_search(spark, data_dir, 300, settings)
    drawn = [tuning.starting_point(spark, settings, t) for t in range(2)]
    assert [t["point"] for t in resumed[:2]] == drawn
    assert resumed[2]["point"] == propose(spark, [(t["point"], t["rmse"]) for t in resumed[:2]], settings)


def test_sweep_writes_the_best_trial_of_each_budget(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = modeling.sweep(spark, data_dir, budgets=(200, 300)).orderBy("iteration").collect()
    assert [r.iteration for r in rows] == [200, 300] and all(r.rmse > 0 and r.fold == 3 for r in rows)
    best = next(t for t in modeling.run_search(spark, data_dir, 200) if t["is_best"])
    assert rows[0].rmse == best["rmse"] and rows[0].num_leaves == best["params"].num_leaves
    curve = modeling.cv_objective(spark, data_dir, best["point"], 200)
    assert curve.agg(F.min("mean_rmse")).first()[0] == pytest.approx(best["rmse"], rel=1e-9)
