"""Operator semantics on small rows built by the tests (edge cases included)."""

import datetime as dt
import math

import pytest

from wattgrid.config import ProjectConfig
from wattgrid.functions.calendar import calendar_parts
from wattgrid.models.ensemble import average_fold_scores
from wattgrid.models.metrics import rmsle_expr
from wattgrid.operators.cleaning import clean_readings, exclude_entity, exclude_segment
from wattgrid.operators.encoding import apply_vocabulary, fit_vocabulary
from wattgrid.operators.histogram import histogram
from wattgrid.operators.imputation import carry_forward_groups, forward_fill_by_key, impute_group_mean
from wattgrid.operators.joins import join_dimension
from wattgrid.operators.profiling import column_ranges, narrowing_plan
from wattgrid.operators.quality import classify_readings, hourly_gaps, hourly_runs, latest_per_key
from wattgrid.operators.resample import resample_mean
from wattgrid.operators.timegrid import densify

T = dt.datetime
READ = "building_id BIGINT, meter INT, timestamp TIMESTAMP_NTZ, meter_reading DOUBLE, received_at TIMESTAMP_NTZ"
WEATHER = "site_id INT, timestamp TIMESTAMP_NTZ, v DOUBLE"


def test_segment_cutoff_is_strict(spark):
    cfg = ProjectConfig(segment_cutoff=T(2016, 5, 20))
    rows = [
        (104, 0, T(2016, 5, 19, 23), 1.0, T(2016, 5, 20)),
        (104, 0, T(2016, 5, 20, 0), 1.0, T(2016, 5, 20)),
        (105, 0, T(2016, 5, 19, 23), 1.0, T(2016, 5, 20)),
        (104, 1, T(2016, 5, 19, 23), 1.0, T(2016, 5, 20)),
        (None, 0, T(2016, 5, 19, 23), 1.0, T(2016, 5, 20)),
    ]
    df = spark.createDataFrame(rows, READ)
    out = exclude_segment(df, cfg.segment_max_building, cfg.segment_meter, cfg.segment_cutoff)
    kept = sorted((r.building_id or -1, r.meter, r.timestamp) for r in out.collect())
    assert len(kept) == 4
    assert (104, 0, T(2016, 5, 19, 23)) not in kept


def test_outlier_exclusion_keeps_null_ids(spark):
    df = spark.createDataFrame([(1099, 1, T(2016, 1, 1), 1.0, T(2016, 1, 1)), (7, 1, T(2016, 1, 1), 1.0, T(2016, 1, 1)), (None, 0, T(2016, 1, 1), 1.0, T(2016, 1, 1))], READ)
    assert sorted(r.building_id or -1 for r in exclude_entity(df, "building_id", 1099).collect()) == [-1, 7]
    assert clean_readings(df).count() == 2


def test_grid_densify_counts_and_idempotence(spark):
    rows = [(0, T(2016, 1, 1, 0), 1.0), (0, T(2016, 1, 1, 3), 2.0), (1, T(2016, 1, 1, 1), 3.0), (7, T(2016, 1, 1, 2), 4.0)]
    df = spark.createDataFrame(rows, WEATHER)
    domain = spark.createDataFrame([(0,), (1,), (2,)], "site_id INT")
    dense = densify(df, ("site_id",), key_domain=domain)
    assert dense.count() == 13
    per = {r.site_id: r["count"] for r in dense.groupBy("site_id").count().collect()}
    assert per == {0: 4, 1: 4, 2: 4, 7: 1}
    once = densify(df)
    assert densify(once).count() == once.count()


def test_group_mean_pools_years_and_never_overwrites(spark):
    rows = [(0, T(2017, 3, 1, 0), 10.0), (0, T(2018, 3, 1, 0), 20.0), (0, T(2018, 3, 1, 1), None), (0, T(2018, 3, 2, 1), None)]
    df = spark.createDataFrame(rows, "site_id INT, timestamp TIMESTAMP_NTZ, air_temperature DOUBLE")
    out = {r.timestamp: r.air_temperature for r in impute_group_mean(df, ["air_temperature"]).collect()}
    assert out[T(2018, 3, 1, 1)] == 15.0
    assert out[T(2017, 3, 1, 0)] == 10.0
    assert out[T(2018, 3, 2, 1)] is None


def test_wind_direction_is_an_arithmetic_mean(spark):
    rows = [(0, T(2016, 1, 1, 0), 350.0), (0, T(2016, 1, 1, 1), 10.0), (0, T(2016, 1, 1, 2), None)]
    df = spark.createDataFrame(rows, "site_id INT, timestamp TIMESTAMP_NTZ, wind_direction DOUBLE")
    out = {r.timestamp: r.wind_direction for r in impute_group_mean(df, ["wind_direction"]).collect()}
    assert out[T(2016, 1, 1, 2)] == 180.0


@pytest.mark.parametrize("order, expected", [("table", [None, 8, 8, 4, 4, 6]), ("chronological", [None, 8, None, 4, None, 6])])
def test_carried_group_means_order(spark, order, expected):
    rows = [(0, 1, 1, None), (0, 1, 2, 8.0), (0, 2, 1, None), (0, 2, 2, 4.0), (1, 1, 1, None), (1, 1, 2, 6.0)]
    means = spark.createDataFrame(rows, "site_id INT, day INT, month INT, v DOUBLE")
    out = carry_forward_groups(means, ["v"], "site_id", order)
    got = {(r.site_id, r.day, r.month): r.v for r in out.collect()}
    keys = [(0, 1, 1), (0, 1, 2), (0, 2, 1), (0, 2, 2), (1, 1, 1), (1, 1, 2)]
    assert [got[k] for k in keys] == expected


def test_forward_fill_uses_strictly_earlier_instants(spark):
    rows = [
        (0, T(2016, 1, 1, 0), None),
        (0, T(2016, 1, 1, 1), 5.0),
        (0, T(2016, 1, 1, 1), None),
        (0, T(2016, 1, 1, 2), None),
        (1, T(2016, 1, 1, 3), None),
    ]
    df = spark.createDataFrame(rows, WEATHER)
    out = sorted(((r.site_id, r.timestamp, r.v) for r in forward_fill_by_key(df, ["v"]).collect()), key=lambda r: (r[0], r[1], r[2] is None))
    assert out[0][2] is None
    assert [r[2] for r in out if r[1] == T(2016, 1, 1, 1)] == [5.0, None]
    assert out[3][2] == 5.0
    assert out[4][2] is None


def test_calendar_parts(spark):
    df = spark.createDataFrame([(T(2016, 1, 1, 13),)], "timestamp TIMESTAMP_NTZ")
    r = df.select(*[e.alias(k) for k, e in calendar_parts("timestamp").items()]).first()
    assert (r.hour, r.weekday, r.iso_week, r.ordinal) == (13, 4, 53, 735964)


def test_vocabulary_fitted_once(spark):
    fit = spark.createDataFrame([("Office",), ("Education",), ("Lodging",), (None,)], "primary_use STRING")
    vocab = fit_vocabulary(fit, "primary_use")
    apply = spark.createDataFrame([(1, "Office"), (2, "Lodging"), (3, "Retail"), (4, None)], "k INT, primary_use STRING")
    got = {r.k: r.primary_use for r in apply_vocabulary(apply, vocab).collect()}
    assert got == {1: 2, 2: 1, 3: 3, 4: 3}


def test_narrowing_ladder(spark):
    df = spark.createDataFrame(
        [(-127, 0, -128, 0, None), (126, 127, 0, 32767, None)],
        "a INT, b INT, c INT, d INT, e DOUBLE",
    )
    plan = {r.column_name: r.new_type for r in narrowing_plan(column_ranges(df, "t")).collect()}
    assert plan == {"a": "TINYINT", "b": "SMALLINT", "c": "SMALLINT", "d": "INT", "e": "DOUBLE"}


def test_ensemble_average_means_on_reading_scale_then_clips_once(spark):
    rows = [(1, 0, 0.0), (1, 1, math.log(4)), (1, 2, math.log(7)), (2, 0, -1.0), (2, 1, -1.0), (2, 2, 0.1), (3, 0, None), (3, 1, 1.0), (3, 2, 1.0)]
    scores = spark.createDataFrame(rows, "row_id BIGINT, fold INT, log_prediction DOUBLE")
    got = {r.row_id: r.meter_reading for r in average_fold_scores(scores, 3).collect()}
    assert got[1] == pytest.approx(3.0)
    assert got[2] == 0.0
    assert got[3] is None


def test_rmsle(spark):
    df = spark.createDataFrame([(0.0, -5.0), (math.e - 1, 0.0)], "y DOUBLE, p DOUBLE")
    assert df.agg(rmsle_expr("y", "p")).first()[0] == pytest.approx(math.sqrt(0.5))


def test_resample_keeps_empty_days(spark):
    rows = [(T(2016, 1, 1, 1), 1.0), (T(2016, 1, 1, 5), 3.0), (T(2016, 1, 3, 2), 5.0)]
    df = spark.createDataFrame(rows, "timestamp TIMESTAMP_NTZ, v DOUBLE")
    out = resample_mean(df, ["v"], "day", bucket_col="day", count_col="n").orderBy("day").collect()
    assert [r.v for r in out] == [2.0, None, 5.0]
    assert [r.n for r in out] == [2, 0, 1]


def test_histogram_bins(spark):
    ints = spark.createDataFrame([(float(i),) for i in range(11)], "v DOUBLE")
    counts = [r.n for r in histogram(ints, "v", [], 10).orderBy("bin").collect()]
    assert counts == [1] * 9 + [2]
    const = spark.createDataFrame([(5.0,), (5.0,)], "v DOUBLE")
    rows = histogram(const, "v", [], 10).orderBy("bin").collect()
    assert rows[0].bin_start == 4.5 and rows[-1].bin_end == pytest.approx(5.5)
    assert [r.n for r in rows] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]


def test_left_join_keeps_unmatched_and_fans_out(spark):
    facts = spark.createDataFrame([(1, 1.0), (2, 2.0), (None, 3.0)], "building_id BIGINT, v DOUBLE")
    dim = spark.createDataFrame([(2, "a"), (2, "b"), (None, "n")], "building_id BIGINT, use STRING")
    out = join_dimension(facts, dim, "building_id").collect()
    assert len(out) == 4
    assert sorted((r.building_id or -1, r.use or "") for r in out) == [(-1, ""), (1, ""), (2, "a"), (2, "b")]


def test_latest_per_key_is_order_independent(spark):
    rows = [
        (1, 0, T(2016, 1, 1), 1.0, T(2016, 1, 2)),
        (1, 0, T(2016, 1, 1), None, T(2016, 1, 3)),
        (1, 0, T(2016, 1, 1), 7.0, T(2016, 1, 3)),
        (1, 0, T(2016, 1, 2), None, T(2016, 1, 3)),
        (1, 0, T(2016, 1, 2), 2.0, T(2016, 1, 1)),
    ]
    df = spark.createDataFrame(rows, READ)
    keys, order = ["building_id", "meter", "timestamp"], ["received_at", "meter_reading"]
    once = {(r.timestamp): r.meter_reading for r in latest_per_key(df, keys, order).collect()}
    assert once == {T(2016, 1, 1): 7.0, T(2016, 1, 2): None}
    first = latest_per_key(spark.createDataFrame(rows[:2], READ), keys, order)
    merged = latest_per_key(first.unionByName(spark.createDataFrame(rows[2:], READ)), keys, order)
    assert {(r.timestamp): r.meter_reading for r in merged.collect()} == once


def test_runs_and_gaps(spark):
    hours = [T(2016, 1, 1, h) for h in (0, 1, 2, 5, 6, 9)]
    df = spark.createDataFrame([(1, 0, h) for h in hours], "building_id BIGINT, meter INT, timestamp TIMESTAMP_NTZ")
    runs = sorted((r.run_start, r.n_hours) for r in hourly_runs(df, ["building_id", "meter"]).collect())
    assert runs == [(T(2016, 1, 1, 0), 3), (T(2016, 1, 1, 5), 2), (T(2016, 1, 1, 9), 1)]
    gaps = sorted((r.gap_start, r.gap_end, r.n_hours) for r in hourly_gaps(df, ["building_id", "meter"]).collect())
    assert gaps == [(T(2016, 1, 1, 3), T(2016, 1, 1, 4), 2), (T(2016, 1, 1, 7), T(2016, 1, 1, 8), 2)]


def test_quarantine_reasons_in_rule_order(spark):
    rows = [
        (None, 0, T(2016, 1, 1), 1.0, T(2016, 1, 1)),
        (9, 0, T(2016, 1, 1), 1.0, T(2016, 1, 1)),
        (1, 7, T(2016, 1, 1), None, T(2016, 1, 1)),
        (1, 0, T(2016, 1, 1), None, T(2016, 1, 1)),
        (1, 0, T(2016, 1, 1), -1.0, T(2016, 1, 1)),
        (1, 0, T(2016, 1, 1, 0, 30), 1.0, T(2016, 1, 1)),
        (1, 0, T(2017, 1, 1), 1.0, T(2017, 1, 1)),
        (1, 0, T(2016, 1, 1), 1.0, T(2016, 1, 1)),
    ]
    df = spark.createDataFrame(rows, READ)
    buildings = spark.createDataFrame([(0, 1)], "site_id INT, building_id BIGINT")
    reasons = [r.reason for r in classify_readings(df, buildings).collect()]
    assert sorted(reasons, key=str) == sorted(
        ["null_building", "unknown_building", "bad_meter", "null_reading", "negative_reading", "off_hour", "out_of_range", None], key=str
    )
