"""Weather response against a direct solve, and the laws of load-shape clusters."""

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from wattgrid.operators.regression import fit_two_slopes
from wattgrid.plans import energy


def _solve(days):
    """Coefficients and r2 of (y, cold, warm) rows by an orthogonal solve."""
    y, cold, warm = map(np.array, zip(*days))
    used = [name for name, x in (("cold", cold), ("warm", warm)) if x.any()]
    matrix = np.column_stack([np.ones(len(y)), *[{"cold": cold, "warm": warm}[name] for name in used]])
    if np.linalg.matrix_rank(matrix) < matrix.shape[1]:
        return None, None, None, None
    found = dict(zip(["base", *used], np.linalg.lstsq(matrix, y, rcond=None)[0]))
    rest = y - matrix @ list(found.values())
    r2 = 1 - (rest**2).sum() / ((y - y.mean()) ** 2).sum() if y.min() < y.max() else None
    return found["base"], found.get("cold"), found.get("warm"), r2


def _same(a, b):
    return a is None and b is None or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-8)


def test_slopes_equal_a_direct_solve(spark):
    rng = np.random.default_rng(6)
    groups = {"mixed": [(50 + 2 * c + 3 * w + rng.normal(), c, w) for c, w in [(t, 0.0) for t in range(9)] + [(0.0, t / 2) for t in range(9)]]}
    groups["cold"] = [(5.0 + t + rng.normal(), float(t), 0.0) for t in range(1, 8)]
    groups["warm"] = [(1e6 + t + rng.normal(), 0.0, float(t)) for t in range(1, 8)]
    groups["mild"] = [(4.0, 0.0, 0.0), (6.0, 0.0, 0.0)]
    groups["one"] = [(4.0, 0.0, 0.0)]
    groups["one cold"] = [(4.0, 0.1, 0.0)]
    groups["same cold"] = [(4.0, 0.1, 0.0)] * 3 + [(5.0, 0.1, 0.0)]
    groups["two days"] = [(4.0, 3.0, 0.0), (5.0, 0.0, 2.0)]
    groups["three days"] = [(4.0, 3.0, 0.0), (5.0, 0.0, 2.0), (7.0, 1.0, 0.0)]
    groups["flat"] = [(0.3, float(t), 0.0) for t in range(1, 8)]
    rows = spark.createDataFrame([(k, *map(float, r)) for k, days in groups.items() for r in days], "k string, y double, cold double, warm double")
    found = {r.k: r for r in fit_two_slopes(rows, ["k"], "y", "cold", "warm").collect()}
    assert set(found) == set(groups)
    for k, days in groups.items():
        r = found[k]
        assert r.n == len(days)
        for got, expected in zip((r.intercept, r.slope_first, r.slope_second, r.r2), _solve(days)):
            assert _same(got, expected), (k, r, _solve(days))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_signature_equals_a_direct_solve(spark, data_root, folder):
    import duckdb

    con = duckdb.connect()
    for name in ("meter_readings", "building_metadata"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{folder}/{name}.parquet')")
    from wattgrid.plans import feed, readings

    data_dir = os.path.join(data_root, folder)
    warmth = {(r.site_id, r.day): r.mean_air_temperature for r in readings.site_daily_load_vs_temperature(spark, data_dir).collect()}
    sites = dict(con.execute("SELECT building_id, min(site_id) FROM building_metadata GROUP BY 1").fetchall())
    current = defaultdict(list)
    for r in feed.readings_latest_upsert(spark, data_dir).filter("meter_reading is not null").select("building_id", "meter", "timestamp", "meter_reading").toLocalIterator():
        early = r.building_id <= 104 and r.meter == 0 and r.timestamp < dt.datetime(2016, 5, 20)
        if r.building_id != 1099 and not early:
            current[r.building_id, r.meter, r.timestamp.date()].append(r.meter_reading)
    days = defaultdict(list)
    for (building, meter, day), values in current.items():
        t = warmth.get((sites.get(building), day))
        if t is not None:
            days[building, meter].append((sum(values) / len(values), max(0.0, 18 - t), max(0.0, t - 18)))
    found = {(r.building_id, r.meter): r for r in energy.building_energy_signature(spark, data_dir).collect()}
    assert set(found) == set(days)
    for key, rows in days.items():
        r = found[key]
        assert r.n_days == len(rows)
        assert all(_same(a, b) for a, b in zip((r.base_load, r.heating_slope, r.cooling_slope, r.r2), _solve(rows))), (r, _solve(rows))


def _check_clusters(rows, k):
    shapes = {r.building_id: np.array(r.shape) for r in rows}
    distinct = {tuple(s) for s in shapes.values()}
    members = defaultdict(list)
    for r in rows:
        members[r.cluster].append(shapes[r.building_id])
    assert set(members) == set(range(min(k, len(distinct))))
    centres = {c: np.mean(m, axis=0) for c, m in members.items()}
    for r in rows:
        far = {c: np.linalg.norm(shapes[r.building_id] - centre) for c, centre in centres.items()}
        assert math.isclose(r.distance, far[r.cluster], abs_tol=1e-8)
        assert min(far.values()) >= 0.99 * far[r.cluster] - 1e-9
    assert len({(tuple(shapes[r.building_id]), r.cluster) for r in rows}) == len(distinct)


@pytest.mark.parametrize("k", [1, 4, 7])
def test_clusters_keep_their_laws(spark, k):
    rng = np.random.default_rng(k)
    kinds = rng.uniform(0.2, 2, (5, 48))
    made = [(kinds[i % 5] + rng.normal(0, 0.3, 48)).tolist() for i in range(60)]
    made += [made[0]] * 20 + [kinds[1].tolist()] * 3
    shapes = spark.createDataFrame(list(enumerate(made)), "building_id long, shape array<double>")
    _check_clusters(energy.cluster_shapes(shapes, k).collect(), k)
    few = shapes.filter("building_id in (0, 60, 61, 1)")
    _check_clusters(energy.cluster_shapes(few, k).collect(), k)
    assert energy.cluster_shapes(shapes.filter("false"), k).count() == 0


def test_load_shapes(spark, data_root):
    rows = energy.load_shape_clusters(spark, os.path.join(data_root, "odd")).collect()
    assert len({r.building_id for r in rows}) == len(rows) > 4 and {r.cluster for r in rows} == {0, 1, 2, 3}
    monday, saturday = dt.datetime(2016, 6, 6, 3, 30), dt.datetime(2016, 6, 4, 23)
    made = spark.createDataFrame([(1, monday, 2.0), (1, monday, 4.0), (1, saturday, 6.0), (2, monday, 0.0)], "building_id long, timestamp timestamp_ntz, meter_reading double")
    (shape,) = energy.load_shapes(made).collect()
    assert shape.building_id == 1
    assert shape.shape == [0.75 if i == 3 else 1.5 if i == 47 else 1.0 for i in range(48)]
