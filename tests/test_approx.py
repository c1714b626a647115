"""The approximate reports stay inside their promised error bounds."""

import os

import pytest

from tests.helpers import duck
from wattgrid.plans import readings, readings_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_are_readings_within_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    got = {r.meter: r for r in readings.reading_quantiles_approx(spark, data_dir).collect()}
    for meter, row in got.items():
        values = [v for (v,) in con.execute(
            f"WITH {readings_sql.CLEAN_READINGS_CTE} SELECT meter_reading FROM clean "
            f"WHERE meter = {meter} AND meter_reading IS NOT NULL ORDER BY 1"
        ).fetchall()]
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_buildings_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = dict(
        ((s, d), n)
        for s, d, n in duck(data_dir).execute(
            "SELECT b.site_id, CAST(r.timestamp AS DATE), count(DISTINCT r.building_id) FROM meter_readings r "
            "JOIN building_metadata b ON r.building_id = b.building_id GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r.site_id, r.day): r.n_buildings for r in readings.distinct_buildings_per_site_day_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 10:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n
