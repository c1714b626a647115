"""Plan shape: no Python UDFs in the data path, filters and columns pruned at the scan."""

import pytest

from wattgrid.plans import feed, readings, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        readings.daily_use_by_primary_use,
        readings.readings_with_weather,
        weather.fill_weather_train,
        weather.forward_fill_site_weather,
        feed.building_daily_consumption,
        feed.zero_reading_runs,
    ],
)
def test_no_python_udf(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_clean_readings_filters_reach_the_scan(spark, sf_dir):
    plan = _plan(readings.exclude_bad_segment(spark, sf_dir))
    assert "PushedFilters" in plan and "building_id" in plan.split("PushedFilters")[1].split("]")[0]


def test_report_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(readings.daily_use_by_primary_use(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "meter_readings" in line and "ReadSchema" in line]
    assert scan and "received_at" not in scan[0].split("ReadSchema")[1]
