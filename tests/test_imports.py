"""The profile of loaded tables, on rows made up for the test."""

import datetime as dt

from wattgrid.sources import imports


def test_profile_groups_each_column_on_its_own(spark):
    noon = dt.datetime(2016, 5, 1, 12)
    rows = [(1, "a", noon), (1, "", None), (None, "a", noon + dt.timedelta(hours=1)), (1, "a", noon)]
    table = spark.createDataFrame(rows, "n long, t string, at timestamp_ntz")
    found = imports.profile_tables({"some": table, "none": table.limit(0)})
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        ("none", "at", 0, 0, 0, None, None), ("none", "n", 0, 0, 0, None, None), ("none", "t", 0, 0, 0, None, None),
        ("some", "at", 4, 1, 2, noon, noon + dt.timedelta(hours=1)), ("some", "n", 4, 1, 1, None, None), ("some", "t", 4, 0, 2, None, None),
    ]
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()  # no row is repeated for each column
