"""One clean row per building."""

from wattgrid.plans.profiles import one_row_per_building

SCHEMA = "building_id long, site_id int, primary_use string, square_feet int, year_built int, floor_count int"


def test_one_row_and_one_spelling(spark):
    rows = [
        (1, 0, "Caf\u00e9  Bar", 100, None, 2),
        (1, 0, " Cafe\u0301 Bar ", 100, None, 2),  # the same text with a combining accent
        (2, 0, "CAF\u00c9 BAR", 50, 1990, None),
        (2, 0, "Office", 50, 1990, None),
        (2, 1, "Office", 40, 1980, 1),
        (3, 0, "office", 10, None, None),
        (4, 0, "  ", 10, 1970, None),
        (4, 0, None, 10, None, 3),
    ]
    buildings = spark.createDataFrame(rows, SCHEMA)
    found = {r.building_id: tuple(r)[1:] for r in one_row_per_building(buildings).collect()}
    assert found == {
        1: (0, "Caf\u00e9 Bar", 100, None, 2, 2, False),
        2: (0, "Caf\u00e9 Bar", 50, 1990, None, 3, True),
        3: (0, "Office", 10, None, None, 1, False),
        4: (0, None, 10, 1970, None, 2, True),
    }
    assert one_row_per_building(buildings.filter("building_id < 0")).count() == 0
