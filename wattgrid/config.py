"""Project constants in one place.

The values describe the building-energy forecasting problem: one logger that is not
comparable with the others, a period of broken electricity meters, the holdout
instant and the weather measures.  Operators take these as arguments, so other
data sets can pass their own.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# The seven hourly weather measures, in table order.
WEATHER_MEASURES = (
    "air_temperature",
    "cloud_coverage",
    "dew_temperature",
    "precip_depth_1_hr",
    "sea_level_pressure",
    "wind_direction",
    "wind_speed",
)

# Measures filled with the plain same-date group mean.
MEAN_FILLED_MEASURES = ("air_temperature", "dew_temperature", "wind_direction", "wind_speed")

# Measures whose group means are carried forward into empty groups first.
CARRIED_MEAN_MEASURES = ("cloud_coverage", "sea_level_pressure", "precip_depth_1_hr")

# The eleven model features, in vector order, and the five treated as categories.
FEATURES = (
    "building_id",
    "meter",
    "site_id",
    "primary_use",
    "square_feet",
    "air_temperature",
    "cloud_coverage",
    "dew_temperature",
    "precip_depth_1_hr",
    "hour",
    "weekday",
)
CATEGORICAL_FEATURES = ("building_id", "site_id", "meter", "primary_use", "weekday")


@dataclass(frozen=True)
class ProjectConfig:
    """Thresholds of the building-energy data set."""

    outlier_building: int = 1099
    segment_max_building: int = 104
    segment_meter: int = 0
    segment_cutoff: _dt.datetime = _dt.datetime(2016, 5, 20)
    holdout_start: _dt.datetime = _dt.datetime(2016, 10, 1)
    valid_meters: tuple[int, ...] = (0, 1, 2, 3)
    ingest_year: int = 2016
    late_after_hours: int = 48
    on_time_hours: int = 2
    n_folds: int = 3
    contiguous_order: tuple[str, ...] = ("timestamp", "building_id", "meter", "label")
    shuffle_seed: int = 2010
    search_seed: int = 2021
    weather_measures: tuple[str, ...] = field(default=WEATHER_MEASURES)


DEFAULT_CONFIG = ProjectConfig()
