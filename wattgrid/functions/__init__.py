"""Column expressions built from Spark's own functions (no Python UDFs)."""

from wattgrid.functions.calendar import (
    calendar_parts,
    date_ordinal,
    day_start,
    hour_of_day,
    hour_start,
    is_whole_hour,
    iso_week,
    weekday_monday0,
)
from wattgrid.functions.numeric import clip_lower, expm1_col, safe_log1p

__all__ = [
    "calendar_parts",
    "date_ordinal",
    "day_start",
    "hour_of_day",
    "hour_start",
    "is_whole_hour",
    "iso_week",
    "weekday_monday0",
    "clip_lower",
    "expm1_col",
    "safe_log1p",
]
