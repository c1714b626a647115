"""wattgrid: keyed time-series preparation and tree-ensemble forecasting on Spark.

The library turns raw hourly meter feeds, building metadata and site weather into
clean, gap-filled, feature-rich tables and fits, tunes and scores gradient-boosted
tree ensembles with Spark ML.  Every function takes and returns DataFrames; column
names and thresholds are arguments with the project defaults in ``wattgrid.config``.
"""

from wattgrid.config import ProjectConfig, DEFAULT_CONFIG

__all__ = ["ProjectConfig", "DEFAULT_CONFIG"]
