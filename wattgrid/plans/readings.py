"""Jobs over the meter readings: cleaning, splits, enrichment and reports.

Each job reads the tables under ``data_dir`` and returns a DataFrame with the
columns its docstring names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.config import DEFAULT_CONFIG, ProjectConfig
from wattgrid.functions.calendar import calendar_parts
from wattgrid.operators.cleaning import exclude_entity, flag_holdout, label_segment_side
from wattgrid.operators.common import ntz_literal
from wattgrid.operators.histogram import histogram
from wattgrid.operators.resample import resample_mean
from wattgrid.plans import preparation as prep
from wattgrid.sources import tables


def exclude_outlier_building(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """All readings except the outlier building's; unknown buildings stay."""
    return exclude_entity(tables.readings(spark, data_dir), "building_id", cfg.outlier_building)


def exclude_bad_segment(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """The clean readings: no outlier building, no early broken electricity data."""
    return prep.clean_readings_table(spark, data_dir, cfg)


def segment_before_after(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Electricity readings of the segment's buildings, labelled by side of the cutoff."""
    seg = label_segment_side(tables.readings(spark, data_dir), cfg)
    return seg.select("building_id", "timestamp", "meter_reading", "side")


def holdout_split(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean readings with ``is_holdout`` = timestamp at or after the holdout start."""
    clean = prep.clean_readings_table(spark, data_dir, cfg)
    return flag_holdout(clean, cfg.holdout_start).select("building_id", "meter", "timestamp", "meter_reading", "is_holdout")


def readings_with_buildings(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean readings left-joined to building attributes (fan-out kept)."""
    return prep.readings_with_buildings_table(spark, data_dir, cfg)


def readings_with_weather(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean readings with building attributes and filled weather of the exact hour."""
    return prep.readings_with_weather_table(spark, data_dir, cfg)


def daily_use_by_primary_use(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean clean reading per (building use, calendar day).

    Uses are exact strings; NULL (also for unknown buildings) is its own group.
    """
    clean = prep.clean_readings_table(spark, data_dir, cfg).select("building_id", "timestamp", "meter_reading")
    uses = tables.buildings(spark, data_dir).select("building_id", "primary_use")
    joined = clean.join(uses, "building_id", "left")
    return joined.groupBy("primary_use", F.to_date("timestamp").alias("day")).agg(
        F.avg("meter_reading").alias("mean_reading"), F.count("meter_reading").alias("n_readings")
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every distinct reading timestamp."""
    ts = tables.readings(spark, data_dir).select("timestamp").distinct()
    parts = calendar_parts("timestamp")
    return ts.select("timestamp", *[e.cast("int").alias(name) for name, e in parts.items()])


def daily_mean_reading(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean clean reading per calendar day, every day of the span present."""
    clean = prep.clean_readings_table(spark, data_dir, cfg)
    return resample_mean(clean, {"mean_reading": F.col("meter_reading")}, "day", bucket_col="day", count_col="n")


def hourly_mean_reading(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean clean reading per hour, every hour of the span present."""
    clean = prep.clean_readings_table(spark, data_dir, cfg)
    return resample_mean(clean, {"mean_reading": F.col("meter_reading")}, "hour", bucket_col="hour_start", count_col="n")


def reading_histogram_by_meter(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ten equal-width bins of clean readings per meter type."""
    clean = prep.clean_readings_table(spark, data_dir, cfg).select("meter", "meter_reading")
    return histogram(clean, "meter_reading", ["meter"], 10)


def segment_histograms(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ten-bin histograms of the segment's readings before and after the cutoff."""
    seg = label_segment_side(tables.readings(spark, data_dir), cfg).select("side", "meter_reading")
    return histogram(seg, "meter_reading", ["side"], 10)


def outlier_impact_daily(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily mean of all raw readings, of the outlier building alone, and of the rest."""
    raw = tables.readings(spark, data_dir).select("building_id", "timestamp", "meter_reading")
    is_outlier = F.col("building_id") == cfg.outlier_building
    value = F.col("meter_reading")
    means = {
        "mean_all": value,
        "mean_outlier": F.when(is_outlier, value),
        "mean_rest": F.when(F.col("building_id").isNull() | ~is_outlier, value),
    }
    return resample_mean(raw, means, "day", bucket_col="day", count_col=None)


def top_buildings_by_mean_reading(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per meter type, the ``k`` buildings with the highest mean raw reading.

    The window ranks the per-building aggregate (one row per building and meter),
    not raw rows.
    """
    raw = tables.readings(spark, data_dir).filter(F.col("building_id").isNotNull() & F.col("meter_reading").isNotNull())
    per = raw.groupBy("meter", "building_id").agg(F.avg("meter_reading").alias("mean_reading"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("meter").orderBy(F.col("mean_reading").desc(), F.col("building_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("meter", "rank", "building_id", "mean_reading", "n")


def zero_share_by_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of zero electricity readings per site and day (raw readings)."""
    raw = tables.readings(spark, data_dir).filter((F.col("meter") == 0) & F.col("meter_reading").isNotNull())
    sites = tables.buildings(spark, data_dir).select("building_id", "site_id")
    joined = raw.select("building_id", "timestamp", "meter_reading").join(sites, "building_id", "left")
    out = joined.groupBy("site_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("meter_reading") == 0, F.lit(1))).alias("n_zero")
    )
    return out.withColumn("zero_share", F.col("n_zero") / F.col("n"))


def reading_quantiles_approx(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of clean readings per meter.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy) and returns an actual value of the column.
    """
    clean = prep.clean_readings_table(spark, data_dir, cfg).filter(F.col("meter_reading").isNotNull())
    q = F.percentile_approx("meter_reading", [0.5, 0.9, 0.99], accuracy)
    out = clean.groupBy("meter").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select("meter", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))


def distinct_buildings_per_site_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reporting buildings per site and day.

    Counted exactly: readings shrink to one row per building and day before the shuffle, and a
    sketch could not promise right counts for small sites.
    """
    raw = tables.readings(spark, data_dir).filter(F.col("building_id").isNotNull()).select("building_id", "timestamp")
    sites = tables.buildings(spark, data_dir).select("building_id", "site_id")
    joined = raw.join(sites, "building_id", "inner")
    return joined.groupBy("site_id", F.to_date("timestamp").alias("day")).agg(
        F.count_distinct("building_id").alias("n_buildings")
    )


def constant_baseline_rmsle(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Holdout RMSLE of predicting the mean training log reading everywhere."""
    clean = prep.clean_readings_table(spark, data_dir, cfg).filter(F.col("meter_reading") >= 0)
    is_train = F.col("timestamp") < ntz_literal(cfg.holdout_start)
    y = F.log1p("meter_reading")
    stats = clean.agg(
        F.count(F.when(is_train, F.lit(1))).alias("n_train"),
        F.count(F.when(~is_train, F.lit(1))).alias("n_holdout"),
        F.avg(F.when(is_train, y)).alias("mean_log_label"),
    ).first()
    mean_log = stats["mean_log_label"]
    p = F.expm1(F.lit(mean_log).cast("double"))
    err = clean.agg(F.sqrt(F.avg(F.when(~is_train, F.pow(y - F.log1p(p), 2)))).alias("rmsle"))
    return err.select(
        F.lit(stats["n_train"]).cast("long").alias("n_train"),
        F.lit(stats["n_holdout"]).cast("long").alias("n_holdout"),
        F.lit(mean_log).cast("double").alias("mean_log_label"),
        "rmsle",
    )


def site_daily_load_vs_temperature(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per site and day, mean clean electricity reading beside mean filled air temperature."""
    rb = prep.readings_with_buildings_table(spark, data_dir, cfg)
    load = (
        rb.filter((F.col("meter") == 0) & F.col("site_id").isNotNull() & F.col("meter_reading").isNotNull())
        .groupBy("site_id", F.to_date("timestamp").alias("day"))
        .agg(F.avg("meter_reading").alias("mean_reading"), F.count(F.lit(1)).alias("n_readings"))
    )
    temp = prep.filled_weather(spark, data_dir, "train").groupBy("site_id", F.to_date("timestamp").alias("day")).agg(
        F.avg("air_temperature").alias("mean_air_temperature")
    )
    out = load.join(temp, ["site_id", "day"], "full")
    return out.select(
        "site_id", "day", "mean_reading", F.coalesce(F.col("n_readings"), F.lit(0)).cast("long").alias("n_readings"), "mean_air_temperature"
    )


def site_hourly_load_profile(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily load shape per site: mean clean electricity reading per hour of day,
    beside the mean filled air temperature of that site and hour of day."""
    rb = prep.readings_with_buildings_table(spark, data_dir, cfg)
    load = (
        rb.filter((F.col("meter") == 0) & F.col("site_id").isNotNull() & F.col("meter_reading").isNotNull())
        .groupBy("site_id", F.hour("timestamp").alias("hour"))
        .agg(F.avg("meter_reading").alias("mean_reading"), F.count(F.lit(1)).alias("n_readings"))
    )
    temp = prep.filled_weather(spark, data_dir, "train").groupBy("site_id", F.hour("timestamp").alias("hour")).agg(
        F.avg("air_temperature").alias("mean_air_temperature")
    )
    out = load.join(temp, ["site_id", "hour"], "full")
    return out.select(
        "site_id", "hour", "mean_reading", F.coalesce(F.col("n_readings"), F.lit(0)).cast("long").alias("n_readings"), "mean_air_temperature"
    )


def meter_mix_by_site_month(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Energy mix per site and calendar month.

    Each meter type's summed clean reading and its share of the site's total
    over all meter types in that month (NULL when that total is 0), to see how
    the mix moves with the seasons.  The window runs over the aggregate (sites x
    months x meter types), never over readings.
    """
    rb = prep.readings_with_buildings_table(spark, data_dir, cfg)
    totals = (
        rb.filter(F.col("site_id").isNotNull() & F.col("meter_reading").isNotNull())
        .groupBy("site_id", F.month("timestamp").alias("month"), "meter")
        .agg(F.sum("meter_reading").alias("total"), F.count(F.lit(1)).alias("n_readings"))
    )
    site_total = F.sum("total").over(Window.partitionBy("site_id", "month"))
    return totals.select(
        "site_id", "month", "meter", "total", "n_readings",
        F.when(site_total != 0, F.col("total") / site_total).alias("share"),
    )
