"""Reports on how buildings use energy: response to weather, and daily load shapes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.config import DEFAULT_CONFIG, ProjectConfig
from wattgrid.functions.calendar import weekday_monday0
from wattgrid.operators.regression import fit_two_slopes
from wattgrid.plans import preparation as prep
from wattgrid.plans.feed import current_clean_readings
from wattgrid.sources import tables

BALANCE_POINT = 18.0  # degrees C at which buildings need neither heating nor cooling
SLOTS = 48  # hours of a working day, then hours of a weekend day


def building_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """One site per building: its smallest site_id."""
    return tables.buildings(spark, data_dir).groupBy("building_id").agg(F.min("site_id").alias("site_id"))


def building_energy_signature(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """How each building meter's daily mean reading responds to cold and to heat.

    Fits base load, heating slope (per degree below 18) and cooling slope (per degree above)
    over the days that have both readings and a filled air temperature.  A slope is NULL when
    no day was cold or warm enough; all are NULL when the days don't determine them.
    """
    use = current_clean_readings(spark, data_dir, cfg).filter("meter_reading is not null")
    daily = use.groupBy("building_id", "meter", F.to_date("timestamp").alias("day")).agg(F.avg("meter_reading").alias("y"))
    weather = prep.filled_weather(spark, data_dir, "train").groupBy("site_id", F.to_date("timestamp").alias("day"))
    weather = weather.agg(F.avg("air_temperature").alias("t")).filter("t is not null")
    rows = daily.join(building_sites(spark, data_dir), "building_id").join(weather, ["site_id", "day"])
    cold, warm = F.greatest(F.lit(0.0), BALANCE_POINT - F.col("t")), F.greatest(F.lit(0.0), F.col("t") - BALANCE_POINT)
    fits = fit_two_slopes(rows.select("building_id", "meter", "y", cold.alias("cold"), warm.alias("warm")), ["building_id", "meter"], "y", "cold", "warm")
    return fits.select(
        "building_id", "meter", F.col("n").alias("n_days"), F.col("intercept").alias("base_load"),
        F.col("slope_first").alias("heating_slope"), F.col("slope_second").alias("cooling_slope"), "r2",
    )


def load_shapes(readings: DataFrame) -> DataFrame:
    """building_id and ``shape``: mean reading per slot of the week over the overall mean.

    Slots without readings count as 1; buildings whose mean is 0 are left out.  Values are
    rounded to 10 decimals, so that equal loads give equal shapes in whatever order they are
    added up.
    """
    slot = F.when(weekday_monday0("timestamp") < 5, 0).otherwise(24) + F.hour("timestamp")
    slots = readings.groupBy("building_id", slot.alias("slot")).agg(F.sum("meter_reading").alias("total"), F.count(F.lit(1)).alias("n"))
    held = slots.groupBy("building_id").agg(  # at most 48 entries
        (F.sum("total") / F.sum("n")).alias("mean"),
        F.map_from_entries(F.collect_list(F.struct("slot", F.col("total") / F.col("n")))).alias("means"),
    )
    value = lambda i: F.round(F.coalesce(F.try_element_at("means", i) / F.col("mean"), F.lit(1.0)), 10)
    return held.filter("mean > 0").select("building_id", F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), value).alias("shape"))


def _distances(centres: list[list[float]]) -> Column:
    """Euclidean distance of ``shape`` to each centre."""
    apart = lambda centre: F.sqrt(F.aggregate(F.zip_with("shape", F.array(*map(F.lit, centre)), lambda x, c: (x - c) * (x - c)), F.lit(0.0), lambda a, b: a + b))
    return F.array(*[apart(centre) for centre in centres])


def cluster_shapes(shapes: DataFrame, k: int, slack: float = 0.99, seed: int = 1) -> DataFrame:
    """Add ``cluster`` and ``distance`` to rows with a ``shape``; there are k clusters.

    Works on the distinct shapes, weighted by how many rows have them, so equal shapes always
    share a cluster.  Spark's k-means gives the first centres.  Shapes then move to their
    nearest centre, and centres to the mean of their shapes, until no other centre is nearer
    to a shape than ``slack`` times its own.  An empty cluster restarts at the shape that lies
    farthest from its centre.  With fewer than k distinct shapes, each is a cluster.
    """
    distinct = shapes.groupBy("shape").agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint(eager=True)
    k = min(k, distinct.count())
    if not k:
        return shapes.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    vectors = distinct.withColumn("features", array_to_vector("shape"))
    centres = [c.tolist() for c in KMeans(k=k, seed=seed, weightCol="weight").fit(vectors).clusterCenters()] if k > 1 else []
    if len(centres) < k:
        centres += [r.shape for r in distinct.orderBy("shape").limit(k - len(centres)).collect()]
    while True:
        near = distinct.withColumn("far", _distances(centres))
        near = near.withColumn("cluster", (F.array_position("far", F.array_min("far")) - 1).cast("int"))
        sums = [F.sum(F.col("weight") * F.col("shape")[i]).alias(f"s{i}") for i in range(SLOTS)]
        farthest = F.max(F.struct(F.array_min("far").alias("distance"), F.col("shape"))).alias("farthest")
        found = {r["cluster"]: r for r in near.groupBy("cluster").agg(F.sum("weight").alias("weight"), farthest, *sums).collect()}  # k rows
        means = {c: [r[f"s{i}"] / r["weight"] for i in range(SLOTS)] for c, r in found.items()}
        lone = sorted((r["farthest"] for r in found.values()), key=lambda far: -far["distance"])
        empty = [c for c in range(k) if c not in found]
        assigned, centres = centres, [means[c] if c in means else lone[empty.index(c) % len(lone)]["shape"] for c in range(k)]
        if not empty:
            own = near.withColumn("now", _distances(centres))
            if own.filter(F.array_min("now") < slack * F.element_at("now", F.col("cluster") + 1)).isEmpty():
                break
    placed = shapes.withColumn("cluster", (F.array_position(_distances(assigned), F.array_min(_distances(assigned))) - 1).cast("int"))
    return placed.withColumn("distance", F.element_at(_distances(centres), F.col("cluster") + 1))


def load_shape_clusters(spark: SparkSession, data_dir: str, k: int = 4, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Buildings grouped by the shape of their electricity use over working days and weekends."""
    readings = prep.clean_readings_table(spark, data_dir, cfg).filter("meter = 0 and building_id is not null and meter_reading >= 0")
    shapes = load_shapes(readings).checkpoint(eager=True)
    return cluster_shapes(shapes, k).select("building_id", "cluster", "distance")
