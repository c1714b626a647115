"""Jobs over the raw reading feed: ingest with quarantine, upsert, runs and gaps.

Ingest and upsert write tables.  They never delete: each run writes a new folder
and appends a manifest entry; a rerun over input already recorded writes nothing
and returns the recorded table.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.config import DEFAULT_CONFIG, ProjectConfig
from wattgrid.functions.calendar import hour_start, is_whole_hour
from wattgrid.functions.text import plain_name
from wattgrid.operators.cleaning import clean_readings
from wattgrid.operators.quality import classify_readings, hourly_gaps, hourly_runs, latest_per_key
from wattgrid.session import work_dir
from wattgrid.sources import sinks, tables
from wattgrid.sources.schemas import METER_READINGS

READING_KEY = ["building_id", "meter", "timestamp"]
READING_COLUMNS = [f.name for f in METER_READINGS.fields]
# Part of every stored-table folder name: tables of another layout are never merged into.
TABLE_LAYOUT = "1"


@dataclass
class IngestResult:
    valid: DataFrame
    quarantine: DataFrame
    counts: dict
    path: str
    written: bool


def ingest_readings(
    spark: SparkSession, data_dir: str, target: str, cfg: ProjectConfig = DEFAULT_CONFIG
) -> IngestResult:
    """Validate the feed, write valid rows partitioned by day and failures with reasons.

    Counts (read, valid, quarantined, repeats dropped) are gathered by observing
    the writes, so they cost no extra pass.
    """
    feed = tables.readings(spark, data_dir)
    fingerprint = sinks.input_fingerprint(feed, tables.buildings(spark, data_dir))
    done = sinks.find_run(spark, target, fingerprint)
    if done is not None:
        return _ingest_result(spark, done, written=False)
    classified = classify_readings(feed, tables.buildings(spark, data_dir), cfg)
    path = sinks.new_run_path(target)
    q_obs = Observation("quarantine")
    quarantine = classified.filter(F.col("reason").isNotNull()).observe(
        q_obs, F.count(F.lit(1)).alias("rows_read_invalid")
    )
    quarantine.write.mode("errorifexists").parquet(os.path.join(path, "quarantine"))
    v_obs = Observation("valid")
    valid_rows = classified.filter(F.col("reason").isNull()).drop("reason").observe(
        v_obs, F.count(F.lit(1)).alias("valid_rows")
    )
    valid = valid_rows.dropDuplicates().withColumn("day", F.to_date("timestamp"))
    valid = sinks.by_day_ranges(valid, [*READING_KEY, "received_at", "meter_reading"])
    d_obs = Observation("deduplicated")
    valid = valid.observe(d_obs, F.count(F.lit(1)).alias("written"))
    sinks.write_by_day(valid, os.path.join(path, "valid"))
    n_invalid = q_obs.get["rows_read_invalid"]
    n_valid = v_obs.get["valid_rows"]
    n_written = d_obs.get["written"]
    counts = {
        "read": n_invalid + n_valid,
        "valid": n_valid,
        "quarantined": n_invalid,
        "repeats_dropped": n_valid - n_written,
        "written": n_written,
    }
    entry = {"path": path, "info": json.dumps(counts)}
    sinks.record_run(spark, target, fingerprint, path, counts)
    return _ingest_result(spark, entry, written=True)


def _ingest_result(spark: SparkSession, entry: dict, written: bool) -> IngestResult:
    path = entry["path"]
    valid = spark.read.parquet(os.path.join(path, "valid")).select(*READING_COLUMNS, "day")
    quarantine = spark.read.parquet(os.path.join(path, "quarantine"))
    return IngestResult(valid, quarantine, json.loads(entry["info"] or "{}"), path, written)


def default_target(spark: SparkSession, name: str, data_dir: str) -> str:
    """The stored table ``name`` fed from ``data_dir``, under the shared work folder."""
    digest = hashlib.sha1((TABLE_LAYOUT + os.path.abspath(data_dir)).encode()).hexdigest()[:16]
    return os.path.join(work_dir(spark), "tables", name, digest)


def readings_ingest(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid feed rows, exact repeats collapsed, with their calendar ``day``."""
    return ingest_readings(spark, data_dir, default_target(spark, "readings_ingest", data_dir), cfg).valid


def readings_quarantine(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Feed rows failing validation, repeats kept, each with its first failing rule."""
    classified = classify_readings(tables.readings(spark, data_dir), tables.buildings(spark, data_dir), cfg)
    return classified.filter(F.col("reason").isNotNull())


def latest_readings(readings: DataFrame) -> DataFrame:
    """One current row per (building, meter, timestamp): latest arrival, then greatest value."""
    keyed = readings.filter(F.col("building_id").isNotNull())
    return latest_per_key(keyed, READING_KEY, ["received_at", "meter_reading"])


def upsert_readings(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Merge a batch into the stored current-reading table and return the new table.

    The merge is the same max-by-arrival rule as :func:`latest_readings`, which is
    associative and idempotent: batches in any order give the same table, and a
    batch already merged (same input files) is skipped.
    """
    fingerprint = sinks.input_fingerprint(batch)
    if sinks.find_run(spark, target, fingerprint) is not None:
        return spark.read.parquet(sinks.latest_run(spark, target)["path"]).select(*READING_COLUMNS)
    current = sinks.latest_run(spark, target)
    merged_input = batch.select(*READING_COLUMNS)
    if current is not None:
        merged_input = merged_input.unionByName(spark.read.parquet(current["path"]).select(*READING_COLUMNS))
    merged = latest_readings(merged_input).withColumn("day", F.to_date("timestamp"))
    path = sinks.new_run_path(target)
    sinks.write_by_day(sinks.by_day_ranges(merged, READING_KEY), path)
    sinks.record_run(spark, target, fingerprint, path)
    return spark.read.parquet(path).select(*READING_COLUMNS)


def readings_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current reading of every building, meter and timestamp after merging the feed."""
    return upsert_readings(spark, tables.readings(spark, data_dir), default_target(spark, "readings_latest", data_dir))


def readings_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value a reading has had, with the period in which it was the current one.

    Filter on ``valid_from <= T`` and ``valid_to`` NULL or after T to get the table as it was
    known at T.  A later arrival of the same value starts no new version; the last version
    has no ``valid_to``.
    """
    keyed = tables.readings(spark, data_dir).filter(F.col("building_id").isNotNull())
    arrivals = keyed.groupBy(*READING_KEY, "received_at").agg(F.max("meter_reading").alias("meter_reading"))
    by_arrival = Window.partitionBy(*READING_KEY).orderBy("received_at")
    before = F.lag(F.struct("meter_reading")).over(by_arrival)
    changes = arrivals.withColumn("changed", ~before.eqNullSafe(F.struct("meter_reading"))).filter("changed")
    return changes.select(
        *READING_KEY, "meter_reading", F.col("received_at").alias("valid_from"), F.lead("received_at").over(by_arrival).alias("valid_to")
    )


def zero_reading_runs(spark: SparkSession, data_dir: str, min_hours: int = 24) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive hourly zero readings per building meter."""
    current = latest_readings(tables.readings(spark, data_dir)).filter(is_whole_hour("timestamp"))
    zeros = current.filter(F.col("meter_reading") == 0)
    runs = hourly_runs(zeros, ["building_id", "meter"])
    return runs.filter(F.col("n_hours") >= min_hours).select(
        "building_id", "meter", "run_start", "run_end", F.col("n_hours").cast("long").alias("n_hours")
    )


def missing_reading_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building meter, maximal runs of hours with no reading between its first and last."""
    rows = tables.readings(spark, data_dir).filter(F.col("building_id").isNotNull() & is_whole_hour("timestamp"))
    return hourly_gaps(rows, ["building_id", "meter"])


def current_clean_readings(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """The current version of each reading, without the outlier building and the bad segment."""
    return clean_readings(latest_readings(tables.readings(spark, data_dir)), cfg)


def building_daily_consumption(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily energy per building meter from the current version of each reading."""
    current = current_clean_readings(spark, data_dir, cfg)
    value = F.col("meter_reading")
    return current.groupBy("building_id", "meter", F.to_date("timestamp").alias("day")).agg(
        F.sum(value).alias("total"),
        F.count_distinct(F.when(value.isNotNull(), hour_start("timestamp"))).alias("n_hours"),
    )


def reading_correction_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much late corrections move readings, per building meter.

    For every (building, meter, timestamp) with at least two non-NULL readings,
    the first value is the one that arrived first (ties: the smaller value) and the
    last is the one that arrived last (ties: the greater value).  Per building
    meter: keys with several values, keys whose value changed, and the summed
    absolute change from first to last.
    """
    rows = tables.readings(spark, data_dir).filter(F.col("building_id").isNotNull() & F.col("meter_reading").isNotNull())
    per_key = rows.groupBy(*READING_KEY).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min(F.struct("received_at", "meter_reading")).alias("__first"),
        F.max(F.struct("received_at", "meter_reading")).alias("__last"),
    ).filter(F.col("__n") > 1)
    delta = F.col("__last.meter_reading") - F.col("__first.meter_reading")
    return per_key.groupBy("building_id", "meter").agg(
        F.count(F.lit(1)).alias("n_multi_keys"),
        F.count(F.when(delta != 0, F.lit(1))).alias("n_changed_keys"),
        F.sum(F.abs(delta)).alias("total_abs_change"),
    )


def building_energy_benchmark(spark: SparkSession, data_dir: str, cfg: ProjectConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean reading per square foot of every building meter beside that of its peers.

    Peers are the buildings of the same use on the same meter; uses that differ only in
    letter case, spacing or Unicode form are one, and a missing use is a use of its own.
    Of several metadata rows the one with the largest floor area counts.  Rank 1 uses most.
    """
    uses = tables.buildings(spark, data_dir).filter("square_feet > 0").select("building_id", "square_feet", plain_name(F.col("primary_use")).alias("building_use"))
    largest = F.min(F.struct(-F.col("square_feet"), F.col("building_use").isNull(), "building_use", "square_feet"))
    uses = uses.groupBy("building_id").agg(largest.alias("row")).select("building_id", "row.building_use", "row.square_feet")
    means = current_clean_readings(spark, data_dir, cfg).groupBy("building_id", "meter").agg(F.avg("meter_reading").alias("mean_reading"))
    rows = means.filter("mean_reading is not null").join(uses, "building_id").withColumn("intensity", F.col("mean_reading") / F.col("square_feet"))
    peers = Window.partitionBy("meter", "building_use")
    falling = peers.orderBy(F.desc("intensity"))
    rows = rows.withColumns({"rank": F.rank().over(falling), "place": F.row_number().over(falling), "n_peers": F.count("*").over(peers)})
    middle = F.when((2 * F.col("place")).between(F.col("n_peers"), F.col("n_peers") + 2), F.col("intensity"))
    rows = rows.withColumn("peer_median", F.avg(middle).over(peers))
    return rows.select("building_id", "meter", "building_use", "square_feet", "mean_reading", "intensity", "n_peers", "peer_median", "rank")
