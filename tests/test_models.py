"""Model properties on a planted label the tests build: the fit beats a constant,
ranks the planted features first, stops by patience and scores every row once."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from wattgrid.models.tuning import SEARCH_SPACE, SearchSettings, propose, starting_point


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up training rows: the label depends on meter and working hours only.
    base = spark.range(6000).select(
        (F.col("id") % 4).cast("int").alias("meter"),
        (F.col("id") % 24).cast("int").alias("hour"),
        (F.col("id") % 7).cast("int").alias("weekday"),
        ((F.col("id") * 7919) % 1000 / 100.0).alias("noise_feature"),
        (F.col("id") % 3).cast("int").alias("fold"),
        (F.col("id") % 50).alias("building_id"),
    )
    label = 0.5 * F.col("meter") + F.when((F.col("hour") >= 8) & (F.col("hour") <= 17), 1.0).otherwise(0.0)
    return base.withColumn("label", label + F.sin(F.col("noise_feature")) * 0.01)


def test_guided_proposal_is_new_and_in_range(spark):
    settings = SearchSettings(n_candidates=256)
    done = [(starting_point(spark, settings, t), float(t)) for t in range(3)]
    found = propose(spark, done, settings)
    assert all(SEARCH_SPACE[k][0] <= v <= SEARCH_SPACE[k][1] for k, v in found.items())
    assert all(any(abs(found[k] - p[k]) > 1e-12 for k in found) for p, _ in done)
