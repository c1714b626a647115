"""Mixing of sources to target weights by Poisson replication.

A source's mean repetition rate is its target share of the text over its present share.
Each document's number of copies inverts the Poisson distribution of that mean at a number
seeded by the document's hash, so it does not depend on how the table is partitioned.  The
copies are then shuffled globally.
"""

from __future__ import annotations

from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.tables import materialize, read_documents, text_or_empty

TEMPERATURE = 0.7


def poisson_steps(mean: float) -> tuple[int, np.ndarray]:
    """First likely count of a Poisson distribution, and its cumulative probabilities from there."""
    spread = 12 * np.sqrt(mean) + 20
    low = max(0, int(mean - spread))
    k = np.arange(low, int(mean + spread) + 1)
    if mean == 0:
        return 0, np.ones(1)
    logs = k * np.log(mean) - mean - np.array([lgamma(x + 1.0) for x in k])
    return low, np.cumsum(np.exp(logs))


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = TEMPERATURE) -> DataFrame:
    """source and its mean repetition rate, by characters of text.

    ``weights`` gives the sources' target shares (any scale; sources left out get none).
    Without it, targets are the present shares to the power ``temperature``, which lifts
    small sources.  The expected amount of text stays the same.  A source without any
    text keeps each of its rows once.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.char_length(text_or_empty())).cast("double").alias("chars"))
    if weights is None:
        target = F.pow("chars", F.lit(temperature))
    else:
        target = F.lit(0.0)
        for source, weight in weights.items():
            target = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(weight))).otherwise(target)
    sizes = materialize(sizes.withColumn("target", target))
    chars, targets = sizes.filter("chars > 0").agg(F.sum("chars"), F.sum("target")).first()
    rate = F.when(F.col("chars") > 0, F.col("target") / F.lit(targets) * F.lit(chars) / F.col("chars")).otherwise(1.0)
    return sizes.select("source", rate.alias("rate"))


def _distribution(rate: str) -> Column:
    @F.pandas_udf("first int, steps array<double>")
    def steps(rates: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([poisson_steps(rate) for rate in rates], columns=["first", "steps"])

    return steps(rate)


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, seed: int = 7) -> DataFrame:
    """``docs`` with every row repeated 0 or more times, in random order, plus ``copy`` from 0.

    Null sources are one source.  Rows that repeat a doc_id and text are repeated equally.
    An existing column ``copy`` is replaced.
    """
    rates = materialize(source_rates(docs, weights).withColumn("poisson", _distribution("rate")))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "copy"]).alias("row"), F.col("source").alias("of"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("hash"))
    rows = rows.join(rates, F.col("of").eqNullSafe(F.col("source")))
    place = (F.shiftrightunsigned("hash", 11) + F.lit(0.5)) / F.lit(2.0**53)
    copies = F.col("poisson.first") + F.size(F.filter("poisson.steps", lambda step: step < F.col("place")))
    rows = rows.withColumn("place", place).select("row", "hash", copies.alias("copies")).filter("copies > 0")
    rows = rows.select("row", "hash", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed), "hash", "copy"))
    return rows.repartitionByRange("order").sortWithinPartitions("order").select("row.*", "copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with small sources lifted and the large ones thinned, shuffled for training."""
    return mix_sources(read_documents(spark, data_dir))
