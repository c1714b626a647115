"""Exact deduplication in two passes with a Bloom filter.

The first pass builds a filter of the text hashes that may occur more than once.  In the
second, the rows outside it are unique for certain and pass straight through; only the
others are shuffled, as SHA-256 digests, and grouped exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.filters import build_filter
from wattgrid.llm.tables import join_groups, materialize, read_documents, text_or_empty


def _text_hash():
    return F.xxhash64(text_or_empty())


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Returns doc_id, keep_id (the largest doc_id with this text), group_size, kept and
    text_sha256.  Null texts are empty, and empty texts equal each other.  Rows without a
    doc_id are counted, and stay only if no row of their group has one; rows that repeat
    a doc_id get equal answers.  Other columns are ignored.
    """
    total = docs.count()
    repeated = build_filter(docs.select(_text_hash()), total, repeated=True)
    digest = F.sha2(text_or_empty().cast("binary"), 256)
    rows = materialize(docs.select("doc_id", digest.alias("text_sha256"), repeated.column(_text_hash()).alias("maybe")))
    groups = materialize(rows.filter("maybe").groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).filter("group_size > 1"))
    single = rows.filter("not maybe").select("*", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    held = join_groups(rows.filter("maybe"), groups, "text_sha256", "group_size", total)
    held = held.withColumns({"keep_id": F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")), "group_size": F.coalesce("group_size", F.lit(1))})
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return single.unionByName(held).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest doc_id.

    All columns are kept.  Rows with unique texts are not shuffled.  Of rows that repeat
    both text and doc_id, one stays.
    """
    repeated = build_filter(docs.select(_text_hash()), docs.count(), repeated=True)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.sha2(text_or_empty().cast("binary"), 256).alias("digest"), repeated.column(_text_hash()).alias("maybe"))
    held = rows.filter("maybe")
    winners = materialize(held.groupBy("digest").agg(F.max("doc_id").alias("winner")))
    match = (held["digest"] == winners["digest"]) & held["doc_id"].eqNullSafe(winners["winner"])
    held = held.join(winners, match, "left_semi").dropDuplicates(["digest"])
    return rows.filter("not maybe").select("row.*").unionByName(held.select("row.*"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one with the same text that stays, to drop repeated training text."""
    return copy_groups(read_documents(spark, data_dir))
