"""Placement of documents on shards by a weighted hash tree of regions, racks and shards.

At each level, every subtree draws a hash-seeded exponential number for a document, at a rate
equal to the sum of the weights below it; the document descends to the region, then the rack,
then the shard that drew least.  A changed weight changes the draws of its shard, rack and
region only, so documents move into, out of or within that region, and no others move.

A shard that is added opens a region of its own: it takes documents from all others, and none
move between those.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.tables import number_rows, read_documents, text_or_empty

RACK_SHARDS, REGION_RACKS = 5, 4
Tree = list[list[list[float]]]  # the weights of shards, by region and rack


def even_tree(shards: int) -> Tree:
    """A tree of ``shards`` equal weights that fill racks, and racks that fill regions, in order."""
    racks = [[1.0] * min(RACK_SHARDS, shards - at) for at in range(0, shards, RACK_SHARDS)]
    return [racks[at : at + REGION_RACKS] for at in range(0, len(racks), REGION_RACKS)]


def with_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, in a region of its own."""
    return [*tree, [[weight]]]


def _draw(key: str, path: tuple[int, ...], weight: float) -> Column:
    """Exponential draw of one subtree for one key, from 53 bits of the hash of key and path."""
    if weight <= 0:
        return F.lit(math.inf)
    bits = F.shiftrightunsigned(F.xxhash64(F.col(key), *map(F.lit, path)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(2.0**53)) / F.lit(float(weight))


def _least(key: str, path: tuple[int, ...], weights: list[float], inside: list[Column]) -> Column:
    """What the subtree with the least draw holds, of those under ``path``."""
    draws = [F.struct(_draw(key, (*path, i), w).alias("draw"), F.lit(i).alias("i"), x.alias("shard")) for i, (w, x) in enumerate(zip(weights, inside))]
    return F.array_min(F.array(*draws))["shard"]


def shard_of(key: str, tree: Tree) -> Column:
    """The shard that ``key`` falls to, counted from 0 through the whole tree.

    Every rack names the shard that a document would reach in it, every region that of its
    chosen rack.  A null key is a key of its own.
    """
    regions, first = [], 0
    for r, region in enumerate(tree):
        racks = []
        for k, rack in enumerate(region):
            racks.append(_least(key, (r, k), rack, [F.lit(first + i) for i in range(len(rack))]))
            first += len(rack)
        regions.append(_least(key, (r,), [sum(rack) for rack in region], racks))
    return _least(key, (), [sum(map(sum, region)) for region in tree], regions)


def place(docs: DataFrame, tree: Tree) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (the place within the shard) of every row.

    Size is the text's UTF-8 bytes and 16 more for its header; a null text has no bytes.
    Rows that repeat a doc_id share a shard and get slots of their own.
    """
    text = text_or_empty().cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return number_rows(rows.withColumn("shard", shard_of("doc_id", tree)), ["shard"], ["doc_id"], "slot", docs.count())


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, and the shard it would have with one shard more."""
    tree = even_tree(shards)
    placed = place(read_documents(spark, data_dir), tree)
    grown = shard_of("doc_id", with_shard(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))
