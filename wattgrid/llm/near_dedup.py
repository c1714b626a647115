"""Near-duplicate groups by circulant MinHash.

Two permutations give every signature coordinate: the first scatters the shingles over
the universe, the second is applied after a circular shift by a further step for each
coordinate.  Documents that agree on a band of coordinates meet, and all links are
confirmed on the full shingle sets.

No step works on all pairs of a bucket.  Documents with equal sets are one from the start.
Each bucket sends its members to its smallest one, and within such a gathering one matrix
product per block of members finds the links; only a spanning forest of these is kept.
The blocks of a large gathering share a core of members.  Whoever a block links to the core is
linked to all others so linked, whatever their block; only the rest is compared across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.components import smallest_reachable
from wattgrid.llm.filters import KeyFilter, build_filter, id_hash, without_ids
from wattgrid.llm.tables import join_groups, materialize, read_documents
from wattgrid.llm.words import mix, shingles, text_chunks, word_hashes

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 20, 5
BLOCK, CORE_SHARE = 400, 10


def _set_key(items: np.ndarray) -> bytes | None:
    """Equal for equal shingle sets; None for the empty one."""
    return np.array([mix(items).sum(), np.bitwise_xor.reduce(items), len(items)], np.uint64).tobytes() if len(items) else None


def _document_shingles(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for row, data, bounds in text_chunks(batch.column("text")):
        words, cuts = word_hashes(data, bounds, lower=True)
        for k in range(len(bounds) - 1):
            yield row + k, shingles(words[cuts[k] : cuts[k + 1]], size)


def circulant_signature(items: np.ndarray, coordinates: int) -> np.ndarray:
    """Minimum of the second permutation over the scattered ``items``, for every circular shift.

    The universe has 2**32 places.  Hashes are already scattered by the bijection that ends
    them (the first permutation); the second is the multiply-xorshift bijection below.
    """
    places = (items >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None] * np.uint32(0x9E3779B1)
    low = np.full(coordinates, 2**32 - 1, np.uint32)
    for start in range(0, len(places), 2048):
        x = places[None, start : start + 2048] + shifts
        x ^= x >> 16
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> 13
        x *= np.uint32(0xC2B2AE35)
        np.minimum(low, x.min(axis=1), out=low)
    return low


def signatures(docs: DataFrame, size: int = SHINGLE_WORDS, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets; null if empty) and one hash per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows)
        for batch in batches:
            counts, keys, out = [], [], []
            for _, items in _document_shingles(batch, size):
                counts.append(len(items))
                keys.append(_set_key(items))
                if not len(items):
                    out.append(None)
                    continue
                low = circulant_signature(items, bands * rows).reshape(bands, rows).astype(np.uint64)
                out.append(mix((low * salt).sum(axis=1)).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(out, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def shingle_sets(docs: DataFrame, size: int, wanted: KeyFilter) -> DataFrame:
    """set_key of each text and its distinct shingles, as sorted 64-bit integers in one binary value.

    Only for documents that ``wanted`` may hold.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.holds(batch.column("hash").to_numpy())))
            found = [(_set_key(items), items.tobytes()) for _, items in _document_shingles(batch, size)]
            keys, sets = (pa.array([pair[i] for pair in found], pa.binary()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([keys, sets], ["set_key", "items"])

    return docs.select("text", id_hash().alias("hash")).mapInArrow(cut, "set_key binary, items binary")


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row of its component."""
    label = np.arange(len(linked))
    open_rows = np.ones(len(linked), bool)
    for start in range(len(linked)):
        if not open_rows[start]:
            continue
        reached = np.zeros(len(linked), bool)
        front = np.array([start])
        while len(front):
            reached[front] = True
            front = np.flatnonzero(linked[front].any(axis=0) & ~reached)
        label[reached] = start
        open_rows[reached] = False
    return label


def _shared_items(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes, by products over blocks of the items that several sets hold."""
    sizes = np.array([len(s) for s in sets])
    _, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(times > 1) - 1
    owner = np.repeat(np.arange(len(sets)), sizes)
    several = times[codes] > 1
    owner, codes = owner[several], common[codes[several]]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    shared = np.diag(sizes).astype(np.float32)
    np.fill_diagonal(shared, 0)
    width = 4096
    for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        a, b = np.searchsorted(codes, (start, start + width))
        block = np.zeros((len(sets), width), np.float32)
        block[owner[a:b], codes[a:b] - start] = 1
        shared += block @ block.T
    return shared


def linked_members(groups: DataFrame, percent: int) -> DataFrame:
    """``groups`` without items, and for each member what its links within the group lead to.

    ``groups`` has the columns center, one, two, node, doc_id and items; (center, one, two) is a
    group.  ``root`` is the smallest doc_id that a member reaches over links between sets that are
    similar enough, and ``central`` tells whether it reaches the node ``center``.
    """

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        sets = [np.frombuffer(x, np.uint64) for x in rows.pop("items")]
        sizes = np.array([len(s) for s in sets])
        shared = _shared_items(sets)
        label = _forest(100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared))
        central = label[(rows["node"] == rows["center"]).to_numpy()]
        return rows.assign(root=rows["doc_id"].to_numpy()[label], central=np.isin(label, central))[["center", "node", "doc_id", "root", "central"]]

    return groups.groupBy("center", "one", "two").applyInPandas(link, "center long, node long, doc_id long, root long, central boolean")


def own_blocks(met: DataFrame) -> DataFrame:
    """Every member of a gathering in one block of about ``BLOCK``, and its core in all of them.

    The core is the center and, by a hash, about one in ``CORE_SHARE`` of a block's number.
    """
    sizes = met.groupBy("center").count().select("center", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    met = met.join(sizes, "center")
    core = (F.col("node") == F.col("center")) | (F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks") * CORE_SHARE) == 0)
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    return met.select("center", "node", "doc_id", F.explode(F.when(core, everywhere).otherwise(F.array(own))).alias("one")).withColumn("two", F.col("one"))


def across_blocks(members: DataFrame) -> DataFrame:
    """Blocks in which members without a link to the center meet all others of their gathering.

    ``members`` comes from the comparison within blocks.  Loose members fill blocks from 0 up,
    central ones blocks from -1 down; every loose block meets every block.
    """
    members = members.groupBy("center", "node", "doc_id").agg(F.max("central").alias("central"))
    count = lambda kind: F.ceil(F.count(F.when(kind, 1)) / BLOCK)
    sizes = members.groupBy("center").agg(F.count("*").alias("members"), count(~F.col("central")).alias("loose"), count(F.col("central")).alias("joined"))
    members = members.join(sizes.filter(f"loose > 0 and members > {BLOCK}"), "center")
    own = F.when(F.col("central"), -1 - F.pmod(F.xxhash64("node"), F.col("joined"))).otherwise(F.pmod(F.xxhash64("node"), F.col("loose")))
    others = F.sequence(F.when(F.col("central"), F.lit(0).cast("long")).otherwise(-F.col("joined")), F.col("loose") - 1)
    members = members.withColumn("own", own).withColumn("other", F.explode(others))
    return members.select("center", "node", "doc_id", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))


def confirmed_links(docs: DataFrame, met: DataFrame, percent: int, size: int) -> DataFrame:
    """Links (a, b) that connect the members of each gathering as all its similar pairs would.

    ``met`` has one row (center, node, doc_id) for each member.
    """

    def compare(groups: DataFrame) -> DataFrame:
        ids = materialize(groups.select("doc_id").distinct())
        wanted = build_filter(ids.select(id_hash()), ids.count())
        items = shingle_sets(docs, size, wanted).select(F.xxhash64("set_key").alias("node"), "items").dropDuplicates(["node"])
        return materialize(linked_members(groups.join(items, "node"), percent))

    within = compare(own_blocks(met))
    links = within.select(F.col("root").alias("a"), F.col("doc_id").alias("b"))
    rest = materialize(across_blocks(within))
    if not rest.isEmpty():
        links = links.unionByName(compare(rest).select(F.col("root").alias("a"), F.col("doc_id").alias("b")))
    return links.filter("a != b")


def near_groups(docs: DataFrame, percent: int = 85, size: int = SHINGLE_WORDS, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id and kept.

    Two documents are linked when their sets of ``size``-word shingles share at least
    ``percent`` hundredths of their union.  component_id is the smallest doc_id reachable
    over links, and that document is kept.  A text of fewer words is one shingle; texts
    without words, and null texts, have no links.  Rows that repeat a doc_id are one document
    with the links of all its texts; rows without one get a null component and are kept.
    Other columns are ignored.

    Two documents at the similarity limit share no band with probability
    ``(1 - (percent / 100) ** rows) ** bands``, under 1 in 100,000 for the defaults.
    """
    signed = materialize(signatures(docs, size, bands, rows))
    total = signed.count()
    known = signed.filter("doc_id is not null and set_key is not null")
    sets = known.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    sets = materialize(sets)

    places = sets.select(F.xxhash64("set_key").alias("node"), F.col("first_id").alias("doc_id"), F.explode("bands").alias("bucket"))
    buckets = places.groupBy("bucket").agg(F.min("node").alias("center"), F.count("*").alias("members")).filter("members > 1")
    met = materialize(join_met(places, materialize(buckets), total))
    links = confirmed_links(docs, met, percent, size)
    found = smallest_reachable(links.unionByName(links_of_repeats(known, sets))).select(F.col("node").alias("first_id"), "component")

    groups = sets.select("set_key", "first_id", "copies").join(found, "first_id", "left")
    groups = materialize(groups.select("set_key", "copies", F.coalesce("component", "first_id").alias("component_id")).filter("copies > 1 or component_id != first_id"))
    out = join_groups(signed.filter("set_key is not null").select("doc_id", "n_shingles", "set_key"), groups, "set_key", "copies", total)
    out = out.select("doc_id", "n_shingles", "component_id").unionByName(signed.filter("set_key is null").select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def links_of_repeats(known: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) from each doc_id with several sets to the first document of each of them."""
    key = F.xxhash64("set_key")
    repeated = known.groupBy("doc_id").agg(F.min(key).alias("low"), F.max(key).alias("high")).filter("low != high")
    rows = known.select("doc_id", "set_key").join(materialize(repeated.select("doc_id")), "doc_id").distinct()
    return rows.join(sets.select("set_key", "first_id"), "set_key").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))


def join_met(places: DataFrame, buckets: DataFrame, total: int) -> DataFrame:
    """Distinct (center, node, doc_id): every set of a bucket with the bucket's smallest one."""
    met = join_groups(places, buckets, "bucket", "members", total)
    return met.filter("center is not null").select("center", "node", "doc_id").distinct()


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept."""
    dropped = near_groups(docs, percent, bands=32).filter("not kept").select("doc_id")
    return without_ids(docs, materialize(dropped.distinct()))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document at a similarity of 0.85."""
    return near_groups(read_documents(spark, data_dir))
