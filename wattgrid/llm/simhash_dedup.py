"""Near duplicates by SimHash, found with a self-join of a binary trie.

A fingerprint's bits are the majority bits of its text's shingle hashes, so texts with much
in common differ in few bits.  All distinct fingerprints form a binary trie.  The join walks
pairs of nodes of equal depth from the root down, counts the bits in which their prefixes
differ, and drops a pair as soon as it exceeds the allowed number.

Spark deals the work by subtrees of bounded size.  The same walk, of the fingerprints
against the subtrees' prefixes, tells which subtrees a fingerprint must visit; each task
then joins one subtree with its visitors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.components import smallest_reachable
from wattgrid.llm.tables import join_groups, materialize, read_documents

SHINGLE_WORDS = 3
MAX_DIFFERENT_BITS = 2
SUBTREE_CODES = 20_000
PIECE_WORDS = 50_000
HASH_SEED = 42


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a text's ``size``-word shingles, repeats included; 0 without words.

    A text of fewer words is one shingle.  Texts are hashed in pieces, whatever their length.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, len(words) - size + 1, PIECE_WORDS):
        piece = words[start : start + PIECE_WORDS + size - 1]
        joined = b" ".join(piece)
        ends = np.cumsum([len(word) + 1 for word in piece])
        begins = [0, *ends[: len(piece) - size].tolist()]
        stops = (ends[size - 1 :] - 1).tolist()
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(begins, stops)], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    majority = 2 * ones > len(words) - size + 1
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``code``, the fingerprint as a signed 64-bit integer, of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([simhash(text.as_py(), size) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, code long")


def trie_pairs(left: np.ndarray, right: np.ndarray, limit: int, depths: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) where ``left[i]`` and ``right[j]`` differ in at most ``limit`` bits.

    Both are sorted arrays of unsigned 64-bit codes, and each is a trie whose nodes are ranges
    of it.  ``depths`` says how many leading bits of each code on the right count; these
    prefixes must not contain each other.
    """
    if not len(left) or not len(right):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    masks = np.full(len(right), 2**64 - 1, np.uint64)
    if depths is not None:
        masks = np.where(depths > 0, masks << (64 - np.minimum(depths, 64)).astype(np.uint64) % np.uint64(64), np.uint64(0))
    found_i, found_j = [], []
    # One entry for each pair of nodes: both ranges and the number of bits that differ so far.
    nodes = np.array([[0], [len(left)], [0], [len(right)], [0]])
    for bit in range(63, -2, -1):
        a, a_end, b, b_end, _ = nodes
        # A small pair of nodes is settled by comparing its codes themselves, and so is a single
        # prefix, whose further bits don't count.
        small = ((a_end - a) * (b_end - b) <= 8) | ((b_end - b == 1) & (depths is not None)) | (bit < 0)
        a, a_end, b, b_end, _ = nodes[:, small]
        sizes = (a_end - a) * (b_end - b)
        step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        width = np.repeat(b_end - b, sizes)
        i, j = np.repeat(a, sizes) + step // width, np.repeat(b, sizes) + step % width
        near = np.bitwise_count((left[i] ^ right[j]) & masks[j]) <= limit
        found_i.append(i[near])
        found_j.append(j[near])
        nodes = nodes[:, ~small]
        if not nodes.shape[1]:
            break
        a, a_end, b, b_end, differ = nodes
        cut_a, cut_b = _first_with_bit(left, a, a_end, bit), _first_with_bit(right, b, b_end, bit)
        children = [(a, cut_a, b, cut_b, differ), (cut_a, a_end, cut_b, b_end, differ), (a, cut_a, cut_b, b_end, differ + 1), (cut_a, a_end, b, cut_b, differ + 1)]
        nodes = np.concatenate([np.stack(child) for child in children], axis=1)
        nodes = nodes[:, (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & (nodes[4] <= limit)]
    return np.concatenate(found_i), np.concatenate(found_j)


def _first_with_bit(codes: np.ndarray, start: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
    """Where each node's second child begins: its codes share all bits above ``bit``."""
    border = ((codes[start] >> np.uint64(bit)) | np.uint64(1)) << np.uint64(bit)
    return np.clip(np.searchsorted(codes, border), start, end)


def subtrees(codes: DataFrame, count: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefixes and depths of subtrees that split the trie, of about ``size`` codes at most.

    Crowded prefixes are split further, 4 bits at a time, so the number of subtrees grows with
    the number of codes over ``size``, however unevenly the codes are spread.
    """
    depth = min(64, max(1, int(np.ceil(np.log2(max(count / size, 1)))) + 1))
    done, crowded = [], None
    while True:
        prefix = F.expr(f"shiftleft(shiftright(code, {64 - depth}), {64 - depth})")
        rows = codes if crowded is None else codes.join(F.broadcast(crowded), F.expr(f"shiftleft(shiftright(code, {64 - before}), {64 - before})") == F.col("above"), "left_semi")
        sizes = rows.groupBy(prefix.alias("above")).count().toPandas()  # one row for each subtree
        large = (sizes["count"] > size) & (depth < 64)
        done.append((sizes["above"].to_numpy(np.int64)[~large], depth))
        if not large.any():
            break
        crowded = codes.sparkSession.createDataFrame(sizes.loc[large, ["above"]])
        before, depth = depth, min(64, depth + 4)
    prefixes = np.concatenate([found for found, _ in done]).view(np.uint64)
    depths = np.concatenate([np.full(len(found), d) for found, d in done])
    order = np.argsort(prefixes)
    return prefixes[order], depths[order]


def _spanning(a: np.ndarray, b: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep the same of ``count`` nodes connected."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if (root == before).all():
            moved = np.flatnonzero(root != np.arange(count))
            return root[moved], moved


def near_codes(codes: DataFrame, limit: int = MAX_DIFFERENT_BITS, subtree: int = SUBTREE_CODES) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``codes`` that differ in at most ``limit`` bits.

    Within a task, only links that its codes need to stay connected are kept.
    """
    spark = codes.sparkSession
    prefixes, depths = subtrees(codes, codes.count(), subtree)
    shared = spark.sparkContext.broadcast((prefixes, depths))  # 16 bytes for each subtree

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes, depths = shared.value
        for batch in batches:
            codes = np.sort(batch.column(0).to_numpy().view(np.uint64))
            place, at = trie_pairs(codes, prefixes, limit, depths)
            home = np.searchsorted(prefixes, codes, "right") - 1
            kept = at <= home[place]  # of two subtrees, the first one hosts their pairs
            place, at = place[kept], at[kept]
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(codes[place].view(np.int64)), pa.array(home[place] == at)], ["subtree", "code", "own"])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        codes = np.sort(rows["code"].to_numpy(np.int64).view(np.uint64))
        own = np.sort(rows.loc[rows["own"], "code"].to_numpy(np.int64).view(np.uint64))
        links = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for start in range(0, len(own), 2000):
            part = own[start : start + 2000]
            i, j = trie_pairs(part, codes, limit)
            i = np.searchsorted(codes, part)[i]
            links.append(_spanning(i[i != j], j[i != j], len(codes)))
        a, b = _spanning(*(np.concatenate(side) for side in zip(*links)), len(codes))
        return pd.DataFrame({"a": codes[a].view(np.int64), "b": codes[b].view(np.int64)})

    visits = codes.select("code").mapInArrow(visit, "subtree long, code long, own boolean")
    return visits.groupBy("subtree").applyInPandas(join, "a long, b long")


def simhash_groups(docs: DataFrame, limit: int = MAX_DIFFERENT_BITS, size: int = SHINGLE_WORDS, subtree: int = SUBTREE_CODES) -> DataFrame:
    """One row per input row: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in at most ``limit`` bits; component_id
    is the smallest doc_id reachable over links, itself included.  Null texts, empty ones and
    those without words all have the fingerprint zero, and are linked like any others.  Rows
    that repeat a doc_id are fingerprinted one by one; rows without one get no component.
    Other columns are ignored.
    """
    signed = materialize(fingerprints(docs, size))
    known = signed.filter("doc_id is not null")
    codes = materialize(known.groupBy("code").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    links = near_codes(codes, limit, subtree)
    found = smallest_reachable(links).select(F.col("node").alias("code"), F.col("component"))
    groups = codes.join(found, "code", "left").withColumn("component", F.coalesce("component", "code"))
    lowest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = materialize(groups.join(lowest, "component").select("code", "copies", "component_id"))
    out = join_groups(signed, groups, "code", "copies", signed.count())
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return out.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), component.alias("component_id"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_documents(spark, data_dir))
