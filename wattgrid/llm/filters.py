"""Bloom filters of bounded size, built on Spark and broadcast.

A filter has a bitmap with two cells per key.  It is built in slices: each task sends
the cells that its keys fall into, and one group per slice merges them.  A filter only
ever errs towards "maybe", and callers settle those keys exactly, so when the size limit
makes a filter dense, results stay right and only more rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.tables import bound_batches

SLICE_BITS = 20
BITS_PER_KEY = 16
MAX_BITS = 31  # 256 MB


def _cells(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two cells of each 64-bit hash: its lowest and its highest bits."""
    keys = keys.view(np.uint64)
    return keys & np.uint64((1 << bits) - 1), keys >> np.uint64(64 - bits)


class KeyFilter:
    """A broadcast bitmap that says of a 64-bit hash whether it may belong to the set."""

    def __init__(self, spark, bitmap: np.ndarray, bits: int):
        self.bits = bits
        self.shared = spark.sparkContext.broadcast(bitmap)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        bitmap = self.shared.value
        a, b = _cells(keys, self.bits)
        test = lambda cell: (bitmap[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1
        return (test(a) & test(b)).astype(bool)

    def __getstate__(self):
        return self.bits, self.shared

    def __setstate__(self, state):
        self.bits, self.shared = state

    def column(self, key: Column) -> Column:
        """Boolean column: may this hash be in the set?"""
        holds = self.holds

        @F.pandas_udf("boolean")
        def maybe(keys: pd.Series) -> pd.Series:
            return pd.Series(holds(keys.to_numpy(np.int64)))

        return maybe(key)


def build_filter(keys: DataFrame, count: int, repeated: bool = False) -> KeyFilter:
    """Filter of the 64-bit hashes in the only column of ``keys`` (about ``count`` of them).

    With ``repeated``, the filter holds the hashes that occur more than once: a cell counts
    when two rows fall into it.
    """
    spark = keys.sparkSession
    bound_batches(spark)
    bits = min(MAX_BITS, max(SLICE_BITS, int(max(count, 1) * BITS_PER_KEY - 1).bit_length()))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = [b.column(0).to_numpy(zero_copy_only=False) for b in batches]
        if not hashes:
            return
        a, b = _cells(np.concatenate(hashes), bits)
        cells, times = np.unique(np.concatenate([a, b[a != b]]), return_counts=True)
        cuts = np.flatnonzero(np.diff(cells >> np.uint64(SLICE_BITS), prepend=np.uint64(2**63)))
        low = (cells & np.uint64((1 << SLICE_BITS) - 1)).astype(np.uint32)
        for start, stop in zip(cuts, [*cuts[1:], len(cells)]):
            once, more = low[start:stop], low[start:stop][times[start:stop] > 1]
            yield pa.RecordBatch.from_pydict({"slice": pa.array([int(cells[start] >> np.uint64(SLICE_BITS))], pa.int32()), "once": [once.tobytes()], "more": [more.tobytes()]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        once, more = np.zeros(1 << SLICE_BITS, bool), np.zeros(1 << SLICE_BITS, bool)
        for cells, again in zip(rows["once"], rows["more"]):
            cells = np.frombuffer(cells, np.uint32)
            more[cells[once[cells]]] = True
            more[np.frombuffer(again, np.uint32)] = True
            once[cells] = True
        bitmap = np.packbits(more if repeated else once, bitorder="little").tobytes()
        return pd.DataFrame({"slice": [rows["slice"].iloc[0]], "bitmap": [bitmap]})

    cells = keys.mapInArrow(gather, "slice int, once binary, more binary")
    bitmap = np.zeros(1 << (bits - 3), np.uint8)
    width = 1 << (SLICE_BITS - 3)
    for row in cells.groupBy("slice").applyInPandas(merge, "slice int, bitmap binary").toLocalIterator():
        bitmap[row.slice * width : (row.slice + 1) * width] = np.frombuffer(row.bitmap, np.uint8)
    return KeyFilter(spark, bitmap, bits)


def id_hash(name: str = "doc_id") -> Column:
    return F.xxhash64(name)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is in ``ids`` (a written table, rather short).

    Rows that the ids' filter rules out pass straight through; only the others are shuffled.
    """
    maybe = build_filter(ids.select(id_hash()), ids.count()).column(id_hash())
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id"), maybe.alias("maybe"))
    held = rows.filter("maybe").join(ids.select("doc_id"), "doc_id", "left_anti")
    return rows.filter("not maybe").select("row.*").unionByName(held.select("row.*"))
