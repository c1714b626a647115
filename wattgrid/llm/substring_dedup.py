"""Removal of long passages that repeat across documents, found at difference-cover anchors.

A difference cover is a set of residues such that any two positions, shifted by the same
amount below the period, both fall on it.  So when two documents share a passage of
``WINDOW`` words, wherever it stands in each, some shorter window inside it is an anchor in
both.  Only anchors are hashed and compared across documents.  From the shared ones, the
search extends to all passages around them, and keeps those that an earlier document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.filters import build_filter, id_hash
from wattgrid.llm.tables import join_groups, materialize, read_documents, text_or_empty
from wattgrid.llm.words import text_chunks, window_hashes, word_hashes

WINDOW = 50
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)


def anchor_places(count: int) -> np.ndarray:
    """The anchor positions below ``count``."""
    return np.flatnonzero(np.isin(np.arange(count) % PERIOD, COVER))


def _document_words(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for row, data, bounds in text_chunks(batch.column("text")):
        words, cuts = word_hashes(data, bounds)
        for k in range(len(bounds) - 1):
            yield row + k, words[cuts[k] : cuts[k + 1]]


def anchors(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id and the hashes of its anchor windows, in order, for documents of ``window`` words or more."""
    size = window - PERIOD + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, words in _document_words(batch):
                if len(words) >= window:
                    hashes = window_hashes(words, size)
                    rows.append(row)
                    found.append(hashes[anchor_places(len(hashes))].view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate(found) if found else np.zeros(0, np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int32())), lists], ["doc_id", "hashes"])

    return docs.mapInArrow(cut, "doc_id long, hashes array<long>")


def passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, start and hashes: runs of passages that hold a shared anchor.

    ``docs`` has doc_id, text and ``shared``, the numbers of its shared anchors.
    """
    reach = PERIOD - 1

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch.column("shared")
            rows, starts, runs = [], [], []
            for row, words in _document_words(batch):
                hashes = window_hashes(words, window).view(np.int64)
                places = anchor_places(len(words))[shared[row].values.to_numpy()]
                edge = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(edge, np.maximum(places - reach, 0), 1)
                np.add.at(edge, np.minimum(places + 1, len(hashes)), -1)
                near = np.flatnonzero(np.diff((np.cumsum(edge) > 0).astype(np.int8), prepend=0, append=0))
                for a, b in zip(near[::2], near[1::2]):
                    rows.append(row)
                    starts.append(a)
                    runs.append(hashes[a:b])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), pa.array(np.concatenate(runs) if runs else np.zeros(0, np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int32())), pa.array(starts, pa.int32()), lists], ["doc_id", "start", "hashes"])

    return docs.select("doc_id", "text", "shared").mapInArrow(extend, "doc_id long, start int, hashes array<long>")


def _in_earlier_documents(rows: DataFrame, later_only: bool) -> DataFrame:
    """Rows (doc_id, place, hash) whose hash several documents have; with ``later_only``, less those of the smallest."""
    total = rows.count()
    groups = rows.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("size"))
    groups = materialize(groups.filter("first_id < last_id").select("hash", "first_id", "size"))
    found = join_groups(rows, groups, "hash", "size", total)
    return found.filter("doc_id > first_id" if later_only else "first_id is not null")


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id and starts: the word positions of passages that also start in a document with a smaller doc_id."""
    docs = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).filter("doc_id is not null")
    listed = materialize(anchors(docs, window)).select("doc_id", F.posexplode("hashes").alias("place", "hash"))
    shared = _in_earlier_documents(listed, later_only=False)
    shared = materialize(shared.groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("shared")))
    runs = materialize(passages(_joined(docs, shared).filter("shared is not null"), window))
    listed = runs.select("doc_id", "start", F.posexplode("hashes").alias("step", "hash")).select("doc_id", (F.col("start") + F.col("step")).alias("place"), "hash")
    repeated = _in_earlier_documents(listed, later_only=True)
    return repeated.groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("starts"))


def _joined(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Left join on doc_id in which only documents that ``found`` may hold are shuffled."""
    maybe = build_filter(found.select(id_hash()), found.count()).column(id_hash())
    rows = docs.withColumn("maybe", maybe)
    missing = [F.lit(None).cast(found.schema[c].dataType).alias(c) for c in found.columns if c != "doc_id"]
    alone = rows.filter("not maybe").select(*docs.columns, *missing)
    return alone.unionByName(rows.filter("maybe").drop("maybe").join(found, "doc_id", "left"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and text: every row's words less those of repeated passages.

    A passage is ``window`` consecutive words.  It is repeated if it also starts in a document
    with a smaller doc_id; repeats within one document stay.  The words left are joined by one
    space.  Null and empty texts have no words.  Rows without a doc_id are left whole, and rows
    that repeat one count as the same document.  Other columns are ignored.
    """
    repeated = materialize(repeated_passages(docs, window))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = text.as_py().encode().split()  # splits at the six ASCII blanks
                kept = words
                if starts.is_valid:
                    edge = np.zeros(len(words) + 1, np.int64)
                    places = starts.values.to_numpy()
                    places = places[places + window <= len(words)]
                    np.add.at(edge, places, 1)
                    np.add.at(edge, places + window, -1)
                    kept = list(compress(words, np.cumsum(edge)[:-1] == 0))
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    rows = _joined(docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")), repeated)
    return rows.mapInArrow(clean, "doc_id long, n_words long, n_removed long, text string")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of what is left."""
    cleaned = remove_repeats(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
