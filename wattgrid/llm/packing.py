"""Packing of token sequences by vector best-fit.

A document takes three kinds of room in a training sequence: tokens, one place of the
document count, and attention cost (the square of its length).  All three follow from its
length, so documents of equal length are interchangeable.  The plan is made on the counts
of each length (at most as many as the sequence has tokens, whatever the corpus) and says
which ranks within a length go to which sequences.  Spark counts, ranks and places the
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.tables import materialize, number_rows, read_documents
from wattgrid.llm.tokens import TextEncoder

MAX_TOKENS = 2048
CROWDING = 16  # times the average number of pieces that one sequence may hold


def tokenized_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Cut every document's ids, followed by id 0, into pieces of at most ``max_tokens``.

    ``tokenizer`` is the text of a tokenizers JSON file.  Returns doc_id, piece, start, length
    and ids_crc32 (over little-endian 32-bit ids), and the ids themselves if asked for.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        encoder = TextEncoder(tokenizer)  # one a task, so that its memory goes with the task
        width = 4 * max_tokens
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows, starts, parts = [], [], []
                for row, ids in enumerate(encoder.encode(batch.column("text").to_pylist())):
                    for start in range(0, len(ids), width):
                        rows.append(row)
                        starts.append(start // 4)
                        parts.append(ids[start : start + width])
                start = pa.array(starts, pa.int64())
                columns = {
                    "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int32())),
                    "piece": pa.array([s // max_tokens for s in starts], pa.int32()),
                    "start": start,
                    "length": pa.array([len(p) // 4 for p in parts], pa.int64()),
                    "ids_crc32": pa.array([crc32(p) for p in parts], pa.int64()),
                }
                yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(parts, pa.binary())} if keep_ids else {}))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], tokens: int, documents: int, attention: int, rule: str = "norm") -> list[tuple]:
    """Best-fit-decreasing plan over counted lengths.

    Open sequences with equal room form one group.  The longest pieces go first, each to the
    group in which every kind of room suffices and which scores best: ``norm`` takes the
    smallest norm of the room left after it, ``dot`` the largest product of room and need,
    each kind weighted by the inverse of its capacity.  Returns (length, first rank, end rank,
    first sequence, pieces per sequence, offset): rank r goes to sequence
    ``first + (r - first rank) // per``.
    """
    room = np.array([tokens, documents, attention], float)
    left, many, begin, fill = np.zeros((0, 3)), [], [], []  # by group: room, sequences, first sequence, tokens used
    used, plan = 0, []
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length**2], float)
        if (need > room).any():
            raise ValueError(f"a piece of {length} tokens exceeds an empty sequence")
        rank, rest = 0, counts[length]
        while rest:
            fits = np.flatnonzero((left >= need).all(axis=1))
            if len(fits):
                share = left[fits] / room
                score = -(share @ (need / room)) if rule == "dot" else ((share - need / room) ** 2).sum(axis=1)
                g = int(fits[np.argmin(score)])
            else:
                g = len(many)
                per = int((room // need).min())
                left = np.vstack([left, room])
                many.append(-(-rest // per))
                begin.append(used)
                fill.append(0)
                used += many[g]
            per = min(int((left[g] // need).min()), rest)
            whole = min(many[g], rest // per)
            plan.append((length, rank, rank + whole * per, begin[g], per, fill[g]))
            rank, rest = rank + whole * per, rest - whole * per
            if whole < many[g]:  # the sequences that took nothing stay a group of their own
                left = np.vstack([left, left[g]])
                many.append(many[g] - whole)
                begin.append(begin[g] + whole)
                fill.append(fill[g])
            many[g], fill[g] = whole, fill[g] + per * length
            left[g] -= per * need
        open_groups = left[:, 0] >= 1
        left = left[open_groups]
        many, begin, fill = ([x for x, is_open in zip(v, open_groups) if is_open] for v in (many, begin, fill))
    return plan


def pack(pieces: DataFrame, tokens: int = MAX_TOKENS, documents: int | None = None, attention: int | None = None, rule: str = "norm") -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (a written table with doc_id, piece and length).

    By default, a sequence holds at most ``CROWDING`` times as many pieces as the average one
    would, which keeps short documents from crowding together and costs next to no sequences,
    and attention cost up to that of one piece that fills it.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row for each length
    total, size = sum(counts.values()), sum(length * n for length, n in counts.items())
    documents = documents or -(-CROWDING * total * tokens // max(size, 1))
    plan = plan_sequences(counts, tokens, documents, attention or tokens**2, rule)
    slots = spark.createDataFrame(plan, "slot_length long, low long, high long, first long, per long, fill long")
    ranked = number_rows(pieces, ["length"], ["doc_id", "piece"], "rank", total)
    match = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    step = F.col("rank") - F.col("low")
    sequence = F.col("first") + F.floor(step / F.col("per"))
    offset = F.col("fill") + (step % F.col("per")) * F.col("length")
    placed = ranked.join(F.broadcast(slots), match)  # a few rows for each length
    return placed.select(*pieces.columns, sequence.cast("long").alias("sequence_id"), offset.cast("long").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Pieces of all documents with the sequence and offset each is packed at.

    Only documents over ``max_tokens`` are cut.  A null or empty text is the closing id 0
    alone.  Rows that repeat a doc_id are packed one by one; other columns are ignored.  With
    ``keep_ids``, every piece carries its ids, as ``sequences`` needs them.
    """
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    return pack(materialize(tokenized_pieces(docs, tokenizer, max_tokens, keep_ids)), max_tokens)


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and its ids, as little-endian 32-bit integers, for training.

    ``packed`` holds the pieces with their ids.  Each piece counts where it was packed, so
    documents that repeat a doc_id keep their own places.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # within one sequence's length
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into as few 2048-token training sequences as best-fit finds."""
    import os

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_documents(spark, data_dir), f"{folder}/word_bpe_49k.json")
