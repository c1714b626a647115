"""Chat formatting by columnar byte assembly.

For a batch of turns, numpy computes the lengths of all headers, contents and closers, their
cumulative offsets and the index of every byte, and copies all of them at once into one
preallocated Arrow buffer.  Control strings inside texts are escaped, so turns can be told
apart and read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER, AFTER_ROLE, CLOSER = "<|im_start|>", "\n", "<|im_end|>\n"
# Control strings of common chat templates, less their first character.
_TAILS = r"(?:\|[A-Za-z0-9_]+\|>|/?s>|/?INST\])"
_ESCAPE, _ESCAPED = rf"([<\[])(\\*{_TAILS})", rf"([<\[])\\(\\*{_TAILS})"
_LEARNED_ROLE = "assistant"


def escape(texts: pa.Array) -> pa.Array:
    """Put a backslash after the first character of every control string, escaped ones included."""
    return pc.replace_substring_regex(texts, _ESCAPE, r"\1\\\2")


def unescape(text: str) -> str:
    return re.sub(_ESCAPED, r"\1\2", text)


def _escape_roles(roles: pa.Array) -> pa.Array:
    roles = pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n")
    return escape(roles)


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _bytes_and_bounds(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = pa.concat_arrays([column.cast(pa.large_string())])
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), bounds


def assemble(turns: pa.Table) -> pa.RecordBatch:
    """One row per conversation from turns sorted by conversation and turn."""
    column = lambda name: turns.column(name).combine_chunks()
    roles, texts = column("role").fill_null(""), escape(column("text").fill_null(""))
    headers = pc.binary_join_element_wise(pa.scalar(HEADER), _escape_roles(roles), pa.scalar(AFTER_ROLE), "")
    segments = [headers, texts, pa.array([CLOSER])]
    stores, bounds = zip(*map(_bytes_and_bounds, segments))
    base = np.cumsum([0, *map(len, stores)])
    n = turns.num_rows
    starts = np.column_stack([bounds[0][:-1], bounds[1][:-1] + base[1], np.full(n, base[2])]).ravel()
    lengths = np.column_stack([np.diff(bounds[0]), np.diff(bounds[1]), np.full(n, len(CLOSER))]).ravel()
    ends = np.cumsum(lengths)
    buffer = np.empty(int(ends[-1]), np.uint8)
    np.take(np.concatenate(stores), np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths), out=buffer)

    ids = column("conv_id")
    known = ids.fill_null(0).to_numpy(zero_copy_only=False)
    null = ids.is_null().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate([[True], (known[1:] != known[:-1]) | (null[1:] != null[:-1])]))
    cuts = np.concatenate([[0], ends[2::3]])[np.append(first, n)]
    text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(buffer))

    # The loss mask counts characters: it covers what the assistant says and nothing else.
    sizes = np.column_stack([pc.utf8_length(s).to_numpy(zero_copy_only=False) for s in segments[:2]] + [np.full(n, len(CLOSER))])
    after = np.cumsum(sizes.ravel()).reshape(n, 3)
    shift = np.repeat(np.concatenate([[0], after[first[1:] - 1, 2]]), np.diff(np.append(first, n)))
    learned = pc.equal(roles, _LEARNED_ROLE).to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array((after[:, 0] - shift)[learned]), pa.array((after[:, 1] - shift)[learned])], ["start", "end"])
    counts = np.concatenate([[0], np.cumsum(learned)])[np.append(first, n)]
    mask = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), text.cast(pa.string()), mask], ["conv_id", "text", "loss"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, text and loss: one formatted text per conversation and its loss mask.

    Turns are ordered by turn, then role and text, nulls first.  A null text or role is empty;
    turns without a conv_id form one conversation; repeated rows are repeated turns.  ``loss``
    lists the (start, end) character spans that the assistant says.  Other columns are ignored.
    A conversation is one value, so it has to fit a task.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []  # turns of a conversation that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv_id").to_pylist()
            cut = len(ids)
            while cut and ids[cut - 1] == ids[-1]:
                cut -= 1
            if cut or (rest and rest[-1].column("conv_id")[-1].as_py() != ids[0]):
                done = [*rest, batch.slice(0, cut)]
                rest = []
                yield assemble(pa.Table.from_batches(done))
            rest.append(batch.slice(cut))
        if rest:
            yield assemble(pa.Table.from_batches(rest))

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), "text")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(build, "conv_id long, text string, loss array<struct<start:long,end:long>>")


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = [turn.removeprefix(HEADER).split(AFTER_ROLE, 1) for turn in text.split(CLOSER)[:-1]]
    return [(_unescape_role(role), unescape(said)) for role, said in turns]


def read_conversations(formatted: DataFrame) -> DataFrame:
    """conv_id, turns (role and text), learned (what the loss mask covers) and chars, from the output."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            turns = [[{"role": role, "text": said} for role, said in read_turns(text)] for text in texts]
            learned = ["".join(unescape(text[s["start"] : s["end"]]) for s in spans) for text, spans in zip(texts, batch.column("loss").to_pylist())]
            columns = [batch.column("conv_id"), pa.array(turns, kind), pa.array(learned, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turns", "learned", "chars"])

    schema = "conv_id long, turns array<struct<role:string,text:string>>, learned string, chars long"
    return formatted.select("conv_id", "text", "loss").mapInArrow(read, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: sizes and digests of all turns and of the learned text."""
    read = read_conversations(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"),
    )
