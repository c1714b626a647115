"""Lempel-Ziv phrase fingerprints of texts.

A text is parsed into phrases: each is the shortest string that is not yet in the text's
dictionary, which it then joins.  Texts that compress alike share phrases.  The fingerprint
is the smallest hashes of the phrase set, and two fingerprints estimate the share of phrases
that their texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wattgrid.llm.words import byte_span_hashes

SIZE = 128


class PhraseParser:
    """The phrases of the bytes fed so far; a rest that repeats a known phrase adds none."""

    def __init__(self):
        self.tree: dict[int, int] = {}
        self.ends: list[int] = []
        self.node = self.position = 0

    def feed(self, data: bytes) -> PhraseParser:
        tree, ends, node = self.tree, self.ends, self.node
        known = tree.get
        for position, code in enumerate(data, self.position + 1):
            step = node | code
            node = known(step)
            if node is None:
                ends.append(position)
                tree[step] = len(ends) << 8
                node = 0
        self.node, self.position = node, self.position + len(data)
        return self

    def copy(self) -> PhraseParser:
        """A parser that goes on from here on its own."""
        other = PhraseParser()
        other.tree, other.ends, other.node, other.position = self.tree.copy(), self.ends.copy(), self.node, self.position
        return other


def _smallest(data: bytes, ends: list[int], size: int) -> str:
    if not ends:
        return ""
    ends = np.array(ends, np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    hashes = (byte_span_hashes(np.frombuffer(data, np.uint8), starts, ends) >> np.uint64(32)).astype(">u4")
    return np.unique(hashes)[:size].tobytes().hex()


def signature(text: str | None, size: int = SIZE) -> str:
    """The ``size`` smallest 32-bit phrase hashes in rising order, 8 hex digits each."""
    data = (text or "").encode()
    return _smallest(data, PhraseParser().feed(data).ends, size)


def version_signatures(text: str | None, edited: str | None, size: int = SIZE) -> tuple[str, str]:
    """Signatures of two versions of a text; what they begin with in common is parsed once."""
    a, b = (text or "").encode(), (edited or "").encode()
    least = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, least) != np.frombuffer(b, np.uint8, least)) if least else ()
    shared = int(differ[0]) if len(differ) else least
    first = PhraseParser().feed(a[:shared])
    second = first.copy()
    return _smallest(a, first.feed(a[shared:]).ends, size), _smallest(b, second.feed(b[shared:]).ends, size)


def _similarity(a: str, b: str, size: int) -> float:
    x, y = (np.frombuffer(bytes.fromhex(v), ">u4") for v in (a, b))
    if not len(x) or not len(y):
        return float(len(x) == len(y))
    union = np.union1d(x, y)[:size]
    return float(np.isin(union, np.intersect1d(x, y, assume_unique=True), assume_unique=True).mean())


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column.  Null is empty, and an empty text has an empty fingerprint."""

    @F.pandas_udf("string")
    def sign(texts: pd.Series) -> pd.Series:
        return texts.map(signature)

    return sign(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share, 0 to 1, of two texts' phrases that both have; two empty texts are alike."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_similarity(x or "", y or "", SIZE) for x, y in zip(left, right)], dtype=float)

    return compare(a, b)


def compare_in_order(rows: DataFrame, group: str, text: str = "text", edited: str = "edited") -> DataFrame:
    """Fingerprints of two texts of every row, their likeness, and that to the next row's text.

    ``rows`` must lie sorted within their partitions, each group in one of them; they are read
    once, as they lie, so nothing is shuffled.  Adds ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (null for a group's last row) in place of the two texts.
    Null texts are empty, but a row whose edited text is null only serves as a neighbour: it
    gets no fingerprint of it and no likeness to it.
    """
    kept = [f for f in rows.schema.fields if f.name not in (text, edited)]
    place = [f.name for f in kept].index(group)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list | None = None  # the last row, which waits for the one after it
        for batch in batches:
            done = []
            columns = [batch.column(f.name).to_pylist() for f in kept]
            for *values, one, other in zip(*columns, batch.column(text), batch.column(edited)):
                mark, changed = version_signatures(one.as_py(), other.as_py()) if other.is_valid else (signature(one.as_py()), None)
                near = _similarity(mark, changed, SIZE) if changed is not None else None
                if held is not None:
                    done.append([*held, _similarity(held[len(kept)], mark, SIZE) if held[place] == values[place] else None])
                held = [*values, mark, changed, near]
            yield _batch(done)
        if held is not None:
            yield _batch([[*held, None]])

    added = "fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], added])
    types = pa.schema([*to_arrow_schema(rows.select(*[f.name for f in kept]).schema), *[pa.field(c.split()[0], pa.string() if c.endswith("string") else pa.float64()) for c in added.split(", ")]])

    def _batch(done: list[list]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types)], schema=types)

    return rows.mapInArrow(compare, schema)
