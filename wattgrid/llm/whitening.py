"""Whitening of embeddings along their leading principal components.

Spark adds up the covariance of the distinct vectors, centred first, and projects all rows.
The eigenproblem has the size of the vectors' dimension, whatever the number of rows, and is
solved on the driver: Householder reflections make the covariance tridiagonal, bisection on
Sturm counts finds the leading eigenvalues, and inverse iteration their vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.tables import materialize, read_documents

COMPONENTS = 4
STEPS = 256  # vectors are rounded down to this fraction of one
_OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis Q of a symmetric matrix Q T Q'."""
    a = matrix.astype(float).copy()
    size = len(a)
    basis = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1 :, k].copy()
        if not v[1:].any():
            continue
        v /= np.abs(v).max()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        v /= np.linalg.norm(v)
        rest = a[k + 1 :, k + 1 :]
        w = rest @ v
        w = 2 * (w - (v @ w) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), basis


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each of ``values`` (Sturm count)."""
    tiny = np.finfo(float).tiny ** 0.5
    ratio = diagonal[0] - values
    count = (ratio < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        ratio = d - values - e * e / np.where(np.abs(ratio) < tiny, -tiny, ratio)
        count += ratio < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, many: int) -> np.ndarray:
    """The ``many`` largest eigenvalues, falling, each bisected until its interval can't shrink."""
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low, high = np.full(many, (diagonal - reach).min()), np.full(many, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(many)  # so many lie below any value above the eigenvalue
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, smallest: float) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges; pivots are ``smallest`` at least."""
    size = len(diagonal)
    rows = np.zeros((size, 3))  # each row of the upper factor, from its diagonal on
    x = right.copy()
    now = np.array([diagonal[0] - shift, off[0] if size > 1 else 0.0, 0.0])
    for i in range(size - 1):
        below = np.array([off[i], diagonal[i + 1] - shift, off[i + 1] if i + 2 < size else 0.0])
        if abs(below[0]) > abs(now[0]):
            now, below = below, now
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(now[0]) < smallest:
            now[0] = smallest
        factor = below[0] / now[0]
        rows[i] = now
        x[i + 1] -= factor * x[i]
        now = np.array([below[1] - factor * now[1], below[2] - factor * now[2], 0.0])
    rows[-1] = now
    if abs(rows[-1, 0]) < smallest:
        rows[-1, 0] = smallest
    for i in range(size - 1, -1, -1):
        x[i] -= rows[i, 1] * x[i + 1] if i + 1 < size else 0.0
        x[i] -= rows[i, 2] * x[i + 2] if i + 2 < size else 0.0
        x[i] /= rows[i, 0]
    return x


def leading_components(matrix: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``many`` largest eigenvalues of a covariance, and its unit eigenvectors as columns.

    Vectors whose eigenvalues lie close together are kept orthogonal to each other.
    """
    diagonal, off, basis = tridiagonalise(matrix)
    values = leading_eigenvalues(diagonal, off, many)
    norm = max(np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0), np.finfo(float).tiny)
    random = np.random.default_rng(11)
    vectors = np.zeros((len(matrix), many))
    for i, value in enumerate(values):
        cluster = i  # where the run of close eigenvalues begins
        while cluster and values[cluster - 1] - values[cluster] <= 1e-3 * norm:
            cluster -= 1
        close = vectors[:, cluster:i]
        x = random.standard_normal(len(matrix))
        for _ in range(5):
            x = solve_shifted(diagonal, off, value, x / np.linalg.norm(x), np.finfo(float).eps * norm)
            for _ in range(2):
                x -= close @ (close.T @ x)
        vectors[:, i] = x / np.linalg.norm(x)
    return values, basis @ vectors


def whole_vectors(table: DataFrame, column: str) -> DataFrame:
    """vec_id and ``x``, the vector in whole steps, of the rows whose vector is complete and finite."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    return table.filter(finite).select(F.col("vec_id").cast("long"), steps.alias("x"))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of an Arrow column as rows; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _added_up(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the matrix that ``part`` makes of each batch.

    Every task adds up its own; their rows are then added up by row number.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column("x"), size))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "sums": pa.array([r.tobytes() for r in total], pa.binary())})

    kind = part(np.zeros((1, size), np.int64)).dtype

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(r, kind) for r in rows["sums"])
        return pd.DataFrame({"row": rows["row"].iloc[:1], "sums": [total.tobytes()]})

    sums = vectors.mapInArrow(add, "row int, sums binary").groupBy("row").applyInPandas(merge, "row int, sums binary")
    return np.array([np.frombuffer(r["sums"], kind) for r in sums.orderBy("row").collect()])  # as large as the matrix


def whiten(table: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each complete vector and leading component, with the whitened value.

    Rows whose vector is null or holds null, infinite or undefined entries are left out.
    Entries become whole numbers of steps of 1/256.  The components are those of the distinct
    vectors, so copies don't weigh more; all rows are projected, repeated ones too.  Of vectors
    of different lengths, the shorter ones end in zeros.  Components along which nothing varies
    can't be whitened and are left out, so a table with fewer than two distinct vectors gives
    no rows.  Other columns are ignored.

    ``n`` is the number of distinct vectors, ``deviation`` the exact squared distance between n
    times the vector and their sum (null beyond 64 bits), ``explained`` the component's share of
    the variance, and ``identity_error`` how far the whitened covariance is from the identity.
    """
    spark = table.sparkSession
    rows = materialize(whole_vectors(table, column))
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    empty = spark.createDataFrame([], _OUTPUT)
    if not size:
        return empty
    distinct = materialize(rows.select("x").distinct())
    n = distinct.count()
    total = _added_up(distinct, size, lambda x: x.sum(axis=0, keepdims=True))[0]
    mean = total / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _added_up(distinct, size, products) / n
    trace = np.trace(covariance)
    values, vectors = leading_components(covariance, min(components, size))
    varied = values > size * np.finfo(float).eps * trace
    if not varied.any():
        return empty
    values, scaled = values[varied], vectors[:, varied] / np.sqrt(values[varied])

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return np.concatenate([white.T @ white, white.sum(axis=0, keepdims=True)])

    sums = _added_up(distinct, size, whitened_products) / n
    error = float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(len(values))).max())
    shared = spark.sparkContext.broadcast((total, mean, scaled, values / trace))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, mean, scaled, explained = shared.value
        many = len(explained)
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            apart = n * x - total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            fits &= (np.abs(float(n) * x - total) < 2.0**62).all(axis=1)
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), many))),
                    pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * many, n)),
                    deviation.take(pa.array(np.repeat(np.arange(len(x)), many))),
                    pa.array(((x - mean) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(x) * many, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, _OUTPUT)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their four leading components, whitened."""
    return whiten(read_documents(spark, data_dir, "embeddings"))
