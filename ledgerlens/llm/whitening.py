"""Whiten embeddings with a shifted CholeskyQR of their centred table.

Entries are fixed-point numbers: x = floor(64 c) + 1000000.  The table to fit on
holds each distinct x vector once, so copies carry no weight.  It is far too
long for one machine but only as wide as an embedding, hence all passes over it
return small square matrices:

1. A Gram matrix of the centred rows, shifted so that its Cholesky factor
   exists, gives triangular factor R.  Rows are orthogonalised by solving with R.
2. The next pass does the same with the orthogonalised rows, until they are
   orthonormal.  The product of all factors is the R of an exact QR.
3. The singular vectors of that R are the components, its squared singular
   values divided by the number of rows their variances.

Squaring the data would halve the digits; the repeated passes win them back.

Defined results: rows whose vector is null, empty, of another length than most,
or has null or non-finite entries (or entries beyond 2^46, whose x is not exact)
are dropped.  Components without variance are not returned, so a table of fewer
than two distinct vectors gives an empty result.  Repeated rows each get their
result.  ``deviation`` is null where it exceeds 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import stored

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
LARGEST = float(1 << 46)
# Values in memory at a time, as doubles.
BLOCK_VALUES = 1 << 21
PASSES = 10


class Whitening(NamedTuple):
    """What the distinct vectors tell: their number, sums, and components.

    ``project`` turns centred vectors into whitened ones; ``variance`` belongs
    to its columns and ``total`` is the variance in all directions.
    """

    n: int
    sums: list[int]
    project: np.ndarray
    variance: np.ndarray
    total: float


def encoded(vectors: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and x vectors of the usable rows, a block at a time."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == width)
    step = max(1, BLOCK_VALUES // width)
    for first in range(0, len(rows), step):
        at = rows[first:first + step]
        values = vectors.take(pa.array(at)).flatten().cast(pa.float64())
        c = values.to_numpy(zero_copy_only=False).reshape(-1, width)
        fits = (np.abs(c) < LARGEST).all(axis=1)  # false for NaN, which nulls become
        yield at[fits], np.floor(c[fits] * SCALE).astype(np.int64) + OFFSET


def _packed(batches, width):
    for batch in batches:
        for _, x in encoded(batch.column(0), width):
            fixed = pa.Array.from_buffers(pa.binary(8 * width), len(x), [None, pa.py_buffer(x.tobytes())])
            yield pa.RecordBatch.from_arrays([fixed.cast(pa.binary())], ["x"])


def _unpacked(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    step = max(1, BLOCK_VALUES // width)
    for first in range(0, len(column), step):
        part = column.slice(first, step).cast(pa.binary(8 * width))
        data = np.frombuffer(part.buffers()[1], np.int64)
        yield data[part.offset * width:(part.offset + len(part)) * width].reshape(-1, width)


def _sums(codes: DataFrame, width: int) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension."""

    def partial(batches):
        for batch in batches:
            for x in _unpacked(batch.column(0), width):
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(width, dtype=np.int32)), pa.array(np.full(width, len(x))),
                    pa.array((x >> 26).sum(axis=0)), pa.array((x & ((1 << 26) - 1)).sum(axis=0)),
                ], ["i", "n", "high", "low"])

    exact = lambda name: F.sum(F.col(name).cast("decimal(20,0)")).alias(name)
    rows = (codes.mapInArrow(partial, "i int, n bigint, high bigint, low bigint")
            .groupBy("i").agg(F.sum("n").alias("n"), exact("high"), exact("low")).orderBy("i").collect())
    return (rows[0].n if rows else 0), [(int(r.high) << 26) + int(r.low) for r in rows]


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """x minus the mean, with whole parts subtracted before rounding."""
    whole = np.array([s // n for s in sums], np.int64)
    rest = np.array([(s % n) / n for s in sums])
    return (x - whole) - rest


def solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """The rows Q for which Q times the product of upper triangular factors is ``rows``."""
    for r in factors:
        out = np.empty_like(rows)
        for j in range(len(r)):
            out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
        rows = out
    return rows


def _gram(codes: DataFrame, width: int, prepared: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of row' row over all prepared rows; what tasks send is as small as the result."""

    def partial(batches):
        total = None
        for batch in batches:
            for x in _unpacked(batch.column(0), width):
                q = prepared(x)
                total = q.T @ q if total is None else total + q.T @ q
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], ["i", "j", "v"])

    sums = codes.mapInArrow(partial, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    i, j, v = (sums[name].to_numpy() for name in ("i", "j", "v"))
    out = np.zeros((i.max() + 1, i.max() + 1))
    out[i, j] = out[j, i] = v
    return out


def shifted_cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular factor of the matrix, its diagonal raised as far as needed."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * np.finfo(float).eps * np.trace(gram))


def fit(codes: DataFrame, width: int, components: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct vectors in ``codes``; None if they don't vary."""
    n, sums = _sums(codes, width)
    if n < 2:
        return None
    gram = _gram(codes, width, lambda x: centred(x, n, sums))
    used = np.flatnonzero(np.diag(gram) > 0)  # constant dimensions are exactly zero
    if not len(used):
        return None
    total = float(np.trace(gram)) / n
    gram = gram[np.ix_(used, used)]
    shift = 10 * len(used) * np.finfo(float).eps * np.trace(gram)
    factors = [shifted_cholesky(gram, shift)]
    for _ in range(PASSES):
        gram = _gram(codes, width, lambda x: solved(centred(x, n, sums)[:, used], factors))
        factors.append(shifted_cholesky(gram, 0.0))
        if np.abs(gram - np.eye(len(used))).max() < 1e-8:  # what is left, the last factor took
            break
    r = np.eye(len(used))
    for factor in factors:
        r = factor @ r
    _, sigma, directions = np.linalg.svd(r)
    sigma = sigma[:components][sigma[:components] > 1e-12 * sigma[0]]
    project = np.zeros((width, len(sigma)))
    project[used] = directions[:len(sigma)].T * (np.sqrt(n) / sigma)
    return Whitening(n, sums, project, sigma ** 2 / n, total)


def deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Sum of (n x - S)^2 over the dimensions, exact.

    64-bit products may wrap around, but the differences come out right
    whenever the result fits.
    """
    rough = ((centred(x, n, sums) * n) ** 2).sum(axis=1)
    wrapped = np.array([s & ((1 << 64) - 1) for s in sums], np.uint64).view(np.int64)
    d = x * np.int64(n) - wrapped
    return pa.array((d * d).sum(axis=1), mask=rough >= 2.0 ** 63 * (1 - 1e-9))


def whitened(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
             components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component.

    Columns: the id, component (from 1), n, deviation, whitened, explained (the
    component's share of all variance) and identity_error (how far the whitened
    table's covariance is from the identity).
    """
    vectors = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("v"))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, "
              "explained double, identity_error double")
    widths = vectors.filter("size(v) > 0").groupBy(F.size("v").alias("width")).count()
    most = widths.orderBy(F.desc("count"), "width").first()
    width = most.width if most else 1
    codes = stored(vectors.select("v").mapInArrow(lambda b: _packed(b, width), "x binary").distinct(),
                   "distinct-vectors")
    model = fit(codes, width, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("vec_id", id_column)
    n, sums, project, variance, total = model
    k = len(variance)
    covariance = _gram(codes, width, lambda x: centred(x, n, sums) @ project) / n
    error = float(np.abs(covariance - np.eye(k)).max())

    def results(batches):
        for batch in batches:
            for rows, x in encoded(batch.column(1), width):
                again = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)).take(again),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(again), n)),
                    deviations(x, n, sums).take(again),
                    pa.array((centred(x, n, sums) @ project).ravel()),
                    pa.array(np.tile(variance / total, len(x))),
                    pa.array(np.full(len(again), error)),
                ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(results, schema).withColumnRenamed("vec_id", id_column)


def whitening_job(spark, tables_dir: str) -> DataFrame:
    """Whitened embeddings along their first sixteen components."""
    return whitened(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
