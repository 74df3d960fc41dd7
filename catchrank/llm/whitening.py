"""Whitening of vectors along their strongest principal components.

The components are found by subspace iteration.  Each round multiplies a
block of directions with the covariance matrix several times, as a Chebyshev polynomial
that damps the part of the spectrum below the block, then makes the block
orthonormal (QR) and rotates it to the best directions inside it
(Rayleigh-Ritz).  It ends when the covariance maps each wanted direction to a multiple of itself, to ``TOLERANCE``.

A product is one pass over the vectors: every task centres its vectors ``X``
and sums up ``X'XQ``, so the driver only ever holds one row for each dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrank.sources.files import cut_lineage

#: Directions iterated beyond the wanted ones, passes in a round, and rounds at most.
GUARD, DEGREE, ROUNDS = 28, 6, 200
#: Allowed length of what is left of a direction's product, relative to the largest variance.
TOLERANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float | None


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _sum_by_dimension(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], columns: int, kind: str) -> np.ndarray:
    """Sum over all vectors of ``part``, which gives a row for each dimension; tasks add up their own vectors first."""
    names = [f"c{i}" for i in range(columns)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if len(batch):
                own = part(_matrix(batch.column(0)))
                found = own if found is None else found + own
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), *map(pa.array, np.ascontiguousarray(found.T))], ["dimension", *names])

    schema = ", ".join(f"{name} {kind}" for name in names)
    rows = vectors.mapInArrow(run, f"dimension long, {schema}").groupBy("dimension").agg(*[F.sum(c).alias(c) for c in names]).collect()
    return np.array([row[1:] for row in sorted(rows)])


def strongest_components(multiply: Callable[[np.ndarray], np.ndarray], dimensions: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` unit eigenvectors of a covariance matrix with the largest eigenvalues, these, and the vectors' products."""
    q = np.linalg.qr(np.random.default_rng(5).standard_normal((dimensions, min(dimensions, k + GUARD))))[0]
    for _ in range(ROUNDS):
        z = multiply(q)
        values, turn = np.linalg.eigh((q.T @ z + z.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, z = q @ turn, z @ turn
        left = np.linalg.norm(z - q * values, axis=0)
        if left[:k].max() <= TOLERANCE * values[0]:
            return q[:, :k], values[:k], z[:, :k]
        # The unwanted variances lie between about `low` and the smallest one of the block.
        high = max(values[-1], 1e-3 * values[0])
        low = np.clip(values[-1] - left[-1], 0, 0.98 * high)
        middle, reach = (high + low) / 2, (high - low) / 2
        before, now = q, (z - middle * q) / reach
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (multiply(now) - middle * now) / reach - before
            size = np.abs(now).max()
            before, now = before / size, now / size
        q = np.linalg.qr(now)[0]
    raise ArithmeticError(f"components not found to {TOLERANCE} in {ROUNDS} rounds")


def fit_whitening(vectors: DataFrame, k: int = 4) -> Whitening:
    """Fit on a table with one column of whole-number vectors of one length, each of which counts once."""
    n = vectors.count()
    sums = _sum_by_dimension(vectors, lambda x: x.sum(axis=0)[:, None], 1, "long")[:, 0]
    mean = sums / n

    def multiply(q: np.ndarray) -> np.ndarray:
        return _sum_by_dimension(vectors, lambda x: (x - mean).T @ ((x - mean) @ q), q.shape[1], "double") / n

    spread = _sum_by_dimension(vectors, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None], 1, "double") / n
    components, variances, products = strongest_components(multiply, len(sums), k)
    sign = np.sign(components[np.abs(components).argmax(axis=0), np.arange(len(variances))])
    components, products = components * sign, products * sign
    varies = variances > TOLERANCE * spread.sum()
    scale = np.sqrt(variances[varies])
    errors = np.abs(components[:, varies].T @ products[:, varies] / np.outer(scale, scale) - np.eye(len(scale)))
    return Whitening(n, sums, components, np.where(varies, variances, 0), float(spread.sum()), float(errors.max()) if varies.any() else None)


def _project(fit: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fit.variances)
        scale = np.where(fit.variances > 0, np.sqrt(fit.variances), np.nan)
        explained = fit.variances / (fit.total_variance or np.nan)
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            # Whole numbers wrap around, so the sum is right whenever it fits.
            deviation = ((fit.n * x - fit.sums) ** 2).sum(axis=1)
            too_large = ((fit.n * x.astype(float) - fit.sums) ** 2).sum(axis=1) >= 2.0 ** 63
            whitened = (x - fit.sums / fit.n) @ fit.components / scale
            rows = len(batch) * k
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                 pa.array(np.full(rows, fit.n)), pa.array(np.repeat(deviation, k), mask=np.repeat(too_large, k)),
                 pa.array(whitened.reshape(-1), from_pandas=True), pa.array(np.tile(explained, len(batch)), from_pandas=True),
                 pa.array([fit.identity_error] * rows, pa.float64())],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, k: int = 4, steps: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's coordinates along the ``k`` strongest components, scaled to a variance of one.

    Entries are first rounded down to whole numbers of ``1 / steps``, so that sums are exact, and equal vectors
    count once in the fit.  One row for each vector and component: ``vec_id``, ``component`` from 1 by falling variance, ``n``
    (different vectors), ``deviation`` (squared distance from the mean, times ``n * n``; null if too large for a long),
    ``whitened``, ``explained`` (share of all variance) and ``identity_error`` (how far the
    whitened covariance is from the identity).

    Vectors that are null or hold null or non-finite entries take no part, nor do those of another length than most or with
    entries beyond 2**40 steps.  With fewer than ``k`` dimensions there are as many components as
    dimensions.  A component without variance has no ``whitened`` value.  Without usable vectors the result is empty.
    """
    spark = vectors.sparkSession
    entries = F.transform(F.col(vector_col).cast("array<double>"), lambda v: v * steps)
    usable = F.forall(entries, lambda v: v.isNotNull() & (F.abs(v) <= float(1 << 40)))  # NaN is larger than any number
    rows = cut_lineage(vectors.where(usable & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.transform(entries, lambda v: F.floor(v)).alias("x")))
    lengths = rows.groupBy(F.size("x").alias("length")).count().agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    if lengths is None:
        return spark.createDataFrame([], SCHEMA)
    rows = rows.where(F.size("x") == lengths)
    fit = fit_whitening(cut_lineage(rows.select("x").distinct()), k)
    return rows.mapInArrow(_project(fit), SCHEMA)


def whitened_embeddings(spark, tables_dir: str) -> DataFrame:
    """All embeddings along their four strongest components."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
