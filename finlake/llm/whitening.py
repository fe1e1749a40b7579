"""Whiten embeddings: turn them to their principal components, each with variance one.

1. **Sums.**  Components become integers, so counts and sums over all vectors are exact.
2. **Scatter.**  A second pass centres every vector before it multiplies, so nothing cancels even where
   the mean is far larger than the spread.  Each task adds up its own products; only their total, a
   number for each two dimensions, reaches the driver.
3. **Factor.**  A Cholesky factorisation, largest remaining variance first, writes the covariance as
   ``L L'`` and stops at dimensions that only repeat others.
4. **Rotate.**  Pairs of columns of ``L`` are rotated until all columns are orthogonal.  Their squared
   lengths are then the eigenvalues, and the columns scaled to length one the components.  Working on the
   factor itself keeps small eigenvalues accurate.
5. **Project.**  A last pass gives every vector its whitened coordinates, whose covariance is then measured.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.lake import checkpoint
from finlake.llm.centroids import integer_vectors

SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
MAX_SWEEPS = 60


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``l`` with as many columns as ``a`` has rank, and ``l @ l.T == a``; largest remaining diagonal first."""
    rest, left = a.copy(), np.ones(len(a), bool)
    columns, least = [], len(a) * np.finfo(float).eps * a.diagonal().max(initial=0)
    while left.any():
        pivot = int(np.argmax(np.where(left, rest.diagonal(), -np.inf)))
        if rest[pivot, pivot] <= least:
            break
        column = np.where(left, rest[:, pivot] / np.sqrt(rest[pivot, pivot]), 0)
        rest -= np.outer(column, column)
        left[pivot] = False
        columns.append(column)
    return np.array(columns).reshape(-1, len(a)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated, two by two, until all are orthogonal; the longest first."""
    w, eps = factor.copy(), np.finfo(float).eps
    n = w.shape[1] + w.shape[1] % 2
    w = np.hstack([w, np.zeros((len(w), n - w.shape[1]))])
    ring = np.arange(n)
    for _ in range(MAX_SWEEPS):
        turned = False
        for _ in range(n - 1):  # as in a tournament, every column meets each other one once
            p, q = ring[:n // 2], ring[:n // 2 - 1:-1]
            a, b = w[:, p], w[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            turn = np.abs(ab) > 4 * eps * np.sqrt(aa * bb)
            if turn.any():
                turned = True
                p, q, a, b = p[turn], q[turn], a[:, turn], b[:, turn]
                zeta = (bb[turn] - aa[turn]) / (2 * ab[turn])
                tangent = np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta))
                cosine = 1 / np.hypot(1, tangent)
                w[:, p], w[:, q] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if not turned:
            break
    lengths = (w * w).sum(axis=0)
    return w[:, np.argsort(-lengths, kind="stable")[:factor.shape[1]]]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and their unit eigenvectors as columns."""
    w = orthogonal_columns(pivoted_cholesky(covariance))
    values = (w * w).sum(axis=0)
    return values, w / np.sqrt(values)


def _total(rows: DataFrame, task, n: int, kind: type) -> np.ndarray:
    """The sum over all tasks of the ``n`` numbers that each gives."""
    name = "long" if kind is np.int64 else "double"

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = task(batches)
        at = np.flatnonzero(numbers)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(numbers[at])], names=["at", "part"])

    out = np.zeros(n, kind)
    for r in rows.mapInArrow(told, f"at long, part {name}").groupBy("at").agg(F.sum("part").alias("total")).collect():
        out[r["at"]] = r["total"]
    return out


def _matrix(column: pa.Array, n_dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_dims)


def _whiten_equal(rows: DataFrame, n_dims: int, n_components: int) -> DataFrame:
    """Whiten ``rows`` (``id, x``), all of ``n_dims`` components, by their own covariance."""

    def sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(n_dims + 1, np.int64)
        for batch in batches:
            total += [batch.num_rows, *_matrix(batch.column(1), n_dims).sum(axis=0)]
        return total

    n, *total = _total(rows, sums, n_dims + 1, np.int64).tolist()
    total = np.array(total)
    mean = total / n

    def scatter(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        out = np.zeros((n_dims, n_dims))
        for batch in batches:
            apart = _matrix(batch.column(1), n_dims) - mean
            out += apart.T @ apart
        return out.ravel()

    covariance = _total(rows, scatter, n_dims * n_dims, np.float64).reshape(n_dims, n_dims) / n
    values, vectors = principal_components((covariance + covariance.T) / 2)
    values, vectors = values[:n_components], vectors[:, :n_components]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), n_dims)
            apart = n * x - total
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            whitened = (x - mean) @ vectors / np.sqrt(values)
            ends = np.arange(len(x) + 1, dtype=np.int32) * len(values)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((apart * apart).sum(axis=1), mask=~fits),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))], names=["vec_id", "deviation", "w"])

    found = checkpoint(rows.mapInArrow(project, "vec_id long, deviation long, w array<double>"))
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    apart = [F.abs(F.covar_pop(F.get("w", F.lit(i)), F.get("w", F.lit(j))) - float(i == j)) for i, j in pairs]
    error = max(found.agg(*apart).first()) if pairs else 0.0
    explained = F.array(*[F.lit(float(v)) for v in values / covariance.trace()])
    return found.select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))


def whiten_vectors(vectors: DataFrame, *, n_components: int = 8, scale: int = 1024, shift: int = 100_000, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """One row for each vector and principal component: see ``SCHEMA``.

    Components ``c`` become ``floor(scale * c) + shift``.  Left out are vectors that are null, empty, or hold a
    null, non-finite or huge component (2**26 or more after scaling).  ``n`` counts the vectors of the fit,
    ``deviation`` is the squared distance from their mean times ``n`` squared, exact, or null beyond 64 bits,
    ``whitened`` the coordinate, ``explained`` the component's share of all variance, and ``identity_error`` how
    far the covariance of the whitened coordinates is from the identity at most.  Components without variance
    are left out, so equal vectors, or a single one, give no rows.  Vectors of different lengths come from
    different models: each length has a fit of its own.  Repeated rows and null ids are vectors of their own.
    """
    rows = integer_vectors(vectors, scale, id_col=id_col, vector_col=vector_col)
    rows = checkpoint(rows.select("id", F.transform("x", lambda x: x + shift).alias("x")))
    lengths = sorted(r.n for r in rows.select(F.size("x").alias("n")).distinct().collect())
    parts = [_whiten_equal(rows.where(F.size("x") == n), n, n_components) for n in lengths]
    return reduce(DataFrame.unionByName, parts) if parts else vectors.sparkSession.createDataFrame([], SCHEMA)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened coordinates of every stored embedding."""
    return whiten_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
