"""Whitening of embeddings: uncorrelated components of unit variance, by shifted Cholesky QR.

The covariance of ill-conditioned vectors loses the small components when it is formed directly. Here
the centred rows A are factored as Q R instead. Each pass over the rows sums the Gram matrix of what the
factors so far leave of them (a triangular solve per row), and its Cholesky factor joins R; a small shift
on the diagonal keeps the factorisation going. After three passes Q is orthonormal to rounding, so that
the singular values and vectors of the small matrix R are those of A. Tasks send sums of one matrix only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm.texts import read, store

#: Entries become whole numbers: so many steps to one, and an offset that keeps usual ones positive.
STEPS, OFFSET = 64, 1_000_000
_EPS = np.finfo(float).eps
_EXACT = 2.0**52


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``x``, the entries as whole numbers, of every usable vector.

    Left out are null vectors, those with a null or non-finite entry or one too large to be exact
    (2 ** 52 steps), and those whose length differs from the most common one.
    """
    steps = F.transform(F.col(vector_col), lambda c: F.coalesce(c.cast("double") * STEPS, F.lit(float("nan"))))
    usable = F.forall("steps", lambda c: F.abs(c) < _EXACT)  # NaN is larger than all numbers
    rows = store(vectors.select(F.col(id_col).alias("id"), steps.alias("steps")).filter(usable & (F.size("steps") > 0))
                 .select("id", F.transform("steps", lambda c: F.floor(c) + OFFSET).alias("x")))
    size = F.size("x")
    usual = rows.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(size == (usual["size"] if usual else 0))


def _blocks(batch: pa.RecordBatch, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of a batch as matrices of at most ``limit`` entries (one row at least), each with its first row's number."""
    x = batch.column("x")
    width = len(x[0]) if len(x) else 1
    rows = x.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    step = max(1, limit // width)
    for first in range(0, len(rows), step):
        yield first, rows[first:first + step]


def _sum(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum ``of`` each block over all rows; Spark adds up the tasks' sums entry by entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, block in _blocks(batch):
                total = of(block) if total is None else total + of(block)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    sums = rows.select("x").mapInArrow(add, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("at").collect()])


def _solve(factors: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn, column by column."""
    for r in factors:
        out = np.zeros_like(rows)
        for j in range(len(r)):
            out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
        rows = out
    return rows


def triangular_factor(rows: DataFrame, centred: Callable[[np.ndarray], np.ndarray], n: int, size: int) -> np.ndarray:
    """R of the QR factorisation of all centred rows."""
    factors: list[np.ndarray] = []
    for number in range(3):
        def gram(block: np.ndarray) -> np.ndarray:
            q = _solve(factors, centred(block))
            return q.T @ q

        g = _sum(rows, gram, "double").reshape(size, size)
        largest = max(float(np.linalg.norm(g, 2)), np.finfo(float).tiny)
        # The first shift covers the rounding of the whole sum; later Gram matrices are near one.
        shift = 11 * _EPS * (n * size + size * (size + 1) if number == 0 else size) * largest
        factors = [*factors, np.linalg.cholesky((g + g.T) / 2 + shift * np.eye(size)).T]
    r = np.eye(size)
    for factor in factors:
        r = factor @ r
    return r


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project every usable vector on the principal components of all, scaled to unit variance.

    Returns a row per vector and component (numbered from 1 by falling variance): the id, ``component``,
    ``n`` vectors, ``deviation`` (the exact sum of ``(n * x - sum) ** 2`` over the entries, null where it
    exceeds 64 bits), ``whitened``, ``explained`` (share of the total variance) and ``identity_error``, the largest
    entry by which the covariance of ``whitened`` differs from the identity. Components whose variance
    is zero to rounding can't be scaled and are left out, so equal vectors, a single one or an empty table
    give no rows. Repeated ids keep their rows. ``whole_vectors`` says which vectors are usable.
    """
    rows = whole_vectors(vectors, id_col, vector_col)
    n = rows.count()
    sums = _sum(rows, lambda x: x.sum(axis=0), "long").astype(np.int64)
    size = len(sums)
    low = sums // max(n, 1)
    rest = sums - low * n  # 0 to n - 1: keeps products small and exact

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - low) - rest / n

    base, scale, explained, error = np.zeros((size, 0)), np.zeros(0), np.zeros(0), 0.0
    if n > 1:
        _, sigma, right = np.linalg.svd(triangular_factor(rows, centred, n, size))
        kept = np.flatnonzero(sigma > sigma[0] * _EPS * 64 * size)[:components] if sigma[0] > 1e-6 else np.zeros(0, int)
        base, scale = right[kept].T, sigma[kept] / np.sqrt(n)
        explained = sigma[kept] ** 2 / max(float((sigma**2).sum()), np.finfo(float).tiny)
    if len(scale):
        def second(x: np.ndarray) -> np.ndarray:
            w = centred(x) @ base / scale
            return np.vstack([w.T @ w, w.sum(axis=0)])

        moments = _sum(rows, second, "double").reshape(-1, len(scale)) / n
        error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(scale))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(scale)
        for batch in batches:
            for first, x in _blocks(batch) if k else ():
                far = np.abs(x - low).max() * float(n) + n
                exact = (x - low).astype(np.int64 if far * far * size < 2.0**62 else object) * n - rest
                deviation = [v if v < 2**63 else None for v in (exact * exact).sum(axis=1).tolist()]
                m = len(x)
                ids = batch.column("id").slice(first, m).take(pa.array(np.repeat(np.arange(m), k)))
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, n)),
                    pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(m), k))),
                    pa.array((centred(x) @ base / scale).ravel()), pa.array(np.tile(explained, m)),
                    pa.array(np.full(m * k, error))], names=names)

    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        project, f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every usable vector in ``embeddings``."""
    return whiten(read(spark, data_dir, "embeddings"))
