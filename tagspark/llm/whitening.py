"""Whitened embeddings: uncorrelated components of variance one.

Entries are first put on a whole-number grid, so that counts and sums are exact
in any order.  Two passes give the sums and the covariance.  Its components come
from spectral divide and conquer: the sign of the covariance less a shift, found
by the polar iteration of Nakatsukasa and Higham (QDWH), is a projector onto the
directions whose variance exceeds the shift.  The covariance is restricted to
them and split again, until single directions are left.  Only the halves that
hold the wanted components are split further.  The components are then sent to
all tasks (a few rows of numbers) and every vector is projected.

Odd rows: a vector that is null, or holds a null, infinite or undefined entry, is
left out.  So is one whose length is not the table's commonest (the greater one
on a tie).  Entries beyond a million count as a million.  Repeated rows count as
often as they occur.  Components without variance are left out, so equal vectors
or an empty table give no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tagspark.llm.sums import outer_sum

#: Grid steps in one unit, and what is added to keep the numbers positive.
STEPS, OFFSET = 1024, 100_000
MOST_ENTRY = 1e6
LONG_MAX = (1 << 63) - 1


def grid(column: pa.Array, dims: int | None = None) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Which rows hold usable vectors, and for each length the whole-number vectors of its rows.

    With ``dims`` only vectors of that length are usable.
    """
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(column)
    values = pc.fill_null(flat.cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    bad = np.concatenate(([0], np.cumsum(~np.isfinite(values))))
    usable = (sizes > 0) & (bad[starts[1:]] == bad[starts[:-1]])
    if dims is not None:
        usable &= sizes == dims
    found = []
    for size in np.unique(sizes[usable]).tolist():
        at = starts[:-1][usable & (sizes == size)]
        vectors = values[at[:, None] + np.arange(size)]
        found.append((size, np.floor(np.clip(vectors, -MOST_ENTRY, MOST_ENTRY) * STEPS).astype(np.int64) + OFFSET))
    return usable, found


def sums(vectors: DataFrame, column: str = "embedding") -> tuple[int, np.ndarray]:
    """The number of usable vectors and their exact sum in each dimension."""

    def partial(batches):
        total: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for size, x in grid(batch.column(0))[1]:
                n, s = total.get(size, (0, np.zeros(size, np.int64)))
                total[size] = n + len(x), s + x.sum(axis=0)
        for size, (n, s) in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, size), pa.int32()), pa.array(np.arange(size), pa.int32()), pa.array(np.full(size, n), pa.int64()), pa.array(s)],
                ["dims", "dim", "n", "total"],
            )

    parts = vectors.select(column).mapInArrow(partial, "dims int, dim int, n long, total long")
    per_dim = parts.groupBy("dims", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    commonest = per_dim.where("dim = 0").orderBy(F.desc("n"), F.desc("dims")).select("dims").first()
    if commonest is None:
        return 0, np.zeros(0, np.int64)
    rows = per_dim.where(F.col("dims") == commonest.dims).orderBy("dim").collect()
    return rows[0].n, np.array([r.total for r in rows], np.int64)


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, which is its sign: 1 and -1 in place of its eigenvalues."""
    x = a / np.linalg.norm(a)
    eye = np.eye(len(a))
    low = 1e-17  # no singular value of x that matters is smaller
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - low**2) / (low**2 * root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        halves = np.linalg.qr(np.concatenate((np.sqrt(r) * x, eye)))[0]
        after = q / r * x + (p - q / r) / np.sqrt(r) * halves[: len(a)] @ halves[len(a) :].T
        after = (after + after.T) / 2
        moved = np.linalg.norm(after - x)
        x, low = after, min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if low > 1 - 1e-15 and moved < 1e-10:
            break
    return x


def _halves(a: np.ndarray, scale: float) -> tuple[np.ndarray, int]:
    """An orthonormal basis whose first columns span the eigenvectors above a shift, and their number.

    Eigenvalues that agree to within rounding of ``scale`` need no split: any basis
    is one of eigenvectors, so the first column is taken off.
    """
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    start = np.random.default_rng(n).standard_normal((n, n))
    for shift in (np.median(np.diag(a)), mean, *(mean + spread * f for f in (0.1, -0.1, 0.3, -0.3, 0.02, -0.02))):
        projector = (polar(a - shift * np.eye(n)) + np.eye(n)) / 2
        above = round(np.trace(projector))
        if 0 < above < n and np.linalg.norm(projector @ projector - projector) < 1e-10 * n:
            basis = np.linalg.qr(projector @ start[:, :above])[0]
            return np.linalg.qr(projector @ basis, mode="complete")[0], above
    if spread > 1e-13 * scale:
        raise ArithmeticError("no shift separates the eigenvalues")
    return np.eye(n), 1


def components(a: np.ndarray, most: int, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    n = len(a)
    scale = np.linalg.norm(a) if scale is None else scale
    off = np.linalg.norm(a - np.diag(np.diag(a)))
    if n == 1 or off <= 1e-16 * scale:  # all directions are separate
        order = np.argsort(-np.diag(a), kind="stable")[:most]
        return np.diag(a)[order], np.eye(n)[:, order]
    basis, above = _halves(a, scale)
    parts = []
    for half in (basis[:, :above], basis[:, above:]):
        if most > 0:
            inner = half.T @ a @ half
            values, vectors = components((inner + inner.T) / 2, most, scale)
            parts.append((values, half @ vectors))
            most -= half.shape[1]
    return np.concatenate([v for v, _ in parts]), np.concatenate([u for _, u in parts], axis=1)


@dataclass
class Whitening:
    """What a table's vectors are whitened with: ``to_unit`` holds one column for each component."""

    n: int
    sums: np.ndarray
    to_unit: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n


def fit(vectors: DataFrame, column: str = "embedding", most: int = 8) -> Whitening:
    """The ``most`` strongest components of the vectors, and how far their whitened covariance is from the identity."""
    n, total = sums(vectors, column)
    dims = len(total)
    found = Whitening(n, total, np.zeros((dims, 0)), np.zeros(0), 0.0)
    if not n:
        return found

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        own = grid(batch.column(0), dims)[1]
        return found.centred(own[0][1]) if own else np.zeros((0, dims))

    covariance = outer_sum(vectors.select(column), centred, dims) / n
    trace = np.trace(covariance)
    if trace <= 0:
        return found
    values, directions = components(covariance, min(most, dims))
    real = values > trace * dims * 1e-15
    to_unit = directions[:, real] / np.sqrt(values[real])
    found = Whitening(n, total, to_unit, values[real] / trace, 0.0)
    whitened = outer_sum(vectors.select(column), lambda batch: centred(batch) @ to_unit, to_unit.shape[1]) / n
    found.identity_error = float(np.abs(whitened - np.eye(len(whitened))).max())
    return found


def _deviation(away: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row; null where it exceeds a long."""
    if not away.size or int(np.abs(away).max()) ** 2 * away.shape[1] <= LONG_MAX:
        return pa.array((away * away).sum(axis=1), pa.int64())
    exact = [sum(v * v for v in row) for row in away.tolist()]
    return pa.array([v if v <= LONG_MAX else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, model: Whitening, key: str, column: str = "embedding") -> DataFrame:
    """For each usable vector its ``key``, its ``deviation`` from the mean and its ``whitened`` components.

    The deviation is the sum over dimensions of (n times entry - sum) squared, on
    the grid and exact; it is null where it exceeds a long.
    """
    dims, width = len(model.sums), model.to_unit.shape[1]

    def project(batches):
        for batch in batches:
            usable, own = grid(batch.column(1), dims)
            if own and width:
                x = own[0][1]
                unit = model.centred(x) @ model.to_unit
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * width, pa.int32()), pa.array(unit.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).filter(pa.array(usable)), _deviation(model.n * x - model.sums), lists], ["key", "deviation", "whitened"]
                )

    fields = [StructField("key", vectors.schema[key].dataType), StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))]
    return vectors.select(key, column).mapInArrow(project, StructType(fields)).withColumnRenamed("key", key)
