"""Whiten embeddings: centred, uncorrelated components of unit variance.

The centred vectors are orthogonalised by shifted Cholesky QR. A pass over all
vectors adds up their Gram matrix, whose triangular factor makes them closer to
orthonormal; a shift on the diagonal keeps the factorisation possible where
vectors hardly vary in some direction. The product of the factors has the
singular values and directions of the vectors themselves, without the loss of
precision of a covariance matrix that is diagonalised directly.

Only matrices as wide as a vector leave the tasks, however many vectors there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from roadwatch.llm.scratch import materialize

PASSES = 3


@dataclass(frozen=True)
class Whitening:
    """Mean, components and variances of a set of fixed-point vectors."""

    vectors: int
    sums: tuple[int, ...]
    """Exact sum of each entry over all vectors."""
    components: np.ndarray
    """One column for each component: the direction over its standard deviation."""
    explained: tuple[float, ...]
    """Each component's share of the variance."""
    identity_error: float = 0.0
    """How far the covariance of the whitened vectors is from the identity, at most over its entries."""

    def split_mean(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as whole numbers, and what is left of each sum: ``sums = vectors * whole + left``."""
        whole, left = zip(*(divmod(s, self.vectors) for s in self.sums))
        return np.array(whole, np.int64), np.array(left, np.int64)

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean, without rounding the large parts."""
        whole, left = self.split_mean()
        return (vectors - whole) - left / self.vectors


def fixed_point(embeddings: DataFrame, column: str = "embedding", scale: int = 1024, offset: int = 0) -> DataFrame:
    """Replace each entry ``c`` of the vectors by the whole number ``floor(scale * c) + offset``.

    Sums over whole numbers are exact in any order. Vectors that are null,
    empty, or hold null or non-finite entries are dropped; so are those whose length
    is not the commonest one (of equally common ones the greatest).
    """
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(column, lambda c: F.floor(c.cast("double") * scale) + offset)
    rows = materialize(embeddings.where(finite & (F.size(column) > 0)).withColumn(column, whole), "vectors")
    lengths = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    most = lengths.first()
    return rows.where(F.size(column) == most["length"]) if most else rows


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A column of vectors of one length as a matrix with one row for each."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1)


def _add_up(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum of ``part`` over matrices of vectors: added within tasks by numpy and across them by Spark."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                now = part(_matrix(batch.column(0)))
                total = now if total is None else total + now
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    parts = rows.mapInArrow(add, f"at int, value {kind}")
    return [r[1] for r in sorted(parts.groupBy("at").agg(F.sum("value")).collect())]


def _gram(rows: DataFrame, move: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Gram matrix of all vectors after ``move``."""

    def part(vectors: np.ndarray) -> np.ndarray:
        moved = move(vectors)
        return (moved.T @ moved).ravel()

    sums = np.array(_add_up(rows, part, "double"))
    return sums.reshape(math.isqrt(len(sums)), -1)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """Learn the ``components`` directions of greatest variance from all of ``vectors``.

    ``vectors`` comes from :func:`fixed_point`. Directions without variance
    beyond rounding errors can't be whitened and are left out. None without vectors.
    """
    rows = vectors.select(column)
    sums = _add_up(rows, lambda x: np.append(x.sum(0), len(x)), "long")
    if not sums:
        return None
    centre = Whitening(int(sums[-1]), tuple(int(s) for s in sums[:-1]), np.zeros((len(sums) - 1, 0)), ())
    width = len(centre.sums)
    factor, variance = np.eye(width), 0.0
    for turn in range(PASSES):
        gram = _gram(rows, lambda x, triangle=factor.T: np.linalg.solve(triangle, centre.centred(x).T).T)
        if not turn:
            variance = float(np.trace(gram))
            if not variance:
                return centre
        shift = 11 * width * np.finfo(float).eps * float(np.trace(gram))
        factor = np.linalg.cholesky(gram + shift * np.eye(width)).T @ factor
    _, spread, directions = np.linalg.svd(factor)
    spread /= np.sqrt(1 + shift)  # The last factor is the identity but for its shift.
    kept = int((spread[:components] > 1e-7 * spread[0]).sum())
    # Of the two signs of a direction take the one whose largest entry is positive.
    directions = directions[:kept] * np.sign(directions[np.arange(kept), np.abs(directions[:kept]).argmax(1)])[:, None]
    deviations = spread[:kept] / np.sqrt(centre.vectors)
    fitted = replace(centre, components=(directions / deviations[:, None]).T, explained=tuple((spread[:kept] ** 2 / variance).tolist()))
    covariance = _gram(rows, lambda x: fitted.centred(x) @ fitted.components) / fitted.vectors
    return replace(fitted, identity_error=float(np.abs(covariance - np.eye(kept)).max()))


def whiten(vectors: DataFrame, fitted: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened``, the vector's value in every component, and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, times the square
    of the number of fitted vectors. Columns of the input with these names are replaced.
    """
    whole, left = fitted.split_mean()
    names = [c for c in vectors.columns if c not in ("whitened", "near", "cross")]
    schema = vectors.select(*names).schema.add("whitened", ArrayType(DoubleType())).add("near", "long").add("cross", "long")

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(column)) if len(batch) else np.zeros((0, len(whole)), np.int64)
            away = rows - whole
            values = fitted.centred(rows) @ fitted.components
            starts = np.arange(0, values.size + 1, max(1, values.shape[1]), dtype=np.int32) if values.size else np.zeros(len(rows) + 1, np.int32)
            whitened = pa.ListArray.from_arrays(pa.array(starts), pa.array(values.ravel()))
            added = [whitened, pa.array((away**2).sum(1)), pa.array((away * left).sum(1))]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + added, [*names, "whitened", "near", "cross"])

    # (n x - S)^2 = n^2 a^2 - 2 n a b + b^2 with a = x - whole and b = left; its parts fit 64 bits, the sum may not.
    n = F.lit(fitted.vectors).cast("decimal(19,0)")
    exact = n * n * F.col("near") - n * 2 * F.col("cross") + F.lit(sum(int(b) ** 2 for b in left)).cast("decimal(38,0)")
    return vectors.select(*names).mapInArrow(project, schema).withColumn("deviation", exact.cast("decimal(38,0)")).drop("near", "cross")
