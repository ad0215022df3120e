"""Whitening of embeddings: uncorrelated directions of unit variance, the widest first.

Entries are put on a grid of whole numbers, so that their sums are exact and
don't depend on how rows are dealt to tasks.  One pass gives the mean, a
second one the covariance of the centred vectors, block by block with numpy;
each task sends one partial sum per matrix entry.  The matrix is as wide as a
vector, whatever the number of rows, so its eigenvectors are found where the
job starts, and travel with the tasks that project every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armature.llm.eigen import leading_eigenpairs

#: Rows centred and multiplied at once.
BLOCK_ROWS = 8192
#: Greater entries count as this one; sums of squares stay finite.
MOST = float(1 << 52)


@dataclass(frozen=True)
class Whitening:
    """Mean and leading directions of ``n`` grid vectors; directions without spread have no projection."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float | None = None

    def projection(self) -> np.ndarray:
        """Matrix from centred vectors to whitened ones; NaN for a direction without spread."""
        noise = np.finfo(float).eps * len(self.sums) * self.total_variance
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.components.T / np.sqrt(np.where(self.variances > noise, self.variances, np.nan))

    def explained(self) -> list[float | None]:
        """Each component's share of the whole variance."""
        return [float(e / self.total_variance) if self.total_variance > 0 else None for e in self.variances]


def grid_vectors(df: DataFrame, vector: str, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """``df`` with entries c of ``vector`` as whole numbers floor(scale * c) + shift.

    Rows whose vector is null, empty or holds null or non-finite entries are left out.
    """
    finite = lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")) & ~F.isnan(c.cast("double"))

    def whole(c: Column) -> Column:
        return F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(MOST)), F.lit(-MOST))).cast("long") + F.lit(shift).cast("long")

    kept = df.where((F.size(vector) > 0) & F.forall(vector, finite))
    return kept.withColumn(vector, F.transform(vector, whole))


def _matrices(batches: Iterator[pa.RecordBatch], vector: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of rows with equally long vectors, and these as a matrix."""
    for batch in batches:
        for i in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(i, BLOCK_ROWS)
            yield block, block.column(vector).flatten().to_numpy(zero_copy_only=False).reshape(block.num_rows, -1)


def _upper_sums(rows: DataFrame, vector: str, width: int, centred) -> np.ndarray:
    """Sum over all rows of the outer products of ``centred`` vectors of ``width`` entries, as a full matrix."""
    i, j = np.triu_indices(width)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches, vector):
            z = centred(x)
            total = z.T @ z if total is None else total + z.T @ z
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "s"])

    summed = rows.select(vector).mapInArrow(products, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).toPandas()
    out = np.zeros((width, width))
    out[summed["i"], summed["j"]] = out[summed["j"], summed["i"]] = summed["s"]
    return out


def _sums(grid: DataFrame, vector: str) -> tuple[int, np.ndarray]:
    """Number of vectors of the commonest length (the greater of equals), and their exact sums."""
    found = grid.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if found is None:
        return 0, np.zeros(0, np.int64)
    width = found["width"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for _, x in _matrices(batches, vector):
            total += x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int32()), pa.array(total)], ["i", "s"])

    summed = grid.where(F.size(vector) == width).select(vector).mapInArrow(sums, "i int, s long").groupBy("i").agg(F.sum("s").alias("s"))
    totals = np.zeros(width, np.int64)
    for row in summed.collect():
        totals[row.i] = row.s
    return found["count"], totals


def fit_whitening(grid: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening:
    """Mean and up to ``components`` leading directions of all grid vectors (see ``grid_vectors``).

    Every row counts, repeated ones too.  Vectors of another length than most
    are left out.  ``identity_error`` is measured on all whitened rows: the
    largest entry by which their covariance differs from the identity.
    """
    n, sums = _sums(grid, vector)
    width = len(sums)
    if not n:
        return Whitening(0, sums, np.zeros(0), np.zeros((0, 0)), 0.0)
    rows, mean = grid.where(F.size(vector) == width), sums / n
    covariance = _upper_sums(rows, vector, width, lambda x: x - mean) / n
    variances, directions = leading_eigenpairs(covariance, components)
    model = Whitening(n, sums, np.maximum(variances, 0.0), directions, float(np.trace(covariance)))
    projection = model.projection()
    projection = projection[:, ~np.isnan(projection).any(axis=0)]
    kept = projection.shape[1]
    if not kept:
        return model
    # A last entry of 1 makes the sums of the whitened values part of the same matrix.
    whitened = lambda x: np.column_stack([(x - mean) @ projection, np.ones(len(x))])
    moments = _upper_sums(rows, vector, kept + 1, whitened) / n
    off = moments[:kept, :kept] - np.outer(moments[kept, :kept], moments[kept, :kept]) - np.eye(kept)
    return Whitening(n, sums, model.variances, directions, model.total_variance, float(np.max(np.abs(off))))


def with_whitened(grid: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """``whitened`` (one value per component) and ``deviation`` in place of the grid vectors.

    ``deviation`` is the exact sum over dimensions of (n * x - S)**2 with n
    vectors and their sums S; null where a long can't hold it.  A component
    along which no vector varies is null.  Rows whose vectors have another
    length than the model's are left out; columns named like a result are replaced.
    """
    rest = [c for c in grid.columns if c not in {"whitened", "deviation", vector}]
    given = grid.where(F.size(vector) == len(model.sums)).select(*rest, F.col(vector).alias("_vector"))
    schema = given.drop("_vector").schema.add("whitened", T.ArrayType(T.DoubleType())).add("deviation", "long")
    n, sums = model.n, model.sums
    mean, projection = sums / max(n, 1), model.projection()

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, x in _matrices(batches, "_vector"):
            values = (x - mean) @ projection
            apart = n * x - sums
            fits = np.square(n * (x - mean)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            offsets = pa.array(np.arange(len(x) + 1) * values.shape[1], pa.int32())
            flat = pa.array(values.ravel(), mask=np.isnan(values.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in rest), pa.ListArray.from_arrays(offsets, flat), pa.array((apart * apart).sum(axis=1), mask=~fits)],
                [*rest, "whitened", "deviation"])

    return given.mapInArrow(projected, schema)
