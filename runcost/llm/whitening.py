"""Whiten vectors: project them on their principal components, each scaled to unit variance.

The centred vectors are reduced to one small triangular matrix by QR decompositions of blocks, first
within partitions, then over ever fewer tasks. Its singular values and vectors, found by
:mod:`runcost.llm.bidiagonal`, give the variances and directions. Products of the vectors are never
summed, so small variances keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from runcost.llm.bidiagonal import principal_directions
from runcost.llm.text_columns import map_batches

#: Tasks left after each step that merges triangles.
MERGE_TASKS = (32, 1)
#: Rows reduced to a triangle at once.
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Fitted components: ``variances`` fall, ``directions`` has one unit vector a row.

    ``identity_error`` is the largest absolute entry by which the covariance of the whitened fitted
    vectors differs from the identity. Components without variance count in neither.
    """

    rows: int
    sums: list
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """The rows of ``matrix`` less the mean, subtracted in two parts to keep small differences."""
        near = np.array([round(s / self.rows) for s in self.sums], dtype=matrix.dtype)
        rest = np.array([(s - int(m) * self.rows) / self.rows for s, m in zip(self.sums, near, strict=True)])
        return (matrix - near).astype(float) - rest

    def project(self, matrix: np.ndarray) -> np.ndarray:
        """The whitened rows of ``matrix``; not a number for components without variance."""
        scale = np.full(len(self.variances), np.nan)
        np.divide(1.0, np.sqrt(self.variances), out=scale, where=self.variances > 0)
        return self.centred(matrix) @ (self.directions.T * scale)


def vector_size(rows: DataFrame, vector: str) -> int:
    """The most frequent length of the vectors (the largest of several), 0 without any."""
    size = F.size(F.col(f"`{vector}`"))
    sizes = rows.where(size > 0).groupBy(size.alias("size")).agg(F.count("*").alias("n"))
    first = sizes.agg(F.max(F.struct("n", "size"))["size"]).first()[0]
    return first or 0


def is_finite_vector(vector: Column, size: int | None = None) -> Column:
    """Whether a vector is there, holds only finite numbers and has ``size`` entries, if given."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    fits = F.size(vector) > 0 if size is None else F.size(vector) == size
    return F.coalesce(vector.isNotNull() & finite & fits, F.lit(False))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _array(values: np.ndarray) -> pa.Array:
    """Rows of a matrix as a list column; what is not a number becomes null."""
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), from_pandas=True))


def _sums(vectors: DataFrame, size: int, function: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Elementwise sums over all vectors of ``function`` of a block, as a list."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = function(_matrix(batch.column(0), size)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total)], names=["at", "part"])

    parts = map_batches(vectors, partial, f"at int, part {kind}")
    return [r.total for r in parts.groupBy("at").agg(F.sum("part").alias("total")).orderBy("at").collect()]


def _triangle(vectors: DataFrame, size: int, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The triangular factor R of all centred vectors, merged over ever fewer tasks.

    A task's triangle always travels whole, so a rerun of a lost task cannot mix two versions of it.
    """

    def reduce(rows_of: Callable[[pa.Array], np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = np.zeros((0, size))
            for batch in batches:
                rows = rows_of(batch.column("row"))
                for start in range(0, len(rows), BLOCK_ROWS):
                    held = np.linalg.qr(np.vstack([held, rows[start : start + BLOCK_ROWS]]), mode="r")
            if len(held):
                task = pa.array(np.full(len(held), TaskContext.get().partitionId(), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([task, _array(held)], names=["task", "row"])

        return run

    schema = "task int, row array<double>"
    rows = map_batches(vectors.toDF("row"), reduce(lambda column: centre(_matrix(column, size))), schema)
    for tasks in MERGE_TASKS:
        merged = rows.repartition(tasks, F.pmod("task", F.lit(tasks)))
        rows = map_batches(merged, reduce(lambda column: _matrix(column, size)), schema)
    found = np.array([r.row for r in rows.collect()]).reshape(-1, size)
    return np.vstack([found, np.zeros((max(0, size - len(found)), size))])


def fit_whitening(vectors: DataFrame, vector: str, components: int) -> Whitening | None:
    """Fit the first ``components`` principal components of a column of number arrays.

    Every vector counts, repeated ones as often as they occur; all must be finite and of one length
    (see :func:`is_finite_vector`). Sums of whole numbers are exact. Without vectors there is no fit,
    and the result is None. The column is read three times, so store it if it is dear to compute.
    Only sums, one triangle and one covariance reach the driver, whose sizes depend on the length alone.
    """
    vectors = vectors.select(F.col(f"`{vector}`").alias("vector"))
    size = vector_size(vectors, "vector")
    if not size:
        return None
    whole = vectors.schema["vector"].dataType.elementType.simpleString() in ("int", "bigint")
    *sums, rows = _sums(vectors, size, lambda m: np.append(m.sum(axis=0), m.dtype.type(len(m))), "bigint" if whole else "double")
    fitted = Whitening(int(rows), sums, np.zeros(0), np.zeros((0, size)), 0.0)
    triangle = _triangle(vectors, size, fitted.centred)
    squares, directions = principal_directions(triangle, components)
    fitted = Whitening(int(rows), sums, squares / rows, directions, float((triangle**2).sum()) / rows)
    used = int((squares > 0).sum())
    if not used:
        return fitted

    def products(matrix: np.ndarray) -> np.ndarray:
        white = fitted.project(matrix)[:, :used]
        return white.T @ white

    covariance = np.array(_sums(vectors, size, products, "double")).reshape(used, used) / rows
    error = float(np.abs(covariance - np.eye(used)).max())
    return Whitening(fitted.rows, sums, fitted.variances, directions, fitted.total_variance, error)


def whiten(rows: DataFrame, model: Whitening, vector: str, keep: Sequence[str], whitened: str = "whitened") -> DataFrame:
    """The columns ``keep`` and the whitened vector, an array with one number per component.

    Components without variance give null. Other columns are not read.
    """
    size = len(model.sums)
    schema = StructType([rows.schema[c] for c in keep] + [StructField(whitened, ArrayType(DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = _array(model.project(_matrix(batch.column("__vector"), size)))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [new], names=schema.names)

    return map_batches(rows.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{vector}`").alias("__vector")), run, schema)
