"""Whiten vectors: uncorrelated components of variance one, by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix A. Each pass over them adds up
the small Gram matrix of their current form, and its Cholesky factor R turns the
rows nearly orthogonal through a triangular solve; a small shift keeps the factor
defined where dimensions depend on each other. A few passes leave orthogonal rows,
so that A is these rows times the product of all factors. The singular values and
vectors of that small product are the standard deviations and the components.

Vectors are fixed-point integers, so means are exact and each entry is centred
with one rounding. Only matrices of the size of one Gram matrix reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpisentry.llm.topk_search import integer_vectors

COMPONENTS = 8
_MOST_PASSES = 6
_ORTHOGONAL = 1e-12
_FAN_IN = 256
_BLOCK_ROWS = 4096


@dataclass
class Whitening:
    """``n`` vectors with per-dimension ``sums``; unit ``components`` (one per column) by falling
    ``variances``, and the ``total`` variance of all dimensions."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, values: np.ndarray) -> np.ndarray:
        return (self.n * values - self.sums) / self.n

    def apply(self, values: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` whitened components of integer vectors, one vector per row."""
        return self.centred(values) @ self.components[:, :count] / np.sqrt(self.variances[:count])


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of at most ``_BLOCK_ROWS`` rows with their vectors as a matrix."""
    for batch in batches:
        for lo in range(0, len(batch), _BLOCK_ROWS):
            part = batch.slice(lo, _BLOCK_ROWS)
            yield part, part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _added(vectors: DataFrame, size: int, matrix: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum of ``matrix(block)`` over all blocks of vectors: within each partition, then in two levels."""

    def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(matrix(values) for _, values in _blocks(batches, size))
        if not isinstance(total, int):
            slot = TaskContext.get().partitionId() % _FAN_IN
            yield pa.RecordBatch.from_pydict({"slot": pa.array([slot], pa.int32()), "total": pa.array([total.tobytes()])})

    def add(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, slot = 0, None
        for batch in group:
            slot = batch.column("slot").slice(0, 1)
            total = total + sum(np.frombuffer(x.as_buffer(), kind) for x in batch.column("total"))
        yield pa.RecordBatch.from_pydict({"slot": slot, "total": pa.array([total.tobytes()])})

    schema = "slot int, total binary"
    slots = vectors.select("vector").mapInArrow(add_blocks, schema).groupBy("slot").applyInArrow(add, schema)
    return np.frombuffer(slots.withColumn("slot", F.lit(0)).groupBy("slot").applyInArrow(add, schema).first().total, kind)


def triangular_solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """X with X @ factor = rows, for an upper triangular factor."""
    out = np.empty_like(rows, order="F")
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


_WHOLE = "size(vector) > 0 and forall(vector, x -> x is not null)"


def _of_common_length(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """The vectors that have the commonest length, that length, and their number."""
    whole = vectors.filter(_WHOLE)
    common = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, n = (common["size"], common["count"]) if common else (0, 0)
    return whole.filter(F.size("vector") == size), size, n


def fit_whitening(vectors: DataFrame) -> Whitening:
    """Components of the covariance (divisor n) of all rows of ``vectors``.

    ``vector`` (array<long>) is the only column read. Null and empty vectors and
    those with null entries take no part, nor do vectors of another length than
    the most common one. Repeated rows count as often as they occur. Directions without
    variance give no component: an empty table, a single vector or equal ones
    give none at all.
    """
    vectors, size, n = _of_common_length(vectors)
    none = Whitening(n, np.zeros(size, np.int64), np.zeros((size, 0)), np.zeros(0), 0.0)
    if n < 2:
        return none
    none.sums = sums = _added(vectors, size, lambda values: values.sum(0), np.int64)
    factors: list[np.ndarray] = []

    def gram(values: np.ndarray) -> np.ndarray:
        rows = none.centred(values)
        for factor in factors:
            rows = triangular_solve(rows, factor)
        return rows.T @ rows / n

    total = None
    for _ in range(_MOST_PASSES):
        current = _added(vectors, size, gram, np.float64).reshape(size, size)
        total = np.trace(current) if total is None else total
        if total == 0:
            return none
        if np.abs(current - np.eye(size)).max() < _ORTHOGONAL:
            break
        shift = 16 * size * np.finfo(float).eps * np.trace(current)
        factors.append(np.linalg.cholesky(current + shift * np.eye(size)).T)
    # What the rows still lack to be orthogonal is the root of their last Gram matrix.
    scales, axes = np.linalg.eigh(_added(vectors, size, gram, np.float64).reshape(size, size))
    product = np.sqrt(np.maximum(scales, 0))[:, None] * axes.T
    for factor in reversed(factors):
        product = product @ factor
    _, deviations, components = np.linalg.svd(product)
    spread = deviations > deviations[0] * size * np.finfo(float).eps * 16
    return Whitening(n, sums, components[spread].T, deviations[spread] ** 2, float(total))


def whiten(vectors: DataFrame, model: Whitening, count: int = COMPONENTS) -> DataFrame:
    """``id``, ``vector`` and ``whitened`` (at most ``count`` components) of each row that has a vector of
    the model's length without null entries. Rows that repeat an id or have none are whitened like any others."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in _blocks(batches, len(model.sums)):
            out = model.apply(values, count)
            bounds = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(out.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], ["id", "vector", "whitened"])

    usable = vectors.select("id", "vector").filter(_WHOLE).filter(F.size("vector") == len(model.sums))
    return usable.mapInArrow(project, "id long, vector array<long>, whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening, count: int = COMPONENTS) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity, measured over all of them."""
    count = min(count, len(model.variances))
    if not count:
        return 0.0

    def covariance(values: np.ndarray) -> np.ndarray:
        rows = model.apply(values, count)
        return rows.T @ rows / model.n

    found = _added(_of_common_length(vectors)[0], len(model.sums), covariance, np.float64)
    return float(np.abs(found.reshape(count, count) - np.eye(count)).max())


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding, one row each, with the share of variance each
    explains. ``deviation`` is the squared distance from the mean times n squared, null where no long can hold it."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform(integer_vectors(F.col("embedding"), 1024), lambda x: x + 100_000).alias("vector"),
    )
    model = fit_whitening(vectors)
    sums = F.lit(model.sums.tolist()).cast("array<long>")
    gaps = F.zip_with("vector", sums, lambda x, s: x * F.lit(model.n) - s)
    shares = F.lit((model.variances[:COMPONENTS] / (model.total or 1)).tolist()).cast("array<double>")
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: F.try_add(total, F.try_multiply(gap, gap)))
    rows = whiten(vectors, model).select("id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "value"))
    return rows.select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.element_at(shares, F.col("place") + 1).alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )
