"""Whitening of embeddings: projection on the principal components, each scaled to variance one.

The covariance is summed over all tasks; what the driver holds grows with the
number of dimensions only. Its eigenvectors are found in single precision, which
is cheap, and then corrected with a few matrix products in higher precision,
each of which about doubles the number of right digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import read_table, task_count

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
WHITE = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"


def refined(a: np.ndarray, x: np.ndarray, most: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of ``a`` to the precision of its type, from approximate vectors ``x``.

    The products of x with itself and with the matrix tell how far the vectors
    are from being orthonormal and from making the matrix diagonal, and so the
    correction of each vector by each other one. That divides by the difference
    of their eigenvalues. Where it is too small for that, the vectors span the
    right space but lie anyhow in it; there the small problem within that space
    is solved, relative to its mean eigenvalue, which shows differences that the
    whole matrix hides.
    """
    one, size = np.eye(len(a), dtype=a.dtype), np.sqrt((a**2).sum()) or a.dtype.type(1)
    least, last = 8 * len(a) * np.finfo(a.dtype).eps * size, np.inf
    for _ in range(most):
        skew, turned = one - x.T @ x, x.T @ (a @ x)
        value = turned.diagonal() / (1 - skew.diagonal())
        error = np.sqrt(((turned - np.diag(value)) ** 2).sum()) + size * np.sqrt((skew**2).sum())
        if error <= least or last / 2 <= error <= 1000 * least:
            break
        last, gap = error, value[None, :] - value[:, None]
        near = np.abs(gap) <= 2 * error
        x = x + x @ np.where(near, skew / 2, (turned + value * skew) / np.where(near, 1, gap))
        order = np.argsort(-value, kind="stable")
        x, value = x[:, order], value[order]
        edges = np.flatnonzero(value[:-1] - value[1:] > 2 * error) + 1
        for cluster in np.split(np.arange(len(value)), edges):
            part = x[:, cluster]
            inner = part.T @ (a @ part) - value[cluster].mean() * (part.T @ part) if len(cluster) > 1 else np.zeros((1, 1))
            if np.abs(inner - np.diag(inner.diagonal())).max() > least:
                x[:, cluster] = part @ np.linalg.eigh(-(inner / np.abs(inner).max()).astype(np.float64))[1]
    order = np.argsort(-value, kind="stable")
    return value[order], x[:, order]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, right to double precision."""
    size = np.abs(matrix).max() or 1
    x = np.linalg.eigh((matrix / size).astype(np.float32))[1]
    for kind in (np.float64, np.longdouble):
        value, x = refined(matrix.astype(kind), x.astype(kind))
    return value, x


def whole_numbers(batch: pa.RecordBatch) -> np.ndarray:
    """A batch of embeddings as rows of whole numbers, which add up without rounding."""
    rows = batch.column("embedding")
    x = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    return np.floor(x * SCALE).astype(np.int64) + SHIFT


def total(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray | None:
    """Sum over all batches of what ``of`` makes of one; None without rows.

    Tasks add up their own batches, and a tree of tasks the sums, so that few
    arrays reach the driver.
    """

    def add(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = None
        for array in arrays:
            found = array if found is None else found + array
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["sums"])

    partial = rows.select("embedding").mapInArrow(lambda batches: add(of(whole_numbers(b)) for b in batches if len(b)), "sums binary")
    for tasks in (256, 16) if task_count(rows.sparkSession) > 256 else (16,):
        partial = partial.repartition(tasks).mapInArrow(
            lambda batches: add(np.frombuffer(s, kind) for b in batches for s in b.column("sums").to_pylist()), "sums binary"
        )
    arrays = [np.frombuffer(r["sums"], kind) for r in partial.collect()]
    return sum(arrays[1:], arrays[0]) if arrays else None


def sound(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that take part."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(finite & (F.size("embedding") > 0))


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: ``vectors`` used and their ``sums``, and for each component its direction, scaled
    to variance one, its share of the variance, and whether it has any."""

    vectors: int
    sums: np.ndarray
    onto: np.ndarray
    share: np.ndarray
    varied: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return (self.vectors * x - self.sums) / self.vectors @ self.onto

    def deviation(self, x: np.ndarray) -> list[int]:
        """Squared distance from the mean times ``vectors`` squared, in whole numbers of any length."""
        far = self.vectors * x - self.sums
        if np.abs(far).max().astype(float) ** 2 * far.shape[1] < 2**62:
            return (far**2).sum(axis=1).tolist()
        return [sum(v * v for v in row) for row in far.tolist()]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits the leading components of all sound vectors; None if there are none."""
    rows = sound(vectors)
    sums = total(rows, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), np.int64)
    if sums is None:
        return None
    n, sums = int(sums[0]), sums[1:]

    def products(x: np.ndarray) -> np.ndarray:
        far = (n * x - sums) / n
        return (far.T @ far).ravel()

    covariance = total(rows, products, np.float64).reshape(len(sums), -1) / n
    value, vector = (found[..., :components].astype(float) for found in eigenvectors(covariance))
    varied = value > covariance.trace() * 1e-15
    onto = np.where(varied, vector / np.sqrt(np.where(varied, value, 1)), 0)
    return Whitening(n, sums, onto, value / (covariance.trace() or np.nan), varied)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest entry, regardless of sign, of the whitened vectors' covariance less the identity."""

    def products(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([np.ones(len(x)), fitted.project(x)[:, fitted.varied]])
        return (white.T @ white).ravel()

    size = 1 + fitted.varied.sum()
    sums = total(sound(vectors), products, np.float64).reshape(size, size) / fitted.vectors
    return float(np.abs(sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) - np.eye(size - 1)).max(initial=0))


def whiten(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """Each vector on the fitted components.

    Entries are first rounded down to whole numbers of 1/1024 (those beyond
    2**50 don't fit). Returns vec_id, component (1 explains most), n (vectors
    fitted), deviation (sum over the dimensions of the squared distance from
    the mean, times n squared, exact), whitened and explained (the component's
    share of the variance): for each vector a row per component. Vectors that
    are null or empty or hold a null or non-finite entry are left out, when
    fitting too; all others must have the same length. A component without
    variance, as where all vectors are equal, gives null. Equal vectors and
    repeated ids count as often as they occur. Other columns are unused.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, size = whole_numbers(batch), len(fitted.varied)
            each = pa.array(np.repeat(np.arange(len(x)), size))
            columns = [
                batch.column("vec_id").take(each),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), fitted.vectors)),
                pa.array(fitted.deviation(x)).cast(pa.decimal128(38, 0)).take(each),
                pa.array(np.where(fitted.varied, fitted.project(x), np.nan).ravel(), from_pandas=True),
                pa.array(np.tile(fitted.share, len(x)), from_pandas=True),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return sound(vectors).where(F.lit(fitted is not None)).mapInArrow(run, WHITE)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their first eight components, with the error of the whitening as a whole."""
    vectors = read_table(spark, folder, "embeddings")
    fitted = fit(vectors)
    error = None if fitted is None else identity_error(vectors, fitted)
    white = whiten(vectors, fitted).withColumn("deviation", F.col("deviation").cast("long"))
    return white.withColumn("identity_error", F.lit(error).cast("double"))
