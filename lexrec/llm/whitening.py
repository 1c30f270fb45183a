"""Whitening of embeddings: centred, turned to uncorrelated directions and scaled to unit variance.

Spark sums the covariance over all distinct vectors in two passes, one for the mean and
one for the centred products. What reaches the driver depends on the dimension only.
There, eigenvectors are first found in single precision and then refined by matrix
products in double precision, which roughly double the right digits each time (Ogita
and Aishima, 2018). Where eigenvalues lie too close together to be told apart by such a
step, the small problem within their common subspace is solved on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.llm.grams import stored
from lexrec.llm.vectors import dimension, is_vector, list_column, matrix
from lexrec.sources.tables import table_path

#: Directions that the query of all embeddings returns.
COMPONENTS = 16


def refined_eigenvectors(a: np.ndarray, x: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of the symmetric ``a``, from approximate eigenvectors ``x``."""
    size, eps = len(a), np.finfo(a.dtype).eps
    norm = max(np.abs(a).sum(axis=1).max(), np.finfo(a.dtype).tiny)
    for _ in range(steps):
        skew = np.eye(size) - x.T @ x
        turned = x.T @ a @ x
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        order = np.argsort(-values, kind="stable")
        x, values, skew, turned = x[:, order], values[order], skew[np.ix_(order, order)], turned[np.ix_(order, order)]
        rest = turned - np.diag(values)
        # Eigenvalues closer than this cannot be told apart at the present precision.
        blur = 2 * (np.linalg.norm(rest) + norm * np.linalg.norm(skew))
        gap = values[None, :] - values[:, None]
        near = np.abs(gap) <= blur
        change = np.where(near, skew / 2, (turned + values * skew) / np.where(near, 1, gap))
        x = x + x @ change
        borders = np.flatnonzero(-np.diff(values) > blur) + 1
        for group in np.split(np.arange(size), borders):
            if len(group) > 1:
                # Without their common value, the small differences within the group fill the whole precision.
                shifted = a - values[group].mean() * np.eye(size)
                part = x[:, group].T @ shifted @ x[:, group]
                x[:, group] = x[:, group] @ np.linalg.eigh((part + part.T) / 2)[1][:, ::-1]
        if np.linalg.norm(change) <= 4 * size * eps:
            break
    x /= np.linalg.norm(x, axis=0)
    return np.einsum("ij,ij->j", x, a @ x), x


def eigenvectors(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors in double precision."""
    scale = np.abs(covariance).max() or 1.0
    rough = np.linalg.eigh((covariance / scale).astype(np.float32))[1][:, ::-1]
    values, vectors = refined_eigenvectors(covariance / scale, rough.astype(np.float64))
    return values * scale, vectors


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(vectors)``, a small matrix, over all rows of the one-column table ``vectors``."""
    dtype = np.int64 if kind == "long" else np.float64

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(matrix(batch.column(0), np.int64))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), list_column(total)], ["line", "sums"])

    def per_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, sums in zip(batch.column(0).to_pylist(), matrix(batch.column(1), dtype) if len(batch) else ()):
                total[line] = total[line] + sums if line in total else sums
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total)), list_column(np.array(list(total.values())))], ["line", "sums"])

    schema = f"line long, sums array<{kind}>"
    lines = vectors.mapInArrow(per_task, schema).repartition("line").mapInArrow(per_line, schema)
    return np.array([row.sums for row in sorted(lines.collect(), key=lambda row: row.line)], dtype)


@dataclass(frozen=True)
class Whitening:
    """What turns whole-number vectors of one table into whitened ones."""

    count: int
    sums: np.ndarray
    #: Variance along each direction, falling, and its share of the variance of all dimensions.
    variances: np.ndarray
    explained: np.ndarray
    #: One column per direction, divided by its standard deviation.
    directions: np.ndarray
    #: Largest difference between the covariance of the whitened vectors, as measured, and the identity.
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.count * x - self.sums) / self.count

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of ``(count * x - sums) ** 2``, exactly; None beyond 64 bits."""
        apart = self.count * x - self.sums
        fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**62
        return [int(d) if ok else None for d, ok in zip((apart * apart).sum(axis=1), fits)]


def fit_whitening(vectors: DataFrame, vector: str, components: int) -> Whitening | None:
    """Learn from each distinct vector of whole numbers once, so that copies carry no weight.

    There are fewer than ``components`` directions if the vectors vary in fewer. A table
    without vectors gives None. Null vectors are not allowed.
    """
    distinct = stored(vectors.select(vector).distinct(), "distinct-vectors")
    count = distinct.count()
    if not count:
        return None
    size = dimension(distinct, vector)
    sums = _summed(distinct, lambda x: x.sum(axis=0, keepdims=True), "long")[0]
    start = Whitening(count, sums, np.empty(0), np.empty(0), np.empty((size, 0)), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        apart = start.centred(x)
        return apart.T @ apart

    covariance = _summed(distinct, products, "double") / count
    values, directions = eigenvectors(covariance)
    kept = min(components, int((values > size * np.finfo(float).eps * max(values[0], 0.0)).sum()))
    values, directions = values[:kept], directions[:, :kept] / np.sqrt(values[:kept])
    fitted = Whitening(count, sums, values, values / (np.trace(covariance) or 1.0), directions, 0.0)
    if not kept:
        return fitted

    def whitened_products(x: np.ndarray) -> np.ndarray:
        found = fitted.whitened(x)
        return found.T @ found

    error = np.abs(_summed(distinct, whitened_products, "double") / count - np.eye(kept)).max()
    return Whitening(count, sums, values, fitted.explained, directions, float(error))


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The vectors of ``df`` along their ``components`` directions of most variance, each scaled to unit variance.

    Entries are first rounded down to 64ths, which makes sums exact and the result the
    same for any order of rows. Returns ``id_col, deviation, whitened array<double>``
    and the columns ``explained array<double>, n, identity_error``, alike in all rows.
    Null vectors, empty ones and those with null or non-finite entries are left out.
    Repeated rows each give a row, and null ids stay. ``deviation`` is null beyond 64
    bits. An empty table gives no rows, and vectors that are all alike give empty arrays.
    """
    whole = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = df.where(is_vector(vector_col)).select(F.col(id_col).alias("id"), whole.alias("x"))
    schema = f"id {df.schema[id_col].dataType.simpleString()}, deviation long, whitened array<double>"
    model = fit_whitening(rows, "x", components)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column(1), np.int64)
                columns = [batch.column(0), pa.array(model.deviations(x), pa.int64()), list_column(model.whitened(x))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "deviation", "whitened"])

    found = rows.mapInArrow(apply, schema) if model else df.sparkSession.createDataFrame([], schema)
    return found.select(
        F.col("id").alias(id_col),
        "deviation",
        "whitened",
        F.lit([float(v) for v in model.explained] if model else []).cast("array<double>").alias("explained"),
        F.lit(model.count if model else 0).cast("long").alias("n"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the leading directions: one row for each embedding and direction, numbered from 1."""
    found = whiten(spark.read.parquet(table_path(folder, "embeddings")))
    return found.select("vec_id", "deviation", "explained", "n", "identity_error", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        "n",
        "deviation",
        F.col("col").alias("whitened"),
        F.element_at("explained", F.col("pos") + 1).alias("explained"),
        "identity_error",
    )
