"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With the centred vectors as the rows of X, every step makes two distributed products:
``X v`` gives the next left vector u, and ``Xᵀ u`` the next right vector v. Both are
made orthogonal to all earlier ones, u twice. After as many steps as vectors have
components, the singular values of the small bidiagonal matrix give the deviations
along the principal components, and its right singular vectors give the components.

Left vectors have an entry for every row, so they are never gathered or stored: each is X
times a short vector, which the tasks get instead. The driver holds matrices of the
vectors' width only.

The components are fitted to the distinct vectors, each counting once. Vectors that are
null, empty, of another length than most, or hold a null, NaN or infinite entry take no part.
Directions without any variance give no component, so there may be fewer components than asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamlens.llm.common import materialize

COMPONENTS = 16
SEED = 7
# Lengths below this share of the largest count as zero.
NOTHING = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``sums`` are exact if the vectors are integers; ``components`` has a unit vector in each row."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Centre the rows of ``vectors`` and scale them to variance 1 along each component."""
        centred = vectors - self.sums / max(self.rows, 1)
        return centred @ self.components.T / np.sqrt(self.variances)


def matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows of equal length."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def finite(vector: str) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    value = F.col(vector)
    return F.coalesce((F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is finite and as long as most of them."""
    whole = rows.filter(finite(vector))
    width = whole.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").first()
    return whole.filter(F.size(vector) == (width["width"] if width else 0))


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Add up the arrays that ``part`` makes of the vectors, batch by batch and then over all tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part(matrix(batch.column(0))) for batch in batches if len(batch)]
        if parts:
            total = np.sum(parts, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["i", "value"])

    found = rows.mapInArrow(add, f"i int, value {kind}").groupBy("i").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("i")["value"].to_numpy()


def bidiagonalise(rows: DataFrame, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bidiagonal matrix B and the right vectors V (as columns) with X V = U B."""
    width = len(mean)
    draw = np.random.default_rng(SEED)
    right, left = np.zeros((width, width)), np.zeros((width, width))
    products = np.zeros((width, width))
    small = np.zeros((width, width))
    vector, scale = draw.normal(size=width), 0.0
    for step in range(width):
        for _ in range(2):
            vector = vector - right @ (right.T @ vector)
        vector = vector / np.linalg.norm(vector)
        right[:, step] = vector
        earlier = left[:, :step]

        def along(x: np.ndarray, earlier=earlier, vector=vector) -> np.ndarray:
            centred = x - mean
            image = centred @ vector
            return np.append((centred @ earlier).T @ image, image @ image)

        *shares, length = summed(rows, along)
        shares, scale = np.array(shares), max(scale, np.sqrt(length))
        short = vector - earlier @ shares

        def back(x: np.ndarray, earlier=earlier, short=short) -> np.ndarray:
            centred = x - mean
            image = centred @ short
            return np.concatenate(((centred @ earlier).T @ image, centred.T @ image, [image @ image]))

        found = summed(rows, back)
        rest, onto, length = found[:step], found[step:-1], found[-1]
        onto = onto - products[:, :step] @ rest
        length = np.sqrt(max(length - rest @ rest, 0.0))
        small[:step, step] = shares + rest
        if length <= NOTHING * scale:
            vector = draw.normal(size=width)
            continue
        small[step, step] = length
        left[:, step] = (short - earlier @ rest) / length
        products[:, step] = onto / length
        vector = products[:, step] - right[:, : step + 1] @ (right[:, : step + 1].T @ products[:, step])
        if np.linalg.norm(vector) <= NOTHING * scale:
            vector = draw.normal(size=width)
    return small, right


def fit(rows: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening:
    """Fit ``components`` principal components to the distinct vectors of ``rows``, all of one length."""
    distinct = materialize(rows.select(F.col(vector).alias("vector")).distinct(), "distinct-vectors")
    count = distinct.count()
    if not count:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    kind = distinct.schema["vector"].dataType.elementType.simpleString()
    sums = summed(distinct, lambda x: x.sum(axis=0), kind)
    mean = sums / count
    distinct = distinct.persist()
    total = summed(distinct, lambda x: np.array([((x - mean) ** 2).sum()]))[0] / count
    small, right = bidiagonalise(distinct, mean)
    distinct.unpersist()
    _, deviations, turned = np.linalg.svd(small)
    kept = (deviations > 1e-9 * max(deviations[0], 1e-300))[:components]
    found = (right @ turned.T).T[:components][kept]
    return Whitening(count, sums, found, deviations[:components][kept] ** 2 / count, float(total))


def identity_error(rows: DataFrame, vector: str, whitening: Whitening) -> float:
    """The largest entry of the whitened distinct vectors' covariance minus the identity."""
    size = len(whitening.variances)
    if not size:
        return 0.0
    distinct = rows.select(F.col(vector)).distinct()

    def moments(x: np.ndarray) -> np.ndarray:
        white = whitening.apply(x)
        return np.append(white.sum(axis=0), (white.T @ white).ravel())

    found = summed(distinct, moments) / whitening.rows
    covariance = found[size:].reshape(size, size) - np.outer(found[:size], found[:size])
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(rows: DataFrame, vector: str, whitening: Whitening, output: str = "whitened") -> DataFrame:
    """``rows`` with their whitened vectors in the column ``output``."""

    @F.arrow_udf("array<double>")
    def white(values: pa.Array) -> pa.Array:
        if not len(values) or not len(whitening.variances):
            return pa.array([[]] * len(values), pa.list_(pa.float64()))
        found = whitening.apply(matrix(values))
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    return rows.withColumn(output, white(F.col(vector)))
