"""Whitening of vectors: their leading principal components, each scaled to a variance of one.

The covariance is summed by tasks over all rows; only sums as large as the square of a vector's width reach Spark's driver,
which finds the components by contour integration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.contour_eigen import largest_eigenpairs


class Whitening(NamedTuple):
    """What whitens vectors of one width: their number, their sums, eigenvalues, unit components as columns, and the trace."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        """n times the distance from the mean: whole numbers, without rounding."""
        return self.n * vectors - self.sums

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.scaled(vectors) / self.n @ self.components / np.sqrt(self.values)


def _by_width(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The rows of each batch by the width of their vectors, with the vectors as a matrix."""
    for batch in batches:
        widths = batch.column(column).value_lengths().to_numpy()
        for width in np.unique(widths):
            rows = batch.filter(pa.array(widths == width))
            yield int(width), rows, rows.column(column).flatten().to_numpy().reshape(-1, width)


def _totals(rows: DataFrame, column: str, measure: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """``measure`` of all vectors of each width, summed over all rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for width, _, vectors in _by_width(batches, column):
            totals[width] = totals.get(width, 0) + measure(width, vectors).ravel()
        for width, total in totals.items():
            columns = np.full(len(total), width, np.int32), np.arange(len(total)), total
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["width", "cell", "total"])

    cells = rows.select(column).mapInArrow(sums, "width int, cell bigint, total double").groupBy("width", "cell").agg(F.sum("total").alias("total"))
    found: dict[int, dict[int, float]] = {}
    for width, cell, total in cells.toLocalIterator():
        found.setdefault(width, {})[cell] = total
    return {width: np.array([total[cell] for cell in range(len(total))]) for width, total in found.items()}


def fit_whitening(vectors: DataFrame, column: str, components: int) -> dict[int, Whitening]:
    """The whitening of each width of vectors. Every row counts."""
    first = _totals(vectors, column, lambda _, x: np.append(x.sum(axis=0), len(x)).astype(float))
    means = {width: total[:-1] / total[-1] for width, total in first.items()}

    def products(width: int, x: np.ndarray) -> np.ndarray:
        centred = x - means[width]
        return centred.T @ centred

    found = {}
    for width, total in _totals(vectors, column, products).items():
        n = int(first[width][-1])
        covariance = total.reshape(width, width) / n
        values, directions = largest_eigenpairs((covariance + covariance.T) / 2, components)
        found[width] = Whitening(n, first[width][:-1].astype(np.int64), values, directions, float(np.trace(covariance)))
    return found


def whiten(vectors: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row for each vector and component: (id, component, n, deviation, whitened, explained, identity_error).

    ``vector_column`` holds arrays of whole numbers (long), such as quantised embeddings. Components are numbered from 1 by falling
    variance; those without variance are left out, so equal vectors give no rows. ``n`` is the number of vectors, and ``explained`` the
    component's share of all variance. ``deviation`` is the exact sum of (n * x - sum of x)^2 over a vector, null if a long can't hold it.
    ``identity_error`` is measured on the results: the largest difference of their covariance from the identity.

    Null and empty vectors and those with a null component take no part. Repeated rows and null ids count like any other row. Vectors of
    different widths are whitened apart.
    """
    complete = (F.size(vector_column) > 0) & F.forall(vector_column, lambda x: x.isNotNull())
    rows = vectors.where(F.coalesce(complete, F.lit(False))).select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<long>").alias("vector"))
    models = fit_whitening(rows, "vector", components)

    def second_moments(width: int, x: np.ndarray) -> np.ndarray:
        found = models[width].whitened(x)
        return np.vstack([found.T @ found, found.sum(axis=0)])

    errors = {}
    for width, total in _totals(rows, "vector", second_moments).items():
        moments = total.reshape(-1, len(models[width].values)) / models[width].n
        errors[width] = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(moments) - 1)).max(initial=0))

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for width, batch, x in _by_width(batches, "vector"):
            model = models[width]
            k, scaled = len(model.values), model.scaled(x)
            too_large = (scaled.astype(float) ** 2).sum(axis=1) >= 2.0**63
            columns = {
                "id": batch.column("id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(x) * k, model.n)),
                "deviation": pa.array(np.repeat((scaled**2).sum(axis=1), k), mask=np.repeat(too_large, k)),
                "whitened": pa.array(model.whitened(x).ravel()),
                "explained": pa.array(np.tile(model.values / model.trace if k else model.values, len(x))),
                "identity_error": pa.array(np.full(len(x) * k, errors.get(width, 0.0))),
            }
            yield pa.RecordBatch.from_pydict(columns)

    kind = rows.schema["id"].dataType.simpleString()
    fields = f"id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    return rows.mapInArrow(results, fields).withColumnRenamed("id", id_column)
