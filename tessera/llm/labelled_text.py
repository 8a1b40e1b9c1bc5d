"""What the text classifiers share: a bounded training sample, sparse rows and a fitting loop."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, bound: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(text, label) of at most ``bound`` labelled documents, chosen by a hash of their ids.

    The choice is the same on every run and whatever the order of the rows. Only the chosen ids go to
    the tasks that read the documents; the texts stay where they are. Null labels don't count.
    """
    ids = labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("labelled_id"), F.col(label).cast("int").alias("label")
    )
    chosen = ids.orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(bound)
    texts = docs.select(F.col(id_column).alias("labelled_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "labelled_id").select("text", "label")


class SparseRows:
    """A matrix held as (row, column, value) entries."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]):
        self.rows, self.columns, self.values, self.shape = rows, columns, values, shape

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.shape[0])

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], self.shape[1])


def minimize(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Follow ``gradient`` down from ``start`` with a step size per weight that shrinks to nothing."""
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        slope = gradient(at)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        size = rate * (1 - step / (steps + 1))
        at -= size * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return at


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
