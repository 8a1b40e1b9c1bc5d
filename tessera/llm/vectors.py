"""Blocks of vectors that travel as one row: numbers of the rows and their components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(data: bytes, width: int, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(data, kind).reshape(-1, width)
