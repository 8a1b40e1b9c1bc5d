"""Quality of texts on a scale of grades: ordinal regression with one set of weights for all grades.

A text is read by the look of its characters (small letter, capital, digit, white space, or the sign
itself), which carries over between languages, and by how often a word repeats the one before.
Each grade is reached where the weighted sum passes its threshold; the thresholds are in order, so the
chance of reaching a grade never rises with the grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.inputs import read_table
from tessera.llm.labelled_text import SparseRows, labelled_sample, minimize, sigmoid

#: Labelled documents used for training, at most.
TRAINING_DOCUMENTS = 20_000
TABLE_SIZE = 1 << 14
_REPEATS = TABLE_SIZE  # the place after the hashed ones

#: For a byte, what it looks like; bytes above 127 are parts of letters of other alphabets.
_LOOKS = np.array(
    [ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else ord(" ") if b in b" \t\n\r\v\f" else ord("a") if b > 127 or 97 <= b <= 122 else b for b in range(256)],
    np.uint32,
)


def text_features(text: str) -> np.ndarray:
    """Square roots of the shares of all hashed trigrams of looks, and of repeated words."""
    words = text.split()
    looks = _LOOKS[np.frombuffer(f" {text} ".encode(), np.uint8)]
    codes = (looks[:-2] << 14 | looks[1:-1] << 7 | looks[2:]) * np.uint32(0x9E3779B1) >> np.uint32(18) if len(looks) > 2 else looks[:0]
    counts = np.bincount(codes, minlength=TABLE_SIZE + 1).astype(float) / max(1, len(codes))
    counts[_REPEATS] = sum(map(eq, words, words[1:])) / max(1, len(words))
    return np.sqrt(counts)


@dataclass
class QualityModel:
    """Weights shared by all grades, and the threshold of each grade above the lowest."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, texts: list[str]) -> np.ndarray:
        """For each text, the chance of reaching each grade above the lowest."""
        sums = np.array([text_features(t) @ self.weights for t in texts], float).reshape(-1)
        return sigmoid(sums[:, None] - self.thresholds)


def fit_quality(texts_and_grades: DataFrame, penalty: float = 0.01) -> QualityModel:
    """Train on (text, label) rows whose labels are whole-number grades, higher for better.

    With one grade or none, every text is expected to have that grade (or 0).
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, amounts = [], []
            for text in batch.column("text"):
                found = text_features(text.as_py())
                at = np.flatnonzero(found)  # only these are kept: a whole table for each text would fill the task's memory
                places.append(at.astype(np.int32).tobytes())
                amounts.append(found[at].tobytes())
            columns = [batch.column("label"), pa.array(places, pa.binary()), pa.array(amounts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["label", "places", "amounts"])

    rows = texts_and_grades.mapInArrow(features, "label int, places binary, amounts binary").toArrow()
    labels = rows.column("label").to_numpy()
    grades = sorted({int(g) for g in labels}) or [0]
    places = [np.frombuffer(p.as_buffer(), np.int32) for p in rows.column("places")]
    if len(grades) == 1:
        return QualityModel(grades, np.zeros(TABLE_SIZE + 1), np.empty(0))
    amounts = np.concatenate([np.frombuffer(a.as_buffer(), float) for a in rows.column("amounts")])
    matrix = SparseRows(np.repeat(np.arange(len(places)), [len(p) for p in places]), np.concatenate(places), amounts, (len(places), TABLE_SIZE + 1))
    level, steps = np.searchsorted(grades, labels), len(grades) - 1
    reached = level[:, None] > np.arange(steps)

    def thresholds(raw: np.ndarray) -> np.ndarray:
        """The first threshold as it is, the others by how far each is above the one before."""
        return np.cumsum(np.append(raw[:1], np.exp(raw[1:])))

    def gradient(w: np.ndarray) -> np.ndarray:
        weights, raw = w[:-steps], w[-steps:]
        edges = np.concatenate([[-np.inf], thresholds(raw), [np.inf]])
        sums = matrix.times(weights)
        low, high = sigmoid(edges[level] - sums), sigmoid(edges[level + 1] - sums)
        # The chance of a grade is high - low; its log falls by 1 - low - high as the sum rises.
        by_sum = 1 - low - high
        spread = np.maximum(high - low, 1e-12)
        by_edge = np.zeros(steps)
        np.add.at(by_edge, level[level < steps], -(high * (1 - high) / spread)[level < steps])
        np.add.at(by_edge, level[level > 0] - 1, (low * (1 - low) / spread)[level > 0])
        by_raw = np.cumsum(by_edge[::-1])[::-1] * np.append(1.0, np.exp(raw[1:]))
        return np.concatenate([matrix.transposed_times(by_sum) + penalty * weights, by_raw]) / len(labels)

    shares = np.clip(reached.mean(axis=0), 1e-3, 1 - 1e-3)
    first = np.log((1 - shares) / shares)
    start = np.concatenate([np.zeros(TABLE_SIZE + 1), first[:1], np.log(np.maximum(np.diff(first), 0.05))])
    fitted = minimize(gradient, start, rate=0.2)
    return QualityModel(grades, fitted[:-steps], thresholds(fitted[-steps:]))


def quality_of(text: Column, model: QualityModel, least: int | None = None) -> Column:
    """Struct of expected_grade, the mean grade, and tail_probability, the chance of at least grade ``least``.

    ``least`` is the best grade unless given. Null and empty texts are graded as texts without content.
    """
    steps, lowest = np.diff(model.grades), model.grades[0]
    tail = int(np.searchsorted(model.grades, model.grades[-1] if least is None else least))

    @F.pandas_udf("struct<expected_grade:double,tail_probability:double>")
    def grade(texts: pd.Series) -> pd.DataFrame:
        chances = model.chances(texts.tolist())
        reached = np.concatenate([np.ones((len(chances), 1)), chances, np.zeros((len(chances), 1))], axis=1)[:, tail]
        return pd.DataFrame({"expected_grade": lowest + chances @ steps, "tail_probability": reached})

    return grade(F.coalesce(text, F.lit("")))


def grade_quality(docs: DataFrame, model: QualityModel, least: int | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, expected_grade, tail_probability) of every document; see ``quality_of``.

    Repeated rows get equal grades; other columns are left out; no row moves between tasks.
    """
    graded = docs.select(F.col(id_column).alias("doc_id"), quality_of(F.col(text_column), model, least).alias("quality"))
    return graded.select("doc_id", "quality.*")


def quality_grades_job(spark: SparkSession, data_dir: str, least_chance: float = 0.5) -> DataFrame:
    """Grade all ``documents`` by the ratings in ``labels``; ``selected`` marks those likely to have the best grade."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", TRAINING_DOCUMENTS))
    return grade_quality(docs, model).withColumn("selected", F.col("tail_probability") >= least_chance)
