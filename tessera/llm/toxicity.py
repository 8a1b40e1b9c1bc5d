"""Toxicity of texts: a linear classifier over character n-grams, scaled by how toxic each n-gram is.

An n-gram's scale is the log of how much more often it occurs in toxic than in other documents.
Logistic regression then weighs the scaled n-grams. Texts of any length are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.inputs import read_table, written
from tessera.llm.labelled_text import SparseRows, labelled_sample, minimize, sigmoid

#: Labelled documents used for training, at most.
TRAINING_DOCUMENTS = 20_000
#: Lengths of the n-grams in bytes, and the size of the table they are hashed to.
NGRAMS = (4, 6)
TABLE_BITS = 20
#: An n-gram must occur in so many training documents and be so many times (as a log) more or less toxic.
LEAST_DOCUMENTS = 8
LEAST_LOG_RATIO = 1.0
#: Parts in which the n-gram counts of all tasks are summed.
_COUNT_BLOCKS = 64
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def hashed_ngrams(text: np.ndarray, length: int) -> np.ndarray:
    """Table places of all n-grams of ``length`` bytes in a text (A-Z read as a-z)."""
    count = max(0, len(text) - length + 1)
    mixed = np.full(count, length, np.uint64)
    for i in range(length):
        mixed *= np.uint64(0x100000001B3)
        mixed += text[i : i + count]
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def text_ngrams(text: str, wanted: np.ndarray | None = None) -> np.ndarray:
    """The distinct table places that a text fills, or those of them that are ``wanted``.

    A space is put at either end, so that words at the edges look like others.
    """
    data = _LOWER[np.frombuffer(f" {text} ".encode(), np.uint8)]
    places = []
    for i in range(0, len(data), 1 << 20):  # long texts in pieces that overlap by an n-gram
        for n in NGRAMS:
            found = hashed_ngrams(data[i : i + (1 << 20) + n - 1], n)
            places.append(found if wanted is None else found[wanted[found]])
    return np.unique(np.concatenate(places))


@dataclass
class ToxicityModel:
    """A weight for each table place, most of them zero, and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        wanted = self.weights != 0
        return sigmoid(np.array([self.weights[text_ngrams(t, wanted)].sum() for t in texts], float) + self.bias)


def log_ratios(bad: np.ndarray, good: np.ndarray, n_bad: int, n_good: int) -> np.ndarray:
    """Log of how many times likelier an n-gram is in toxic documents; zero where there is little to tell.

    Each class starts with one imagined document in proportion to its size, so that rare n-grams
    stay near zero.
    """
    n_bad, n_good = max(1, n_bad), max(1, n_good)
    ratio = np.log((bad / n_bad + 1 / n_bad) / (good / n_good + 1 / n_bad))
    return np.where((bad + good >= LEAST_DOCUMENTS) & (np.abs(ratio) >= LEAST_LOG_RATIO), ratio, 0.0)


def telling_ngrams(texts_and_labels: DataFrame) -> np.ndarray:
    """The log ratio of each table place, from document counts that tasks sum up in blocks of places."""
    size = (1 << TABLE_BITS) // _COUNT_BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros((2, 1 << TABLE_BITS), np.int32), [0, 0]
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                counts[int(label == 1), text_ngrams(text)] += 1
                totals[int(label == 1)] += 1
        blocks = [counts[:, i * size : (i + 1) * size].tobytes() for i in range(_COUNT_BLOCKS)]
        columns = [pa.array(range(_COUNT_BLOCKS), pa.int32()), pa.array(blocks, pa.binary()), *(pa.array([n] * _COUNT_BLOCKS, pa.int64()) for n in totals)]
        yield pa.RecordBatch.from_arrays(columns, ["block", "counts", "good", "bad"])

    def compare(rows: pa.Table) -> pa.Table:
        good, bad = sum(np.frombuffer(c.as_buffer(), np.int32).astype(np.int64) for c in rows.column("counts")).reshape(2, size)
        ratios = log_ratios(bad, good, *(sum(rows.column(c).to_pylist()) for c in ("bad", "good")))
        found = np.flatnonzero(ratios)
        return pa.table({"place": found + rows.column("block")[0].as_py() * size, "ratio": ratios[found]})

    counted = texts_and_labels.mapInArrow(count, "block int, counts binary, good bigint, bad bigint")
    found = counted.groupBy("block").applyInArrow(compare, "place bigint, ratio double").toArrow()
    ratios = np.zeros(1 << TABLE_BITS)
    ratios[found.column("place").to_numpy()] = found.column("ratio").to_numpy()
    return ratios


def fit_toxicity(texts_and_labels: DataFrame, penalty: float = 1.0) -> ToxicityModel:
    """Train on (text, label) rows with label 1 for toxic; any other label is read as not toxic.

    Without rows the model gives every text 0; with one class only, it leans to that class.
    """

    texts_and_labels = written(texts_and_labels, "toxicity")
    ratio = telling_ngrams(texts_and_labels)
    wanted = ratio != 0

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [text_ngrams(t, wanted).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(places, pa.binary())], ["label", "places"])

    rows = texts_and_labels.mapInArrow(features, "label int, places binary").toArrow()
    if not len(rows):
        return ToxicityModel(np.zeros(1 << TABLE_BITS), -40.0)
    toxic = (rows.column("label").to_numpy() == 1).astype(int)
    places = [np.frombuffer(p.as_buffer(), np.int32) for p in rows.column("places")]
    kept, column = np.flatnonzero(wanted), np.cumsum(wanted) - 1
    at = np.concatenate(places)
    matrix = SparseRows(np.repeat(np.arange(len(places)), [len(p) for p in places]), column[at], ratio[at], (len(places), len(kept)))

    def gradient(w: np.ndarray) -> np.ndarray:
        errors = sigmoid(matrix.times(w[:-1]) + w[-1]) - toxic
        return np.append(matrix.transposed_times(errors) + penalty * w[:-1], errors.sum()) / len(toxic)

    share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    fitted = minimize(gradient, np.append(np.zeros(len(kept)), np.log(share / (1 - share))))
    weights = np.zeros(1 << TABLE_BITS)
    weights[kept] = fitted[:-1] * ratio[kept]
    return ToxicityModel(weights, float(fitted[-1]))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """How likely a text is toxic, from 0 to 1; null and empty texts score as texts without telling n-grams."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(ToxicityModel(*shared.value).score(texts.tolist()), dtype=float)

    return score(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) of every document; see ``toxicity_of``.

    Repeated rows get equal scores; other columns are left out; no row moves between tasks.
    """
    return docs.select(F.col(id_column).alias("doc_id"), toxicity_of(F.col(text_column), model).alias("score"))


def toxicity_scores_job(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Score all ``documents`` and mark those held out from training: one in ``folds``, by a checksum of the id.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5).
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", TRAINING_DOCUMENTS))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
