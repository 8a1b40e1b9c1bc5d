"""Whitening and hard negatives against plain numpy on small made-up vectors."""

import numpy as np
import pytest

from tessera.llm import hard_negatives as mining
from tessera.llm.contour_eigen import eigenvalues_above, largest_eigenpairs
from tessera.llm.whitening import whiten
from pyspark.sql import functions as F


@pytest.mark.parametrize("values", [[9, 5, 5, 5, 1, 0.1], [1, 1, 1, 1], [1e9, 1, 1e-2, 0, 0], [3], [0, 0], list(range(1, 60))])
def test_eigenpairs(values):
    turn, _ = np.linalg.qr(np.random.default_rng(4).standard_normal((len(values),) * 2))
    matrix = (turn * np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    assert eigenvalues_above(matrix, 0.5) == sum(v > 0.5 for v in values)
    found, vectors = largest_eigenpairs(matrix, 3)
    want = [v for v in sorted(values, reverse=True)[:3] if v > 0]
    assert np.allclose(found, want, atol=1e-12 * max(values))
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values)) and np.allclose(vectors.T @ vectors, np.eye(len(want)))


def test_whitening(spark):
    dice = np.random.default_rng(5)
    x = (dice.standard_normal((300, 6)) * [90, 50, 30, 9, 5, 1] + 100_000).astype(int)
    x[200:260] = x[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(900, None, 1), (901, [1, None], 1), (902, [], 1), (903, [7, 7], 1), (904, [7, 7], 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>, component int").repartition(5)
    got = whiten(df, components=4).toPandas().sort_values(["vec_id", "component"])
    assert got.vec_id.tolist() == np.repeat(np.arange(300), 4).tolist() and set(got.n) == {300} and got.identity_error.max() < 1e-9
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(-1, 4)), np.abs(want), atol=1e-8)
    assert np.allclose(got.explained[:4], values[::-1][:4] / values.sum())
    assert got.deviation.tolist() == np.repeat(((300 * x - x.sum(axis=0)) ** 2).sum(axis=1), 4).tolist()
    assert whiten(df.limit(0)).count() == 0


def slow_negatives(rows, anchors, positives, negatives):
    found = set()
    for a in anchors:
        label, vector = rows[a]
        scores = sorted((-int(vector @ v), i) for i, (_, v) in rows.items() if i != a)
        for p, positive in [s for s in scores if rows[s[1]][0] == label][:positives]:
            fits = [(s, i) for s, i in scores if rows[i][0] != label and -30 * p <= -100 * s <= -90 * p][:negatives]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("largest", [20, 10**6])
def test_hard_negatives(spark, monkeypatch, largest):
    monkeypatch.setattr(mining, "ANCHORS", 20)
    monkeypatch.setattr(mining, "CANDIDATES", 150)
    monkeypatch.setattr(mining, "CLUSTER", 5)
    monkeypatch.setattr(mining, "STEP", 16)
    dice = np.random.default_rng(6)
    centres = dice.integers(-largest, largest, (6, 5))
    rows = {i: (int(dice.integers(4)), centres[dice.integers(6)] + dice.integers(-largest // 4, largest // 4, 5)) for i in range(500)}
    rows |= {i: (i % 4, rows[3][1]) for i in range(500, 560)}  # many equal vectors
    rows |= {600: (1, np.zeros(5, int)), 610: (9, rows[5][1])}
    data = [(i, [float(x) for x in v], label, 0) for i, (label, v) in rows.items()]
    data += data[:40] + [(700, None, 1, 0), (710, [1.0, None], 1, 0), (720, [float("nan")] * 5, 1, 0), (730, [1.0] * 5, None, 0), (740, [1.0] * 3, 1, 0)]
    df = spark.createDataFrame(data, "vec_id bigint, embedding array<double>, label int, rank int").repartition(7)
    got = [tuple(r) for r in mining.hard_negatives(df, F.col("vec_id") % 10 == 0, scale=1.0).collect()]
    want = slow_negatives(rows, [i for i in rows if i % 10 == 0], 5, 10)
    assert len(got) == len(set(got)) and set(got) == want and want
    assert mining.hard_negatives(df.limit(0), F.lit(True)).count() == 0
