import re
import unicodedata

import pytest

from tessera.plans import classifier as C
from tessera.functions import text as X
from tessera.plans.news import F


def test_only_characters_that_become_several_need_python(spark, monkeypatch):
    texts = [None, "", "plain", "Café Žižek Ñandú", "e\u0301", "ελλάδα", "ø ł ß", "한국어 é", "\u0bcb \u0ddd", "𑂚", "日本 が"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(2)
    bare = lambda t: t and "".join(ch for ch in unicodedata.normalize("NFD", t) if not unicodedata.combining(ch))
    assert {r.i: r.t for r in df.select("i", X.strip_accents(F.col("text")).alias("t")).collect()} == {i: bare(t) for i, t in enumerate(texts)}

    monkeypatch.setattr(X, "_without_marks", lambda t: "in Python")
    seen = {r.i for r in df.select("i", X.strip_accents(F.col("text")).alias("t")).where("t = 'in Python'").collect()}
    assert seen == {7, 8}


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    d = f"{data_root}/sf0.01"
    metrics = {r.split: r for r in C.fake_news_classifier_job(spark, d).collect()}
    return d, metrics


def test_classifier_metrics_and_laws(spark, fitted):
    d, metrics = fitted
    assert set(metrics) == {"validation", "test"}
    for m in metrics.values():
        assert m.accuracy >= 0.9
    preds = C.classifier_predictions_job(spark, d).collect()
    for p in preds:
        assert p.prediction == (1 if p.probability > 0.5 else 0)
    splits = {r.article_id: r.split for r in C.prepared_articles(spark, d).collect()}
    assert {p.article_id for p in preds} == {a for a, s in splits.items() if s != "train"}
    for s in ("validation", "test"):
        rows = [p for p in preds if p.split == s]
        acc = sum(p.prediction == p.truthful for p in rows) / len(rows)
        assert acc >= 0.9
        assert metrics[s].rows == len(rows)


def test_metrics_example(spark):
    pred = spark.createDataFrame(
        [("test", a, p) for a, p in zip([1, 1, 1, 0, 0], [1, 0, 0, 1, 0])], "split string, truthful int, prediction int")
    m = C.classification_metrics(pred).first()
    assert (m.accuracy, m.precision) == (0.4, 0.5) and m.recall == pytest.approx(1 / 3) and m.f1 == pytest.approx(0.4)
    cm = {(r.actual, r.predicted): r["count"] for r in C.confusion_matrix(pred).where("split = 'test'").collect()}
    assert cm == {(0, 0): 1, (0, 1): 1, (1, 0): 2, (1, 1): 1}
    empty = C.classification_metrics(spark.createDataFrame([("v", 0, 0)], "split string, truthful int, prediction int")).first()
    assert (empty.precision, empty.recall, empty.f1) == (0.0, 0.0, 0.0)


def test_reload_predicts_the_same(spark, fitted, tmp_path):
    d, _ = fitted
    path = str(tmp_path / "model")
    C.fake_news_classifier_job(spark, d, export=path)
    reloaded = {r.article_id: r for r in C.classifier_reload_predict_job(spark, d, export=path).collect()}
    model = C.PipelineModel.load(path)
    direct = {r.article_id: r for r in C.predict(model, C.prepared_articles(spark, d).where("split = 'test'")).collect()}
    assert reloaded.keys() == direct.keys()
    for k, r in reloaded.items():
        assert r.prediction == direct[k].prediction and r.probability == pytest.approx(direct[k].probability, rel=1e-9)


def test_feature_stats_match_assembled_vectors(spark, fitted):
    d, _ = fitted
    prepared = C.prepared_articles(spark, d)
    model = C.fit_classifier(prepared)
    vec = model.transform(prepared).select("article_id", C.vector_to_array("features").alias("v")).collect()
    stats = {r.article_id: r for r in C.assemble_features_job(spark, d).collect()}
    for r in vec:
        s = stats[r.article_id]
        assert s.size == len(r.v)
        assert s.nnz == sum(1 for x in r.v if x != 0)
        assert s.total == pytest.approx(sum(r.v))


def test_one_hot_subject(spark, fitted):
    d, _ = fitted
    rows = C.one_hot_subject_job(spark, d).collect()
    prepared = C.prepared_articles(spark, d).collect()
    cats = sorted({r.subject for r in prepared if r.split == "train" and r.subject is not None})
    subj = {r.article_id: r.subject for r in prepared}
    for r in rows:
        assert r.num_categories == len(cats)
        s = subj[r.article_id]
        assert r.subject_index == (cats.index(s) if s in cats else None)
