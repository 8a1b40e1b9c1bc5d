"""URL rules, quality grades, toxicity and the whole pipeline on small made-up rows."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

from tessera.llm import quality, toxicity, url_filter
from tessera.llm.inputs import read_table


def slow_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), rest[cut:]
    path = rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in url_filter.CRAWL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_rules(spark, sf001):
    odd = [None, "", "example.com/en/", "http://", "HTTPS://WWW.Example.COM/en/x", "a://example.com/en/?q=/fr/", "a://example.com", "a://example.com/EN/",
           "a://notexample.com/en/", "a://b.net/es/#x", "a://net/fr/", "a://b.net./fr/", "a://É.com/ü\n/?x", "a://x?y://z.com/", "a://example.com:80/en/"]
    urls = odd * 2 + [r.url for r in read_table(spark, sf001, "pages").collect()]
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    rules = spark.createDataFrame(url_filter.CRAWL_RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df, rules).collect()}
    assert got == {i: slow_verdict(u) for i, u in enumerate(urls)}
    assert {r.verdict for r in url_filter.judge_urls(df, rules.limit(0)).collect()} == {"allow"}


def test_bloom_filter_has_no_false_negatives(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("h"))
    bloom = url_filter.BlockedBloom.build(keys)
    assert bloom.may_hold(keys.toPandas().h.to_numpy()).all()
    others = spark.range(10_000, 30_000).select(F.xxhash64("id").alias("h")).toPandas().h.to_numpy()
    assert bloom.may_hold(others).mean() < 0.05


def test_four_grades_come_out_in_order(spark):
    # Made-up ratings: the more exclamation marks, the lower the grade.
    r = random.Random(1)
    text = lambda marks: " ".join("".join(r.choice("abcdef") for _ in range(5)) + "!" * (r.random() < marks) for _ in range(60))
    rows = [(text(0.3 * (3 - grade)), grade) for grade in (0, 1, 2, 3) for _ in range(60)]
    model = quality.fit_quality(spark.createDataFrame(rows, "text string, label int"))
    assert model.grades == [0, 1, 2, 3] and list(model.thresholds) == sorted(model.thresholds)
    docs = spark.createDataFrame([(g, text(0.3 * (3 - g))) for g in range(4)] + [(9, None), (10, "")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in quality.grade_quality(docs, model, least=2).collect()}
    means = [got[g].expected_grade for g in range(4)]
    assert means == sorted(means) and got[0].tail_probability < 0.5 < got[3].tail_probability
    assert got[9].expected_grade == got[10].expected_grade
    one = quality.fit_quality(spark.createDataFrame([("a", 1)], "text string, label int"))
    assert quality.grade_quality(docs, one).first().expected_grade == 1


def test_held_out_accuracy(spark, data_root):
    d = f"{data_root}/sf0.1"
    labels = read_table(spark, d, "labels")
    tox = toxicity.toxicity_scores_job(spark, d).join(labels, "doc_id").where("held_out AND toxic IS NOT NULL")
    assert tox.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.95
    good = quality.quality_grades_job(spark, d).join(labels, "doc_id").where("quality IS NOT NULL")
    assert good.agg(F.avg((F.col("selected") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.97


def test_toxicity_without_training_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word")], "doc_id bigint, text string")
    model = toxicity.fit_toxicity(spark.createDataFrame([], "text string, label int"))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, model).collect())


def test_pipeline_keeps_one_of_repeated_rows_and_rows_without_id(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(120))
    rows = [(5, text("a")), (5, text("a")), (None, text("b")), (7, text("b")), (None, text("c")), (None, text("c")), (9, text("d")), (8, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = corpus_pipeline.written(stage(spark, docs, ""), "test")
        assert {tuple(r) for r in docs.collect()} == {(5, text("a")), (7, text("b")), (None, text("c")), (8, text("d"))}
        assert docs.count() == 4


def test_pipeline_cuts_repeated_passages_of_over_50_words(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    long, short = words("a", 51), words("b", 50)
    assert len(long) < 400
    texts = [f"{words('c', 80)} {long} {words('d', 9)} {short}", f"{words('e', 7)} {short} {words('f', 90)} {long}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert {i: t.split() for i, t in kept.items()} == {i: t.replace(long, "").split() for i, t in enumerate(texts)}


def test_pipeline_keeps_columns_with_working_names(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, words("a", 90), "x", 7, None), (2, words("a", 90), "y", 8, 2.5), (3, f"{words('a', 60)} {words('b', 70)}", "z", 9, 3.5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, cut string, row int, column_0 double")
    kept = corpus_pipeline.written(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, ""), "test")
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], rows[2]] and kept.schema == docs.schema
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    left = sorted((r.doc_id, r.text.split()[0], r.cut, r.row, r.column_0) for r in cut.collect())
    assert left == [(1, "a60", "x", 7, None), (3, "b0", "z", 9, 3.5)] and cut.columns == docs.columns


def test_pipeline_on_rows_with_nulls(spark, data_root):
    d = f"{data_root}/odd"
    docs = read_table(spark, d, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, d), "test")
        assert docs.columns == columns, name
    assert corpus_pipeline.run(spark, d).count() > 0
