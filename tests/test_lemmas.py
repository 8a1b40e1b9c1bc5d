"""Lemmas in context: accuracy on sentences the model has not seen, and how it treats words it does not know."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.tagging import fit_tag_models, lemmas_in_context
from tessera.plans import lemmas as L
from tessera.sources.tables import read_table

# Sentences made up for the test: "leaves" is a noun after "the" and a verb before it.
TAGGED = [
    (s, i + 1, *word.split("/"))
    for s, text in enumerate(
        ["The/DET/the leaves/NOUN/leaf fall/VERB/fall", "She/PRON/she leaves/VERB/leave the/DET/the town/NOUN/town",
         "He/PRON/he leaves/VERB/leave the/DET/the house/NOUN/house", "The/DET/the town/NOUN/town sleeps/VERB/sleep"] * 3)
    for i, word in enumerate(text.split())
]
SCHEMA = "sentence_id bigint, position bigint, form string, tag string, lemma string"


def test_a_form_takes_the_lemma_of_its_part_of_speech(spark):
    models = fit_tag_models(spark.createDataFrame(TAGGED, SCHEMA))
    rows = [("the leaves sleeps",), ("He LEAVES the zorp",), ("",), (None,), ("leaves",)]
    words = F.filter(F.split("t", " "), lambda w: w != "")
    got = {r.t: r.found for r in spark.createDataFrame(rows, "t string").withColumn("found", lemmas_in_context(words, models)).collect()}
    assert [w.lemma for w in got["the leaves sleeps"]] == ["the", "leaf", "sleep"]
    assert [w.lemma for w in got["He LEAVES the zorp"]] == ["he", "leave", "the", "zorp"]
    assert got["He LEAVES the zorp"][3].tag == "NOUN"
    assert got[""] == [] and got[None] is None


def test_held_out_sentences_beat_the_plain_lookup(spark, sf001):
    tagged = read_table(spark, sf001, "tagged_words")
    found = L.lemmatizer_validation(tagged.repartition(5)).withColumnRenamed("lemma", "found")
    rows = tagged.join(found, ["sentence_id", "position"]).collect()
    assert len(rows) == tagged.count()
    assert sum(r.found == r.lemma for r in rows) / len(rows) >= 0.95
    lemmas, fold = {}, lambda r: r.sentence_id % L.FOLDS
    for r in rows:
        lemmas.setdefault(r.form.lower(), {}).setdefault(fold(r), set()).add(r.lemma)
    for r in rows:
        others = set().union(*(found for g, found in lemmas[r.form.lower()].items() if g != fold(r)))
        if not others:
            assert r.found == r.form.lower()
        elif len(others) == 1:
            assert {r.found} == others


def test_own_tags_and_lemmas_do_not_count(spark, sf001):
    tagged = read_table(spark, sf001, "tagged_words").where("sentence_id < 600")
    mine = F.col("sentence_id") % L.FOLDS == 2
    changed = tagged.withColumns({"tag": F.when(mine, F.lit("ODD")).otherwise(F.col("tag")), "lemma": F.when(mine, F.lit("odd")).otherwise(F.col("lemma"))})
    before, after = (sorted(map(tuple, L.lemmatizer_validation(t).where(mine).collect())) for t in (tagged, changed))
    assert before == after and before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_titles_keep_a_lemma_per_word(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = L.title_lemmas_in_context_job(spark, d).collect()
    assert len(rows) == sum(read_table(spark, d, t).count() for t in ("true_news", "fake_news"))
    for r in rows:
        assert (r.words is None) == (r.lemmas is None) == (r.clean_title is None)
        if r.words is not None:
            assert len(r.words) == len(r.lemmas) == len(r.tags) and all(r.lemmas)


def test_no_tagged_sentences_leave_words_as_they_are(spark):
    models = fit_tag_models(spark.createDataFrame([], SCHEMA))
    df = spark.createDataFrame([(["A", "b"],)], "w array<string>")
    assert [w.lemma for w in df.select(lemmas_in_context(F.col("w"), models).alias("f")).first().f] == ["a", "b"]
