"""Titles lemmatized by each word's part of speech in its sentence, and a test of how well that works.

The model comes from a table of tagged sentences (see ``tessera.functions.tagging``). Titles are tagged
where they are read: one projection, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.tagging import fit_tag_models, lemmas_in_context
from tessera.functions.text import finish_title, title_words
from tessera.plans.news import labelled_articles, news_text
from tessera.sources.tables import read_table

#: Groups of sentences in the validation; each is lemmatized by a model of the other groups.
FOLDS = 5


def title_lemmas_in_context(articles: DataFrame, tagged: DataFrame, stopwords: list[str]) -> DataFrame:
    """Per article: the title's words, their parts of speech and lemmas, and the title cleaned with them.

    Words are lower-cased and free of ASCII punctuation. A word that no tagged sentence holds keeps itself as its
    lemma. ``clean_title`` drops stop words and digits, as the cleaning by word list does. A null title gives nulls,
    an empty one empty arrays.
    """
    worded = articles.select("article_id", "truthful", "title", F.when(F.col("title").isNotNull(), title_words(F.col("title"))).alias("words"))
    found = worded.withColumn("found", lemmas_in_context(F.col("words"), fit_tag_models(tagged)))
    return found.select(
        "article_id", "truthful", "words", F.col("found.tag").alias("tags"), F.col("found.lemma").alias("lemmas"),
        finish_title(F.col("title"), F.col("found.lemma"), stopwords).alias("clean_title"),
    )


def lemmatizer_validation(tagged: DataFrame, folds: int = FOLDS) -> DataFrame:
    """The lemma that every tagged word gets from a model that never saw its group of sentences.

    Sentences are dealt to ``folds`` groups by their id. Only their forms are read, in order of position.
    """
    group = F.pmod("sentence_id", F.lit(folds)).cast("int")
    models = fit_tag_models(tagged, group)
    words = F.array_sort(F.collect_list(F.struct("position", F.coalesce("form", F.lit("")).alias("form"))))
    sentences = tagged.groupBy("sentence_id").agg(words.alias("words")).withColumn("group", group)
    found = sentences.withColumn("found", lemmas_in_context(F.col("words.form"), models, F.col("group")))
    return found.select("sentence_id", F.explode(F.arrays_zip("words.position", "found.lemma")).alias("word")).select(
        "sentence_id", "word.position", "word.lemma"
    )


# ---- jobs over a data folder -------------------------------------------------------------


def title_lemmas_in_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of both corpora, lemmatized in context."""
    tagged = read_table(spark, data_dir, "tagged_words")
    return title_lemmas_in_context(labelled_articles(spark, data_dir), tagged, news_text(spark, data_dir).stopwords)


def lemmatizer_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmas of the tagged sentences by models of the other groups."""
    return lemmatizer_validation(read_table(spark, data_dir, "tagged_words"))
