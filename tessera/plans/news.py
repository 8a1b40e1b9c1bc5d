"""News corpora: labelling, repeatable shuffle and split, dates, cleaning and corpus reports.

The reliable and fake corpora are stacked with a 0/1 label. Everything per article is a column
expression; the reports are small aggregates; the shuffle order is a global rank computed without
a single-task window (``tessera.operators.ranking``). Random choices are keyed hashes of the
article id and a seed, so they repeat exactly on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import NewsLookups, clean_body, strip_ws, topic_tokens, with_clean_title
from tessera.operators.profiling import profile_table
from tessera.operators.ranking import with_global_position
from tessera.sources.csv import read_quoted_csv
from tessera.sources.tables import SCHEMAS, read_table

ARTICLE_COLUMNS = ["article_id", "title", "text", "subject", "date", "truthful"]
# Publication date patterns, tried in order (English month names in any case; yy is 20yy).
DATE_PATTERNS = ("MMMM d, yyyy", "MMM d, yyyy", "d-MMM-yy")
SPLIT_WEIGHTS = (60, 20, 20)


def label_and_union(true_news: DataFrame, fake_news: DataFrame) -> DataFrame:
    """Stack both corpora with truthful = 1 for the reliable one and 0 for the fake one."""
    cols = ARTICLE_COLUMNS[:-1]
    return true_news.select(*cols, F.lit(1).alias("truthful")).unionByName(
        fake_news.select(*cols, F.lit(0).alias("truthful"))
    )


def articles_from_csv(spark: SparkSession, reliable: str, fake: str) -> DataFrame:
    """Both corpora from headed CSV exports, labelled and stacked. Texts keep their quotes, line breaks and outer spaces; empty ones are null."""
    stacked = label_and_union(read_quoted_csv(spark, reliable, SCHEMAS["true_news"]), read_quoted_csv(spark, fake, SCHEMAS["fake_news"]))
    return stacked.select("article_id", *(F.nullif(c, F.lit("")).alias(c) for c in ("title", "text", "subject", "date")), "truthful")


def keyed_hash(seed: int, key: str = "article_id") -> Column:
    """Lower-case hex MD5 of '<seed>:<key>' — the same on every run and layout."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def shuffle_positions(articles: DataFrame, seed: int = 42) -> DataFrame:
    """A repeatable random order: position is the rank of the keyed hash, ties by article_id."""
    keyed = articles.select("article_id", keyed_hash(seed).alias("__h"))
    return with_global_position(keyed, ["__h", "article_id"]).select("article_id", "position")


def split_bucket(seed: int = 42) -> Column:
    """The first 8 hex digits of the keyed hash as an unsigned number, modulo 100."""
    return (F.conv(F.substring(keyed_hash(seed), 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def assign_split(articles: DataFrame, seed: int = 42, weights: tuple[int, int, int] = SPLIT_WEIGHTS) -> DataFrame:
    """Add split = train / validation / test by the bucket, about 60/20/20, unstratified."""
    b = split_bucket(seed)
    train, validation = weights[0], weights[0] + weights[1]
    return articles.withColumn(
        "split", F.when(b < train, "train").when(b < validation, "validation").otherwise("test")
    )


def parse_article_date(text: Column, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """The trimmed text read with the first pattern that fits all of it; null otherwise."""
    t = strip_ws(text)
    return F.coalesce(*[F.try_to_date(t, p) for p in patterns])


def with_parsed_dates(articles: DataFrame) -> DataFrame:
    """Add parsed_date from the free-text date column."""
    return articles.withColumn("parsed_date", parse_article_date(F.col("date")))


def median_date_seconds(dated: DataFrame) -> float | None:
    """Exact median of the parsed dates in epoch seconds (a midpoint may fall at noon).

    The exact percentile keeps one counter per distinct date, which the calendar bounds.
    """
    days = dated.agg(F.percentile(F.unix_date("parsed_date"), F.lit(0.5)).alias("m")).first()["m"]
    return None if days is None else round(days * 86400)


def impute_dates(dated: DataFrame) -> DataFrame:
    """Add date_filled: the parsed date at midnight, or the median of all parsed dates."""
    m = median_date_seconds(dated)
    fill = F.lit(None).cast("timestamp")
    if m is not None:  # counted from midnight in the session's time zone, as the parsed dates are
        days, seconds = divmod(m, 86400)
        fill = F.to_timestamp(F.date_from_unix_date(F.lit(days))) + F.make_dt_interval(hours=F.lit(seconds // 3600))
    return dated.withColumn("date_filled", F.coalesce(F.to_timestamp("parsed_date"), fill))


def approx_median_date(dated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """A date with at most about half the dates on either side, from a mergeable quantile sketch."""
    return dated.agg(
        F.date_from_unix_date(F.percentile_approx(F.unix_date("parsed_date"), F.lit(0.5), F.lit(accuracy))).alias("median_date")
    )


def date_features(filled: DataFrame) -> DataFrame:
    """year, month and day_of_week (Monday 0) of date_filled."""
    d = F.col("date_filled")
    return filled.withColumns({"year": F.year(d), "month": F.month(d), "day_of_week": F.weekday(d)})


def distinct_subjects(articles: DataFrame) -> DataFrame:
    """Distinct (truthful, subject) pairs."""
    return articles.select("truthful", "subject").distinct()


def unparsed_date_counts(dated: DataFrame) -> DataFrame:
    """Rows without a parsed date per corpus; both labels appear, with 0 when none."""
    missing = F.col("parsed_date").isNull()
    counts = dated.agg(*[F.count_if(missing & (F.col("truthful") == k)).alias(f"n{k}") for k in (0, 1)])
    pair = F.explode(F.array(*[F.struct(F.lit(k).alias("truthful"), F.col(f"n{k}").cast("bigint").alias("unparsed")) for k in (0, 1)]))
    return counts.select(pair.alias("p")).select("p.truthful", "p.unparsed")


def fake_subject_counts(fake_news: DataFrame) -> DataFrame:
    """Articles per subject, most frequent first; null subjects left out."""
    return (
        fake_news.where(F.col("subject").isNotNull())
        .groupBy("subject")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "subject")
    )


def preview(articles: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` articles with the smallest ids."""
    return articles.orderBy("article_id").limit(n)


def cleaned_titles(articles: DataFrame, words: NewsLookups) -> DataFrame:
    """Cleaned, lemmatized titles per article."""
    return with_clean_title(articles, "title", "clean_title", words).select("article_id", "clean_title")


def cleaned_bodies(articles: DataFrame, words: NewsLookups) -> DataFrame:
    """Cleaned bodies per article."""
    return articles.select("article_id", clean_body(F.col("text"), words.stopwords).alias("clean_text"))


def body_tokens(fake_news: DataFrame, words: NewsLookups) -> DataFrame:
    """Topic-model token lists of the cleaned bodies.

    Each step reads the column of the one before it: as one expression, a body would be cleaned at every mention.
    """
    cleaned = fake_news.select("article_id", "subject", clean_body(F.col("text"), words.stopwords).alias("clean_text"))
    return cleaned.select("article_id", "subject", topic_tokens(F.col("clean_text")).alias("tokens"))


# ---- jobs over a data folder -------------------------------------------------------------


def labelled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both corpora of a data folder, labelled and stacked."""
    return label_and_union(read_table(spark, data_dir, "true_news"), read_table(spark, data_dir, "fake_news"))


def news_text(spark: SparkSession, data_dir: str) -> NewsLookups:
    """Stop words and lemmas from a data folder's lexicon."""
    return NewsLookups(read_table(spark, data_dir, "lexicon"))


def news_label_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both corpora labelled (reliable 1, fake 0) and stacked."""
    return labelled_articles(spark, data_dir)


def news_shuffle_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A repeatable random position for every article."""
    return shuffle_positions(labelled_articles(spark, data_dir), seed)


def news_split_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train, validation or test for every article."""
    return assign_split(labelled_articles(spark, data_dir), seed).select("article_id", "truthful", "split")


def article_date_parsing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed publication date of every article."""
    return with_parsed_dates(labelled_articles(spark, data_dir)).select("article_id", "truthful", "parsed_date")


def article_date_imputation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication date of every article, missing ones filled with the median."""
    return impute_dates(with_parsed_dates(labelled_articles(spark, data_dir))).select("article_id", "date_filled")


def approx_median_article_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median publication date from a quantile sketch."""
    return approx_median_date(with_parsed_dates(labelled_articles(spark, data_dir)))


def news_date_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and weekday of every article's imputed date."""
    filled = impute_dates(with_parsed_dates(labelled_articles(spark, data_dir)))
    return date_features(filled).select("article_id", "year", "month", "day_of_week")


def distinct_subjects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects present in each corpus."""
    return distinct_subjects(labelled_articles(spark, data_dir))


def unparsed_date_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles without a usable date, per corpus."""
    return unparsed_date_counts(with_parsed_dates(labelled_articles(spark, data_dir)))


def fake_subject_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fake articles per subject."""
    return fake_subject_counts(read_table(spark, data_dir, "fake_news"))


def news_preview_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first few labelled articles."""
    return preview(labelled_articles(spark, data_dir), n)


def news_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts, types and shape of the labelled article table."""
    return profile_table(labelled_articles(spark, data_dir))


def title_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned titles of both corpora."""
    return cleaned_titles(labelled_articles(spark, data_dir), news_text(spark, data_dir))


def body_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned bodies of both corpora."""
    return cleaned_bodies(labelled_articles(spark, data_dir), news_text(spark, data_dir))


def fake_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fake corpus of a data folder."""
    return read_table(spark, data_dir, "fake_news")


def body_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token lists of the fake bodies for topic models."""
    return body_tokens(fake_articles(spark, data_dir), news_text(spark, data_dir))


# ---- reference SQL (DuckDB) --------------------------------------------------------------

_UNION_SQL = """
WITH art AS (
  SELECT article_id, title, text, subject, date, 1 AS truthful FROM true_news
  UNION ALL
  SELECT article_id, title, text, subject, date, 0 AS truthful FROM fake_news),
dated AS (
  SELECT *, coalesce(
      try_strptime(trim(date, ' \t\n\r'), '%B %d, %Y'),
      try_strptime(trim(date, ' \t\n\r'), '%b %d, %Y'),
      try_strptime(trim(date, ' \t\n\r'), '%d-%b-%y'))::DATE AS parsed_date
  FROM art)
"""

NEWS_LABEL_UNION_SQL = _UNION_SQL + "SELECT article_id, title, text, subject, date, truthful FROM art"
NEWS_SHUFFLE_SQL = _UNION_SQL + """
SELECT article_id, row_number() OVER (ORDER BY md5('42:' || article_id), article_id) AS position FROM art
"""
NEWS_SPLIT_SQL = _UNION_SQL + """
SELECT article_id, truthful,
       CASE WHEN b < 60 THEN 'train' WHEN b < 80 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, CAST(('0x' || substr(md5('42:' || article_id), 1, 8))::UBIGINT % 100 AS INTEGER) AS b FROM art)
"""
ARTICLE_DATE_PARSING_SQL = _UNION_SQL + "SELECT article_id, truthful, parsed_date FROM dated"
ARTICLE_DATE_IMPUTATION_SQL = _UNION_SQL + """
SELECT article_id, coalesce(CAST(parsed_date AS TIMESTAMP),
                            to_timestamp((SELECT median(epoch(parsed_date)) FROM dated))::TIMESTAMP) AS date_filled
FROM dated
"""
NEWS_DATE_FEATURES_SQL = _UNION_SQL + """
SELECT article_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(isodow(d) - 1 AS INTEGER) AS day_of_week
FROM (SELECT article_id, coalesce(CAST(parsed_date AS TIMESTAMP),
                                  to_timestamp((SELECT median(epoch(parsed_date)) FROM dated))::TIMESTAMP) AS d FROM dated)
"""
DISTINCT_SUBJECTS_SQL = _UNION_SQL + "SELECT DISTINCT truthful, subject FROM art"
UNPARSED_DATE_COUNTS_SQL = _UNION_SQL + """
SELECT l.truthful, CAST(count(d.article_id) AS BIGINT) AS unparsed
FROM (VALUES (0), (1)) l(truthful) LEFT JOIN dated d ON d.truthful = l.truthful AND d.parsed_date IS NULL
GROUP BY l.truthful
"""
FAKE_SUBJECT_COUNTS_SQL = """
SELECT subject, CAST(count(*) AS BIGINT) AS count FROM fake_news WHERE subject IS NOT NULL GROUP BY subject
"""
NEWS_PREVIEW_SQL = _UNION_SQL + "SELECT article_id, title, text, subject, date, truthful FROM art ORDER BY article_id LIMIT 5"
