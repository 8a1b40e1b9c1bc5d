import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from tessera.plans import news as N
from tests.oracle import assert_matches_sql

CASES = [
    ("news_label_union_job", N.NEWS_LABEL_UNION_SQL),
    ("news_shuffle_job", N.NEWS_SHUFFLE_SQL),
    ("news_split_job", N.NEWS_SPLIT_SQL),
    ("article_date_parsing_job", N.ARTICLE_DATE_PARSING_SQL),
    ("article_date_imputation_job", N.ARTICLE_DATE_IMPUTATION_SQL),
    ("news_date_features_job", N.NEWS_DATE_FEATURES_SQL),
    ("distinct_subjects_job", N.DISTINCT_SUBJECTS_SQL),
    ("unparsed_date_counts_job", N.UNPARSED_DATE_COUNTS_SQL),
    ("fake_subject_counts_job", N.FAKE_SUBJECT_COUNTS_SQL),
    ("news_preview_job", N.NEWS_PREVIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_news_queries_match_reference_sql(spark, data_root, folder, name, sql):
    d = f"{data_root}/{folder}"
    assert_matches_sql(getattr(N, name)(spark, d), sql, d)


def test_shuffle_rows_come_in_position_order(spark, sf001):
    rows = N.news_shuffle_job(spark, sf001).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_date_examples(spark):
    vals = ["December 31, 2017 ", "Dec 3, 2016", "19-Feb-18", "not a date", "https://x.y/2017", "31 February 2017", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "date string")
    got = [r[0] for r in df.select(N.parse_article_date(N.F.col("date"))).collect()]
    import datetime as dt
    assert got == [dt.date(2017, 12, 31), dt.date(2016, 12, 3), dt.date(2018, 2, 19), None, None, None, None, None]


WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85 \xa0                　"


def py_title(t, lemmas, stops):
    if t is None:
        return None
    t = t.lower()
    t = re.sub(r"[!-/:-@\[-`{-~]", " ", t)
    words = [lemmas.get(w, w) for w in re.split("[" + re.escape(WS) + "]+", t) if w]
    t = " ".join(w for w in words if w not in stops)
    t = re.sub(r"\d", "", t)
    return re.sub(" {2,}", " ", t)


def py_body(t, stops):
    if t is None:
        return None
    t = re.sub(r"\d", "", t.lower())
    t = "".join(ch for ch in t if ch.isalnum() or ch == "_" or ch in WS)
    return " ".join(w for w in re.split("[" + re.escape(WS) + "]+", t) if w and w not in stops)


def py_tokens(clean):
    s = unicodedata.normalize("NFD", (clean or "").lower())
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    runs = re.findall(r"[^\W\d_]+", s)
    return [w for w in runs if 2 <= len(w) <= 15]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_matches_plain_python(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    lex = pq.read_table(f"{d}/lexicon.parquet").to_pylist()
    stops = {r["term"] for r in lex if r["kind"] == "stopword"}
    lemmas = {r["term"]: r["value"] for r in lex if r["kind"] == "lemma"}
    arts = pq.read_table(f"{d}/true_news.parquet").to_pylist() + pq.read_table(f"{d}/fake_news.parquet").to_pylist()
    titles = {r.article_id: r.clean_title for r in N.title_cleaning_job(spark, d).collect()}
    bodies = {r.article_id: r.clean_text for r in N.body_cleaning_job(spark, d).collect()}
    for a in arts:
        assert titles[a["article_id"]] == py_title(a["title"], lemmas, stops), a["title"]
        assert bodies[a["article_id"]] == py_body(a["text"], stops)
    fake_ids = {r["article_id"] for r in pq.read_table(f"{d}/fake_news.parquet").to_pylist()}
    toks = {r.article_id: r.tokens for r in N.body_tokens_job(spark, d).collect()}
    assert set(toks) == fake_ids
    for i in fake_ids:
        assert toks[i] == py_tokens(bodies[i])


def test_cleaning_examples(spark):
    words = N.NewsLookups(spark.createDataFrame(
        [("stopword", "the", None, None), ("lemma", "wins", "win", None)],
        "kind string, term string, value string, weight decimal(6,3)"))
    df = spark.createDataFrame([(1, "The U.S. wins 2-1", "The U.S. wins 2-1")], "article_id bigint, title string, text string")
    assert N.cleaned_titles(df, words).first().clean_title == "u s win "
    assert N.cleaned_bodies(df, words).first().clean_text == "us wins"


def test_approx_median_within_bound(spark, sf001):
    dated = N.with_parsed_dates(N.labelled_articles(spark, sf001))
    m = N.approx_median_date(dated).first().median_date
    days = [r.parsed_date for r in dated.where("parsed_date is not null").collect()]
    n = len(days)
    assert sum(d < m for d in days) <= 0.51 * n and sum(d > m for d in days) <= 0.51 * n


def test_unparsed_counts_keep_both_labels_when_a_corpus_is_empty(spark):
    schema = "article_id bigint, title string, text string, subject string, date string"
    true_news = spark.createDataFrame([(1, "t", "x", "s", "not a date"), (2, "t", "x", "s", "Dec 3, 2016")], schema)
    fake_news = spark.createDataFrame([], schema)
    dated = N.with_parsed_dates(N.label_and_union(true_news, fake_news))
    assert sorted(tuple(r) for r in N.unparsed_date_counts(dated).collect()) == [(0, 0), (1, 1)]


def test_median_date_can_fall_at_noon(spark):
    schema = "article_id bigint, title string, text string, subject string, date string"
    # Made-up articles: two known dates one day apart, one unknown.
    rows = [(1, "t", "x", "s", "Dec 3, 2016"), (2, "t", "x", "s", "Dec 4, 2016"), (3, "t", "x", "s", None)]
    arts = N.label_and_union(spark.createDataFrame(rows, schema), spark.createDataFrame([], schema))
    filled = {r.article_id: r.date_filled for r in N.impute_dates(N.with_parsed_dates(arts)).collect()}
    assert filled[3].isoformat() == "2016-12-03T12:00:00"


def test_median_date_is_midnight_in_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT * FROM VALUES (DATE '2017-03-01'), (DATE '2017-03-03'), (DATE '2017-03-05'), (NULL) AS t(parsed_date)")
        got = N.impute_dates(df).selectExpr("cast(date_filled AS string) AS d").collect()
        assert sorted(r.d for r in got) == ["2017-03-01 00:00:00", "2017-03-03 00:00:00", "2017-03-03 00:00:00", "2017-03-05 00:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
