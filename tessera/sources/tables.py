"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips inference, fails fast on a changed layout, and lets the
parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "customers": "customer_id BIGINT, birth_date DATE",
    "accounts": "account_id BIGINT, customer_id BIGINT, account_type INT",
    "transactions": "account_id BIGINT, txn_date DATE, txn_type INT, amount DECIMAL(15,2)",
    "posts": (
        "post_id BIGINT, user STRING, fullname STRING, url STRING, timestamp STRING, "
        "replies BIGINT, likes BIGINT, retweets BIGINT, text STRING"
    ),
    "prices": (
        "symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
        "adj_close DOUBLE, volume BIGINT"
    ),
    "accidents": (
        "row_id BIGINT, date STRING, type STRING, registration STRING, operator STRING, "
        "fatalities STRING, location STRING, country STRING, cat STRING, year STRING"
    ),
    "countries": (
        "name STRING, iso_a3 STRING, continent STRING, pop_est BIGINT, gdp_md_est DOUBLE, "
        "geometry BINARY"
    ),
    "true_news": "article_id BIGINT, title STRING, text STRING, subject STRING, date STRING",
    "fake_news": "article_id BIGINT, title STRING, text STRING, subject STRING, date STRING",
    "lexicon": "kind STRING, term STRING, value STRING, weight DECIMAL(6,3)",
    "rated_terms": "term STRING, kind STRING, weight DECIMAL(6,3)",
    "tagged_words": "sentence_id BIGINT, position BIGINT, form STRING, tag STRING, lemma STRING",
    "movements": (
        "seq BIGINT, basket_id BIGINT, op STRING, product STRING, quantity STRING, "
        "purchase_price STRING, selling_price STRING, entered_at TIMESTAMP"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """The parquet file of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
