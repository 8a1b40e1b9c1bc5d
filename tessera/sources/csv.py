"""CSV exports: the post feed with inferred types and quoted multi-line records.

Both readers use ``multiLine`` with '"' as quote and escape, so quoted fields may hold commas,
doubled quotes and line breaks. ``multiLine`` makes each file one split, so large exports should
arrive as many files rather than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.sources.tables import SCHEMAS

# Columns of the post feed as the sentiment job receives it, after the scraper's are dropped.
POST_FEED_TYPES = {
    "post_id": "bigint",
    "timestamp": "string",
    "replies": "bigint",
    "likes": "bigint",
    "retweets": "bigint",
    "text": "string",
}
SCRAPER_COLUMNS = ("user", "fullname", "url")


def _reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV export with column types inferred from the data (one extra pass over it)."""
    return _reader(spark).option("inferSchema", True).csv(path)


def read_post_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The post feed from CSV: infer types, drop the scraper columns, settle the column types.

    Inference may read a text column whose values all look like times as a timestamp, which
    would rewrite the text; columns meant as text are therefore read as text, and only the
    numeric ones keep their inferred types before the final casts.
    """
    inferred = read_csv_inferred(spark, path).schema
    fields = [
        StructField(f.name, StringType() if POST_FEED_TYPES.get(f.name, "string") == "string" else f.dataType, True)
        for f in inferred
    ]
    raw = _reader(spark).schema(StructType(fields)).csv(path).drop(*SCRAPER_COLUMNS)
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in POST_FEED_TYPES.items()])


def read_quoted_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A headed CSV with a declared schema whose quoted fields may hold commas, quotes or line breaks."""
    return _reader(spark).schema(schema).csv(path)


def read_accident_records_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw accident records from CSV: row_id as a number, every other column as text."""
    return read_quoted_csv(spark, path, SCHEMAS["accidents"])


def write_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Write a headed CSV export to a new folder, keeping leading and trailing spaces of values."""
    (
        df.write
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", quote_all)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
