"""Aviation accident records: cleaning and fatality reports.

Cleaning is one filter and one projection, with no shuffle: the preamble rows are removed by an
anti join against the ``skip`` lowest row ids (a top-k of bounded size), dates and counts are
parsed with column expressions, and names are lower-cased so that groups merge.

Every report sums ``fatalities`` over cleaned rows, leaving out null group keys; the aggregates
run partial sums before their shuffle, so a country or operator that holds a large share of the
rows costs no more than any other. Top-k reports use ``orderBy().limit()``, which Spark runs as a
per-partition top-k followed by a merge, never a full sort.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import additive_count, day_month_year, weekday_name, weekday_order
from tessera.operators.profiling import profile_table
from tessera.session import new_run_dir
from tessera.sources.tables import read_table

NOT_FOUND = "not found"
# Paired category sub-codes merged into one category.
CATEGORY_MERGE = {"A1": "A", "A2": "A", "C1": "C", "C2": "C", "H1": "H", "H2": "H", "O1": "O", "O2": "O"}
# Country names in the records that differ from the map's country list.
COUNTRY_ALIASES = {"USA": "United States of America"}

CLEAN_COLUMNS = ["row_id", "date", "type", "registration", "operator", "fatalities", "location", "country", "cat", "year"]


def skip_leading_rows(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """Drop the ``n`` rows with the lowest ``order_col``; the anti-joined side holds at most n rows."""
    if n <= 0:
        return df
    head = df.select(order_col).orderBy(order_col).limit(n)
    return df.join(F.broadcast(head), order_col, "left_anti")


def clean_accidents(raw: DataFrame, skip: int = 61) -> DataFrame:
    """Skip the preamble, parse date, fatalities and year, lower-case and fill the name columns."""
    body = skip_leading_rows(raw, "row_id", skip)
    filled = {c: F.coalesce(F.lower(c), F.lit(NOT_FOUND)) for c in ("registration", "operator", "location")}
    return body.select(
        "row_id",
        day_month_year(F.col("date")).alias("date"),
        F.lower("type").alias("type"),
        *[filled[c].alias(c) for c in ("registration", "operator")],
        additive_count(F.col("fatalities")).alias("fatalities"),
        filled["location"].alias("location"),
        "country",
        "cat",
        additive_count(F.col("year")).alias("year"),
    )


def _total(acc: DataFrame, key: str) -> DataFrame:
    return acc.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("fatalities").cast("bigint").alias("fatalities"))


def fatalities_by_country(acc: DataFrame) -> DataFrame:
    """Total fatalities per exact country string; rows without a country are left out."""
    return _total(acc, "country")


def fatalities_by_weekday(acc: DataFrame) -> DataFrame:
    """Totals per weekday, Monday = 1 to Sunday = 7; rows without a date are left out."""
    dated = acc.where(F.col("date").isNotNull())
    return (
        dated.groupBy(
            weekday_order(F.col("date")).alias("day_order"),
            weekday_name(F.col("date")).alias("days_of_the_week"),
        )
        .agg(F.sum("fatalities").cast("bigint").alias("fatalities"))
    )


def deadliest_weekday(acc: DataFrame) -> DataFrame:
    """The weekday with the most fatalities; the earliest day wins a tie."""
    return fatalities_by_weekday(acc).orderBy(F.desc("fatalities"), "day_order").limit(1)


def fatalities_by_year(acc: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Totals per cleaned ``year`` value (0 is unknown); ``years`` keeps only those years."""
    rows = acc if years is None else acc.where(F.col("year").isin(list(years)))
    return _total(rows, "year")


def _operator_totals(acc: DataFrame) -> DataFrame:
    return _total(acc, "operator")


def zero_fatality_operator_count(acc: DataFrame) -> DataFrame:
    """How many operators (the 'not found' placeholder included) total no fatalities."""
    return _operator_totals(acc).agg(F.count_if(F.col("fatalities") == 0).cast("bigint").alias("operators"))


def zero_fatality_operators(acc: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` operators, in code-point order, whose accidents caused no deaths."""
    return _operator_totals(acc).where(F.col("fatalities") == 0).select("operator").orderBy("operator").limit(k)


def top_countries(acc: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` countries with the most fatalities, ties by name."""
    return fatalities_by_country(acc).orderBy(F.desc("fatalities"), "country").limit(k)


def top_aircraft_types(acc: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` aircraft types with the most fatalities (totals above 0), ties by type."""
    return _total(acc, "type").where(F.col("fatalities") > 0).orderBy(F.desc("fatalities"), "type").limit(k)


def top_locations(acc: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known locations with the most fatalities (totals above 0), ties by location."""
    rows = acc.where(F.col("location") != NOT_FOUND)
    return _total(rows, "location").where(F.col("fatalities") > 0).orderBy(F.desc("fatalities"), "location").limit(k)


def category_fatality_share(acc: DataFrame) -> DataFrame:
    """Totals per merged category code with sum > 0 and their share, in percent to one decimal.

    The share divides by the sum over the kept codes; the window spans only the handful of
    distinct codes left after aggregation.
    """
    merged = acc.na.replace(CATEGORY_MERGE, subset=["cat"])
    totals = _total(merged, "cat").where(F.col("fatalities") > 0)
    share = F.col("fatalities").cast("decimal(38,6)") * 100 / F.sum("fatalities").over(Window.partitionBy()).cast("decimal(38,6)")
    return totals.select("cat", "fatalities", F.round(share, 1).cast("double").alias("pct"))


def country_map_totals(
    countries: DataFrame, acc: DataFrame, aliases: dict[str, str] | None = None, exclude: Iterable[str] = ()
) -> DataFrame:
    """Each country of the list with its total, null when no record names it.

    Both sides hold one row per country name after the aggregate, so the join is a small
    equi-join; totals for names missing from the list drop out.
    """
    renamed = acc.na.replace(aliases or COUNTRY_ALIASES, subset=["country"])
    totals = fatalities_by_country(renamed).withColumnRenamed("country", "name")
    kept = countries.where(~F.col("name").isin(list(exclude))) if exclude else countries
    return kept.select("name", "iso_a3", "geometry").join(totals, "name", "left").select("name", "iso_a3", "fatalities", "geometry")


REPORTS = {
    "fatalities_by_country": fatalities_by_country,
    "fatalities_by_weekday": fatalities_by_weekday,
    "fatalities_by_year": fatalities_by_year,
    "zero_fatality_operators": zero_fatality_operators,
    "top_aircraft_types": top_aircraft_types,
    "top_locations": top_locations,
    "category_fatality_share": category_fatality_share,
}


# ---- jobs over a data folder -------------------------------------------------------------


def cleaned_accidents(spark: SparkSession, data_dir: str, skip: int = 61) -> DataFrame:
    """The cleaned accident records of a data folder (not written)."""
    return clean_accidents(read_table(spark, data_dir, "accidents"), skip)


def accident_cleaning_job(spark: SparkSession, data_dir: str, skip: int = 61, output: str | None = None) -> DataFrame:
    """Clean the raw records, write the cleaned table and the fatality reports beside it.

    The reports read the written table, so the raw records are parsed once.
    """
    path = output or new_run_dir(spark, "accidents_clean")
    cleaned_accidents(spark, data_dir, skip).write.parquet(path)
    cleaned = spark.read.parquet(path)
    for name, report in REPORTS.items():
        report(cleaned).write.parquet(f"{path}_reports/{name}")
    return cleaned


def fatalities_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatalities per country over the cleaned records."""
    return fatalities_by_country(cleaned_accidents(spark, data_dir))


def fatalities_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatalities per weekday (Monday 1 to Sunday 7) over the cleaned records."""
    return fatalities_by_weekday(cleaned_accidents(spark, data_dir))


def deadliest_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday with the most fatalities."""
    return deadliest_weekday(cleaned_accidents(spark, data_dir))


def fatalities_by_year_job(spark: SparkSession, data_dir: str, years: Iterable[int] | None = None) -> DataFrame:
    """Fatalities per recorded year, optionally only ``years``."""
    return fatalities_by_year(cleaned_accidents(spark, data_dir), years)


def zero_fatality_operator_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of operators without fatalities."""
    return zero_fatality_operator_count(cleaned_accidents(spark, data_dir))


def zero_fatality_operators_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first ``k`` operators without fatalities."""
    return zero_fatality_operators(cleaned_accidents(spark, data_dir), k)


def top_countries_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Countries with the most fatalities."""
    return top_countries(cleaned_accidents(spark, data_dir), k)


def top_aircraft_types_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Aircraft types with the most fatalities."""
    return top_aircraft_types(cleaned_accidents(spark, data_dir), k)


def top_locations_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Locations with the most fatalities."""
    return top_locations(cleaned_accidents(spark, data_dir), k)


def category_fatality_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fatalities per merged accident category."""
    return category_fatality_share(cleaned_accidents(spark, data_dir))


def country_map_totals_job(spark: SparkSession, data_dir: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Every listed country with its fatality total, for a map."""
    return country_map_totals(read_table(spark, data_dir, "countries"), cleaned_accidents(spark, data_dir), exclude=exclude)


def accident_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts, types and shape of the raw accident table."""
    return profile_table(read_table(spark, data_dir, "accidents"))


# ---- reference SQL (DuckDB) --------------------------------------------------------------

ACCIDENT_CLEANING_SQL = r"""
WITH body AS (
  SELECT * FROM accidents WHERE row_id NOT IN (SELECT row_id FROM accidents ORDER BY row_id LIMIT 61)),
parsed AS (
  SELECT row_id,
         CASE WHEN regexp_full_match(date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
              THEN try_strptime(date, '%d-%b-%Y')::DATE END AS date,
         lower(type) AS type,
         coalesce(lower(registration), 'not found') AS registration,
         coalesce(lower(operator), 'not found') AS operator,
         CASE WHEN regexp_full_match(fatalities, '\s*[0-9]+\s*(\+\s*[0-9]+\s*)*')
              THEN coalesce(TRY_CAST(list_sum(list_transform(string_split(regexp_replace(fatalities, '\s', '', 'g'), '+'), lambda x: x::BIGINT)) AS INTEGER), 0)
              ELSE 0 END AS fatalities,
         coalesce(lower(location), 'not found') AS location,
         country, cat,
         CASE WHEN regexp_full_match(year, '\s*[0-9]+\s*(\+\s*[0-9]+\s*)*')
              THEN coalesce(TRY_CAST(list_sum(list_transform(string_split(regexp_replace(year, '\s', '', 'g'), '+'), lambda x: x::BIGINT)) AS INTEGER), 0)
              ELSE 0 END AS year
  FROM body)
SELECT * FROM parsed
"""


def _over_clean(select: str) -> str:
    return ACCIDENT_CLEANING_SQL.replace("SELECT * FROM parsed", "") + select


FATALITIES_BY_COUNTRY_SQL = _over_clean(
    "SELECT country, CAST(sum(fatalities) AS BIGINT) AS fatalities FROM parsed WHERE country IS NOT NULL GROUP BY country"
)
FATALITIES_BY_WEEKDAY_SQL = _over_clean(
    "SELECT CAST(isodow(date) AS INTEGER) AS day_order, dayname(date) AS days_of_the_week, "
    "CAST(sum(fatalities) AS BIGINT) AS fatalities FROM parsed WHERE date IS NOT NULL GROUP BY 1, 2"
)
DEADLIEST_WEEKDAY_SQL = _over_clean(
    "SELECT CAST(isodow(date) AS INTEGER) AS day_order, dayname(date) AS days_of_the_week, "
    "CAST(sum(fatalities) AS BIGINT) AS fatalities FROM parsed WHERE date IS NOT NULL GROUP BY 1, 2 "
    "ORDER BY fatalities DESC, day_order LIMIT 1"
)
FATALITIES_BY_YEAR_SQL = _over_clean(
    "SELECT year, CAST(sum(fatalities) AS BIGINT) AS fatalities FROM parsed WHERE year IS NOT NULL GROUP BY year"
)
ZERO_FATALITY_OPERATOR_COUNT_SQL = _over_clean(
    "SELECT CAST(count(*) AS BIGINT) AS operators FROM "
    "(SELECT operator FROM parsed GROUP BY operator HAVING sum(fatalities) = 0)"
)
ZERO_FATALITY_OPERATORS_SQL = _over_clean(
    "SELECT operator FROM parsed GROUP BY operator HAVING sum(fatalities) = 0 ORDER BY operator COLLATE C LIMIT 10"
)
TOP_COUNTRIES_SQL = _over_clean(
    "SELECT country, CAST(sum(fatalities) AS BIGINT) AS fatalities FROM parsed WHERE country IS NOT NULL "
    "GROUP BY country ORDER BY fatalities DESC, country COLLATE C LIMIT 5"
)
TOP_AIRCRAFT_TYPES_SQL = _over_clean(
    "SELECT type, CAST(sum(fatalities) AS BIGINT) AS fatalities FROM parsed WHERE type IS NOT NULL "
    "GROUP BY type HAVING sum(fatalities) > 0 ORDER BY fatalities DESC, type COLLATE C LIMIT 10"
)
TOP_LOCATIONS_SQL = _over_clean(
    "SELECT location, CAST(sum(fatalities) AS BIGINT) AS fatalities FROM parsed WHERE location <> 'not found' "
    "GROUP BY location HAVING sum(fatalities) > 0 ORDER BY fatalities DESC, location COLLATE C LIMIT 10"
)
CATEGORY_FATALITY_SHARE_SQL = _over_clean(
    "SELECT cat, fatalities, CAST(round(fatalities * 100.0 / sum(fatalities) OVER (), 1) AS DOUBLE) AS pct FROM ("
    " SELECT CASE WHEN cat IN ('A1','A2') THEN 'A' WHEN cat IN ('C1','C2') THEN 'C' WHEN cat IN ('H1','H2') THEN 'H'"
    " WHEN cat IN ('O1','O2') THEN 'O' ELSE cat END AS cat, CAST(sum(fatalities) AS BIGINT) AS fatalities"
    " FROM parsed WHERE cat IS NOT NULL GROUP BY 1 HAVING sum(fatalities) > 0)"
)
COUNTRY_MAP_TOTALS_SQL = _over_clean(
    "SELECT c.name, c.iso_a3, t.fatalities, c.geometry FROM countries c LEFT JOIN ("
    " SELECT CASE WHEN country = 'USA' THEN 'United States of America' ELSE country END AS name,"
    " CAST(sum(fatalities) AS BIGINT) AS fatalities FROM parsed WHERE country IS NOT NULL GROUP BY 1) t USING (name)"
)
