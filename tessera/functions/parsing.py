"""Column expressions that parse dirty text fields without ever evaluating them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unsigned decimal integers joined by '+', with optional white space around each term.
ADDITIVE_COUNT = r"^\s*[0-9]+\s*(\+\s*[0-9]+\s*)*$"
# Day, English three-letter month in any case, four-digit year: '02-AUG-1999'.
DAY_MON_YEAR = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"


def additive_count(text: Column) -> Column:
    """'5 + 2' is 7, '05' is 5, ' 4' is 4; null and anything else ('7+', '2*3', '4.0') is 0."""
    terms = F.split(F.regexp_replace(text, r"\s", ""), r"\+")
    total = F.aggregate(terms, F.lit(0).cast("bigint"), lambda acc, t: F.try_add(acc, t.try_cast("bigint")))
    return F.when(text.rlike(ADDITIVE_COUNT), F.coalesce(total.try_cast("int"), F.lit(0))).otherwise(F.lit(0))


def day_month_year(text: Column) -> Column:
    """Parse 'd-MMM-yyyy' with a month name in any case; impossible dates and other text give null."""
    fixed = F.initcap(F.lower(text))
    return F.when(text.rlike(DAY_MON_YEAR), F.try_to_date(fixed, "d-MMM-yyyy"))


def weekday_name(d: Column, unknown: str = "Unknown") -> Column:
    """English weekday name of a date ('Monday' ... 'Sunday'), or ``unknown`` for a null date."""
    return F.coalesce(F.date_format(d, "EEEE"), F.lit(unknown))


def weekday_order(d: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(d) + 1).cast("int")
