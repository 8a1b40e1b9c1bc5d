import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.parsing import additive_count, day_month_year
from tessera.plans import accidents as A


def test_additive_counts_never_evaluate_text(spark):
    vals = ["5 + 2", "12", None, "unknown", "5+", "2*3", "05", " 4", "7+", "4.0", "3 + 1 + 1", "1950 ", "c. 1950", "", "99999999999"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(additive_count(F.col("s"))).collect()]
    assert got == [7, 12, 0, 0, 0, 0, 5, 4, 0, 0, 5, 1950, 0, 0, 0]


def test_day_month_year_dates(spark):
    vals = ["02-AUG-1919", "??-???-1920", "31-FEB-1950", "2-aug-1999", "date unk.", None, "29-FEB-2000", "29-FEB-1900", "01-JAN-1919 "]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(day_month_year(F.col("s"))).collect()]
    assert got == [dt.date(1919, 8, 2), None, None, dt.date(1999, 8, 2), None, None, dt.date(2000, 2, 29), None, None]


def test_top_k_ties_break_by_key(spark):
    # Made-up records: three countries with equal totals.
    rows = [(i, None, None, None, None, "3", None, c, None, None) for i, c in enumerate(["C", "A", "B", "D"])]
    schema = "row_id bigint, " + ", ".join(f"{c} string" for c in A.CLEAN_COLUMNS[1:])
    cleaned = A.clean_accidents(spark.createDataFrame(rows, schema), skip=0)
    assert [r.country for r in A.top_countries(cleaned, k=3).collect()] == ["A", "B", "C"]
