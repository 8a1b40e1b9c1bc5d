from pyspark.sql import functions as F

from tessera.operators.profiling import profile_table


def test_profile_counts_nulls_not_empty_strings(spark):
    df = spark.createDataFrame([(1, ""), (None, None), (3, "x"), (3, "x")], "a bigint, b string")
    rows = [tuple(r) for r in profile_table(df).collect()]
    assert rows == [(1, "a", "bigint", 1, 3, 4), (2, "b", "string", 1, 3, 4)]
