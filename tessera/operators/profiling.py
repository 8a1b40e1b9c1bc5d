"""Column profile of a table: type, nulls and non-nulls per column, and the row count.

One aggregate pass computes every column's null count together with the row count; the result
is unpivoted into one row per column. The scan is shared, so the cost is one read of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column in table order: ordinal, column, dtype, nulls, non_nulls, rows."""
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(names)],
    )
    dtypes = dict(df.dtypes)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("ordinal"),
                    F.lit(c).alias("column"),
                    F.lit(dtypes[c]).alias("dtype"),
                    F.col(f"__n{i}").alias("nulls"),
                )
                for i, c in enumerate(names)
            ]
        )
    ).alias("p")
    return counts.select(stack, "__rows").select(
        F.col("p.ordinal").cast("int").alias("ordinal"),
        F.col("p.column").alias("column"),
        F.col("p.dtype").alias("dtype"),
        F.col("p.nulls").cast("bigint").alias("nulls"),
        (F.col("__rows") - F.col("p.nulls")).cast("bigint").alias("non_nulls"),
        F.col("__rows").cast("bigint").alias("rows"),
    )
