"""The customer feature table kept current while transactions arrive as a stream.

Customers and accounts are static tables. Each transaction is joined to its account (a
stream-static join) and summed per customer by a streaming aggregation with checkpointed state;
partial aggregation inside each micro-batch collapses a busy account before the shuffle. Every
micro-batch upserts the customers it changed into a log keyed by customer, replayed batches
overwrite their own folder, and the current table joins the newest totals to every customer,
with age and the account counts from the static tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.bank import (
    ACCOUNT_TYPES,
    FEATURE_COLUMNS,
    FEATURE_DATE,
    IN_TYPES,
    MONEY,
    MONEY_COLUMNS,
    OUT_TYPES,
    age_column,
)
from tessera.session import new_run_dir
from tessera.sources.tables import read_table, table_path
from tessera.streaming.common import latest_rows, read_stream, write_changes

TXN_COLUMNS = (
    ["txn_count_out", "txn_count_in", "amount_out", "amount_in"]
    + [f"txn_out_type_{k}" for k in OUT_TYPES]
    + [f"txn_in_type_{k}" for k in IN_TYPES]
    + [f"amount_out_account_type_{k}" for k in ACCOUNT_TYPES]
    + [f"amount_in_account_type_{k}" for k in ACCOUNT_TYPES]
)
TOTALS_SCHEMA = "customer_id bigint, " + ", ".join(
    f"{c} {'decimal(25,2)' if c in MONEY_COLUMNS else 'bigint'}" for c in TXN_COLUMNS
)


def customer_transaction_totals(lines: DataFrame) -> DataFrame:
    """Transaction features per customer from rows of (customer_id, account_type, txn_type, amount)."""
    t, a, typ = F.col("txn_type"), F.col("amount"), F.col("account_type")
    neg, pos = F.when(a < 0, a), F.when(a > 0, a)
    money = "decimal(25,2)"
    return lines.groupBy("customer_id").agg(
        F.count_if(t >= 3).alias("txn_count_out"),
        F.count_if(t < 3).alias("txn_count_in"),
        F.coalesce(F.sum(neg), F.lit(0)).cast(money).alias("amount_out"),
        F.coalesce(F.sum(pos), F.lit(0)).cast(money).alias("amount_in"),
        *[F.count_if(t == k).alias(f"txn_out_type_{k}") for k in OUT_TYPES],
        *[F.count_if(t == k).alias(f"txn_in_type_{k}") for k in IN_TYPES],
        *[F.coalesce(F.sum(F.when(typ == k, neg)), F.lit(0)).cast(money).alias(f"amount_out_account_type_{k}") for k in ACCOUNT_TYPES],
        *[F.coalesce(F.sum(F.when(typ == k, pos)), F.lit(0)).cast(money).alias(f"amount_in_account_type_{k}") for k in ACCOUNT_TYPES],
    )


def start_features_stream(
    spark: SparkSession, source: str, accounts: DataFrame, output: str, checkpoint: str, max_files: int | None = None
):
    """Start the stream that sums transactions per customer and logs changed customers."""
    txns = read_stream(spark, source, "transactions", max_files).where(F.col("account_id").isNotNull())
    acc = accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id", "account_type")
    totals = customer_transaction_totals(txns.join(acc, "account_id"))
    return (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda changed, batch_id: write_changes(changed, batch_id, output))
        .trigger(availableNow=True)
        .start()
    )


def current_features(
    spark: SparkSession, customers: DataFrame, accounts: DataFrame, output: str, as_of: dt.date | str | None
) -> DataFrame:
    """Every customer with age, account counts and the newest streamed transaction totals."""
    typ = F.col("account_type")
    held = accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("account_id").alias("account_count"),
        *[F.count_if(typ == k).alias(f"accounts_{name}") for k, name in ACCOUNT_TYPES.items()],
    )
    totals = latest_rows(spark, output, "customer_id", TOTALS_SCHEMA)
    out = (
        customers.select("customer_id", age_column(F.col("birth_date"), as_of).alias("age"))
        .join(held, "customer_id", "left")
        .join(totals, "customer_id", "left")
    )
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in FEATURE_COLUMNS[2:] if c not in MONEY_COLUMNS}
    filled.update({c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY) for c in MONEY_COLUMNS})
    return out.withColumns(filled).select(*FEATURE_COLUMNS)


def customer_features_stream_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | str | None = FEATURE_DATE,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Consume the transactions available now and return the current feature table."""
    run = new_run_dir(spark, "customer_features_stream")
    output, checkpoint = output or f"{run}/totals", checkpoint or f"{run}/checkpoint"
    accounts = read_table(spark, data_dir, "accounts")
    q = start_features_stream(spark, table_path(data_dir, "transactions"), accounts, output, checkpoint, max_files)
    q.awaitTermination()
    return current_features(spark, read_table(spark, data_dir, "customers"), accounts, output, as_of)
