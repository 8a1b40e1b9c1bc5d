"""Per-customer features from customers, accounts and transactions.

The feature table has one row per customer: age, transaction counts by direction and type,
signed amount totals, account counts by type and amount totals split by account type.

Plan shape (three scans, two joins): transactions are first reduced to one row per account with
conditional aggregates, so the skewed accounts collapse in the map-side partial aggregation
before any shuffle. That small per-account table joins the accounts, is summed per customer, and
joins the customers last. Transaction types 0-2 are incoming and 3-7 outgoing; amounts are split
by sign, so a zero amount reaches neither total. Unlisted codes count in the totals only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import new_run_dir, new_version_dir
from tessera.sources.tables import read_table

# Transaction type codes by direction, and account type codes with their feature names.
OUT_TYPES = (3, 4, 5, 6, 7)
IN_TYPES = (0, 1, 2)
ACCOUNT_TYPES = {0: "basic", 1: "business", 2: "private", 3: "family"}

# The snapshot date of the published feature table and its tests.
FEATURE_DATE = dt.date(2025, 2, 28)

MONEY = "decimal(15,2)"

# Dated transactions for each task of the monthly features; a task needs about a kilobyte for each.
MONTHLY_ROWS_PER_TASK = 150_000
# An account with more transactions than that is busy: so many parts share them. At most so many accounts are treated like this.
BUSY_ACCOUNT_PARTS = 200
MAX_BUSY_ACCOUNTS = 1000

FEATURE_COLUMNS = (
    ["customer_id", "age", "txn_count_out", "txn_count_in", "amount_out", "amount_in", "account_count"]
    + [f"accounts_{name}" for name in ACCOUNT_TYPES.values()]
    + [f"txn_out_type_{k}" for k in OUT_TYPES]
    + [f"txn_in_type_{k}" for k in IN_TYPES]
    + [f"amount_out_account_type_{k}" for k in ACCOUNT_TYPES]
    + [f"amount_in_account_type_{k}" for k in ACCOUNT_TYPES]
)
MONEY_COLUMNS = [c for c in FEATURE_COLUMNS if c.startswith("amount")]


def _as_of_column(as_of: dt.date | str | Column | None) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def age_column(birth_date: Column, as_of: dt.date | str | Column | None = None) -> Column:
    """Completed years from ``birth_date`` to ``as_of`` (default: today).

    The year difference, less one when the birthday (month, day) falls after the as-of day, so a
    29 February birthday completes on 1 March in other years. Negative for births after as_of.
    """
    d = _as_of_column(as_of)
    later = (F.month(birth_date) > F.month(d)) | (
        (F.month(birth_date) == F.month(d)) & (F.dayofmonth(birth_date) > F.dayofmonth(d))
    )
    return (F.year(d) - F.year(birth_date) - F.when(later, 1).otherwise(0)).cast("bigint")


def customer_age(customers: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Age in completed years of every customer at ``as_of``; null without a birth date."""
    return customers.select("customer_id", age_column(F.col("birth_date"), as_of).alias("age"))


def account_activity(transactions: DataFrame, *by: str) -> DataFrame:
    """One row per account_id (and ``by``): counts by direction and type, and sums of negative and positive amounts."""
    t = F.col("txn_type")
    a = F.col("amount")
    aggs = [
        F.count_if(t >= 3).alias("n_out"),
        F.count_if(t < 3).alias("n_in"),
        *[F.count_if(t == k).alias(f"n_type_{k}") for k in (*IN_TYPES, *OUT_TYPES)],
        F.sum(F.when(a < 0, a)).alias("sum_neg"),
        F.sum(F.when(a > 0, a)).alias("sum_pos"),
    ]
    return transactions.where(F.col("account_id").isNotNull()).groupBy("account_id", *by).agg(*aggs)


def customer_account_totals(accounts: DataFrame, activity: DataFrame) -> DataFrame:
    """Sum per-account activity to the customer, split by account type."""
    acc = accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id", "account_type")
    joined = acc.join(activity, "account_id", "left")
    return joined.groupBy("customer_id").agg(*_account_counts(), *_transaction_totals())


def _account_counts() -> list[Column]:
    """Accounts held, in all and by type."""
    typ = F.col("account_type")
    return [F.count("account_id").alias("account_count"), *[F.count_if(typ == k).alias(f"accounts_{name}") for k, name in ACCOUNT_TYPES.items()]]


def _transaction_totals() -> list[Column]:
    """Sums of per-account activity: counts by direction and type, amounts by sign and account type."""
    typ = F.col("account_type")

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    def money(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    return [
        total("n_out").alias("txn_count_out"),
        total("n_in").alias("txn_count_in"),
        money(F.col("sum_neg")).alias("amount_out"),
        money(F.col("sum_pos")).alias("amount_in"),
        *[total(f"n_type_{k}").alias(f"txn_out_type_{k}") for k in OUT_TYPES],
        *[total(f"n_type_{k}").alias(f"txn_in_type_{k}") for k in IN_TYPES],
        *[money(F.when(typ == k, F.col("sum_neg"))).alias(f"amount_out_account_type_{k}") for k in ACCOUNT_TYPES],
        *[money(F.when(typ == k, F.col("sum_pos"))).alias(f"amount_in_account_type_{k}") for k in ACCOUNT_TYPES],
    ]


def attach_to_customers(customers: DataFrame, totals: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Left-join per-customer totals to every customer, fill 0, add age and fix the money type."""
    out = customers.select("customer_id", age_column(F.col("birth_date"), as_of).alias("age")).join(
        totals, "customer_id", "left"
    )
    return _filled(out).select(*FEATURE_COLUMNS)


def _filled(features: DataFrame) -> DataFrame:
    """Every count and amount with 0 for nothing and its final type."""
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in FEATURE_COLUMNS[2:] if c not in MONEY_COLUMNS}
    filled.update({c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY) for c in MONEY_COLUMNS})
    return features.withColumns(filled)


def customer_features(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """The 27-column feature table, one row per customer."""
    totals = customer_account_totals(accounts, account_activity(transactions))
    return attach_to_customers(customers, totals, as_of)


def activity_months(transactions: DataFrame) -> list[dt.date]:
    """First days of the months with dated transactions, in order. The calendar bounds how many there are."""
    months = transactions.where(F.col("txn_date").isNotNull()).select(F.trunc("txn_date", "MM").alias("month")).distinct()
    return sorted(r.month for r in months.collect())


def _dealt_by_account(dated: DataFrame, owned: DataFrame, parts: int, busy: list[int]) -> tuple[DataFrame, DataFrame]:
    """Transactions and accounts in ``parts`` parts, each transaction in the same ``part`` as its account.

    The transactions of ``busy`` accounts are dealt by day to several parts, and the account is repeated in each of them.
    """
    is_busy = F.col("account_id").isin(busy)
    shares = min(parts, BUSY_ACCOUNT_PARTS)

    def in_parts(rows: DataFrame, share: Column) -> DataFrame:
        part = F.pmod(F.hash("account_id").cast("bigint") + F.col("share"), F.lit(parts)).cast("int")
        return rows.withColumn("share", share).withColumn("part", part).drop("share").repartitionById(parts, F.col("part"))

    day_share = F.when(is_busy, F.pmod(F.hash("txn_date"), F.lit(shares))).otherwise(0)
    return in_parts(dated, day_share), in_parts(owned, F.explode(F.sequence(F.lit(0), F.when(is_busy, shares - 1).otherwise(0))))


def monthly_customer_features(customers: DataFrame, accounts: DataFrame, transactions: DataFrame, months: list[dt.date] | None = None) -> DataFrame:
    """The feature table as it stood at the end of every month: one row per customer and month.

    ``months`` (first days, in order) default to those with dated transactions. A row holds the transactions up to its
    month's last day; undated ones count nowhere. Accounts carry no date and count in every month.

    Totals only change in months with transactions. So they are summed up over those months alone, and each sum is
    then repeated until the next change: the complete calendar is filled in last, without another shuffle.

    Transactions are dealt out twice: to the parts where they meet their account's owner, then by customer. What the accounts
    of one customer add up to in a part is summed there, so a customer with very many accounts sends few rows on.
    """
    months = activity_months(transactions) if months is None else months
    dated = transactions.where(F.col("txn_date").isNotNull() & F.col("account_id").isNotNull()).withColumn("month", F.trunc("txn_date", "MM"))
    size = dated.agg(F.count("*").alias("rows"), F.expr(f"approx_top_k(account_id, {MAX_BUSY_ACCOUNTS})").alias("busiest")).first()
    tasks = max(size["rows"] // MONTHLY_ROWS_PER_TASK + 1, transactions.sparkSession.sparkContext.defaultParallelism)
    busy = [account["item"] for account in size["busiest"] or [] if account["count"] > MONTHLY_ROWS_PER_TASK]
    owned = accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id", "account_type")
    dealt, owners = _dealt_by_account(dated, owned, tasks, busy)
    activity = account_activity(dealt, "month", "part")
    sums = [F.sum(c).alias(c) for c in activity.columns if c.startswith(("n_", "sum_"))]
    by_part = activity.join(owners, ["part", "account_id"]).groupBy("customer_id", "month", "account_type", "part").agg(*sums)
    moved = by_part.repartition(tasks, "customer_id").groupBy("customer_id", "month").agg(*_transaction_totals())

    so_far = Window.partitionBy("customer_id").orderBy("changed")
    sums = [c for c in FEATURE_COLUMNS if c.startswith(("txn", "amount"))]
    totals = moved.withColumnRenamed("month", "changed").select(
        "customer_id", "changed", F.lead("changed").over(so_far).alias("until"), F.lag("changed").over(so_far).isNull().alias("is_first"),
        *[F.sum(c).over(so_far).alias(c) for c in sums],
    )
    held = owned.groupBy("customer_id").agg(*_account_counts())
    holders = customers.select("customer_id", "birth_date").join(held, "customer_id", "left").repartition(tasks, "customer_id")
    rows = holders.join(totals, "customer_id", "left")

    # A customer's first row also stands for the months before it, and the only row of one who never moved money for all.
    calendar = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    here = F.filter(calendar, lambda m: (F.coalesce("is_first", F.lit(True)) | (m >= F.col("changed"))) & (F.col("until").isNull() | (m < F.col("until"))))
    filled = rows.withColumn("month", F.explode(here)).withColumns({c: F.when(F.col("month") >= F.col("changed"), F.col(c)) for c in sums})
    aged = _filled(filled).withColumn("age", age_column(F.col("birth_date"), F.last_day("month")))
    return aged.select("customer_id", "month", *FEATURE_COLUMNS[1:])


# Why a transaction reaches a customer or doesn't, in the order of the tests.
RECONCILED = ("no_account_id", "unknown_account", "no_customer_id", "unknown_customer", "counted")


def transaction_reconciliation(customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """How many transactions and how much money reach a customer, and why the rest doesn't: always five rows.

    Transactions are summed per account first, so a busy account costs nothing extra and the joins see one row each.
    """
    amount = F.col("amount")
    sums = F.count("*").alias("transactions"), F.sum(F.when(amount < 0, amount)).alias("amount_out"), F.sum(F.when(amount > 0, amount)).alias("amount_in")
    per_account = transactions.groupBy("account_id").agg(*sums)
    owners = accounts.select("account_id", "customer_id", F.lit(True).alias("has_account"))
    known = customers.select("customer_id", F.lit(True).alias("has_customer"))
    tests = F.col("account_id").isNull(), F.col("has_account").isNull(), F.col("customer_id").isNull(), F.col("has_customer").isNull()
    outcome = F.coalesce(*[F.when(test, F.lit(name)) for test, name in zip(tests, RECONCILED)], F.lit(RECONCILED[-1]))
    found = per_account.join(owners, "account_id", "left").join(known, "customer_id", "left").withColumn("outcome", outcome)
    totals = found.groupBy("outcome").agg(*[F.sum(c).alias(c) for c in ("transactions", "amount_out", "amount_in")])
    every = transactions.sparkSession.createDataFrame([(name,) for name in RECONCILED], "outcome string")
    types = {"transactions": "bigint", "amount_out": "decimal(25,2)", "amount_in": "decimal(25,2)"}
    return every.join(totals, "outcome", "left").select("outcome", *[F.coalesce(F.col(c).cast(t), F.lit(0).cast(t)).alias(c) for c, t in types.items()])


def customer_account_links(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each customer with each of its accounts; customers with none keep one row of nulls.

    Some customers hold many accounts, and the preserved side of an outer join cannot be split,
    so this is an inner join (which adaptive execution may split on a busy customer) plus the
    customers without accounts, found by an anti join against the distinct holders.
    """
    acc = accounts.where(F.col("customer_id").isNotNull()).select("customer_id", "account_id", "account_type")
    cust = customers.select("customer_id")
    matched = cust.join(acc, "customer_id")
    without = cust.join(acc.select("customer_id").distinct(), "customer_id", "left_anti").select(
        "customer_id", F.lit(None).cast("bigint").alias("account_id"), F.lit(None).cast("int").alias("account_type")
    )
    return matched.unionByName(without)


# Transaction-side tests for customer_transaction_lines; a null txn_type passes only "all".
TXN_DIRECTIONS = {
    "all": lambda t: F.lit(True),
    "out": lambda t: t >= 3,
    "in": lambda t: t < 3,
}


def customer_transaction_lines(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, direction: str = "all"
) -> DataFrame:
    """Customers to accounts to transactions, with the direction test inside the second join.

    The test is applied to the transaction side before joining, so customers and accounts whose
    transactions all fail it keep one row of nulls, as a test inside ``ON`` does.

    One account may hold a large share of all transactions, and the preserved side of an outer
    join cannot be split. So the plan is an inner join, which adaptive execution may split on a hot
    account, plus the links that have no passing transaction (an anti join against the distinct
    matching account ids, which partial aggregation keeps small).
    """
    test = TXN_DIRECTIONS[direction](F.col("txn_type"))
    txns = transactions.where(F.col("account_id").isNotNull() & test).select("account_id", "txn_type", "amount")
    links = customer_account_links(customers, accounts).select("customer_id", "account_id")
    matched = links.join(txns, "account_id", "inner")
    unmatched = links.join(txns.select("account_id").distinct(), "account_id", "left_anti").select(
        "customer_id", "account_id", F.lit(None).cast("int").alias("txn_type"), F.lit(None).cast(MONEY).alias("amount")
    )
    return matched.select("customer_id", "account_id", "txn_type", "amount").unionByName(unmatched)


# ---- jobs over a data folder -------------------------------------------------------------


def _bank(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "customers"),
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "transactions"),
    )


def customer_features_job(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = FEATURE_DATE, output: str | None = None
) -> DataFrame:
    """Build the feature table, write it as the newest version under ``output`` and return it.

    Earlier versions stay; ``newest_version`` finds the current one. Without ``output``, a new folder is used.
    """
    path = new_version_dir(output or new_run_dir(spark, "customer_features"))
    customer_features(*_bank(spark, data_dir), as_of=as_of).write.parquet(path)
    return spark.read.parquet(path)


def monthly_customer_features_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the feature table of every month's end to ``output`` (default: a new folder) and return it."""
    path = output or new_run_dir(spark, "monthly_customer_features")
    monthly_customer_features(*_bank(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def transaction_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and amounts by whether, and why not, they reach a customer."""
    return transaction_reconciliation(*_bank(spark, data_dir))


def customer_age_job(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = FEATURE_DATE) -> DataFrame:
    """Age of every customer at ``as_of``."""
    return customer_age(read_table(spark, data_dir, "customers"), as_of)


def customer_account_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with each of its accounts."""
    customers, accounts, _ = _bank(spark, data_dir)
    return customer_account_links(customers, accounts)


def customer_transaction_lines_job(spark: SparkSession, data_dir: str, direction: str = "all") -> DataFrame:
    """Customers, their accounts and the transactions passing ``direction``."""
    return customer_transaction_lines(*_bank(spark, data_dir), direction=direction)


def account_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: transaction counts by direction and type and the signed amount totals.

    The account-grain table the customer features are summed from, for account-level review.
    Accounts without transactions are absent; null account ids are left out.
    """
    act = account_activity(read_table(spark, data_dir, "transactions"))
    return act.select(
        "account_id",
        F.col("n_out").alias("txn_count_out"),
        F.col("n_in").alias("txn_count_in"),
        *[F.col(f"n_type_{k}").alias(f"txn_type_{k}") for k in (*IN_TYPES, *OUT_TYPES)],
        F.coalesce(F.col("sum_neg"), F.lit(0)).cast(MONEY).alias("amount_out"),
        F.coalesce(F.col("sum_pos"), F.lit(0)).cast(MONEY).alias("amount_in"),
    )


def transaction_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts, types and shape of the raw transaction table."""
    from tessera.operators.profiling import profile_table

    return profile_table(read_table(spark, data_dir, "transactions"))


# ---- reference SQL (DuckDB), one aggregate per feature group, used to test the fused plan ----

CUSTOMER_FEATURES_SQL = """
WITH
ages AS (
  SELECT customer_id,
         CAST(year(DATE '2025-02-28') - year(birth_date)
              - CASE WHEN month(birth_date) > 2 OR (month(birth_date) = 2 AND day(birth_date) > 28)
                     THEN 1 ELSE 0 END AS BIGINT) AS age
  FROM customers),
acc AS (SELECT * FROM accounts WHERE customer_id IS NOT NULL),
lines AS (
  SELECT a.customer_id, a.account_type, t.txn_type, t.amount
  FROM acc a JOIN transactions t ON t.account_id = a.account_id),
cnt AS (
  SELECT customer_id,
         count(*) FILTER (WHERE txn_type >= 3) AS txn_count_out,
         count(*) FILTER (WHERE txn_type < 3) AS txn_count_in,
         sum(amount) FILTER (WHERE amount < 0) AS amount_out,
         sum(amount) FILTER (WHERE amount > 0) AS amount_in,
         count(*) FILTER (WHERE txn_type = 3) AS t3, count(*) FILTER (WHERE txn_type = 4) AS t4,
         count(*) FILTER (WHERE txn_type = 5) AS t5, count(*) FILTER (WHERE txn_type = 6) AS t6,
         count(*) FILTER (WHERE txn_type = 7) AS t7, count(*) FILTER (WHERE txn_type = 0) AS t0,
         count(*) FILTER (WHERE txn_type = 1) AS t1, count(*) FILTER (WHERE txn_type = 2) AS t2,
         sum(amount) FILTER (WHERE amount < 0 AND account_type = 0) AS o0,
         sum(amount) FILTER (WHERE amount < 0 AND account_type = 1) AS o1,
         sum(amount) FILTER (WHERE amount < 0 AND account_type = 2) AS o2,
         sum(amount) FILTER (WHERE amount < 0 AND account_type = 3) AS o3,
         sum(amount) FILTER (WHERE amount > 0 AND account_type = 0) AS i0,
         sum(amount) FILTER (WHERE amount > 0 AND account_type = 1) AS i1,
         sum(amount) FILTER (WHERE amount > 0 AND account_type = 2) AS i2,
         sum(amount) FILTER (WHERE amount > 0 AND account_type = 3) AS i3
  FROM lines GROUP BY customer_id),
held AS (
  SELECT customer_id, count(*) AS account_count,
         count(*) FILTER (WHERE account_type = 0) AS b0, count(*) FILTER (WHERE account_type = 1) AS b1,
         count(*) FILTER (WHERE account_type = 2) AS b2, count(*) FILTER (WHERE account_type = 3) AS b3
  FROM acc GROUP BY customer_id)
SELECT g.customer_id, g.age,
       CAST(coalesce(c.txn_count_out, 0) AS BIGINT) AS txn_count_out,
       CAST(coalesce(c.txn_count_in, 0) AS BIGINT) AS txn_count_in,
       CAST(coalesce(c.amount_out, 0) AS DECIMAL(15,2)) AS amount_out,
       CAST(coalesce(c.amount_in, 0) AS DECIMAL(15,2)) AS amount_in,
       CAST(coalesce(h.account_count, 0) AS BIGINT) AS account_count,
       CAST(coalesce(h.b0, 0) AS BIGINT) AS accounts_basic,
       CAST(coalesce(h.b1, 0) AS BIGINT) AS accounts_business,
       CAST(coalesce(h.b2, 0) AS BIGINT) AS accounts_private,
       CAST(coalesce(h.b3, 0) AS BIGINT) AS accounts_family,
       CAST(coalesce(c.t3, 0) AS BIGINT) AS txn_out_type_3, CAST(coalesce(c.t4, 0) AS BIGINT) AS txn_out_type_4,
       CAST(coalesce(c.t5, 0) AS BIGINT) AS txn_out_type_5, CAST(coalesce(c.t6, 0) AS BIGINT) AS txn_out_type_6,
       CAST(coalesce(c.t7, 0) AS BIGINT) AS txn_out_type_7, CAST(coalesce(c.t0, 0) AS BIGINT) AS txn_in_type_0,
       CAST(coalesce(c.t1, 0) AS BIGINT) AS txn_in_type_1, CAST(coalesce(c.t2, 0) AS BIGINT) AS txn_in_type_2,
       CAST(coalesce(c.o0, 0) AS DECIMAL(15,2)) AS amount_out_account_type_0,
       CAST(coalesce(c.o1, 0) AS DECIMAL(15,2)) AS amount_out_account_type_1,
       CAST(coalesce(c.o2, 0) AS DECIMAL(15,2)) AS amount_out_account_type_2,
       CAST(coalesce(c.o3, 0) AS DECIMAL(15,2)) AS amount_out_account_type_3,
       CAST(coalesce(c.i0, 0) AS DECIMAL(15,2)) AS amount_in_account_type_0,
       CAST(coalesce(c.i1, 0) AS DECIMAL(15,2)) AS amount_in_account_type_1,
       CAST(coalesce(c.i2, 0) AS DECIMAL(15,2)) AS amount_in_account_type_2,
       CAST(coalesce(c.i3, 0) AS DECIMAL(15,2)) AS amount_in_account_type_3
FROM ages g LEFT JOIN cnt c USING (customer_id) LEFT JOIN held h USING (customer_id)
"""

ACCOUNT_ACTIVITY_SQL = """
SELECT account_id,
       count(*) FILTER (WHERE txn_type >= 3) AS txn_count_out,
       count(*) FILTER (WHERE txn_type < 3) AS txn_count_in,
       count(*) FILTER (WHERE txn_type = 0) AS txn_type_0, count(*) FILTER (WHERE txn_type = 1) AS txn_type_1,
       count(*) FILTER (WHERE txn_type = 2) AS txn_type_2, count(*) FILTER (WHERE txn_type = 3) AS txn_type_3,
       count(*) FILTER (WHERE txn_type = 4) AS txn_type_4, count(*) FILTER (WHERE txn_type = 5) AS txn_type_5,
       count(*) FILTER (WHERE txn_type = 6) AS txn_type_6, count(*) FILTER (WHERE txn_type = 7) AS txn_type_7,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(15,2)) AS amount_out,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(15,2)) AS amount_in
FROM transactions WHERE account_id IS NOT NULL GROUP BY account_id
"""

CUSTOMER_AGE_SQL = """
SELECT customer_id,
       CAST(year(DATE '2025-02-28') - year(birth_date)
            - CASE WHEN month(birth_date) > 2 OR (month(birth_date) = 2 AND day(birth_date) > 28)
                   THEN 1 ELSE 0 END AS BIGINT) AS age
FROM customers
"""

CUSTOMER_ACCOUNT_LINKS_SQL = """
SELECT c.customer_id, a.account_id, a.account_type
FROM customers c LEFT JOIN accounts a ON a.customer_id = c.customer_id
"""

CUSTOMER_TRANSACTION_LINES_SQL = """
SELECT c.customer_id, a.account_id, t.txn_type, t.amount
FROM customers c
LEFT JOIN accounts a ON a.customer_id = c.customer_id
LEFT JOIN transactions t ON t.account_id = a.account_id
"""

MONTHLY_CUSTOMER_FEATURES_SQL = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', txn_date) AS DATE) AS month FROM transactions WHERE txn_date IS NOT NULL),
lines AS (
  SELECT a.customer_id, a.account_type, t.txn_date, t.txn_type AS k, t.amount
  FROM accounts a JOIN transactions t USING (account_id)),
held AS (
  SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE account_type = 0) AS b0, count(*) FILTER (WHERE account_type = 1) AS b1,
         count(*) FILTER (WHERE account_type = 2) AS b2, count(*) FILTER (WHERE account_type = 3) AS b3
  FROM accounts GROUP BY customer_id),
moved AS (
  SELECT c.customer_id, c.birth_date, m.month, last_day(m.month) AS d,
         count(*) FILTER (WHERE k >= 3) AS n_out, count(*) FILTER (WHERE k < 3) AS n_in,
         coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS a_out, coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS a_in,
         count(*) FILTER (WHERE k = 3) AS k3, count(*) FILTER (WHERE k = 4) AS k4, count(*) FILTER (WHERE k = 5) AS k5,
         count(*) FILTER (WHERE k = 6) AS k6, count(*) FILTER (WHERE k = 7) AS k7,
         count(*) FILTER (WHERE k = 0) AS k0, count(*) FILTER (WHERE k = 1) AS k1, count(*) FILTER (WHERE k = 2) AS k2,
         coalesce(sum(amount) FILTER (WHERE amount < 0 AND account_type = 0), 0) AS o0,
         coalesce(sum(amount) FILTER (WHERE amount < 0 AND account_type = 1), 0) AS o1,
         coalesce(sum(amount) FILTER (WHERE amount < 0 AND account_type = 2), 0) AS o2,
         coalesce(sum(amount) FILTER (WHERE amount < 0 AND account_type = 3), 0) AS o3,
         coalesce(sum(amount) FILTER (WHERE amount > 0 AND account_type = 0), 0) AS i0,
         coalesce(sum(amount) FILTER (WHERE amount > 0 AND account_type = 1), 0) AS i1,
         coalesce(sum(amount) FILTER (WHERE amount > 0 AND account_type = 2), 0) AS i2,
         coalesce(sum(amount) FILTER (WHERE amount > 0 AND account_type = 3), 0) AS i3
  FROM customers c CROSS JOIN months m LEFT JOIN lines l ON l.customer_id = c.customer_id AND l.txn_date <= last_day(m.month)
  GROUP BY ALL)
SELECT customer_id, month,
       year(d) - year(birth_date) - CASE WHEN month(birth_date) * 100 + day(birth_date) > month(d) * 100 + day(d) THEN 1 ELSE 0 END AS age,
       n_out, n_in, a_out, a_in, coalesce(n, 0), coalesce(b0, 0), coalesce(b1, 0), coalesce(b2, 0), coalesce(b3, 0),
       k3, k4, k5, k6, k7, k0, k1, k2, o0, o1, o2, o3, i0, i1, i2, i3
FROM moved LEFT JOIN held USING (customer_id)
"""

TRANSACTION_RECONCILIATION_SQL = """
WITH outcomes(outcome) AS (VALUES ('no_account_id'), ('unknown_account'), ('no_customer_id'), ('unknown_customer'), ('counted')),
lines AS (
  SELECT t.amount,
         CASE WHEN t.account_id IS NULL THEN 'no_account_id' WHEN a.account_id IS NULL THEN 'unknown_account'
              WHEN a.customer_id IS NULL THEN 'no_customer_id' WHEN c.customer_id IS NULL THEN 'unknown_customer' ELSE 'counted' END AS outcome
  FROM transactions t LEFT JOIN accounts a USING (account_id) LEFT JOIN customers c ON c.customer_id = a.customer_id)
SELECT o.outcome, count(l.outcome) AS transactions,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(25,2)) AS amount_out,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(25,2)) AS amount_in
FROM outcomes o LEFT JOIN lines l USING (outcome) GROUP BY o.outcome
"""
