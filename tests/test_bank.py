import datetime as dt
from decimal import Decimal

import pytest

from tessera.plans import bank
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_features_matches_reference_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    df = bank.customer_features_job(spark, d)
    assert df.columns == bank.FEATURE_COLUMNS
    assert_matches_sql(df, bank.CUSTOMER_FEATURES_SQL, d)


def test_customer_features_one_row_per_customer(spark, sf001):
    df = bank.customer_features_job(spark, sf001)
    assert df.count() == df.select("customer_id").distinct().count()


@pytest.mark.parametrize(
    "name,sql",
    [
        ("customer_age_job", bank.CUSTOMER_AGE_SQL),
        ("account_activity_job", bank.ACCOUNT_ACTIVITY_SQL),
        ("customer_account_links_job", bank.CUSTOMER_ACCOUNT_LINKS_SQL),
        ("customer_transaction_lines_job", bank.CUSTOMER_TRANSACTION_LINES_SQL),
        ("transaction_reconciliation_job", bank.TRANSACTION_RECONCILIATION_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bank_queries_match_reference_sql(spark, data_root, folder, name, sql):
    d = f"{data_root}/{folder}"
    assert_matches_sql(getattr(bank, name)(spark, d), sql, d)


def test_transaction_lines_direction_keeps_unmatched(spark):
    customers = spark.createDataFrame([(1, None), (2, None)], "customer_id bigint, birth_date date")
    accounts = spark.createDataFrame([(10, 1, 0), (11, 1, 4), (12, None, 1)], "account_id bigint, customer_id bigint, account_type int")
    txns = spark.createDataFrame(
        [(10, None, 0, Decimal("1.00")), (10, None, 3, Decimal("-2.00")), (11, None, None, Decimal("5.00")),
         (10, None, 3, Decimal("-2.00")), (99, None, 4, Decimal("1.00"))],
        "account_id bigint, txn_date date, txn_type int, amount decimal(15,2)",
    )
    out = sorted(tuple(r) for r in bank.customer_transaction_lines(customers, accounts, txns, "out").collect())
    assert out == sorted([(1, 10, 3, Decimal("-2.00")), (1, 10, 3, Decimal("-2.00")), (1, 11, None, None), (2, None, None, None)])


def test_hand_worked_features(spark):
    # Made-up customers: one born on 29 February with a basic and an unlisted-type account.
    customers = spark.createDataFrame([(1, dt.date(2000, 2, 29)), (2, None)], "customer_id bigint, birth_date date")
    accounts = spark.createDataFrame([(10, 1, 0), (11, 1, 4)], "account_id bigint, customer_id bigint, account_type int")
    txns = spark.createDataFrame(
        [(10, None, 0, Decimal("100.00")), (10, None, 3, Decimal("-40.00")), (10, None, 1, Decimal("-5.00")),
         (11, None, 8, Decimal("-7.00")), (11, None, 2, Decimal("0.00"))],
        "account_id bigint, txn_date date, txn_type int, amount decimal(15,2)",
    )
    rows = {r.customer_id: r.asDict() for r in bank.customer_features(customers, accounts, txns, "2025-02-28").collect()}
    one = rows[1]
    assert one["age"] == 24
    assert (one["txn_count_out"], one["txn_count_in"]) == (2, 3)
    assert (one["amount_out"], one["amount_in"]) == (Decimal("-52.00"), Decimal("100.00"))
    assert (one["account_count"], one["accounts_basic"]) == (2, 1)
    assert one["txn_out_type_3"] == 1 and one["txn_in_type_0"] == one["txn_in_type_1"] == one["txn_in_type_2"] == 1
    assert one["amount_out_account_type_0"] == Decimal("-45.00")
    assert one["amount_in_account_type_0"] == Decimal("100.00")
    assert rows[2]["age"] is None and rows[2]["account_count"] == 0
    assert bank.customer_age(customers, "2025-03-01").where("customer_id = 1").first().age == 25


@pytest.mark.parametrize("direction,test", [("out", "t.txn_type >= 3"), ("in", "t.txn_type < 3")])
def test_transaction_lines_by_direction_match_sql(spark, sf001, direction, test):
    sql = bank.CUSTOMER_TRANSACTION_LINES_SQL.replace(
        "LEFT JOIN transactions t ON t.account_id = a.account_id",
        f"LEFT JOIN transactions t ON t.account_id = a.account_id AND {test}",
    )
    assert_matches_sql(bank.customer_transaction_lines_job(spark, sf001, direction), sql, sf001)


def test_monthly_features_match_reference_sql(spark, data_root):
    assert_matches_sql(bank.monthly_customer_features_job(spark, f"{data_root}/odd"), bank.MONTHLY_CUSTOMER_FEATURES_SQL, f"{data_root}/odd")


def test_months_agree_with_the_feature_table_and_keep_their_past(spark, sf0001):
    customers, accounts, transactions = bank._bank(spark, sf0001)
    transactions = transactions.where("txn_date is not null")
    monthly = bank.monthly_customer_features(customers, accounts, transactions)
    months = bank.activity_months(transactions)
    last = monthly.where(bank.F.col("month") == months[-1]).drop("month").collect()
    as_of = bank.F.last_day(bank.F.lit(months[-1]))
    assert sorted(map(tuple, last)) == sorted(map(tuple, bank.customer_features(customers, accounts, transactions, as_of).collect()))
    # Without the last three months, the earlier rows stay as they are.
    cut = transactions.where(bank.F.col("txn_date") < months[-3])
    earlier = monthly.where(bank.F.col("month") < months[-3]).collect()
    assert sorted(map(tuple, earlier), key=str) == sorted(map(tuple, bank.monthly_customer_features(customers, accounts, cut).collect()), key=str)


def test_monthly_features_take_more_tasks_for_more_transactions(spark, sf0001, monkeypatch):
    tables = bank._bank(spark, sf0001)
    expected = sorted(map(tuple, bank.monthly_customer_features(*tables).collect()), key=str)
    monkeypatch.setattr(bank, "MONTHLY_ROWS_PER_TASK", 100, raising=False)
    monthly = bank.monthly_customer_features(*tables)
    tasks = monthly.select(bank.F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(tuple, monthly.collect()), key=str) == expected


def _skewed_bank(spark):
    """A busy account, a customer with most accounts, a repeated account, and rows without customer, type, date, account or amount."""
    customers = spark.range(40).selectExpr("id as customer_id", "if(id = 7, null, date'1980-02-29' + cast(id * 40 as int)) as birth_date")
    accounts = spark.range(300).selectExpr("id as account_id", "case when id % 3 > 0 then 1 when id = 9 then null else id % 45 end as customer_id", "cast(nullif(id % 6, 5) as int) as account_type")
    columns = (
        "case when id % 2 = 0 then 4 when id % 97 = 0 then null else id % 320 end as account_id", "if(id % 89 = 0, null, date'2024-01-05' + cast(id % 400 as int)) as txn_date",
        "cast(nullif(id % 10, 9) as int) as txn_type", "cast(if(id % 83 = 0, null, id % 41 - 20) as decimal(15,2)) as amount",
    )
    return customers, accounts.union(accounts.where("account_id in (4, 12)")), spark.range(4000).selectExpr(*columns)


def test_monthly_features_of_busy_accounts_and_customers_agree_with_the_feature_table(spark, monkeypatch):
    monkeypatch.setattr(bank, "MONTHLY_ROWS_PER_TASK", 100)
    customers, accounts, transactions = _skewed_bank(spark)
    monthly = bank.monthly_customer_features(customers, accounts, transactions).collect()
    for month in bank.activity_months(transactions)[::6]:
        as_of = bank.F.last_day(bank.F.lit(month))
        expected = bank.customer_features(customers, accounts, transactions.where(bank.F.col("txn_date") <= as_of), as_of).collect()
        assert sorted((r[0], *r[2:]) for r in monthly if r.month == month and r.customer_id != 7) == sorted(tuple(r) for r in expected if r.customer_id != 7)
        assert [(r[0], *r[2:]) for r in monthly if r.month == month and r.customer_id == 7] == [tuple(r) for r in expected if r.customer_id == 7]


def test_monthly_sums_are_moved_once_after_their_accounts_are_known(spark):
    plan = bank.monthly_customer_features(*_skewed_bank(spark))._jdf.queryExecution().executedPlan().toString()
    running_totals = plan[plan.index("+- Window [") :]
    moves = running_totals[: running_totals.index("Join [")].count("+- Exchange")
    assert moves == 1


def test_no_transactions_give_no_months_and_five_empty_outcomes(spark, sf0001):
    customers, accounts, transactions = bank._bank(spark, sf0001)
    assert bank.monthly_customer_features(customers, accounts, transactions.limit(0)).count() == 0
    rows = bank.transaction_reconciliation(customers, accounts, transactions.limit(0)).collect()
    assert sorted((r.outcome, r.transactions, r.amount_in) for r in rows) == sorted((o, 0, Decimal(0)) for o in bank.RECONCILED)


def test_counted_transactions_add_up_to_the_features(spark, sf001):
    rows = {r.outcome: r for r in bank.transaction_reconciliation_job(spark, sf001).collect()}
    sums = bank.customer_features(*bank._bank(spark, sf001)).agg(bank.F.sum("amount_out"), bank.F.sum("amount_in")).first()
    assert (rows["counted"].amount_out, rows["counted"].amount_in) == tuple(sums)
    assert sum(r.transactions for r in rows.values()) == bank.read_table(spark, sf001, "transactions").count()
