"""Streams over split copies of the tables must equal the batch jobs, across a restart."""

from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq

from tessera.plans import bank
from tessera.sources.tables import read_table
from tessera.streaming import features_stream, ledger_stream
from tests.oracle import canon_rows


def split_table(src, folder, parts, sort_by=None):
    """Write a table as ``parts`` parquet files in row order (or ``sort_by`` order), each one micro-batch."""
    folder.mkdir()
    t = pq.read_table(src)
    if sort_by:
        t = t.sort_by(sort_by)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), folder / f"part-{i:03d}.parquet")
    return str(folder)


def run_in_two_goes(start, folder, parts):
    """Feed half the files, let the stream stop, add the rest and start again from the checkpoint."""
    files = sorted(folder.iterdir())
    hidden = folder.parent / (folder.name + "_later")
    hidden.mkdir()
    for f in files[parts // 2:]:
        f.rename(hidden / f.name)
    for q in start():
        q.awaitTermination()
    for f in sorted(hidden.iterdir()):
        f.rename(folder / f.name)
    for q in start():
        q.awaitTermination()


def test_ledger_stream_marks_late_rows(spark, tmp_path):
    import datetime as dt
    rows = [(2, None, "add", "a", "3", "1.00", "2.00", dt.datetime(2024, 1, 1)), (1, None, "add", "a", "1", "1.00", "2.00", dt.datetime(2024, 1, 1))]
    schema = "seq bigint, basket_id bigint, op string, product string, quantity string, purchase_price string, selling_price string, entered_at timestamp"
    folder = tmp_path / "src"
    folder.mkdir()
    spark.createDataFrame(rows[:1], schema).coalesce(1).write.parquet(str(folder / "a"))
    spark.createDataFrame(rows[1:], schema).coalesce(1).write.parquet(str(folder / "b"))
    src = str(tmp_path / "flat")
    (tmp_path / "flat").mkdir()
    for i, sub in enumerate(("a", "b")):
        f = next(p for p in (folder / sub).iterdir() if p.name.endswith(".parquet"))
        f.rename(tmp_path / "flat" / f"{i}.parquet")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for q in ledger_stream.start_ledger_stream(spark, src, out, cp, max_files=1):
        q.awaitTermination()
    got = {r.seq: (r.status, r.stock_after) for r in ledger_stream.read_ledger_output(spark, out).collect()}
    assert got == {2: ("opened", 3), 1: ("late", 3)}


def test_customer_features_stream_equals_batch(spark, sf001, tmp_path):
    src = split_table(f"{sf001}/transactions.parquet", tmp_path / "tx", 4)
    out, cp = str(tmp_path / "totals"), str(tmp_path / "cp")
    accounts = read_table(spark, sf001, "accounts")
    run_in_two_goes(lambda: [features_stream.start_features_stream(spark, src, accounts, out, cp)], tmp_path / "tx", 4)
    got = features_stream.current_features(spark, read_table(spark, sf001, "customers"), accounts, out, bank.FEATURE_DATE)
    want = bank.customer_features(*bank._bank(spark, sf001), as_of=bank.FEATURE_DATE)
    assert got.columns == want.columns
    assert canon_rows(got.collect()) == canon_rows(want.collect())


def test_feature_table_before_any_batch_is_all_zero(spark, sf001, tmp_path):
    customers = read_table(spark, sf001, "customers")
    accounts = read_table(spark, sf001, "accounts")
    got = features_stream.current_features(spark, customers, accounts, str(tmp_path / "none"), bank.FEATURE_DATE)
    assert got.count() == customers.count()
    assert got.agg({"txn_count_out": "max", "txn_count_in": "max"}).first() == (0, 0)
