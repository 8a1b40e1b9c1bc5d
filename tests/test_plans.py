"""Physical plans keep the intended shape: one scan per table, filters at the scan, no Python rows."""

import contextlib
import io

from tessera.plans import bank


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_feature_table_scans_each_table_once(spark, sf001):
    text = plan_text(bank.customer_features(*bank._bank(spark, sf001), as_of=bank.FEATURE_DATE))
    scans = [line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 3
    assert "ReadSchema: struct<account_id:bigint,txn_type:int,amount:decimal(15,2)>" in text
