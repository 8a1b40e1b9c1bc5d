"""Compare a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "customers", "accounts", "transactions", "posts", "prices", "accidents", "countries",
    "true_news", "fake_news", "lexicon", "movements", "rated_terms", "tagged_words",
)


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def canon(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, decimal.Decimal(int(v)))
    if isinstance(v, float):
        if math.isnan(v):
            return (1, decimal.Decimal("NaN"))
        return (1, decimal.Decimal(repr(round(v, 9))))
    if isinstance(v, (int, decimal.Decimal)):
        return (1, decimal.Decimal(v).normalize() + 0)
    if isinstance(v, str):
        return (2, v)
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (4, bytes(v))
    if isinstance(v, (list, tuple)):
        return (5, tuple(canon(x) for x in v))
    return (6, str(v))


def canon_rows(rows) -> list[tuple]:
    return sorted(tuple(canon(v) for v in r) for r in rows)


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    got = canon_rows(tuple(r) for r in df.collect())
    want = canon_rows(duck_rows(sql, data_dir))
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"
