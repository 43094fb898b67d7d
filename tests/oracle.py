"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "purchases",
    "menu",
    "members",
    "customer_orders",
    "runner_orders",
    "runners",
    "pizza_names",
    "pizza_toppings",
    "subscriptions",
    "plans",
)


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 9)
    return v


def _key(row: tuple) -> tuple:
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(df: DataFrame, tables_dir: str, sql: str) -> None:
    """The Spark result and the SQL result are equal as bags of rows."""
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(duckdb_rows(tables_dir, sql))
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        only_got = [r for r in got if r not in want][:5]
        only_want = [r for r in want if r not in got][:5]
        raise AssertionError(f"rows differ; only spark: {only_got}; only sql: {only_want}")
