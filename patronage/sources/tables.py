"""Declared schemas of the input tables and a checked Parquet loader.

Every table is read with its footer schema and compared against the declared
one: a missing column or a column of another type stops the job before any
work is done.  The loader then projects the declared columns in declared
order, so later column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas of the ten input tables, as Spark DDL.  All columns are
# nullable; keys are promised by the data, not enforced here.
TABLE_SCHEMAS: dict[str, str] = {
    "purchases": "customer_id STRING, order_date DATE, product_id BIGINT",
    "menu": "product_id BIGINT, product_name STRING, price DECIMAL(12,2)",
    "members": "customer_id STRING, join_date DATE",
    "customer_orders": (
        "order_id BIGINT, customer_id BIGINT, pizza_id BIGINT, exclusions STRING, "
        "extras STRING, order_time TIMESTAMP_NTZ"
    ),
    "runner_orders": (
        "order_id BIGINT, runner_id BIGINT, pickup_time STRING, distance STRING, "
        "duration STRING, cancellation STRING"
    ),
    "runners": "runner_id BIGINT, registration_date DATE",
    "pizza_names": "pizza_id BIGINT, pizza_name STRING",
    "pizza_toppings": "topping_id BIGINT, topping_name STRING",
    "subscriptions": "customer_id BIGINT, plan_id BIGINT, start_date DATE",
    "plans": "plan_id BIGINT, plan_name STRING",
}


class SchemaMismatchError(ValueError):
    """A table lacks a declared column or holds it with another type."""


def declared_schema(name: str) -> StructType:
    """The declared schema of table ``name`` as a ``StructType``."""
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def check_schema(df: DataFrame, expected: StructType | str, name: str = "table") -> DataFrame:
    """Return ``df`` restricted to the ``expected`` columns, in that order.

    Raises ``SchemaMismatchError`` when a column is missing or its type differs.
    Extra columns are allowed and dropped.  ``expected`` may be a DDL string.
    """
    if isinstance(expected, str):
        expected = StructType.fromDDL(expected)
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name} {field.dataType.simpleString()}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in expected.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` and check it against its declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return check_schema(df, declared_schema(name), name)


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables once; the returned DataFrames pin their file listings,
    so every query built on them sees the same snapshot."""
    return [read_table(spark, tables_dir, name) for name in names]
