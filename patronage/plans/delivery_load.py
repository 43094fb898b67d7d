"""Load the raw delivery tables: clean them, and set aside what cleaning could not read.

Setting a value aside changes nothing in the cleaned tables, which keep every row. The values
are listed with their table, column and order, exactly as received, so that they can be
corrected at their source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.text import (
    is_null_word,
    parse_datetime_text,
    parse_distance_km,
    parse_duration_minutes,
    split_list,
    token_id,
)
from patronage.plans.batch import write_results
from patronage.plans.delivery import (
    CLEAN_DELIVERIES_SQL,
    CLEAN_ORDER_ITEMS_SQL,
    OID,
    _sql_strip,
    _sql_token_id,
    clean_deliveries,
    clean_order_items,
)
from patronage.sources.tables import read_tables
from patronage.workspace import job_dir

MEASURES = {
    "pickup_time": parse_datetime_text,
    "distance": parse_distance_km,
    "duration": parse_duration_minutes,
}
LISTS = ("exclusions", "extras")


def _values(rows: DataFrame, table: str, columns: dict[str, Column]) -> DataFrame:
    """One row per column of each row, without those whose value is NULL."""
    values = [F.struct(F.lit(name).alias("column_name"), value.alias("raw_value")) for name, value in columns.items()]
    found = rows.select(F.lit(table).alias("source_table"), OID, F.explode(F.array(*values)).alias("value"))
    found = found.select("source_table", "value.column_name", OID, "value.raw_value")
    return found.where(F.col("raw_value").isNotNull())


def unreadable_measures(runner_orders: DataFrame) -> DataFrame:
    """Times, distances and durations that cleaning turns into NULL, although they are neither
    missing nor the word null."""
    unread = {
        name: F.when(~is_null_word(name) & parse(name).isNull(), F.col(name)) for name, parse in MEASURES.items()
    }
    return _values(runner_orders, "runner_orders", unread)


def unreadable_lists(customer_orders: DataFrame, toppings: DataFrame) -> DataFrame:
    """Lists of exclusions and extras with a token that is no topping id.

    Lists repeat heavily: each distinct text is looked up once, then joined back."""
    cleaned = clean_order_items(customer_orders)
    lists = _values(cleaned, "customer_orders", {name: F.col(name) for name in LISTS}).where(F.col("raw_value") != "")
    texts = lists.select("raw_value").distinct()
    tokens = texts.select("raw_value", F.explode(split_list("raw_value", all_tokens=True)).alias("token"))
    unknown = tokens.join(toppings, token_id("token") == F.col("topping_id"), "left_anti")
    return lists.join(unknown.select("raw_value").distinct(), "raw_value", "left_semi").select(*lists.columns)


def _list_sql(column: str) -> str:
    return f"""
SELECT 'customer_orders', '{column}', order_id, {column} FROM ({CLEAN_ORDER_ITEMS_SQL}) WHERE {column} IN (
  SELECT text FROM (SELECT text, {_sql_strip('unnest(string_split(text, chr(44)))')} AS t
                    FROM (SELECT DISTINCT {column} AS text FROM ({CLEAN_ORDER_ITEMS_SQL}) WHERE {column} <> ''))
  WHERE COALESCE({_sql_token_id('t')}, -1) NOT IN (SELECT topping_id FROM pizza_toppings))"""


def _measure_sql(column: str) -> str:
    return f"""
SELECT 'runner_orders' AS source_table, '{column}' AS column_name, r.order_id, r.{column} AS raw_value
FROM runner_orders r JOIN ({CLEAN_DELIVERIES_SQL}) c ON r.order_id = c.order_id
WHERE c.{column} IS NULL AND lower({_sql_strip(f'r.{column}')}) <> 'null'"""


DELIVERY_LOAD_SQL = "\nUNION ALL".join([*map(_measure_sql, MEASURES), *map(_list_sql, LISTS)])


def delivery_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the cleaned order items, the cleaned deliveries and the values set aside, replacing
    earlier ones; returns the values."""
    orders, deliveries, toppings = read_tables(
        spark, tables_dir, "customer_orders", "runner_orders", "pizza_toppings"
    )
    out = output_dir or f"{job_dir(spark, 'delivery_load', tables_dir)}/tables"
    results = {
        "order_items": clean_order_items(orders),
        "deliveries": clean_deliveries(deliveries),
        "set_aside": unreadable_measures(deliveries).unionByName(unreadable_lists(orders, toppings)),
    }
    write_results(spark, results, out)
    return spark.read.parquet(f"{out}/set_aside")
