"""Data-quality report over the raw input tables.

The inputs arrive dirty: NULL keys, ids missing from their lookups, rows sent
twice, several spellings of "no value" and measures that cannot be read.  The
report counts each kind per table, so a data team can watch the feeds before
trusting the results built on them.  Every table is checked in one
aggregation pass (lookups joined by key); repeated rows are counted from a
grouping on all columns, which Spark pre-aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.text import (
    is_missing_text,
    is_null_word,
    parse_datetime_text,
    parse_distance_km,
    parse_duration_minutes,
)
from patronage.sources.tables import read_tables


def _repeated_rows(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each group of identical rows, as ``repeated_rows``."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("repeated_rows"))


def _known(lookup: DataFrame, key: str) -> DataFrame:
    return lookup.select(F.col(key), F.lit(True).alias(f"__known_{key}"))


def _unknown(key: str) -> Column:
    return F.count_if(F.col(key).isNotNull() & F.col(f"__known_{key}").isNull())


def _long(table: str, counts: DataFrame) -> DataFrame:
    """One-row wide counts to (table_name, check, rows)."""
    checks = counts.columns
    pairs = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("rows")) for c in checks])
    return counts.select(F.lit(table).alias("table_name"), F.explode(pairs).alias("p")).select(
        "table_name", "p.check", "p.rows"
    )


def purchase_quality(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    joined = purchases.join(_known(menu, "product_id"), "product_id", "left")
    counts = joined.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        F.count_if(F.col("order_date").isNull()).alias("null_order_date"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
        _unknown("product_id").alias("unknown_product_id"),
    )
    return _long("purchases", counts).unionByName(_long("purchases", _repeated_rows(purchases)))


def order_item_quality(customer_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    joined = customer_orders.join(_known(pizza_names, "pizza_id"), "pizza_id", "left")
    counts = joined.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_id"),
        F.count_if(F.col("order_time").isNull()).alias("null_order_time"),
        _unknown("pizza_id").alias("unknown_pizza_id"),
        F.count_if(is_missing_text("exclusions")).alias("exclusions_missing_spelling"),
        F.count_if(is_missing_text("extras")).alias("extras_missing_spelling"),
    )
    return _long("customer_orders", counts).unionByName(
        _long("customer_orders", _repeated_rows(customer_orders))
    )


def delivery_quality(runner_orders: DataFrame, customer_orders: DataFrame) -> DataFrame:
    raw = runner_orders.select(
        "order_id",
        "pickup_time",
        "distance",
        "duration",
        parse_datetime_text("pickup_time").alias("__pickup"),
        parse_distance_km("distance").alias("__distance"),
        parse_duration_minutes("duration").alias("__duration"),
    )

    def unreadable(raw_col: str, parsed: str) -> Column:
        return F.count_if(
            F.col(raw_col).isNotNull() & ~is_null_word(raw_col) & F.col(parsed).isNull()
        )

    ordered = customer_orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    counts = raw.join(ordered.withColumn("__has_items", F.lit(True)), "order_id", "left").agg(
        F.count(F.lit(1)).alias("rows"),
        unreadable("pickup_time", "__pickup").alias("unreadable_pickup_time"),
        unreadable("distance", "__distance").alias("unreadable_distance"),
        unreadable("duration", "__duration").alias("unreadable_duration"),
        F.count_if(F.col("__has_items").isNull()).alias("orders_without_items"),
    )
    return _long("runner_orders", counts)


def subscription_quality(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    joined = subscriptions.join(_known(plans, "plan_id"), "plan_id", "left")
    counts = joined.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        F.count_if(F.col("plan_id").isNull()).alias("null_plan_id"),
        F.count_if(F.col("start_date").isNull()).alias("null_start_date"),
        _unknown("plan_id").alias("unknown_plan_id"),
    )
    return _long("subscriptions", counts).unionByName(
        _long("subscriptions", _repeated_rows(subscriptions))
    )


def input_quality_report(
    purchases: DataFrame,
    menu: DataFrame,
    customer_orders: DataFrame,
    pizza_names: DataFrame,
    runner_orders: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
) -> DataFrame:
    """Quality counts of the four fact tables: ``table_name, check, rows``."""
    return (
        purchase_quality(purchases, menu)
        .unionByName(order_item_quality(customer_orders, pizza_names))
        .unionByName(delivery_quality(runner_orders, customer_orders))
        .unionByName(subscription_quality(subscriptions, plans))
    )


def _strip_sql(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


INPUT_QUALITY_REPORT_SQL = f"""
WITH p AS (
  SELECT COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE p.customer_id IS NULL) AS null_customer_id,
         COUNT(*) FILTER (WHERE p.order_date IS NULL) AS null_order_date,
         COUNT(*) FILTER (WHERE p.product_id IS NULL) AS null_product_id,
         COUNT(*) FILTER (WHERE p.product_id IS NOT NULL AND m.product_id IS NULL) AS unknown_product_id,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchases)) AS repeated_rows
  FROM purchases p LEFT JOIN menu m ON m.product_id = p.product_id),
o AS (
  SELECT COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE o.order_id IS NULL) AS null_order_id,
         COUNT(*) FILTER (WHERE o.order_time IS NULL) AS null_order_time,
         COUNT(*) FILTER (WHERE o.pizza_id IS NOT NULL AND n.pizza_id IS NULL) AS unknown_pizza_id,
         COUNT(*) FILTER (WHERE lower({_strip_sql('o.exclusions')}) IN ('', 'null')) AS exclusions_missing_spelling,
         COUNT(*) FILTER (WHERE lower({_strip_sql('o.extras')}) IN ('', 'null')) AS extras_missing_spelling,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customer_orders)) AS repeated_rows
  FROM customer_orders o LEFT JOIN pizza_names n ON n.pizza_id = o.pizza_id),
r AS (
  SELECT COUNT(*) AS rows,
    COUNT(*) FILTER (WHERE pickup_time IS NOT NULL AND lower({_strip_sql('pickup_time')}) <> 'null'
      AND NOT (regexp_full_match({_strip_sql('pickup_time')},
               '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
               AND TRY_CAST({_strip_sql('pickup_time')} AS TIMESTAMP) IS NOT NULL)) AS unreadable_pickup_time,
    COUNT(*) FILTER (WHERE distance IS NOT NULL AND lower({_strip_sql('distance')}) <> 'null'
      AND NOT regexp_full_match({_strip_sql(f"regexp_replace({_strip_sql('distance')}, '[kK][mM]$', '')")},
                                '[0-9]+(\\.[0-9]+)?')) AS unreadable_distance,
    COUNT(*) FILTER (WHERE duration IS NOT NULL AND lower({_strip_sql('duration')}) <> 'null'
      AND NOT regexp_full_match(CASE WHEN contains(lower({_strip_sql('duration')}), 'min')
            THEN {_strip_sql(f"regexp_extract({_strip_sql('duration')}, '^([^mM]*)', 1)")}
            ELSE {_strip_sql('duration')} END, '[0-9]+')) AS unreadable_duration,
    COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM customer_orders
                                            WHERE order_id IS NOT NULL)) AS orders_without_items
  FROM runner_orders),
s AS (
  SELECT COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE s.customer_id IS NULL) AS null_customer_id,
         COUNT(*) FILTER (WHERE s.plan_id IS NULL) AS null_plan_id,
         COUNT(*) FILTER (WHERE s.start_date IS NULL) AS null_start_date,
         COUNT(*) FILTER (WHERE s.plan_id IS NOT NULL AND pl.plan_id IS NULL) AS unknown_plan_id,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM subscriptions)) AS repeated_rows
  FROM subscriptions s LEFT JOIN plans pl ON pl.plan_id = s.plan_id)
SELECT 'purchases' AS table_name, "check", n AS rows FROM (UNPIVOT p ON COLUMNS(*) INTO NAME "check" VALUE n)
UNION ALL
SELECT 'customer_orders', "check", n FROM (UNPIVOT o ON COLUMNS(*) INTO NAME "check" VALUE n)
UNION ALL
SELECT 'runner_orders', "check", n FROM (UNPIVOT r ON COLUMNS(*) INTO NAME "check" VALUE n)
UNION ALL
SELECT 'subscriptions', "check", n FROM (UNPIVOT s ON COLUMNS(*) INTO NAME "check" VALUE n)
"""


def run_input_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return input_quality_report(
        *read_tables(
            spark, tables_dir, "purchases", "menu", "customer_orders", "pizza_names",
            "runner_orders", "subscriptions", "plans",
        )
    )
