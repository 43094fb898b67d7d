"""The status of every order, from a stream of ordered items and a stream of deliveries.

Both streams feed one aggregation per order. It only counts, and keeps an earliest time and the
delivery, so the rows of an order may come from either side first, in any split and however
late. There is no watermark: state is kept for every order, in the session's state store (set
the RocksDB provider for many orders). Each batch merges the orders it changed into a keyed
table, numbered by the batch, so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.plans.delivery import CLEAN_DELIVERIES_SQL, OID, clean_deliveries
from patronage.streaming.jobs import read_stream, run_into_table, table_files
from patronage.streaming.keyed_table import KeyedTable, replace_by_key
from patronage.workspace import job_dir

STATUS_SCHEMA = "order_id BIGINT, status STRING, items BIGINT, order_time TIMESTAMP_NTZ, runner_id BIGINT"


def order_statuses(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per order of either table: 'waiting' without a delivery, else 'delivered' or
    'cancelled'; the number of its items, its earliest time and its runner.

    Works on tables and on streams."""
    run = F.struct("runner_id", "cancellation")
    ordered = orders.select(OID, F.lit(1).alias("item"), "order_time")
    delivered = clean_deliveries(deliveries).select(OID, F.lit(0).alias("item"), run.alias("run"))
    events = ordered.unionByName(delivered, allowMissingColumns=True).where(F.col(OID).isNotNull())
    state = events.groupBy(OID).agg(
        F.sum("item").alias("items"), F.min("order_time").alias("order_time"), F.max("run").alias("run")
    )
    status = (
        F.when(F.col("run").isNull(), "waiting").when(F.col("run.cancellation") == "", "delivered").otherwise("cancelled")
    )
    return state.select(OID, status.alias("status"), "items", "order_time", F.col("run.runner_id").alias("runner_id"))


ORDER_STATUS_SQL = f"""
WITH r AS ({CLEAN_DELIVERIES_SQL}),
o AS (SELECT order_id, COUNT(*) AS items, MIN(order_time) AS order_time
      FROM customer_orders WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT COALESCE(o.order_id, r.order_id) AS order_id,
       CASE WHEN r.order_id IS NULL THEN 'waiting' WHEN r.cancellation = '' THEN 'delivered'
            ELSE 'cancelled' END AS status,
       COALESCE(o.items, 0) AS items, o.order_time, r.runner_id
FROM o FULL JOIN r ON o.order_id = r.order_id
"""


def order_status_stream(
    spark: SparkSession,
    orders_dir: str,
    deliveries_dir: str,
    work_dir: str,
    orders_glob: str | None = None,
    deliveries_glob: str | None = None,
) -> DataFrame:
    """Process the files that arrived since the last run; returns the status table."""
    updates = order_statuses(
        read_stream(spark, orders_dir, "customer_orders", orders_glob),
        read_stream(spark, deliveries_dir, "runner_orders", deliveries_glob),
    )
    table = KeyedTable(spark, f"{work_dir}/table", STATUS_SCHEMA, replace_by_key([OID]))
    return run_into_table(updates, table, f"{work_dir}/checkpoint")


def run_order_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders_dir, orders_glob = table_files(spark, tables_dir, "customer_orders")
    deliveries_dir, deliveries_glob = table_files(spark, tables_dir, "runner_orders")
    work_dir = job_dir(spark, "order_status_stream", tables_dir)
    return order_status_stream(spark, orders_dir, deliveries_dir, work_dir, orders_glob, deliveries_glob)
