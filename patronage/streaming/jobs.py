"""Structured Streaming jobs that keep tables current as input files arrive.

Each job reads new Parquet files of one table from a folder (files are
matched by name with ``file_glob``), with the declared schema, and runs
until the files present at start are processed (``availableNow``); a
scheduler calls it again for the next arrivals.  Progress lives in a
checkpoint folder, so a restart neither loses nor repeats input.

Aggregating jobs keep their running totals in Spark's state store and emit
changed keys in update mode; ``foreachBatch`` merges them into a keyed table
whose versions are numbered by the micro-batch id, so a micro-batch replayed
after a failure is applied once.  No watermark is set: late rows must still
count toward their own key, so state is kept per key (customers, days,
hours, runners).  For very large key sets, configure the RocksDB state store
provider on the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.spines import dense_counts, integer_spine
from patronage.plans.delivery import clean_deliveries, clean_order_items, delivered
from patronage.plans.loyalty import BONUS_PRODUCTS, MULTIPLIER, RATE, _points_factor
from patronage.plans.subscriptions import merge_current_plans
from patronage.sources.tables import declared_schema, read_table, table_path
from patronage.streaming.keyed_table import KeyedTable, replace_by_key
from patronage.workspace import job_dir


def read_stream(spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None) -> DataFrame:
    """A stream of the rows of new files of ``table`` in ``source_dir``; files
    are matched by ``file_glob`` (default ``<table>*.parquet``)."""
    return (
        spark.readStream.schema(declared_schema(table))
        .option("pathGlobFilter", file_glob or f"{table}*.parquet")
        .parquet(source_dir)
    )


def run_into_table(updates: DataFrame, table: KeyedTable, checkpoint: str) -> DataFrame:
    """Run a streaming aggregation until the available input is processed,
    merging each micro-batch of updated keys into ``table``; return the table."""
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read()


# --------------------------------------------------------------------------
# Loyalty
# --------------------------------------------------------------------------


def customer_points_stream(
    spark: SparkSession,
    source_dir: str,
    menu: DataFrame,
    work_dir: str,
    file_glob: str | None = None,
    rate: int = RATE,
    multiplier: int = MULTIPLIER,
    bonus_products=BONUS_PRODUCTS,
) -> DataFrame:
    """Keep each customer's points total (as ``points`` defines it) current as
    purchase rows stream in; returns the points table."""
    rows = read_stream(spark, source_dir, "purchases", file_glob).where(F.col("customer_id").isNotNull())
    priced = rows.join(menu.select("product_id", "product_name", "price"), "product_id", "left")
    factor = _points_factor(F.col("product_name"), rate, multiplier, bonus_products)
    updates = priced.groupBy("customer_id").agg(
        F.sum(F.col("price") * factor).cast("decimal(38,2)").alias("total_points")
    )
    table = KeyedTable(spark, f"{work_dir}/table", "customer_id STRING, total_points DECIMAL(38,2)", replace_by_key(["customer_id"]))
    return run_into_table(updates, table, f"{work_dir}/checkpoint")


def daily_revenue_stream(
    spark: SparkSession, source_dir: str, menu: DataFrame, work_dir: str, file_glob: str | None = None
) -> DataFrame:
    """Keep items and revenue per purchase date current as rows stream in; late
    rows count toward their own date.  Returns the daily table."""
    rows = read_stream(spark, source_dir, "purchases", file_glob).where(F.col("order_date").isNotNull())
    priced = rows.join(menu.select("product_id", "price"), "product_id", "left")
    updates = priced.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(38,2)").alias("revenue")
    )
    table = KeyedTable(
        spark, f"{work_dir}/table", "order_date DATE, items BIGINT, revenue DECIMAL(38,2)", replace_by_key(["order_date"])
    )
    return run_into_table(updates, table, f"{work_dir}/checkpoint")


# --------------------------------------------------------------------------
# Delivery
# --------------------------------------------------------------------------


def order_volume_by_hour_stream(
    spark: SparkSession, source_dir: str, work_dir: str, file_glob: str | None = None
) -> DataFrame:
    """Keep pizzas ordered per hour of day current as order rows stream in;
    returns all 24 hours, '00'-'23', empty hours as 0."""
    rows = read_stream(spark, source_dir, "customer_orders", file_glob).where(
        F.col("order_id").isNotNull() & F.col("order_time").isNotNull()
    )
    updates = rows.groupBy(F.hour("order_time").cast("bigint").alias("hour")).agg(
        F.count(F.lit(1)).alias("items_ordered")
    )
    table = KeyedTable(spark, f"{work_dir}/table", "hour BIGINT, items_ordered BIGINT", replace_by_key(["hour"]))
    counts = run_into_table(updates, table, f"{work_dir}/checkpoint")
    hours = integer_spine(spark, "hour", 0, 24)
    return (
        dense_counts(hours, F.broadcast(counts), "hour", ["items_ordered"])
        .orderBy("hour")
        .select(F.lpad(F.col("hour").cast("string"), 2, "0").alias("hour_of_day"), "items_ordered")
    )


def runner_deliveries_stream(
    spark: SparkSession, source_dir: str, work_dir: str, file_glob: str | None = None
) -> DataFrame:
    """Clean delivery rows as they stream in and keep delivered orders per
    runner current; returns the runner table."""
    runs = clean_deliveries(read_stream(spark, source_dir, "runner_orders", file_glob))
    updates = (
        delivered(runs)
        .where(F.col("runner_id").isNotNull())
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("orders_delivered"))
    )
    table = KeyedTable(spark, f"{work_dir}/table", "runner_id BIGINT, orders_delivered BIGINT", replace_by_key(["runner_id"]))
    return run_into_table(updates, table, f"{work_dir}/checkpoint")


def clean_order_items_stream(
    spark: SparkSession, source_dir: str, work_dir: str, file_glob: str | None = None
) -> DataFrame:
    """Clean order-item rows as new files arrive and append them to the cleaned
    table (a Parquet file sink, exactly once through its commit log); returns
    the cleaned table."""
    items = clean_order_items(read_stream(spark, source_dir, "customer_orders", file_glob))
    out = f"{work_dir}/table"
    query = (
        items.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination()
    return spark.read.schema(items.schema).parquet(out)


# --------------------------------------------------------------------------
# Subscriptions
# --------------------------------------------------------------------------

CURRENT_PLAN_SCHEMA = "customer_id BIGINT, plan_id BIGINT, plan_name STRING, start_date DATE"


def _current_plans(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, CURRENT_PLAN_SCHEMA, merge_current_plans)


def current_plan_stream(
    spark: SparkSession, source_dir: str, plans: DataFrame, work_dir: str, file_glob: str | None = None
) -> DataFrame:
    """Keep each subscriber's current plan (latest start date, then largest
    plan) current as plan starts stream in; late rows with earlier dates never
    replace a later state.  Returns the state table."""
    rows = read_stream(spark, source_dir, "subscriptions", file_glob).where(
        F.col("customer_id").isNotNull() & F.col("start_date").isNotNull()
    )
    named = rows.join(plans.select("plan_id", "plan_name"), "plan_id", "left")
    updates = named.groupBy("customer_id").agg(
        F.max(F.struct("start_date", "plan_id", "plan_name")).alias("s")
    ).select(
        "customer_id",
        F.col("s.plan_id").alias("plan_id"),
        F.col("s.plan_name").alias("plan_name"),
        F.col("s.start_date").alias("start_date"),
    )
    table = _current_plans(spark, f"{work_dir}/table")
    return run_into_table(updates, table, f"{work_dir}/checkpoint")


def upsert_current_plans(
    spark: SparkSession, table_path: str, batch: DataFrame, plans: DataFrame, batch_id: int
) -> bool:
    """Merge one loaded batch of plan-start rows into the current-plan table at
    ``table_path``.  Batches are numbered by the loader; a batch id already
    merged is skipped, and the merge itself is idempotent and
    order-insensitive.  Returns whether the batch was applied."""
    from patronage.plans.subscriptions import current_plans

    return _current_plans(spark, table_path).merge(current_plans(batch, plans), batch_id)


def current_plan_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-plan table at ``table_path``."""
    return _current_plans(spark, table_path).read()


# --------------------------------------------------------------------------
# Runners over a folder of table files; state lives under spark.checkpoint.dir
# --------------------------------------------------------------------------


def table_files(spark: SparkSession, tables_dir: str, table: str) -> tuple[str, str]:
    """The folder to stream ``table`` from and the names of its files there.

    A table that is a folder of part files is its own source; a table that is one
    file is picked by name from the folder that holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, table))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(tables_dir, table), "*"
    return tables_dir, f"{table}.parquet"


def run_customer_points_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    source, names = table_files(spark, tables_dir, "purchases")
    return customer_points_stream(
        spark,
        source,
        read_table(spark, tables_dir, "menu"),
        job_dir(spark, "customer_points_stream", tables_dir),
        names,
    )


def run_daily_revenue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    source, names = table_files(spark, tables_dir, "purchases")
    return daily_revenue_stream(
        spark,
        source,
        read_table(spark, tables_dir, "menu"),
        job_dir(spark, "daily_revenue_stream", tables_dir),
        names,
    )


def run_order_volume_by_hour_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    source, names = table_files(spark, tables_dir, "customer_orders")
    return order_volume_by_hour_stream(
        spark,
        source,
        job_dir(spark, "order_volume_by_hour_stream", tables_dir),
        names,
    )


def run_runner_deliveries_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    source, names = table_files(spark, tables_dir, "runner_orders")
    return runner_deliveries_stream(
        spark,
        source,
        job_dir(spark, "runner_deliveries_stream", tables_dir),
        names,
    )


def run_clean_order_items_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    source, names = table_files(spark, tables_dir, "customer_orders")
    return clean_order_items_stream(
        spark,
        source,
        job_dir(spark, "clean_order_items_stream", tables_dir),
        names,
    )


def run_current_plan_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    source, names = table_files(spark, tables_dir, "subscriptions")
    return current_plan_stream(
        spark,
        source,
        read_table(spark, tables_dir, "plans"),
        job_dir(spark, "current_plan_stream", tables_dir),
        names,
    )


def run_current_plan_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge what the subscriptions table holds now into the current-plan table of this
    input and return the table.  Every run is a new load with the next batch number;
    rows merged before change nothing."""
    path = f"{job_dir(spark, 'current_plan_upsert', tables_dir)}/table"
    latest = _current_plans(spark, path).latest_version()
    upsert_current_plans(
        spark,
        path,
        read_table(spark, tables_dir, "subscriptions"),
        read_table(spark, tables_dir, "plans"),
        batch_id=0 if latest is None else latest + 1,
    )
    return current_plan_table(spark, path)
