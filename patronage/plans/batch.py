"""Batch jobs: run a whole workload over one snapshot and write every result.

Each job reads its input tables once, with the declared schemas (a missing
column or a wrong type stops the job before anything is written), builds all
queries on those DataFrames, so they share one file listing, and writes each
result as a Parquet table named after the query, replacing any earlier run.
Independent writes are submitted from a small thread pool, so Spark runs
their jobs concurrently.  The job returns one row per written table with its
row count, read back from the written files.

Outputs go to ``output_dir`` when given, else to this job's folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.dealing import dealt
from patronage.plans import delivery, loyalty, subscriptions
from patronage.plans.summaries import runner_performance_summary
from patronage.sources.tables import check_schema, declared_schema, read_tables
from patronage.workspace import job_dir

WRITERS = 4


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, replacing what was there, and return
    the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_results(spark: SparkSession, results: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Write each result to ``<output_dir>/<name>``; return ``result_name, rows``."""

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        return name, write_table(df, f"{output_dir.rstrip('/')}/{name}").count()

    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        counts = list(pool.map(write, results.items()))
    return spark.createDataFrame(counts, "result_name STRING, rows BIGINT")


@contextmanager
def kept(*tables: DataFrame) -> Iterator[None]:
    """Keep the tables on the executors' disks while the block runs, so that each is computed
    once for all queries built on it."""
    try:
        for table in tables:
            table.persist(StorageLevel.DISK_ONLY).count()
        yield
    finally:
        for table in tables:
            table.unpersist()


def _output(spark: SparkSession, job: str, tables_dir: str, output_dir: str | None) -> str:
    return output_dir or f"{job_dir(spark, job, tables_dir)}/tables"


def write_clean_order_items(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the cleaned order-items table, replacing an earlier one; returns the table."""
    path = f"{_output(spark, 'clean_order_items', tables_dir, output_dir)}/order_items"
    return write_table(delivery.load_items(spark, tables_dir), path)


def write_clean_deliveries(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the cleaned deliveries table, replacing an earlier one; returns the table."""
    path = f"{_output(spark, 'clean_deliveries', tables_dir, output_dir)}/deliveries"
    return write_table(delivery.load_runs(spark, tables_dir), path)


def loyalty_batch(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the twelve loyalty queries with default parameters and write each."""
    purchases, menu, members = read_tables(spark, tables_dir, "purchases", "menu", "members")
    results = {
        "customer_spend": loyalty.customer_spend(purchases, menu),
        "visit_days": loyalty.visit_days(purchases),
        "first_purchase": loyalty.first_purchase(purchases, menu),
        "top_product": loyalty.top_product(purchases, menu),
        "favorite_products": loyalty.favorite_products(purchases, menu),
        "first_purchase_as_member": loyalty.first_purchase_as_member(purchases, menu, members),
        "last_purchase_before_joining": loyalty.last_purchase_before_joining(purchases, menu, members),
        "pre_membership_totals": loyalty.pre_membership_totals(purchases, menu, members),
        "points": loyalty.points(purchases, menu),
        "promo_points": loyalty.promo_points(purchases, menu, members),
        "membership_ledger": loyalty.membership_ledger(purchases, menu, members),
        "ranked_membership_ledger": loyalty.ranked_membership_ledger(purchases, menu, members),
    }
    return write_results(spark, results, _output(spark, "loyalty_batch", tables_dir, output_dir))


def delivery_batch(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean and write the order items and deliveries, then run the delivery
    queries on the written cleaned tables and write each result."""
    out = _output(spark, "delivery_batch", tables_dir, output_dir)
    raw, runner_orders, runners, names, toppings = read_tables(
        spark, tables_dir, "customer_orders", "runner_orders", "runners", "pizza_names", "pizza_toppings"
    )
    cleaned = write_results(
        spark,
        {
            "clean_order_items": delivery.clean_order_items(raw),
            "clean_deliveries": delivery.clean_deliveries(runner_orders),
        },
        out,
    )
    items = check_schema(
        spark.read.parquet(f"{out}/clean_order_items"),
        declared_schema("customer_orders"),
        "clean_order_items",
    )
    runs = check_schema(
        spark.read.parquet(f"{out}/clean_deliveries"),
        delivery.CLEAN_DELIVERIES_SCHEMA,
        "clean_deliveries",
    )
    # Pizzas and deliveries meet by order in many queries, so both are dealt out and sorted by it once.
    # Pizzas without an order meet no delivery, and would all land in one partition.
    rows = items.count()
    pizzas, attempts = (
        dealt(df, rows, delivery.OID).sortWithinPartitions(delivery.OID)
        for df in (items.where(F.col(delivery.OID).isNotNull()).drop("exclusions", "extras"), runs)
    )
    results = {
        "item_count": delivery.item_count(items),
        "order_count": delivery.order_count(items),
        "deliveries_by_runner": delivery.deliveries_by_runner(runs),
        "delivered_by_product": delivery.delivered_by_product(pizzas, attempts, names),
        "product_mix": delivery.product_mix(items, names),
        "largest_delivered_order": delivery.largest_delivered_order(pizzas, attempts),
        "customization_counts": delivery.customization_counts(items, attempts),
        "fully_customized_count": delivery.fully_customized_count(items, attempts),
        "volume_by_hour": delivery.volume_by_hour(raw),
        "volume_by_weekday": delivery.volume_by_weekday(raw),
        "runner_signups_by_week": delivery.runner_signups_by_week(runners),
        "avg_pickup_minutes": delivery.avg_pickup_minutes(pizzas, attempts),
        "prep_time_by_order_size": delivery.prep_time_by_order_size(pizzas, attempts),
        "avg_distance_by_customer": delivery.avg_distance_by_customer(pizzas, attempts),
        "duration_range": delivery.duration_range(runs),
        "delivery_speed": delivery.delivery_speed(attempts),
        "runner_success_rate": delivery.runner_success_rate(runs),
        "topping_catalog": delivery.topping_catalog(toppings),
        "most_common_extras": delivery.most_common_extras(raw, toppings),
        "most_common_exclusions": delivery.most_common_exclusions(raw, toppings),
        "item_labels": delivery.item_labels(items, names, toppings),
    }
    with kept(pizzas, attempts):
        return cleaned.unionByName(write_results(spark, results, out))


def subscription_batch(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the twelve subscription-lifecycle queries with default parameters
    and write each."""
    subs, plans = read_tables(spark, tables_dir, "subscriptions", "plans")
    results = {
        "customer_journeys": subscriptions.customer_journeys(subs, plans),
        "customer_count": subscriptions.customer_count(subs),
        "trials_by_month": subscriptions.trials_by_month(subs),
        "plan_events_after": subscriptions.plan_events_after(subs),
        "churn_rate": subscriptions.churn_rate(subs, plans),
        "churn_after_trial": subscriptions.churn_after_trial(subs),
        "post_trial_plan_mix": subscriptions.post_trial_plan_mix(subs),
        "plan_mix_as_of": subscriptions.plan_mix_as_of(subs),
        "annual_upgrades": subscriptions.annual_upgrades(subs),
        "avg_days_to_annual": subscriptions.avg_days_to_annual(subs),
        "days_to_annual_histogram": subscriptions.days_to_annual_histogram(subs),
        "downgrades": subscriptions.downgrades(subs),
    }
    with kept(subscriptions.plan_histories(subs)):
        return write_results(spark, results, _output(spark, "subscription_batch", tables_dir, output_dir))


def _row_counts_sql(queries: Mapping[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS result_name, (SELECT COUNT(*) FROM ({sql}) q) AS rows"
        for name, sql in queries.items()
    )


# Row counts of every result, stated with the queries' own SQL checks.
LOYALTY_BATCH_SQL = _row_counts_sql(
    {
        name: getattr(loyalty, f"{name.upper()}_SQL")
        for name in (
            "customer_spend", "visit_days", "first_purchase", "top_product", "favorite_products",
            "first_purchase_as_member", "last_purchase_before_joining", "pre_membership_totals",
            "points", "promo_points", "membership_ledger", "ranked_membership_ledger",
        )
    }
)

DELIVERY_BATCH_SQL = _row_counts_sql(
    {
        name: getattr(delivery, f"{name.upper()}_SQL")
        for name in (
            "clean_order_items", "clean_deliveries", "item_count", "order_count",
            "deliveries_by_runner", "delivered_by_product", "product_mix", "largest_delivered_order",
            "customization_counts", "fully_customized_count", "volume_by_hour", "volume_by_weekday",
            "runner_signups_by_week", "avg_pickup_minutes", "prep_time_by_order_size",
            "avg_distance_by_customer", "duration_range", "delivery_speed", "runner_success_rate",
            "topping_catalog", "most_common_extras", "most_common_exclusions", "item_labels",
        )
    }
)

SUBSCRIPTION_BATCH_SQL = _row_counts_sql(
    {
        name: getattr(subscriptions, f"{name.upper()}_SQL")
        for name in (
            "customer_journeys", "customer_count", "trials_by_month", "plan_events_after",
            "churn_rate", "churn_after_trial", "post_trial_plan_mix", "plan_mix_as_of",
            "annual_upgrades", "avg_days_to_annual", "days_to_annual_histogram", "downgrades",
        )
    }
)


# --------------------------------------------------------------------------
# Written summary and fact tables
# --------------------------------------------------------------------------


def write_loyalty_customer_summary(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the loyalty customer summary table and return it."""
    purchases, menu, members = read_tables(spark, tables_dir, "purchases", "menu", "members")
    out = _output(spark, "loyalty_customer_summary", tables_dir, output_dir)
    return write_table(loyalty.loyalty_customer_summary(purchases, menu, members), out)


def write_delivery_order_facts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order-grain delivery fact table and return it."""
    items = delivery.load_items(spark, tables_dir)
    runs = delivery.load_runs(spark, tables_dir)
    out = _output(spark, "delivery_order_facts", tables_dir, output_dir)
    return write_table(delivery.delivery_order_facts(items, runs), out)


def write_runner_performance_summary(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the runner summary table and return it."""
    runners = read_tables(spark, tables_dir, "runners")[0]
    items = delivery.load_items(spark, tables_dir)
    runs = delivery.load_runs(spark, tables_dir)
    out = _output(spark, "runner_performance_summary", tables_dir, output_dir)
    return write_table(runner_performance_summary(items, runs, runners), out)
