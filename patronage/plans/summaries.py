"""One-row-per-entity summary tables built from the query plans.

``loyalty_customer_summary`` (in ``loyalty``) and ``runner_performance_summary``
here join several per-entity measures; each measure is aggregated to its
entity first, so the final joins are between tables of one row per entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.numbers import decimal_half_up, percentage_half_up
from patronage.plans.delivery import avg_pickup_minutes, load_items, load_runs
from patronage.sources.tables import read_table


def runner_performance_summary(items: DataFrame, runs: DataFrame, runners: DataFrame) -> DataFrame:
    """Per runner (registered or seen in deliveries): registration date,
    attempts, delivered attempts, success percentage (4 places), average
    minutes to pickup and average speed in km/h (2 places)."""
    speed = F.try_divide(F.col("distance") * 60, F.col("duration").cast("decimal(20,0)"))
    timed = F.col("distance").isNotNull() & (F.col("duration") > 0)
    attempts = (
        runs.where(F.col("runner_id").isNotNull())
        .groupBy("runner_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("cancellation") == "").alias("delivered"),
            F.avg(F.when(timed, speed)).alias("__speed"),
        )
    )
    pickup = avg_pickup_minutes(items, runs)
    joined = (
        runners.select("runner_id", "registration_date")
        .join(attempts, "runner_id", "full")
        .join(pickup, "runner_id", "left")
    )
    attempts_col = F.coalesce(F.col("attempts"), F.lit(0))
    return joined.select(
        "runner_id",
        "registration_date",
        attempts_col.cast("bigint").alias("attempts"),
        F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint").alias("delivered"),
        percentage_half_up("delivered", attempts_col, 4).alias("success_pct"),
        "avg_pickup_minutes",
        decimal_half_up("__speed", 2).alias("avg_speed"),
    )


def run_runner_performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runner_performance_summary(
        load_items(spark, tables_dir), load_runs(spark, tables_dir), read_table(spark, tables_dir, "runners")
    )
