"""How long an order takes to reach the door, learned from past deliveries.

A linear model estimates the minutes from order to drop-off by what is known when an order is
placed: its distance, its items and the hour. The promised time adds what nine in ten past
orders stayed within. Both are stages of one Spark ML pipeline, so the saved model gives both
columns for new orders, too.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.plans.delivery import OID, delivery_order_facts, load_items, load_runs
from patronage.workspace import job_dir

TEST_DAYS = 28
KEPT = 0.9


def timed_orders(facts: DataFrame) -> DataFrame:
    """Delivered orders with known times, a distance and a duration: what the model sees of them, and
    the ``actual_minutes`` they took."""
    used = facts.where(
        F.col("delivered")
        & F.col("order_time").isNotNull()
        & F.col("pickup_time").isNotNull()
        & (F.coalesce("distance", F.lit(0)) > 0)
        & (F.coalesce("duration", F.lit(0)) > 0)
    )
    waited = F.timestamp_diff("SECOND", F.col("order_time"), F.col("pickup_time")) / 60
    return used.select(
        OID,
        F.to_date("order_time").alias("order_date"),
        F.hour("order_time").alias("order_hour"),
        F.col("distance").cast("double").alias("distance"),
        F.col("items").cast("double").alias("items"),
        (waited + F.col("duration")).alias("actual_minutes"),
    )


def learn_times(orders: DataFrame, kept: float = KEPT) -> PipelineModel:
    """A model that adds ``estimated_minutes`` and ``promised_minutes``; a share of ``kept`` of the
    orders it learned from took at most the promised time."""
    stages = [
        OneHotEncoder(inputCol="order_hour", outputCol="hour_vector", handleInvalid="keep"),
        VectorAssembler(inputCols=["distance", "items", "hour_vector"], outputCol="features"),
        LinearRegression(labelCol="actual_minutes", predictionCol="estimated_minutes", regParam=0.01),
    ]
    fitted = Pipeline(stages=stages).fit(orders)
    late = F.percentile_approx(F.col("actual_minutes") - F.col("estimated_minutes"), kept)
    margin = fitted.transform(orders).agg(late).first()[0]
    promise = SQLTransformer(statement=f"SELECT *, estimated_minutes + {margin!r}D AS promised_minutes FROM __THIS__")
    return PipelineModel([*fitted.stages, promise])


def delivery_time_promises(facts: DataFrame, model_path: str | None = None, test_days: int = TEST_DAYS) -> DataFrame:
    """Estimated and promised minutes for the orders of the last ``test_days`` days, learned from all
    orders before them; NULL if there are none. The model is saved to ``model_path``, if given."""
    # The fit passes over the orders many times, so they are kept in the checkpoint folder.
    orders = timed_orders(facts).checkpoint()
    first = F.date_sub(orders.agg(F.max("order_date")).scalar(), test_days - 1)
    earlier, tested = orders.where(F.col("order_date") < first), orders.where(F.col("order_date") >= first)
    if earlier.isEmpty():
        unknown = F.lit(None).cast("double")
        return tested.select(OID, unknown.alias("estimated_minutes"), unknown.alias("promised_minutes"))
    model = learn_times(earlier)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(tested).select(OID, "estimated_minutes", "promised_minutes")


def run_delivery_time_promises(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = delivery_order_facts(load_items(spark, tables_dir), load_runs(spark, tables_dir))
    return delivery_time_promises(facts, f"{job_dir(spark, 'delivery_time_promises', tables_dir)}/model")
