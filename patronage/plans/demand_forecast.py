"""How many pizzas will be ordered in each hour of the coming week.

Orders are counted per hour of every day, which leaves a series as long as the calendar,
however many orders there are. A Poisson regression learns from it how demand depends on the
hour of the day, the weekday, the two together, and the trend over the weeks. The combined
effect has a weight for each of the 168 hours of a week; all weights are held small, so that an
hour with few orders follows the general pattern.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.spines import date_spine, dense_counts
from patronage.sources.tables import read_table

DAYS_AHEAD = 7
PENALTY = 0.001
_CATEGORIES = ["order_hour", "weekday", "hour_of_week"]


def hourly_orders(orders: DataFrame) -> DataFrame:
    """``order_date``, ``order_hour`` and the ``pizzas`` ordered then, for every hour from the first
    to the last day with orders, hours without any as 0."""
    dated = orders.where(F.col("order_time").isNotNull())
    key = [F.to_date("order_time").alias("order_date"), F.hour("order_time").alias("order_hour")]
    counts = dated.groupBy(*key).agg(F.count(F.lit(1)).alias("pizzas"))
    days = date_spine(counts.agg(F.min("order_date").alias("low"), F.max("order_date").alias("high")), "low", "high", "order_date")
    return dense_counts(_every_hour(days), counts, ["order_date", "order_hour"], ["pizzas"])


def _every_hour(days: DataFrame) -> DataFrame:
    return days.select("order_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("order_hour"))


def _with_features(hours: DataFrame, last_day: Column) -> DataFrame:
    weekday = F.dayofweek("order_date") - 1
    return hours.withColumns(
        {
            "weekday": weekday,
            "hour_of_week": weekday * 24 + F.col("order_hour"),
            "weeks": F.datediff("order_date", last_day) / 7,
        }
    )


def fit_demand(hours: DataFrame, last_day: Column) -> PipelineModel:
    """Learn from the hours of ``hourly_orders`` up to ``last_day``. The model can be saved."""
    encoded = [f"{name}_vector" for name in _CATEGORIES]
    stages = [
        OneHotEncoder(inputCols=_CATEGORIES, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*encoded, "weeks"], outputCol="features"),
        GeneralizedLinearRegression(
            family="poisson", link="log", labelCol="pizzas", predictionCol="expected_pizzas", regParam=PENALTY
        ),
    ]
    past = hours.where(F.col("order_date") <= last_day)
    return Pipeline(stages=stages).fit(_with_features(past, last_day))


def forecast_after(model: PipelineModel, last_day: DataFrame, days: int = DAYS_AHEAD) -> DataFrame:
    """The pizzas expected in each hour of the ``days`` after the date in ``last_day``, a table of
    one row and column."""
    day = F.col(last_day.columns[0])
    coming = last_day.select(day.alias("last_day"), F.explode(F.sequence(F.date_add(day, 1), F.date_add(day, days))).alias("order_date"))
    hours = coming.select("last_day", "order_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("order_hour"))
    predicted = model.transform(_with_features(hours, F.col("last_day")))
    return predicted.select("order_date", "order_hour", "expected_pizzas")


def hourly_demand_forecast(orders: DataFrame, days: int = DAYS_AHEAD) -> DataFrame:
    """Expected pizzas per hour of the days after the latest order; no rows without any order."""
    hours = hourly_orders(orders).checkpoint()
    last = hours.agg(F.max("order_date")).first()[0]
    spark = orders.sparkSession
    if last is None:
        return spark.createDataFrame([], "order_date DATE, order_hour INT, expected_pizzas DOUBLE")
    model = fit_demand(hours, F.lit(last))
    return forecast_after(model, spark.createDataFrame([(last,)], "last_day DATE"), days)


def run_hourly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_demand_forecast(read_table(spark, tables_dir, "customer_orders"))
