"""Days on which a product sold far more or far less than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.plans.loyalty import DATE, PID
from patronage.sources.tables import read_table

WEEKS = 8
LIMIT = 3


def unusual_sales_days(purchases: DataFrame, weeks: int = WEEKS, limit: int = LIMIT) -> DataFrame:
    """Products and dates whose items differ from the mean of the same weekday in the ``weeks`` before
    by more than ``limit`` times the square root of that mean (of 1, if the mean is smaller).

    Each day's count is added to the following weeks' sums, so days without sales need no rows of
    their own and are still found. The comparison is between whole numbers, so a difference of
    exactly the limit is never unusual."""
    sales = purchases.where(F.col(DATE).isNotNull() & F.col(PID).isNotNull())
    sales = sales.groupBy(PID, DATE).agg(F.count(F.lit(1)).alias("n"))
    span = sales.agg(F.date_add(F.min(DATE), 7 * weeks).alias("low"), F.max(DATE).alias("high"))
    week = F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week")
    told = sales.select(PID, DATE, "n", week).withColumn(DATE, F.date_add(DATE, F.col("week") * 7))
    days = told.groupBy(PID, DATE).agg(
        F.sum(F.when(F.col("week") == 0, F.col("n")).otherwise(0)).alias("items"),
        F.sum(F.when(F.col("week") > 0, F.col("n")).otherwise(0)).alias("before"),
    )
    apart = F.col("items") * weeks - F.col("before")
    unusual = apart * apart > F.greatest("before", F.lit(weeks)) * weeks * limit**2
    watched = F.col(DATE).between(span.select("low").scalar(), span.select("high").scalar())
    return days.where(watched & unusual).select(PID, DATE, "items", (F.col("before") / weeks).alias("usual_items"))


UNUSUAL_SALES_DAYS_SQL = """
WITH p AS (SELECT product_id, order_date, COUNT(*) AS n FROM purchases
           WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
d AS (SELECT CAST(unnest(generate_series(MIN(order_date) + 56, MAX(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date FROM p),
g AS (SELECT i.product_id, d.order_date, COALESCE(MAX(p.n) FILTER (WHERE p.order_date = d.order_date), 0) AS items,
             COALESCE(SUM(p.n) FILTER (WHERE p.order_date < d.order_date), 0) / 8 AS usual_items
      FROM (SELECT DISTINCT product_id FROM p) i CROSS JOIN d
      LEFT JOIN p ON p.product_id = i.product_id AND p.order_date BETWEEN d.order_date - 56 AND d.order_date
                 AND (d.order_date - p.order_date) % 7 = 0
      GROUP BY 1, 2)
SELECT * FROM g WHERE (items - usual_items) ** 2 > 9 * greatest(usual_items, 1)
"""


def run_unusual_sales_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unusual_sales_days(read_table(spark, tables_dir, "purchases"))
