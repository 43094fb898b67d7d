"""Small tables made up for the tests, with the edge cases the queries must
handle: tied dates and counts, repeated rows, unknown products and pizzas,
missing-value spellings, mixed units, a cancellation, a pickup after
midnight, same-day plan changes and direct and indirect downgrades."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.tables import TABLE_SCHEMAS


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


ROWS = {
    "purchases": [
        ("A", d("2021-01-02"), 1), ("A", d("2021-01-02"), 2), ("A", d("2021-01-10"), 2),
        ("A", d("2021-01-15"), 1), ("A", d("2021-01-16"), 3), ("B", d("2021-01-04"), 2),
        ("B", d("2021-01-04"), 2), ("B", d("2021-02-01"), 3), ("B", d("2021-02-01"), 1),
        ("B", d("2021-02-02"), 2), ("C", d("2021-01-07"), 9), ("C", d("2021-01-31"), 2),
    ],
    "menu": [(1, "sushi", 8), (2, "noodles", 11), (3, "salad", 5)],
    "members": [("A", d("2021-01-10")), ("B", d("2021-01-20")), ("D", d("2021-01-05"))],
    "customer_orders": [
        (1, 10, 1, "", "", ts("2021-01-04 18:00:50")),
        (2, 10, 1, "3", "null", ts("2021-01-05 12:00:00")),
        (2, 10, 1, "3", "null", ts("2021-01-05 12:00:00")),
        (3, 20, 2, "2, 1", "4, 3", ts("2021-01-05 18:30:00")),
        (3, 20, 1, None, None, ts("2021-01-05 18:30:00")),
        (4, 20, 2, "null", "1, 4, 2", ts("2021-01-10 23:55:00")),
        (5, 30, 2, "null", "1", ts("2021-01-10 23:58:00")),
    ],
    "runner_orders": [
        (1, 1, "2021-01-04 18:10:10", "12km", "30 minutes", ""),
        (2, 1, "2021-01-05 12:20:00", "7.5 km", "20mins", None),
        (3, 2, "2021-01-05 18:45:00", "9", "25", "null"),
        (4, 2, "null", "null", "null", "Customer Cancellation"),
        (5, 2, "2021-01-11 00:08:00", "10km", "35 minute", ""),
    ],
    "runners": [(1, d("2021-01-02")), (2, d("2021-01-03")), (3, d("2021-01-09")), (4, d("2021-01-10"))],
    "pizza_names": [(1, "Meatlovers"), (2, "Vegetarian")],
    "pizza_toppings": [(1, "Bacon"), (2, "Beef"), (3, "Cheese"), (4, "Mushroom"), (5, "Peppers")],
    "subscriptions": [
        (1, 0, d("2020-01-01")), (1, 1, d("2020-01-08")), (1, 3, d("2020-01-31")),
        (2, 0, d("2020-01-15")), (2, 4, d("2020-01-22")),
        (3, 0, d("2020-03-01")), (3, 2, d("2020-03-08")), (3, 1, d("2020-06-01")), (3, 4, d("2021-02-01")),
        (4, 0, d("2020-05-01")), (4, 2, d("2020-05-08")), (4, 3, d("2021-06-05")),
        (5, 0, d("2020-12-31")),
        (6, 0, d("2021-01-03")), (6, 2, d("2021-01-03")),
        (7, 0, d("2020-03-10")), (7, 2, d("2020-03-17")), (7, 3, d("2020-04-08")), (7, 1, d("2020-11-01")),
        (8, 0, d("2020-07-01")), (8, 1, d("2020-07-08")), (8, 4, d("2020-09-01")),
    ],
    "plans": [(0, "trial"), (1, "basic monthly"), (2, "pro monthly"), (3, "pro annual"), (4, "churn")],
}


def frame(spark: SparkSession, name: str) -> DataFrame:
    rows = ROWS[name]
    if name == "menu":
        rows = [(a, b, decimal.Decimal(c)) for a, b, c in rows]
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def write_tables(spark: SparkSession, folder: str) -> str:
    """Write every fixture table as ``<folder>/<name>.parquet``; return the folder."""
    for name in ROWS:
        frame(spark, name).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
