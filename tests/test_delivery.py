from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from patronage.plans import batch, delivery
from tests.fixtures import frame
from tests.oracle import assert_same_rows

WITH_SQL = [
    "clean_order_items",
    "clean_deliveries",
    "item_count",
    "order_count",
    "deliveries_by_runner",
    "delivered_by_product",
    "product_mix",
    "largest_delivered_order",
    "customization_counts",
    "fully_customized_count",
    "volume_by_hour",
    "volume_by_weekday",
    "orders_by_weekday",
    "daily_order_volume",
    "customer_order_frequency",
    "runner_signups_by_week",
    "avg_pickup_minutes",
    "prep_time_by_order_size",
    "avg_distance_by_customer",
    "duration_range",
    "delivery_speed",
    "runner_success_rate",
    "topping_catalog",
    "most_common_extras",
    "most_common_exclusions",
    "topping_usage_counts",
    "item_labels",
    "item_labels_all_tokens",
    "delivery_order_facts",
    "runner_daily_workload",    "topping_usage_by_pizza",
]


@pytest.fixture(scope="module")
def small(spark):
    raw = frame(spark, "customer_orders")
    return {
        "raw": raw,
        "items": delivery.clean_order_items(raw),
        "runs": delivery.clean_deliveries(frame(spark, "runner_orders")),
        "names": frame(spark, "pizza_names"),
        "toppings": frame(spark, "pizza_toppings"),
        "runners": frame(spark, "runners"),
    }


def query(name):
    """The job behind a query name; the cleaned tables are written and read back."""
    return getattr(batch, f"write_{name}") if name.startswith("clean_") else getattr(delivery, f"run_{name}")


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_at_sf001(spark, sf001, name):
    df = query(name)(spark, sf001)
    assert_same_rows(df, sf001, getattr(delivery, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_odd_rows(spark, odd, name):
    df = query(name)(spark, odd)
    assert_same_rows(df, odd, getattr(delivery, f"{name.upper()}_SQL"))


def test_cleaning_is_idempotent(spark, odd):
    items = delivery.load_items(spark, odd)
    again = delivery.clean_order_items(items)
    assert items.exceptAll(again).count() == 0 and again.exceptAll(items).count() == 0


def test_cleaned_lists_and_measures(small):
    lists = [(r[3], r[4]) for r in small["items"].collect()]
    assert lists == [("", ""), ("3", ""), ("3", ""), ("2, 1", "4, 3"), (None, ""), ("", "1, 4, 2"), ("", "1")]
    filled = delivery.clean_order_items(small["raw"], fill_null_exclusions=True)
    assert filled.where(F.col("exclusions").isNull()).count() == 0
    measures = [(float(r[3]), r[4], r[5]) for r in small["runs"].collect()]
    assert measures == [
        (12.0, 30, ""), (7.5, 20, ""), (9.0, 25, ""), (0.0, 0, "Customer Cancellation"), (10.0, 35, "")
    ]
    assert small["runs"].where("pickup_time IS NULL").select("order_id").collect()[0][0] == 4


@pytest.mark.parametrize(
    "text, km",
    [("12km", 12.0), ("7.5 km", 7.5), ("9", 9.0), ("4 KM", 4.0), ("3Km", 3.0), ("6km ", 6.0),
     ("unknown", None), ("0km", 0.0), ("null", 0.0), ("NULL", 0.0), (None, None), ("-3km", None),
     ("12kmkm", None), ("km", None), ("1e3", None), (" 5 km ", 5.0), ("5.", None), ("", None),
     ("1 2km", None), ("\t8km\n", 8.0)],
)
def test_distance_parsing(spark, text, km):
    df = spark.createDataFrame([(1, 1, None, text, None, None)], "order_id BIGINT, runner_id BIGINT, "
                               "pickup_time STRING, distance STRING, duration STRING, cancellation STRING")
    value = delivery.clean_deliveries(df).first()["distance"]
    assert (None if value is None else float(value)) == km


@pytest.mark.parametrize(
    "text, minutes",
    [("30 minutes", 30), ("20mins", 20), ("25", 25), ("35 minute", 35), ("18 min", 18),
     ("40MINS", 40), ("about 20", None), ("null", 0), (None, None), ("2.5", None),
     ("2m0 min", 2), ("20 xmin", None), ("m5 min", None), ("1 2 min", None), ("15 m", None), ("", None)],
)
def test_duration_parsing(spark, text, minutes):
    df = spark.createDataFrame([(1, 1, None, None, text, None)], "order_id BIGINT, runner_id BIGINT, "
                               "pickup_time STRING, distance STRING, duration STRING, cancellation STRING")
    assert delivery.clean_deliveries(df).first()["duration"] == minutes


@pytest.mark.parametrize(
    "text, ok",
    [("2021-01-04 18:10:10", True), (" 2021-01-04 18:10:10 ", True), ("04/01/2021 18:10", False),
     ("null", False), ("2021-02-30 10:00:00", False)],
)
def test_pickup_parsing(spark, text, ok):
    df = spark.createDataFrame([(1, 1, text, None, None, None)], "order_id BIGINT, runner_id BIGINT, "
                               "pickup_time STRING, distance STRING, duration STRING, cancellation STRING")
    assert (delivery.clean_deliveries(df).first()["pickup_time"] is not None) == ok


def test_order_queries_on_small_tables(small):
    items, runs, names = small["items"], small["runs"], small["names"]
    assert rows(delivery.item_count(items)) == [(7,)]
    assert rows(delivery.order_count(items)) == [(5,)]
    assert sorted(rows(delivery.deliveries_by_runner(runs))) == [(1, 2), (2, 2)]
    assert sorted(rows(delivery.delivered_by_product(items, runs, names))) == [("Meatlovers", 4), ("Vegetarian", 2)]
    assert sorted(rows(delivery.product_mix(items, names))) == [(10, 3, 0), (20, 1, 2), (30, 0, 1)]
    assert rows(delivery.largest_delivered_order(items, runs)) == [(2,)]
    assert sorted(rows(delivery.customization_counts(items, runs))) == [(10, 1, 2), (20, 0, 1), (30, 0, 1)]
    assert rows(delivery.fully_customized_count(items, runs)) == [(1,)]


def test_zero_filled_volumes(small):
    hours = rows(delivery.volume_by_hour(small["raw"]))
    assert len(hours) == 24 and [h for h, _ in hours] == [f"{h:02d}" for h in range(24)]
    assert {h: n for h, n in hours if n} == {"12": 2, "18": 3, "23": 2}
    days = rows(delivery.volume_by_weekday(small["raw"]))
    assert len(days) == 7
    assert days[:3] == [("Tuesday", 4), ("Sunday", 2), ("Monday", 1)]
    distinct = dict(rows(delivery.volume_by_weekday(small["raw"], distinct_orders=True)))
    assert distinct["Tuesday"] == 2
    assert sorted(rows(delivery.runner_signups_by_week(small["runners"]))) == [(0, 1), (1, 2), (2, 1)]


def test_times_and_speeds(small):
    items, runs = small["items"], small["runs"]
    assert sorted(rows(delivery.avg_pickup_minutes(items, runs))) == [(1, 14.5), (2, 12.5)]
    assert sorted(rows(delivery.prep_time_by_order_size(items, runs))) == [(1, 9.5), (2, 17.5)]
    assert sorted(rows(delivery.avg_distance_by_customer(items, runs))) == [(10, 9.75), (20, 9.0), (30, 10.0)]
    assert rows(delivery.duration_range(runs)) == [(15,)]
    assert sorted(rows(delivery.delivery_speed(runs))) == [(1, 1, 24.0), (1, 2, 22.5), (2, 3, 21.6), (2, 5, 17.14)]
    assert sorted(rows(delivery.runner_success_rate(runs))) == [(1, 100.0), (2, 66.6667)]


def test_toppings_and_labels(small):
    raw, items, names, toppings = small["raw"], small["items"], small["names"], small["toppings"]
    assert rows(delivery.most_common_extras(raw, toppings)) == [("1", "Bacon")]
    assert sorted(rows(delivery.most_common_extras(raw, toppings, all_tokens=True))) == [
        ("1", "Bacon"), ("4", "Mushroom")
    ]
    assert rows(delivery.most_common_exclusions(raw, toppings)) == [("3", "Cheese")]
    labels = [r[-1] for r in delivery.item_labels(items, names, toppings).collect()]
    assert sorted(labels, key=str) == sorted(
        [
            "Meatlovers",
            "Meatlovers - Exclude Cheese",
            "Meatlovers - Exclude Cheese",
            "Vegetarian - Exclude Beef, Bacon - Extra Mushroom, Cheese",
            None,
            "Vegetarian - Extra Bacon, Beef",
            "Vegetarian - Extra Bacon",
        ],
        key=str,
    )
    every = [r[-1] for r in delivery.item_labels(items, names, toppings, all_tokens=True).collect()]
    assert "Vegetarian - Extra Bacon, Mushroom, Beef" in every


def test_labels_of_junk_and_repeated_tokens(spark):
    # Lists made up for the test: junk tokens, a repeated id and a leading comma.
    raw = spark.createDataFrame(
        [(1, 1, 1, "3, 3", "", None), (2, 1, 1, "5x", "", None), (3, 1, 1, ",3", "", None),
         (4, 1, 99, "", "", None), (5, 1, 1, "1, 9, 2", "", None)],
        "order_id BIGINT, customer_id BIGINT, pizza_id BIGINT, exclusions STRING, extras STRING, "
        "order_time TIMESTAMP_NTZ",
    )
    names = spark.createDataFrame([(1, "Meatlovers")], "pizza_id BIGINT, pizza_name STRING")
    toppings = spark.createDataFrame([(1, "Bacon"), (2, "Beef"), (3, "Cheese")], "topping_id BIGINT, topping_name STRING")
    items = delivery.clean_order_items(raw)
    labels = dict((r[0], r[-1]) for r in delivery.item_labels(items, names, toppings).collect())
    assert labels[1] == "Meatlovers - Exclude Cheese, Cheese"
    assert labels[2] is None and labels[3] is None and labels[4] is None
    assert labels[5] == "Meatlovers - Exclude Bacon, Beef"
    every = dict((r[0], r[-1]) for r in delivery.item_labels(items, names, toppings, all_tokens=True).collect())
    assert every[5] is None
    usage = {r[0]: (r[2], r[3]) for r in delivery.topping_usage_counts(items, toppings).collect()}
    assert usage == {1: (1, 0), 2: (1, 0), 3: (3, 0)}


def test_quantiles_within_rank_tolerance(spark, sf001):
    facts = delivery.run_delivery_order_facts(spark, sf001)
    approx = {r[0]: r[1:] for r in delivery.approx_pickup_minutes_quantiles(facts).collect()}
    values = {}
    for runner, minutes in (
        facts.where("delivered AND pickup_minutes IS NOT NULL AND runner_id IS NOT NULL")
        .select("runner_id", "pickup_minutes")
        .collect()
    ):
        values.setdefault(runner, []).append(minutes)
    assert set(approx) == set(values)
    for runner, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, got in zip((0.5, 0.9, 0.99), approx[runner]):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_item_labels_pass_kept_columns_through(small):
    labels = delivery.item_labels(small["items"], small["names"], small["toppings"], keep=("customer_id", "order_time"))
    assert labels.columns == ["order_id", "pizza_id", "exclusions", "extras", "customer_id", "order_time", "item_label"]
    assert sorted(r["customer_id"] for r in labels.collect()) == [10, 10, 10, 20, 20, 20, 30]
