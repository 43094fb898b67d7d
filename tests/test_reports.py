"""Reports with values worked out by hand from the small tables in ``fixtures``."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fixtures import d, frame, ts
from patronage.plans import delivery, loyalty, subscriptions


@pytest.fixture(scope="module")
def tables(spark):
    names = ("purchases", "menu", "members", "customer_orders", "runner_orders", "pizza_names", "pizza_toppings", "subscriptions")
    return {name: frame(spark, name) for name in names}


def rows(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=lambda row: tuple((x is None, str(x)) for x in row))


def money(value: str) -> Decimal:
    return Decimal(value)


def test_daily_revenue(tables):
    assert rows(loyalty.daily_revenue(tables["purchases"], tables["menu"])) == [
        (d("2021-01-02"), 2, money("19.00")),
        (d("2021-01-04"), 2, money("22.00")),
        (d("2021-01-07"), 1, None),
        (d("2021-01-10"), 1, money("11.00")),
        (d("2021-01-15"), 1, money("8.00")),
        (d("2021-01-16"), 1, money("5.00")),
        (d("2021-01-31"), 1, money("11.00")),
        (d("2021-02-01"), 2, money("13.00")),
        (d("2021-02-02"), 1, money("11.00")),
    ]


def test_monthly_revenue_by_membership(tables):
    found = loyalty.monthly_revenue_by_membership(tables["purchases"], tables["menu"], tables["members"])
    assert rows(found) == [
        (d("2021-01-01"), "N", 6, money("52.00")),
        (d("2021-01-01"), "Y", 3, money("24.00")),
        (d("2021-02-01"), "Y", 3, money("24.00")),
    ]


def test_days_to_membership(tables):
    assert rows(loyalty.days_to_membership(tables["purchases"], tables["members"])) == [
        ("A", d("2021-01-02"), d("2021-01-10"), 8),
        ("B", d("2021-01-04"), d("2021-01-20"), 16),
    ]


def test_top_products_per_month_keep_ties(tables):
    assert rows(loyalty.top_products_per_month(tables["purchases"], tables["menu"])) == [
        (d("2021-01-01"), "noodles", 5),
        (d("2021-02-01"), "noodles", 1),
        (d("2021-02-01"), "salad", 1),
        (d("2021-02-01"), "sushi", 1),
    ]


def test_customer_retention_cohorts(tables):
    assert rows(loyalty.customer_retention_cohorts(tables["purchases"])) == [
        (d("2021-01-01"), 0, 3, 3, 100.0),
        (d("2021-01-01"), 1, 1, 3, 33.33),
    ]


def test_loyalty_customer_summary(tables):
    found = loyalty.loyalty_customer_summary(tables["purchases"], tables["menu"], tables["members"])
    assert rows(found) == [
        ("A", money("43.00"), 4, money("590.00"), money("700.00"), True, d("2021-01-10")),
        ("B", money("46.00"), 3, money("540.00"), money("220.00"), True, d("2021-01-20")),
        ("C", money("11.00"), 2, money("110.00"), money("110.00"), False, None),
        ("D", None, 0, None, None, True, d("2021-01-05")),
    ]


def test_customer_order_frequency(tables):
    assert rows(delivery.customer_order_frequency(tables["customer_orders"])) == [
        (10, 2, 3, ts("2021-01-04 18:00:50"), ts("2021-01-05 12:00:00")),
        (20, 2, 3, ts("2021-01-05 18:30:00"), ts("2021-01-10 23:55:00")),
        (30, 1, 1, ts("2021-01-10 23:58:00"), ts("2021-01-10 23:58:00")),
    ]


def test_delivery_order_facts(tables):
    items = delivery.clean_order_items(tables["customer_orders"])
    runs = delivery.clean_deliveries(tables["runner_orders"])
    assert rows(delivery.delivery_order_facts(items, runs)) == [
        (1, 1, 10, 1, ts("2021-01-04 18:00:50"), ts("2021-01-04 18:10:10"), 9, money("12.00"), 30, True),
        (2, 1, 10, 2, ts("2021-01-05 12:00:00"), ts("2021-01-05 12:20:00"), 20, money("7.50"), 20, True),
        (3, 2, 20, 2, ts("2021-01-05 18:30:00"), ts("2021-01-05 18:45:00"), 15, money("9.00"), 25, True),
        (4, 2, 20, 1, ts("2021-01-10 23:55:00"), None, None, money("0.00"), 0, False),
        (5, 2, 30, 1, ts("2021-01-10 23:58:00"), ts("2021-01-11 00:08:00"), 10, money("10.00"), 35, True),
    ]


def test_runner_daily_workload(tables):
    assert rows(delivery.runner_daily_workload(delivery.clean_deliveries(tables["runner_orders"]))) == [
        (1, d("2021-01-04"), 1, money("12.00"), 30),
        (1, d("2021-01-05"), 1, money("7.50"), 20),
        (2, d("2021-01-05"), 1, money("9.00"), 25),
        (2, d("2021-01-11"), 1, money("10.00"), 35),
    ]


def test_topping_usage_by_pizza(tables):
    items = delivery.clean_order_items(tables["customer_orders"])
    assert rows(delivery.topping_usage_by_pizza(items, tables["pizza_names"], tables["pizza_toppings"])) == [
        (1, "Meatlovers", 3, "Cheese", 2, 0),
        (2, "Vegetarian", 1, "Bacon", 1, 2),
        (2, "Vegetarian", 2, "Beef", 1, 1),
        (2, "Vegetarian", 3, "Cheese", 0, 1),
        (2, "Vegetarian", 4, "Mushroom", 0, 2),
    ]


def test_topping_catalog(spark):
    listed = [(1, "Bacon"), (2, None), (3, "Jalapeño ")]
    toppings = spark.createDataFrame([(*row, "x") for row in listed], "topping_id BIGINT, topping_name STRING, note STRING")
    found = delivery.topping_catalog(toppings)
    assert found.columns == ["topping_id", "topping_name"]
    assert rows(found) == listed


def test_plan_durations(tables):
    found = subscriptions.plan_durations(tables["subscriptions"].where("customer_id IN (1, 2, 6)"))
    assert rows(found) == [
        (1, 0, d("2020-01-01"), d("2020-01-08"), 7),
        (1, 1, d("2020-01-08"), d("2020-01-31"), 23),
        (1, 3, d("2020-01-31"), None, None),
        (2, 0, d("2020-01-15"), d("2020-01-22"), 7),
        (2, 4, d("2020-01-22"), None, None),
        (6, 0, d("2021-01-03"), None, None),
        (6, 2, d("2021-01-03"), None, None),
    ]


def test_paid_retention_by_cohort(tables):
    """Customer 1 pays from January on, 2 never does, and 8 pays in July and August."""
    found = subscriptions.paid_retention_by_cohort(tables["subscriptions"].where("customer_id IN (1, 2, 8)"))
    ends = ["01-31", "02-29", "03-31", "04-30", "05-31", "06-30", "07-31", "08-31", "09-30"]
    january = [(d("2020-01-01"), d(f"2020-{end}"), 1, 2, 50.0) for end in ends]
    july = [(d("2020-07-01"), d(f"2020-{end}"), 1, 1, 100.0) for end in ends[6:8]]
    assert rows(found) == january + july
