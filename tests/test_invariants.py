"""Laws the results keep whatever the input layout: repartitioned inputs give
the same bags, row-preserving queries keep the row count, and zero-filled
reports list every bucket and add up to the rows they count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patronage.plans import delivery, loyalty, subscriptions
from patronage.sources import read_table


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def tables(spark, sf001):
    names = ("purchases", "menu", "members", "customer_orders", "runner_orders", "pizza_names",
             "pizza_toppings", "subscriptions", "plans")
    return {n: read_table(spark, sf001, n) for n in names}


def shuffled(df, n=7):
    return df.repartition(n)


@pytest.mark.parametrize(
    "build",
    [
        lambda t: loyalty.ranked_membership_ledger(t["purchases"], t["menu"], t["members"]),
        lambda t: loyalty.first_purchase_as_member(t["purchases"], t["menu"], t["members"]),
        lambda t: loyalty.favorite_products(t["purchases"], t["menu"]),
        lambda t: delivery.item_labels(delivery.clean_order_items(t["customer_orders"]), t["pizza_names"], t["pizza_toppings"]),
        lambda t: delivery.avg_pickup_minutes(delivery.clean_order_items(t["customer_orders"]), delivery.clean_deliveries(t["runner_orders"])),
        lambda t: subscriptions.plan_events_after(t["subscriptions"]),
        lambda t: subscriptions.monthly_plan_counts(t["subscriptions"]),
    ],
    ids=["ranked_ledger", "first_as_member", "favorites", "item_labels", "pickup", "plan_events", "month_ends"],
)
def test_results_survive_repartitioning(tables, build):
    moved = {name: shuffled(df) for name, df in tables.items()}
    assert bag(build(tables)) == bag(build(moved))


def test_row_preserving_queries_keep_the_count(tables):
    purchases, menu, members = tables["purchases"], tables["menu"], tables["members"]
    assert loyalty.membership_ledger(purchases, menu, members).count() == purchases.count()
    items = delivery.clean_order_items(tables["customer_orders"])
    labels = delivery.item_labels(items, tables["pizza_names"], tables["pizza_toppings"], all_tokens=True)
    assert labels.count() == tables["customer_orders"].count()


def test_zero_filled_reports_add_up(tables):
    raw = tables["customer_orders"]
    counted = raw.where(F.col("order_id").isNotNull() & F.col("order_time").isNotNull()).count()
    hours = delivery.volume_by_hour(raw).collect()
    days = delivery.volume_by_weekday(raw).collect()
    assert len(hours) == 24 and sum(r[1] for r in hours) == counted
    assert len(days) == 7 and sum(r[1] for r in days) == counted
    per_day = delivery.daily_order_volume(raw).collect()
    assert sum(r[2] for r in per_day) == raw.where(F.col("order_time").isNotNull()).count()
