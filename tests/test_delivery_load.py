"""Loading the delivery tables: what is set aside, what is written, and what stops the load."""

from __future__ import annotations

import pytest

import fixtures
from oracle import assert_same_rows
from patronage.plans import delivery, delivery_load
from patronage.sources.tables import TABLE_SCHEMAS, SchemaMismatchError


def test_values_set_aside(spark):
    """Raw values made up for the test."""
    deliveries = [
        (1, 1, "2021-01-01 10:00:00", " 12km", "30 minutes", ""),
        (2, 1, "01/02/2021 10:00", "unknown", "about 20", None),
        (2, 1, "01/02/2021 10:00", "unknown", "about 20", None),
        (3, 1, " NULL ", "null", "Null", "x"),
        (4, None, None, None, None, None),
        (None, 1, "", " ", "-5", ""),
    ]
    runs = spark.createDataFrame(deliveries, TABLE_SCHEMAS["runner_orders"])
    got = sorted((r.column_name, r.order_id or 0, r.raw_value) for r in delivery_load.unreadable_measures(runs).collect())
    assert got == [
        ("distance", 0, " "), ("distance", 2, "unknown"), ("distance", 2, "unknown"),
        ("duration", 0, "-5"), ("duration", 2, "about 20"), ("duration", 2, "about 20"),
        ("pickup_time", 0, ""), ("pickup_time", 2, "01/02/2021 10:00"), ("pickup_time", 2, "01/02/2021 10:00"),
    ]
    lists = [(1, "1, 2", " 3 "), (2, "5x", "2,"), (None, "1;2", None), (3, "null", " "), (4, "3, 9, 1", "1"), (4, None, "01")]
    orders = spark.createDataFrame([(o, 1, 1, a, b, None) for o, a, b in [*lists, lists[1]]], TABLE_SCHEMAS["customer_orders"])
    toppings = spark.createDataFrame([(i, None) for i in (1, 2, 3)], TABLE_SCHEMAS["pizza_toppings"])
    got = sorted((r.column_name, r.order_id or 0, r.raw_value) for r in delivery_load.unreadable_lists(orders, toppings).collect())
    assert got == [
        ("exclusions", 0, "1;2"), ("exclusions", 2, "5x"), ("exclusions", 2, "5x"), ("exclusions", 4, "3, 9, 1"),
        ("extras", 2, "2,"), ("extras", 2, "2,"),
    ]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_writes_three_tables_and_replaces_them(spark, request, folder, scratch):
    folder = request.getfixturevalue(folder)
    for _ in range(2):
        aside = delivery_load.delivery_load(spark, folder, scratch)
    assert_same_rows(aside, folder, delivery_load.DELIVERY_LOAD_SQL)
    assert_same_rows(spark.read.parquet(f"{scratch}/order_items"), folder, delivery.CLEAN_ORDER_ITEMS_SQL)
    assert_same_rows(spark.read.parquet(f"{scratch}/deliveries"), folder, delivery.CLEAN_DELIVERIES_SQL)


def test_load_stops_without_a_column(spark, scratch):
    fixtures.write_tables(spark, scratch)
    rows = fixtures.frame(spark, "runner_orders").drop("duration")
    rows.write.mode("overwrite").parquet(f"{scratch}/runner_orders.parquet")
    with pytest.raises(SchemaMismatchError, match="duration"):
        delivery_load.delivery_load(spark, scratch, f"{scratch}/out")
