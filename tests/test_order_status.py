"""The order status stream: any split and order of the files gives the same table."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest

from oracle import assert_same_rows
from patronage.sources.tables import TABLE_SCHEMAS, read_table
from patronage.streaming import order_status
from test_streaming import release, rows, split_into_files

NOON = dt.datetime(2021, 1, 1, 12)


def test_statuses_of_odd_rows(spark):
    later = NOON + dt.timedelta(seconds=1)
    orders = [(1, later), (1, NOON), (1, NOON), (2, None), (3, NOON), (None, NOON)]
    orders = spark.createDataFrame([(o, 1, 1, None, None, t) for o, t in orders], TABLE_SCHEMAS["customer_orders"])
    runs = [(1, 7, None), (2, None, " NULL "), (3, 8, "Customer Cancellation"), (4, 9, "")]
    runs = spark.createDataFrame([(o, r, None, None, None, c) for o, r, c in runs], TABLE_SCHEMAS["runner_orders"])
    assert rows(order_status.order_statuses(orders, runs)) == [
        (1, "delivered", 3, NOON, 7), (2, "delivered", 1, None, None), (3, "cancelled", 1, NOON, 8), (4, "delivered", 0, None, 9),
    ]
    assert rows(order_status.order_statuses(orders, runs.limit(0)))[0] == (1, "waiting", 3, NOON, None)


@pytest.mark.parametrize("deliveries_first", [False, True])
def test_stream_with_restarts(spark, odd, scratch, deliveries_first):
    sides = []
    for table in ("customer_orders", "runner_orders"):
        os.makedirs(f"{scratch}/{table}")
        staged = split_into_files(read_table(spark, odd, table), f"{scratch}/stage-{table}", table, 2)
        sides.append([(table, i, path) for i, path in enumerate(staged)])
    steps = [*sides[1], *sides[0]] if deliveries_first else itertools.chain(*zip(*sides, strict=True))
    for table, i, path in steps:
        release(spark, path, f"{scratch}/{table}", table, i)
        found = order_status.order_status_stream(
            spark, f"{scratch}/customer_orders", f"{scratch}/runner_orders", f"{scratch}/work"
        )
    assert_same_rows(found, odd, order_status.ORDER_STATUS_SQL)


def test_run_on_a_folder_of_tables(spark, sf001):
    for _ in range(2):  # the second run finds no new files
        found = order_status.run_order_status_stream(spark, sf001)
    assert_same_rows(found, sf001, order_status.ORDER_STATUS_SQL)
