"""Order accounts, speed trends, open orders and promised times, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from patronage.plans import delivery, delivery_promises
from patronage.plans.delivery import CLEAN_DELIVERIES_SCHEMA

NOON = dt.datetime(2021, 1, 1, 12)


def test_promised_times_are_kept_and_estimates_beat_the_mean(spark, sf001, scratch):
    facts = delivery.delivery_order_facts(delivery.load_items(spark, sf001), delivery.load_runs(spark, sf001))
    got = delivery_promises.delivery_time_promises(facts, f"{scratch}/model")
    orders = delivery_promises.timed_orders(facts)
    last = orders.agg({"order_date": "max"}).first()[0]
    first = last - dt.timedelta(27)
    mean = orders.where(orders.order_date < first).agg({"actual_minutes": "avg"}).first()[0]
    tested = orders.where(orders.order_date >= first)
    rows = tested.join(got, "order_id").collect()
    assert len(rows) == tested.count() == got.count() > 1000
    error = np.mean([abs(r.actual_minutes - r.estimated_minutes) for r in rows])
    assert error < 0.9 * np.mean([abs(r.actual_minutes - mean) for r in rows])
    assert 0.85 < np.mean([r.actual_minutes <= r.promised_minutes for r in rows]) < 0.95
    again = PipelineModel.load(f"{scratch}/model").transform(tested).select(*got.columns)
    assert sorted(again.collect()) == sorted(got.collect())


def test_promises_without_earlier_orders(spark):
    rows = [(1, True, NOON, NOON, Decimal(2), 5, 1), (2, True, NOON, None, Decimal(2), 5, 1)]
    facts = spark.createDataFrame(
        rows, "order_id BIGINT, delivered BOOLEAN, order_time TIMESTAMP_NTZ, pickup_time TIMESTAMP_NTZ, "
        "distance DECIMAL(10,2), duration BIGINT, items BIGINT",
    )
    assert [tuple(row) for row in delivery_promises.delivery_time_promises(facts).collect()] == [(1, None, None)]
    assert delivery_promises.delivery_time_promises(facts.limit(0)).count() == 0
