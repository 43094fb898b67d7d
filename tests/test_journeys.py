"""Survival curves, journeys and unusual sales days, by hand and against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from fixtures import d
from oracle import assert_same_rows
from patronage.plans import journeys, sales_watch
from patronage.sources.tables import TABLE_SCHEMAS

DAY = dt.timedelta(1)


def test_plan_survival_curves(spark):
    """Four starts of plan 1: two end after 10 and 30 days, two are watched for 20 and 31 days."""
    starts = [
        (1, 1, "01-01"), (1, 4, "01-11"), (2, 1, "01-01"), (2, 2, "01-31"), (3, 1, "01-12"), (4, 1, "01-01"), (5, 4, "02-01"),
    ]
    rows = [(customer, plan, d(f"2020-{day}")) for customer, plan, day in starts]
    subs = spark.createDataFrame([*rows, rows[0], (9, None, d("2020-05-05"))], TABLE_SCHEMAS["subscriptions"])
    got = sorted(tuple(row) for row in journeys.plan_survival_curves(subs).collect())
    assert got == [(1, 10, 4, 1, pytest.approx(3 / 4)), (1, 30, 2, 1, pytest.approx(3 / 8))]


def test_journey_paths(spark):
    starts = [
        (1, 0, 0), (1, 1, 7), (1, 1, 30), (1, 4, 40), (2, 0, 0), (2, 1, 7), (2, 4, 20), (3, 5, 3), (3, 6, 3), (3, 5, 9), (4, 1, 1),
    ]
    rows = [(customer, plan, d("2020-01-01") + day * DAY) for customer, plan, day in starts]
    subs = spark.createDataFrame([*rows[::-1], *rows[:5], (None, 1, d("2020-01-01"))], TABLE_SCHEMAS["subscriptions"])
    plans = spark.createDataFrame([(0, "trial"), (1, "basic"), (4, "churn"), (6, None)], TABLE_SCHEMAS["plans"])
    assert sorted(tuple(row) for row in journeys.journey_paths(subs, plans).collect()) == [
        ("5 > 6 > 5", 1, 25.0, 6.0), ("basic", 1, 25.0, 0.0), ("trial > basic > churn", 2, 50.0, 30.0),
    ]


def test_unusual_sales_days(spark):
    """Product 3 sells 8 on every day: 9 more are unusual, 8 more or none at all are not."""
    draw = random.Random(2)
    start = d("2021-01-01")
    counts = Counter({(3, start + day * DAY): 8 for day in range(90)})
    counts[3, start + 60 * DAY], counts[3, start + 61 * DAY], counts[3, start + 70 * DAY] = 17, 16, 0
    for day in range(90):
        counts[4, start + day * DAY] = draw.choice([0, 0, 1, 2, 5])
    counts[5, start + 80 * DAY], counts[6, start + 80 * DAY] = 3, 4
    rows = [("A", day, product) for (product, day), n in counts.items() for _ in range(n)]
    purchases = spark.createDataFrame([*rows, (None, None, 3), ("A", start, None)], TABLE_SCHEMAS["purchases"])
    want = set()
    for product in (3, 4, 5, 6):
        for day in (start + n * DAY for n in range(56, 90)):
            usual = sum(counts[product, day - 7 * week * DAY] for week in range(1, 9)) / 8
            if (counts[product, day] - usual) ** 2 > 9 * max(usual, 1):
                want.add((product, day, counts[product, day], usual))
    assert {tuple(row) for row in sales_watch.unusual_sales_days(purchases).collect()} == want
    assert {row[:2] for row in want if row[0] != 4} == {(3, start + 60 * DAY), (6, start + 80 * DAY)}
    assert sales_watch.unusual_sales_days(purchases.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_results_as_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(journeys.run_plan_survival_curves(spark, folder), folder, journeys.PLAN_SURVIVAL_CURVES_SQL)
    assert_same_rows(journeys.run_journey_paths(spark, folder), folder, journeys.JOURNEY_PATHS_SQL)
    assert_same_rows(sales_watch.run_unusual_sales_days(spark, folder), folder, sales_watch.UNUSUAL_SALES_DAYS_SQL)
