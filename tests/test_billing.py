"""Payments and recurring revenue, against plain Python versions and hand-made histories."""

from __future__ import annotations

import calendar
import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from oracle import assert_same_rows
from patronage.plans import billing
from patronage.sources.tables import TABLE_SCHEMAS

PRICE = {1: (10, 1), 2: (20, 1), 3: (180, 12)}
VALUE = {1: 10, 2: 20, 3: 15}


def month_end(day: dt.date) -> dt.date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def later(day: dt.date, months: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@pytest.fixture(scope="module")
def histories() -> list[tuple]:
    draw = random.Random(6)
    rows = [
        (draw.randrange(30), draw.randrange(6), dt.date(2020, 1, 1) + dt.timedelta(draw.randrange(730))) for _ in range(120)
    ]
    rows += [(50, 1, dt.date(2020, 1, 31)), (51, 3, dt.date(2020, 2, 29)), (52, 1, dt.date(2021, 3, 5)), (52, 2, dt.date(2021, 3, 5))]
    return [*rows, *rows[:10], (None, 1, dt.date(2023, 1, 1)), (1, None, dt.date(2020, 5, 5)), (1, 1, None)]


@pytest.fixture(scope="module")
def subs(spark, histories):
    return spark.createDataFrame(histories, TABLE_SCHEMAS["subscriptions"])


def known(histories: list[tuple]) -> dict[int, dict[dt.date, set[int]]]:
    starts: dict = defaultdict(lambda: defaultdict(set))
    for customer, plan, day in histories:
        if None not in (customer, plan, day):
            starts[customer][day].add(plan)
    return starts


def test_subscription_payments(subs, histories):
    starts = known(histories)
    through = month_end(max(day for own in starts.values() for day in own))
    want = set()
    for customer, own in starts.items():
        for day, plans in own.items():
            end = min((d for d in own if d > day), default=dt.date.max)
            for plan in plans & PRICE.keys():
                amount, period = PRICE[plan]
                number = 1
                while (date := later(day, period * (number - 1))) <= through and date < end:
                    want.add((customer, plan, date, number, Decimal(amount)))
                    number += 1
    got = [tuple(row) for row in billing.subscription_payments(subs).collect()]
    assert len(got) == len(want) and set(got) == want
    first = [row[2] for row in sorted(got) if row[0] == 50][:3]
    assert first == [dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 3, 31)]


def test_payments_through_an_earlier_day(spark):
    subs = spark.createDataFrame([(1, 1, dt.date(2020, 1, 31)), (2, 1, dt.date(2020, 5, 1))], TABLE_SCHEMAS["subscriptions"])
    got = billing.subscription_payments(subs, through="2020-03-30").collect()
    assert [row.payment_date for row in got] == [dt.date(2020, 1, 31), dt.date(2020, 2, 29)]


def test_recurring_revenue_movements(subs, histories):
    starts = known(histories)
    days = [day for own in starts.values() for day in own]
    month, was, want = month_end(min(days)), dict.fromkeys(starts, 0), []
    while month <= month_end(max(days)):
        now = {}
        for customer, own in starts.items():
            held = max((day for day in own if day <= month), default=None)
            now[customer] = sum(VALUE.get(plan, 0) for plan in own[held]) if held else 0
        pairs = [(was[c], now[c]) for c in starts]
        want.append((
            month,
            sum(was.values()),
            sum(b for a, b in pairs if a == 0),
            sum(b - a for a, b in pairs if 0 < a < b),
            sum(a - b for a, b in pairs if 0 < b < a),
            sum(a for a, b in pairs if b == 0),
            sum(now.values()),
        ))
        month, was = month_end(later(month, 1)), now
    assert sorted(tuple(row) for row in billing.recurring_revenue_movements(subs).collect()) == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_results_as_sql(spark, request, folder, scratch):
    folder = request.getfixturevalue(folder)
    for _ in range(2):  # a rerun replaces the table
        payments = billing.write_subscription_payments(spark, folder, f"{scratch}/payments")
    assert_same_rows(payments, folder, billing.SUBSCRIPTION_PAYMENTS_SQL)
    assert_same_rows(billing.run_recurring_revenue_movements(spark, folder), folder, billing.RECURRING_REVENUE_MOVEMENTS_SQL)


def test_no_subscriptions(subs):
    assert billing.subscription_payments(subs.limit(0)).count() == 0
    assert billing.recurring_revenue_movements(subs.limit(0)).count() == 0
