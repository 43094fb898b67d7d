"""The demand forecast on a held-out week, against simpler guesses."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patronage.plans import demand_forecast
from patronage.sources.tables import TABLE_SCHEMAS, read_table


def held_out_errors(orders, days: int = 7) -> tuple[float, float, float]:
    """Mean absolute errors over the last days: of the forecast, of the week before, of the mean."""
    hours = demand_forecast.hourly_orders(orders).checkpoint()
    last = hours.agg(F.max("order_date")).first()[0] - dt.timedelta(days)
    model = demand_forecast.fit_demand(hours, F.lit(last))
    start = hours.sparkSession.createDataFrame([(last,)], "day DATE")
    forecast = {(r.order_date, r.order_hour): r.expected_pizzas for r in demand_forecast.forecast_after(model, start).collect()}
    actual = {(r.order_date, r.order_hour): r.pizzas for r in hours.collect()}
    past = [pizzas for (day, _), pizzas in actual.items() if day <= last]
    week = dt.timedelta(7)
    errors = [
        (abs(expected - actual[day, hour]), abs(actual[day - week, hour] - actual[day, hour]), abs(sum(past) / len(past) - actual[day, hour]))
        for (day, hour), expected in forecast.items()
    ]
    assert len(errors) == 24 * days
    return tuple(sum(column) / len(errors) for column in zip(*errors, strict=True))


def test_forecast_beats_the_week_before_and_the_mean(spark, sf001):
    model, week_before, mean = held_out_errors(read_table(spark, sf001, "customer_orders"))
    assert model < 0.85 * week_before
    assert model < 0.5 * mean


def test_forecast_learns_weekdays_and_growth(spark):
    """Made-up orders: twice as many at weekends, only at 12 and 18, and 2% more every week."""
    rows = []
    for day in range(140):
        date = dt.datetime(2021, 1, 4) + dt.timedelta(day)
        for hour in (12, 18):
            n = round((40 if date.weekday() > 4 else 20) * 1.02 ** (day / 7))
            rows += [(1, 1, 1, None, None, date + dt.timedelta(hours=hour))] * n
    orders = spark.createDataFrame(rows, TABLE_SCHEMAS["customer_orders"])
    got = demand_forecast.hourly_demand_forecast(orders).collect()
    assert len(got) == 24 * 7
    for row in got:
        weekend = row.order_date.weekday() > 4
        want = (40 if weekend else 20) * 1.02**20 if row.order_hour in (12, 18) else 0
        assert row.expected_pizzas == pytest.approx(want, rel=0.1, abs=1)


def test_no_orders(spark):
    orders = spark.createDataFrame([(1, 1, 1, None, None, None)], TABLE_SCHEMAS["customer_orders"])
    assert demand_forecast.hourly_demand_forecast(orders).count() == 0
