from __future__ import annotations

import datetime as dt
import random

import pytest

from patronage.plans import subscriptions as subs_plans
from tests.fixtures import frame
from tests.oracle import assert_same_rows

WITH_SQL = [
    "customer_journeys",
    "customer_count",
    "trials_by_month",
    "trials_by_month_start",
    "plan_events_after",
    "plan_transition_matrix",
    "downgrades",
    "churn_rate",
    "churn_after_trial",
    "churn_after_trial_adjacent",
    "post_trial_plan_mix",
    "plan_mix_as_of",
    "plan_snapshot_as_of",
    "monthly_plan_counts",
    "plan_durations",
    "annual_upgrades",
    "avg_days_to_annual",
    "days_to_annual_histogram",
    "current_plans",    "paid_retention_by_cohort",
]


@pytest.fixture(scope="module")
def subs(spark):
    return frame(spark, "subscriptions")


@pytest.fixture(scope="module")
def plans(spark):
    return frame(spark, "plans")


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_at_sf001(spark, sf001, name):
    df = getattr(subs_plans, f"run_{name}")(spark, sf001)
    assert_same_rows(df, sf001, getattr(subs_plans, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(subs_plans, f"run_{name}")(spark, odd)
    assert_same_rows(df, odd, getattr(subs_plans, f"{name.upper()}_SQL"))


def test_journeys_are_sorted(spark, sf001):
    got = [(r[0], r[2]) for r in subs_plans.run_customer_journeys(spark, sf001).collect()]
    keyed = [(c is None, c or 0, d is None, d or 0) for c, d in got]
    assert keyed == sorted(keyed)


def test_counts_and_churn(subs, plans):
    assert rows(subs_plans.customer_count(subs)) == [(8,)]
    assert rows(subs_plans.churn_rate(subs, plans)) == [(37.5, 37.5, 3)]
    assert rows(subs_plans.churn_after_trial(subs)) == [(42,)]
    assert rows(subs_plans.churn_after_trial(subs, adjacent=True)) == [(13,)]
    assert rows(subs_plans.churn_after_trial_adjacent(subs)) == [(1, 8, 12.5)]


def test_trials_by_month(subs):
    assert rows(subs_plans.trials_by_month(subs)) == [
        ("January  ", 3), ("March    ", 2), ("May      ", 1), ("July     ", 1), ("December ", 1)
    ]
    starts = dict(rows(subs_plans.trials_by_month(subs, by_month_start=True)))
    assert sorted(starts.values()) == [1, 1, 1, 1, 2, 2]
    assert starts[dt.date(2020, 1, 1)] == 2 and starts[dt.date(2021, 1, 1)] == 1


def test_plan_events_and_downgrades(subs):
    expected = [
        (0, "Changed Plan", 3), (0, "Started New Plan", 1), (1, "Changed Plan", 1),
        (2, "Changed Plan", 3), (2, "Started New Plan", 1), (3, "Started New Plan", 1),
        (4, "Started New Plan", 1),
    ]
    assert rows(subs_plans.plan_events_after(subs)) == expected
    adjacent = [r for r in rows(subs_plans.plan_events_after(subs, adjacent=True)) if r[1] == "Changed Plan"]
    assert all(n == 1 for _, _, n in adjacent)
    assert rows(subs_plans.downgrades(subs)) == [(2,)]
    assert rows(subs_plans.downgrades(subs, adjacent=True)) == [(1,)]


def test_mixes(subs):
    assert rows(subs_plans.post_trial_plan_mix(subs)) == [(2, 4, 0, 1, 25.0, 50.0, 0.0, 12.5)]
    assert rows(subs_plans.plan_mix_as_of(subs)) == [(1, 2, 1, 1, 2, 14.29, 28.57, 14.29, 14.29, 28.57)]


def test_annual_plans(subs):
    assert rows(subs_plans.annual_upgrades(subs)) == [(2,)]
    assert rows(subs_plans.avg_days_to_annual(subs)) == [(153.0,)]
    assert rows(subs_plans.days_to_annual_histogram(subs)) == [("0-30", 1), ("30-60", 1), ("360-390", 1)]


def test_current_plan_merge_is_order_free_and_idempotent(spark, subs, plans):
    whole = subs_plans.current_plans(subs, plans)
    first, second = subs.randomSplit([0.5, 0.5], seed=3)
    a = subs_plans.current_plans(first, plans)
    b = subs_plans.current_plans(second, plans)
    one = subs_plans.merge_current_plans(a, b)
    other = subs_plans.merge_current_plans(b, a)
    twice = subs_plans.merge_current_plans(one, b)
    for df in (one, other, twice):
        assert sorted(rows(df)) == sorted(rows(whole))


def test_brute_force_pairs_on_random_histories(spark):
    rng = random.Random(11)
    data = [
        (rng.randint(1, 6), rng.randint(0, 4), dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 800)))
        for _ in range(300)
    ]
    data += data[:40]
    df = spark.createDataFrame(data, "customer_id BIGINT, plan_id BIGINT, start_date DATE")
    for year in (2020, 2021):
        want = {}
        for c1, p1, d1 in data:
            for c2, p2, d2 in data:
                if c1 == c2 and p2 != p1 and d2 >= d1 and d2.year > year:
                    want[p1] = want.get(p1, 0) + 1
        got = {p: n for p, s, n in rows(subs_plans.plan_events_after(df, year=year)) if s == "Changed Plan"}
        assert got == want
        down = sum(
            1 for c1, p1, d1 in data for c2, p2, d2 in data
            if c1 == c2 and p1 == 2 and p2 == 1 and d1 < d2 and d2.year == year
        )
        assert rows(subs_plans.downgrades(df, year=year)) == [(down,)]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_customer_count_within_two_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    approx = subs_plans.run_approx_customer_count(spark, tables).first()[0]
    exact = subs_plans.run_customer_count(spark, tables).first()[0]
    assert abs(approx - exact) <= 0.02 * exact
