from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from patronage.plans import loyalty
from tests.fixtures import frame
from tests.oracle import assert_same_rows

WITH_SQL = [
    "customer_spend",
    "visit_days",
    "first_purchase",
    "top_product",
    "favorite_products",
    "first_purchase_as_member",
    "last_purchase_before_joining",
    "pre_membership_totals",
    "points",
    "promo_points",
    "membership_ledger",
    "ranked_membership_ledger",
    "monthly_revenue_by_membership",
    "days_to_membership",
    "top_products_per_month",
    "loyalty_customer_summary",
    "daily_revenue",
    "customer_retention_cohorts",
    "member_spend_uplift",
    "points_liability_by_month",
    "member_churn_signals",
    "product_affinity_by_member",
]


@pytest.fixture(scope="module")
def tables(spark):
    return frame(spark, "purchases"), frame(spark, "menu"), frame(spark, "members")


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


def key(r):
    return tuple(map(str, r))


def as_int(v):
    return None if v is None else int(v) if isinstance(v, decimal.Decimal) and v == int(v) else v


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_at_sf001(spark, sf001, name):
    df = getattr(loyalty, f"run_{name}")(spark, sf001)
    assert_same_rows(df, sf001, getattr(loyalty, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(loyalty, f"run_{name}")(spark, odd)
    assert_same_rows(df, odd, getattr(loyalty, f"{name.upper()}_SQL"))


def test_spend_visits_and_points(tables):
    purchases, menu, members = tables
    assert [(c, as_int(v)) for c, v in loyalty.customer_spend(purchases, menu).collect()] == [
        ("B", 46), ("A", 43), ("C", 11)
    ]
    assert [tuple(r) for r in loyalty.visit_days(purchases).collect()] == [("A", 4), ("B", 3), ("C", 2)]
    assert {(c, as_int(v)) for c, v in loyalty.points(purchases, menu).collect()} == {
        ("A", 590), ("B", 540), ("C", 110)
    }


def test_first_purchases_and_favorites(tables):
    purchases, menu, members = tables
    assert bag(loyalty.first_purchase(purchases, menu)) == sorted(
        [("A", "sushi"), ("A", "noodles"), ("B", "noodles"), ("C", None)], key=lambda r: tuple(map(str, r))
    )
    assert [tuple(r) for r in loyalty.top_product(purchases, menu).collect()] == [("noodles", 6)]
    assert bag(loyalty.favorite_products(purchases, menu)) == sorted(
        [("A", "sushi", 2), ("A", "noodles", 2), ("B", "noodles", 3), ("C", "noodles", 1)],
        key=lambda r: tuple(map(str, r)),
    )


def test_membership_windows(tables):
    purchases, menu, members = tables
    assert bag(loyalty.first_purchase_as_member(purchases, menu, members)) == sorted(
        [("A", "noodles"), ("B", "salad"), ("B", "sushi"), ("D", None)], key=key
    )
    assert bag(loyalty.last_purchase_before_joining(purchases, menu, members)) == sorted(
        [("A", "noodles"), ("B", "noodles"), ("B", "noodles")], key=key
    )
    strict = loyalty.last_purchase_before_joining(purchases, menu, members, include_join_day=False)
    assert bag(strict) == sorted([("A", "sushi"), ("A", "noodles"), ("B", "noodles"), ("B", "noodles")], key=key)
    totals = {(c, i, as_int(a)) for c, i, a in loyalty.pre_membership_totals(purchases, menu, members).collect()}
    assert totals == {("A", 2, 19), ("B", 2, 22)}


def test_promotion_edges(tables):
    purchases, menu, members = tables
    six = {(c, as_int(v)) for c, v in loyalty.promo_points(purchases, menu, members).collect()}
    assert six == {("A", 700), ("B", 220), ("C", 110)}
    seven = dict(
        (c, as_int(v)) for c, v in loyalty.promo_points(purchases, menu, members, promo_days=7).collect()
    )
    assert seven["A"] == 750


def test_ledger_keeps_every_row_and_ranks_with_gaps(tables):
    purchases, menu, members = tables
    ledger = loyalty.ranked_membership_ledger(purchases, menu, members)
    assert ledger.count() == purchases.count()
    rows = bag(ledger.select("customer_id", "order_date", "member", "ranking"))
    b_member = [r[3] for r in rows if r[0] == "B" and r[2] == "Y"]
    assert sorted(b_member) == [1, 1, 3]
    a_member = sorted(r[3] for r in rows if r[0] == "A" and r[2] == "Y")
    assert a_member == [1, 2, 3]
    assert all(r[3] is None for r in rows if r[2] == "N")


def test_approx_daily_visitors_within_tolerance(spark, sf001):
    approx = dict(tuple(r) for r in loyalty.run_approx_daily_visitors(spark, sf001).collect())
    purchases = spark.read.parquet(f"{sf001}/purchases.parquet")
    exact = {
        r[0]: r[1]
        for r in purchases.where("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(F.count_distinct("customer_id"))
        .collect()
    }
    assert set(approx) == set(exact)
    for day, n in exact.items():
        if n >= 100:
            assert abs(approx[day] - n) <= 0.05 * n
        else:
            assert abs(approx[day] - n) <= 5


def test_member_spend_uplift_on_small_tables(tables):
    purchases, menu, members = tables
    got = {r[0]: tuple(r[2:]) for r in loyalty.member_spend_uplift(purchases, menu, members).collect()}
    # A: before 01-10 one day (19); from 01-10 three days (11 + 8 + 5 = 24 -> 8).
    # B: before 01-20 one day (22); after two days (5 + 8 + 11 = 24 -> 12).
    assert got == {"A": (1, 19.0, 3, 8.0, -11.0), "B": (1, 22.0, 2, 12.0, -10.0)}


def test_points_liability_runs_to_date(tables):
    purchases, menu, members = tables
    got = [(r[0].month, int(r[1]), int(r[2])) for r in loyalty.points_liability_by_month(purchases, menu).orderBy("month_start").collect()]
    # January: A 160+110+110+160+50, B 220, C 110 (item 9 unpriced); February: B 50+160+110.
    # The total equals the sum of every customer's points.
    assert got == [(1, 920, 920), (2, 320, 1240)]


def test_member_churn_signals_on_small_tables(tables):
    purchases, menu, members = tables
    got = [tuple(r) for r in loyalty.member_churn_signals(purchases, members).collect()]
    # A visits on 01-02, 01-10, 01-15, 01-16 (gaps 8, 5, 1; median 5) and the latest purchase
    # is 02-02, 17 days after A's last visit; B visits 01-04, 02-01, 02-02 (median gap 14.5), last 02-02.
    assert [(r[0], r[3], r[4]) for r in got] == [("A", 5.0, 17)]


def test_product_affinity_shares(tables):
    purchases, menu, members = tables
    got = {(r[0], r[1], r[2]): (int(r[3]), r[4]) for r in loyalty.product_affinity_by_member(purchases, menu, members).collect()}
    # A before joining: sushi 8, noodles 11; from the join day: noodles 11, sushi 8, salad 5.
    assert got[("A", "before", "sushi")] == (8, 42.11)
    assert got[("A", "before", "noodles")] == (11, 57.89)
    assert got[("A", "after", "salad")] == (5, 20.83)
    assert ("C", "before", "noodles") not in got
