"""Customer scores and merged ids, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from oracle import assert_same_rows
from patronage.operators import counts_below
from patronage.plans import customer_value
from patronage.sources.tables import TABLE_SCHEMAS

DAY = dt.date(2021, 1, 1)
PRICES = {1: Decimal("2.50"), 2: Decimal("10.00"), 3: None}


def test_counts_below_are_exact_for_any_ranges(spark):
    draw = random.Random(3)
    values = [None, *(draw.randrange(50) ** 2 for _ in range(500))]
    table = spark.createDataFrame([(v,) for v in values], "v BIGINT")
    want = {v: sum(w < v for w in values if w is not None) for v in values if v is not None}
    for ranges in (1, 7, 200):
        assert {row.v: row.below for row in counts_below(table, "v", ranges).collect()} == want


@pytest.fixture(scope="module")
def purchases(spark):
    draw = random.Random(8)
    days = [DAY + dt.timedelta(n) for n in range(9)]
    rows = [(f"C{draw.randrange(40) ** 2 // 40}", draw.choice(days), draw.choice([1, 2, 3, 9])) for _ in range(300)]
    rows += [(None, DAY, 1), ("undated", None, 1), ("free", DAY, 3), *rows[:5]]
    return rows, spark.createDataFrame(rows, TABLE_SCHEMAS["purchases"])


@pytest.fixture(scope="module")
def menu(spark):
    return spark.createDataFrame([(i, "dish", price) for i, price in PRICES.items()], TABLE_SCHEMAS["menu"])


def test_customer_value_scores(purchases, menu):
    rows, table = purchases
    days, amounts = defaultdict(set), Counter()
    for customer, day, product in rows:
        if customer and day:
            days[customer].add(day)
            amounts[customer] += PRICES.get(product) or 0
    values = {c: (max(own), len(own), Decimal(amounts[c])) for c, own in days.items()}
    want = {
        (c, *own, *(1 + 5 * sum(v[i] < own[i] for v in values.values()) // len(values) for i in range(3)))
        for c, own in values.items()
    }
    assert {tuple(row) for row in customer_value.customer_value_scores(table, menu).collect()} == want


def test_merge_customer_ids(spark, menu):
    """Ids made up for the test: letters beyond a-z and inner spaces keep ids apart."""
    ids = ["c1", "C1 ", "\tC1\n", "C2", "c2", "é1", "É1", "c 3", "C3", " c4", "", " ", "C5"]
    table = spark.createDataFrame([(i, DAY, 1 + n % 4) for n, i in enumerate([*ids, "c1", None])], TABLE_SCHEMAS["purchases"])
    members = spark.createDataFrame([("c5", DAY), ("C1", None), ("C2", DAY), (" c4", DAY)], TABLE_SCHEMAS["members"])
    got = {row.customer_id: tuple(row)[1:] for row in customer_value.merge_customer_ids(table, menu, members).collect()}
    money = Decimal
    assert got == {
        "c1": ("C1", False, 2, money("12.50")),
        "C1 ": ("C1", False, 1, money("10.00")),
        "\tC1\n": ("C1", False, 1, money("0.00")),
        "C1": ("C1", True, 0, money("0.00")),
        "C2": ("C2", True, 1, money("0.00")),
        "c2": ("C2", False, 1, money("2.50")),
        "C5": ("C5", False, 1, money("2.50")),
        "c5": ("C5", True, 0, money("0.00")),
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_results_as_sql(spark, request, folder, scratch):
    folder = request.getfixturevalue(folder)
    scores = customer_value.run_customer_value_scores(spark, folder)
    assert_same_rows(scores, folder, customer_value.CUSTOMER_VALUE_SCORES_SQL)
    for _ in range(2):  # a rerun replaces the table
        mapping = customer_value.write_merged_customer_ids(spark, folder, f"{scratch}/ids")
    assert_same_rows(mapping, folder, customer_value.MERGE_CUSTOMER_IDS_SQL)


def test_no_purchases(purchases, menu):
    assert customer_value.customer_value_scores(purchases[1].limit(0), menu).count() == 0
