"""Products bought together and recommendations, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from oracle import assert_same_rows
from patronage.plans import baskets
from patronage.sources.tables import TABLE_SCHEMAS, read_tables

DAY = dt.date(2021, 1, 1)
MENU = [(1, "Sushi"), (2, "Sushi"), (3, "sushi"), (4, "phở bò"), (5, None), (6, "ramen "), (7, "salad")]


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(2)
    rows = [
        (draw.choice(["A", "a", "B", None]), draw.choice([DAY, DAY + dt.timedelta(1), None]), draw.choice([1, 2, 3, 4, 5, 6, 99, None]))
        for _ in range(60)
    ]
    purchases = spark.createDataFrame(rows + rows[:9], TABLE_SCHEMAS["purchases"])
    return rows, purchases, spark.createDataFrame([(*row, Decimal(1)) for row in MENU], TABLE_SCHEMAS["menu"])


def test_products_bought_together(tables):
    rows, purchases, menu = tables
    visits = defaultdict(set)
    for customer, day, product in rows:
        if customer and day and dict(MENU).get(product):
            visits[customer, day].add(dict(MENU)[product])
    single = Counter(name for names in visits.values() for name in names)
    together = Counter(pair for names in visits.values() for pair in combinations(sorted(names), 2))
    want = [
        (a, b, n, single[a], single[b], pytest.approx(n * len(visits) / (single[a] * single[b])))
        for (a, b), n in sorted(together.items())
    ]
    got = [tuple(row) for row in baskets.products_bought_together(purchases, menu).collect()]
    assert sorted(got) == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_products_bought_together_as_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(baskets.run_products_bought_together(spark, folder), folder, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)


@pytest.mark.parametrize("core", [2000, 3])
def test_recommendations_name_every_candidate_but_nothing_bought(tables, monkeypatch, core):
    monkeypatch.setattr(baskets, "CORE", core)
    rows, purchases, menu = tables
    bought = defaultdict(set)
    for customer, _, product in rows:
        if customer and product in dict(MENU):
            bought[customer].add(product)
    sold = set().union(*bought.values())
    got = defaultdict(dict)
    for customer, rank, product in baskets.product_recommendations(purchases, menu, n=10).collect():
        got[customer][rank] = product
    for customer, own in bought.items():
        assert sorted(got[customer]) == list(range(1, len(sold - own) + 1))
        assert set(got[customer].values()) == sold - own


def test_recommendations_follow_taste(spark):
    """Made-up customers who like even or odd products; one liked product of each is left out."""
    draw = random.Random(1)
    rows, hidden = [], {}
    for i in range(300):
        liked = draw.sample(range(i % 2, 40, 2), 9)
        hidden[f"C{i}"] = liked.pop()
        rows += [(f"C{i}", DAY, product) for product in [*liked, draw.randrange(40)]]
    purchases = spark.createDataFrame(rows, TABLE_SCHEMAS["purchases"])
    menu = spark.createDataFrame([(p, f"dish {p}", Decimal(1)) for p in range(40)], TABLE_SCHEMAS["menu"])
    got = baskets.product_recommendations(purchases, menu).collect()
    assert len(got) == 300 * 5
    assert np.mean([int(row.customer_id[1:]) % 2 == row.product_id % 2 for row in got]) > 0.95
    found = {row.customer_id for row in got if hidden[row.customer_id] == row.product_id}
    assert len(found) > 1.5 * 300 * 5 / 31  # chance finds 5 of the 31 or 32 candidates


def test_recommended_products_have_more_buyers_than_candidates(spark, sf001):
    purchases, menu = read_tables(spark, sf001, "purchases", "menu")
    bought = purchases.join(menu, "product_id").where("customer_id IS NOT NULL").select("customer_id", "product_id").distinct()
    own = defaultdict(set)
    for customer, product in bought.collect():
        own[customer].add(product)
    buyers = Counter(product for products in own.values() for product in products)
    candidates = [sum(buyers.values()) - sum(buyers[p] for p in products) for products in own.values()]
    chance = sum(candidates) / sum(len(buyers) - len(products) for products in own.values())
    got = baskets.product_recommendations(purchases, menu).collect()
    assert np.mean([buyers[row.product_id] for row in got]) > 2 * chance
    assert not any(row.product_id in own[row.customer_id] for row in got)


def test_no_purchases(tables):
    _, purchases, menu = tables
    assert baskets.products_bought_together(purchases.limit(0), menu).count() == 0
    assert baskets.product_recommendations(purchases.limit(0), menu).count() == 0
