"""What queries shuffle, and to how many partitions, as told by their plans."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from patronage.operators import dealing
from patronage.plans import delivery, loyalty, subscriptions

ROWS = 100
DAY = dt.date(2021, 1, 1)


@pytest.fixture()
def plan_of(capsys):
    def text(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return text


@pytest.fixture()
def stored(spark, scratch):
    """Written tables, whose size Spark knows."""

    def table(name: str, columns: str, rows: list[tuple]) -> DataFrame:
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    return table


@pytest.fixture()
def sales(stored):
    return (
        stored("purchases", "customer_id string, order_date date, product_id long", [(str(i % 9), DAY, 1) for i in range(ROWS)]),
        stored("menu", "product_id long, product_name string, price decimal(12,2)", [(1, "soup", Decimal(3))]),
        stored("members", "customer_id string, join_date date", [("1", DAY)]),
    )


def dealt_by(plan: str, key: str) -> set[int]:
    """The fixed numbers of partitions to which rows are dealt by ``key``."""
    return {int(n) for n in re.findall(rf"hashpartitioning\({key}#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)}


def shuffled(plan: str) -> set[str]:
    """The columns that cross any shuffle, broadcasts left out."""
    inputs = re.findall(r"\) Exchange\nInput +\[\d+\]: \[(.*)\]", plan)
    return {re.sub(r"#.*", "", column) for columns in inputs for column in columns.split(", ")}


def test_plan_histories_get_partitions_by_their_number(stored, plan_of, monkeypatch):
    monkeypatch.setattr(dealing, "PARTITION_ROWS", 2)
    subs = stored("subs", "customer_id long, plan_id long, start_date date", [(i, 1, DAY) for i in range(ROWS)])
    assert dealt_by(plan_of(subscriptions.paid_retention_by_cohort(subs)), "customer_id") == {ROWS // 2}


def test_customer_summary_gets_partitions_by_its_number(sales, plan_of, monkeypatch):
    monkeypatch.setattr(dealing, "PARTITION_ROWS", 2)
    plan = plan_of(loyalty.loyalty_customer_summary(*sales))
    assert dealt_by(plan, "customer_id") == {ROWS // 2}
    assert "product_id" not in shuffled(plan)


def test_favorites_get_partitions_by_their_number(sales, plan_of, monkeypatch):
    monkeypatch.setattr(dealing, "PARTITION_ROWS", 2)
    assert dealt_by(plan_of(loyalty.favorite_products(*sales[:2])), "customer_id") == {ROWS // 2}


def test_item_reports_shuffle_no_texts_that_they_can_do_without(stored, plan_of):
    items = stored(
        "items",
        "order_id long, customer_id long, pizza_id long, exclusions string, extras string",
        [(i, i, 1, "2", "") for i in range(ROWS)],
    )
    runs = stored("runs", "order_id long, cancellation string", [(1, "")])
    names = stored("names", "pizza_id long, pizza_name string", [(1, "Margherita")])
    toppings = stored("toppings", "topping_id long, topping_name string", [(2, "Cheese")])
    for report in (delivery.customization_counts, delivery.fully_customized_count):
        assert not {"exclusions", "extras"} & shuffled(plan_of(report(items, runs)))
    assert "pizza_name" not in shuffled(plan_of(delivery.item_labels(items, names, toppings)))


def test_first_purchases_and_promotion_points_shuffle_no_more_than_needed(sales, plan_of):
    assert "Window" not in plan_of(loyalty.first_purchase(*sales[:2]))
    assert "product_id" not in shuffled(plan_of(loyalty.promo_points(*sales)))
