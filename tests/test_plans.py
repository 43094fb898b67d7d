"""Plan shape checks: no Python UDFs, no cartesian products or nested-loop
joins, and filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from patronage.plans import delivery, loyalty, quality, subscriptions

QUERIES = [
    (module, name[4:])
    for module in (loyalty, delivery, subscriptions, quality)
    for name in dir(module)
    if name.startswith("run_")
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module, name", QUERIES, ids=[n for _, n in QUERIES])
def test_no_udf_or_cartesian_product(spark, sf001, module, name):
    text = plan_text(getattr(module, f"run_{name}")(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    text = plan_text(subscriptions.run_annual_upgrades(spark, sf001))
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for condition in ("EqualTo(plan_id,3)", "GreaterThanOrEqual(start_date,2020-01-01)", "LessThan(start_date,2021-01-01)"):
        assert condition in pushed
    assert "ReadSchema: struct<plan_id:bigint,start_date:date>" in text
    spend = plan_text(loyalty.run_visit_days(spark, sf001))
    assert "ReadSchema: struct<customer_id:string,order_date:date>" in spend
