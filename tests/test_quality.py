from __future__ import annotations

from patronage.plans import quality
from tests.fixtures import write_tables
from tests.oracle import assert_same_rows


def test_matches_sql_at_sf001(spark, sf001):
    assert_same_rows(quality.run_input_quality_report(spark, sf001), sf001, quality.INPUT_QUALITY_REPORT_SQL)


def test_matches_sql_on_odd_rows(spark, odd):
    assert_same_rows(quality.run_input_quality_report(spark, odd), odd, quality.INPUT_QUALITY_REPORT_SQL)


def test_counts_on_small_tables(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables")
    got = {(t, c): n for t, c, n in quality.run_input_quality_report(spark, tables).collect()}
    assert got[("purchases", "rows")] == 12
    assert got[("purchases", "unknown_product_id")] == 1
    assert got[("purchases", "repeated_rows")] == 1
    assert got[("customer_orders", "repeated_rows")] == 1
    assert got[("customer_orders", "exclusions_missing_spelling")] == 3
    assert got[("customer_orders", "extras_missing_spelling")] == 3
    assert got[("runner_orders", "unreadable_distance")] == 0
    assert got[("runner_orders", "orders_without_items")] == 0
    assert got[("subscriptions", "repeated_rows")] == 0
