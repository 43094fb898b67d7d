"""Jobs run the way a scheduler runs them: on tables of part files that grow between runs."""

from __future__ import annotations

import pytest
from patronage.plans import batch, churn_model, delivery, loyalty, subscriptions
from patronage.sources import read_table
from patronage.streaming import jobs
from tests.fixtures import d, frame, ts, write_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


MORE = {
    "purchases": [("A", d("2021-03-01"), 1), ("E", d("2021-01-02"), 2)],
    "customer_orders": [(9, 40, 1, "1", "", ts("2021-01-11 07:00:00"))],
    "runner_orders": [(9, 3, "2021-01-11 07:20:00", "3km", "9", "")],
    "subscriptions": [(9, 0, d("2021-05-01")), (1, 2, d("2019-01-01")), (5, 1, d("2021-01-07"))],
}
STREAMS = {
    "customer_points_stream": (jobs.run_customer_points_stream, "purchases", loyalty.run_points),
    "daily_revenue_stream": (jobs.run_daily_revenue_stream, "purchases", loyalty.run_daily_revenue),
    "order_volume_by_hour_stream": (jobs.run_order_volume_by_hour_stream, "customer_orders", delivery.run_volume_by_hour),
    "runner_deliveries_stream": (jobs.run_runner_deliveries_stream, "runner_orders", delivery.run_deliveries_by_runner),
    "clean_order_items_stream": (jobs.run_clean_order_items_stream, "customer_orders", delivery.load_items),
    "current_plan_stream": (
        jobs.run_current_plan_stream,
        "subscriptions",
        lambda spark, folder: subscriptions.current_plans(
            read_table(spark, folder, "subscriptions"), read_table(spark, folder, "plans")
        ),
    ),
}


def add_rows(spark, folder, name):
    frame(spark, name)
    more = spark.createDataFrame(MORE[name], frame(spark, name).schema)
    more.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_reads_part_files_and_later_ones(spark, scratch, name):
    stream, table, query = STREAMS[name]
    folder = write_tables(spark, scratch)
    assert rows(stream(spark, folder)) == rows(query(spark, folder)) != []
    add_rows(spark, folder, table)
    assert rows(stream(spark, folder)) == rows(query(spark, folder))


def test_upsert_merges_every_load(spark, scratch):
    folder = write_tables(spark, scratch)
    first = rows(jobs.run_current_plan_upsert(spark, folder))
    add_rows(spark, folder, "subscriptions")
    second = rows(jobs.run_current_plan_upsert(spark, folder))
    assert (9, 0, "trial", d("2021-05-01")) in second
    # The early row of customer 1 arrives late and must not replace the later plan.
    assert [r for r in second if r[0] == 1] == [r for r in first if r[0] == 1]
    assert rows(jobs.run_current_plan_upsert(spark, folder)) == second


@pytest.mark.parametrize(
    ("write", "load"),
    [(batch.write_clean_order_items, delivery.load_items), (batch.write_clean_deliveries, delivery.load_runs)],
)
def test_cleaned_tables_are_replaced(spark, scratch, write, load):
    folder = write_tables(spark, f"{scratch}/in")
    want = rows(load(spark, folder))
    write(spark, folder, f"{scratch}/out")
    assert rows(write(spark, folder, f"{scratch}/out")) == want


def test_member_with_two_visits_can_lapse(spark):
    purchases = spark.createDataFrame(
        [("A", d("2021-01-01"), 1), ("A", d("2021-01-03"), 1), ("B", d("2021-02-01"), 1)],
        "customer_id string, order_date date, product_id bigint",
    )
    members = spark.createDataFrame([("A", d("2021-01-01"))], "customer_id string, join_date date")
    assert [tuple(r) for r in loyalty.member_churn_signals(purchases, members).collect()] == [
        ("A", 2, d("2021-01-03"), 2.0, 29)
    ]


def test_plan_codes_do_not_size_the_churn_features(spark):
    subs = spark.createDataFrame(
        [(1, -6, d("2021-01-01")), (1, 4, d("2021-02-01")), (2, 200_000, d("2021-01-01")), (2, 1, d("2021-03-01"))],
        "customer_id bigint, plan_id bigint, start_date date",
    )
    plans = frame(spark, "plans")
    model = churn_model.fit_churn_model(subs, plans)
    assert model.stages[-1].numFeatures < 25
    assert churn_model.score_active_subscribers(model, subs, plans).count() == 1
