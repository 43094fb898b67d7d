"""Streams fed in several files, late rows last, with restarts between them."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from patronage.plans import delivery, loyalty, subscriptions
from patronage.sources import read_table
from patronage.streaming import jobs, keyed_table
from patronage.streaming.keyed_table import KeyedTable, replace_by_key


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


def split_into_files(df, folder: str, table: str, parts: int = 3) -> list[str]:
    """Stage ``df`` as ``parts`` random pieces, each in its own folder; ``release``
    makes one visible to a stream as a new file."""
    chunks = df.randomSplit([1.0] * parts, seed=17)
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{folder}/staging/{table}-{i:03d}"
        chunk.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def release(spark, staged: str, source: str, table: str, index: int) -> None:
    """Make a staged part visible in the source folder as one new file."""
    spark.read.parquet(staged).coalesce(1).write.mode("overwrite").parquet(f"{source}-tmp-{index}")
    part = glob.glob(f"{source}-tmp-{index}/*.parquet")[0]
    shutil.copy(part, f"{source}/{table}-{index:03d}.parquet")


def test_points_stream_survives_restarts(spark, sf001, scratch):
    purchases = read_table(spark, sf001, "purchases")
    menu = read_table(spark, sf001, "menu")
    source = f"{scratch}/source"
    os.makedirs(source)
    staged = split_into_files(purchases, scratch, "purchases")
    work = f"{scratch}/work"
    for i, part in enumerate(staged):
        release(spark, part, source, "purchases", i)
        result = jobs.customer_points_stream(spark, source, menu, work)
        result = jobs.customer_points_stream(spark, source, menu, work)
    assert rows(result) == rows(loyalty.points(purchases, menu))


def test_daily_revenue_counts_late_rows(spark, sf001, scratch):
    purchases = read_table(spark, sf001, "purchases")
    menu = read_table(spark, sf001, "menu")
    source = f"{scratch}/source"
    os.makedirs(source)
    cutoff = dt.date(2021, 1, 1)
    early = purchases.where(F.col("order_date") > F.lit(cutoff))
    late = purchases.where((F.col("order_date") <= F.lit(cutoff)) | F.col("order_date").isNull())
    for i, part in enumerate((early, late)):
        path = f"{scratch}/staging/p{i}"
        part.coalesce(1).write.mode("overwrite").parquet(path)
        release(spark, path, source, "purchases", i)
        result = jobs.daily_revenue_stream(spark, source, menu, f"{scratch}/work")
    assert rows(result) == rows(loyalty.daily_revenue(purchases, menu))


def test_delivery_streams_equal_batch_queries(spark, sf001, scratch):
    orders = read_table(spark, sf001, "customer_orders")
    runs = read_table(spark, sf001, "runner_orders")
    for table, df in (("customer_orders", orders), ("runner_orders", runs)):
        os.makedirs(f"{scratch}/{table}")
        for i, part in enumerate(split_into_files(df, f"{scratch}/{table}-stage", table, 2)):
            release(spark, part, f"{scratch}/{table}", table, i)
    hours = jobs.order_volume_by_hour_stream(spark, f"{scratch}/customer_orders", f"{scratch}/w1")
    assert [tuple(r) for r in hours.collect()] == [tuple(r) for r in delivery.volume_by_hour(orders).collect()]
    runners = jobs.runner_deliveries_stream(spark, f"{scratch}/runner_orders", f"{scratch}/w2")
    assert rows(runners) == rows(delivery.deliveries_by_runner(delivery.clean_deliveries(runs)))
    cleaned = jobs.clean_order_items_stream(spark, f"{scratch}/customer_orders", f"{scratch}/w3")
    again = jobs.clean_order_items_stream(spark, f"{scratch}/customer_orders", f"{scratch}/w3")
    expected = delivery.clean_order_items(orders)
    assert again.count() == expected.count()
    assert cleaned.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_current_plan_stream_and_upserts(spark, sf001, scratch):
    subs = read_table(spark, sf001, "subscriptions")
    plans = read_table(spark, sf001, "plans")
    os.makedirs(f"{scratch}/subs")
    late_first = [subs.where("start_date >= '2021-01-01'"), subs.where("start_date < '2021-01-01' OR start_date IS NULL")]
    for i, part in enumerate(late_first):
        path = f"{scratch}/staging/s{i}"
        part.coalesce(1).write.mode("overwrite").parquet(path)
        release(spark, path, f"{scratch}/subs", "subscriptions", i)
        state = jobs.current_plan_stream(spark, f"{scratch}/subs", plans, f"{scratch}/w")
    expected = rows(subscriptions.current_plans(subs, plans))
    assert rows(state) == expected

    table = f"{scratch}/upsert"
    pieces = subs.randomSplit([1.0, 1.0, 1.0], seed=5)
    for batch_id, piece in zip((0, 1, 2), reversed(pieces)):
        assert jobs.upsert_current_plans(spark, table, piece, plans, batch_id)
    assert not jobs.upsert_current_plans(spark, table, pieces[0], plans, 1)
    assert rows(jobs.current_plan_table(spark, table)) == expected


def test_keyed_table_applies_each_version_once(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "k BIGINT, v BIGINT", replace_by_key(["k"]))
    first = spark.createDataFrame([(1, 10), (2, 20)], "k BIGINT, v BIGINT")
    second = spark.createDataFrame([(2, 21), (3, 30)], "k BIGINT, v BIGINT")
    assert table.merge(first, 0)
    assert table.merge(second, 1)
    assert not table.merge(second, 1)
    assert not table.merge(first, 0)
    assert rows(table.read()) == [(1, 10), (2, 21), (3, 30)]
    assert table.latest_version() == 1


def test_keyed_table_recovers_from_an_uncommitted_write(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "k BIGINT, v BIGINT", replace_by_key(["k"]))
    assert table.merge(spark.createDataFrame([(1, 10)], "k BIGINT, v BIGINT"), 0)
    # A run that stopped after writing version 1's rows but before marking it committed.
    partial = spark.createDataFrame([(1, 999), (5, 999)], "k BIGINT, v BIGINT")
    partial.write.mode("overwrite").parquet(f"{scratch}/t/data/version=1")
    assert table.latest_version() == 0
    assert rows(table.read()) == [(1, 10)]
    assert table.merge(spark.createDataFrame([(2, 20)], "k BIGINT, v BIGINT"), 1)
    assert rows(table.read()) == [(1, 10), (2, 20)]


def test_keyed_table_folds_its_batches_now_and_then(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_table, "FOLDED", 2)
    table = KeyedTable(spark, f"{scratch}/t", "k BIGINT, v BIGINT", replace_by_key(["k"]))
    want = {}
    for version in range(7):
        batch = {version % 3: version, 10 + version: version}
        want |= batch
        assert table.merge(spark.createDataFrame(list(batch.items()), "k BIGINT, v BIGINT"), version)
        assert rows(table.read()) == sorted(want.items(), key=lambda row: tuple(map(str, row)))
    sizes = [spark.read.parquet(f"{scratch}/t/data/version={version}").count() for version in range(7)]
    assert sizes == [2, 2, 2, 7, 2, 2, 10]
