from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from patronage.functions import calendar, numbers
from patronage.operators import (
    decode_lists,
    month_end_holdings,
    transition_counts,
)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ratio_half_up_matches_exact_fractions(spark):
    rng = random.Random(5)
    cases = [(rng.randint(-10**7, 10**7), rng.randint(1, 10**5)) for _ in range(300)]
    cases += [(1, 8), (5, 1000), (-5, 1000), (2, 3), (0, 7), (200, 3)]
    df = spark.createDataFrame(cases, "n BIGINT, d BIGINT")
    for places in (0, 1, 2, 4):
        got = [r[0] for r in df.select(numbers.ratio_half_up("n", "d", places)).collect()]
        for (n, d), value in zip(cases, got):
            exact = Fraction(n, d) * 10**places
            magnitude = (abs(exact) * 2 + 1) // 2
            want = float((magnitude if exact >= 0 else -magnitude) / 10**places)
            assert value == want, (n, d, places, value, want)
    assert rows(spark.range(1).select(numbers.ratio_half_up(F.lit(1), F.lit(0), 2))) == [(None,)]


def test_integer_percentage_discards_the_fraction(spark):
    df = spark.createDataFrame([(300, 7), (1, 3), (5, 0)], "n BIGINT, d BIGINT")
    assert [r[0] for r in df.select(numbers.integer_percentage("n", "d")).collect()] == [4285, 33, None]


def test_sunday_week_numbers_match_strftime(spark):
    start = dt.date(2019, 12, 1)
    days = [start + dt.timedelta(days=i) for i in range(3 * 366)]
    df = spark.createDataFrame([(x,) for x in days], "d DATE")
    got = [r[0] for r in df.select(calendar.sunday_week_number("d")).collect()]
    assert got == [int(x.strftime("%U")) for x in days]


def test_decode_lists_in_order_with_repeats(spark):
    lookup = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id BIGINT, name STRING")
    texts = spark.createDataFrame([("2, 1, 2",), ("1",), ("1, x",), ("3",), ("2, 9, 1",)], "list STRING")
    first_last = dict(rows(decode_lists(texts, "list", lookup, "id", "name")))
    assert first_last == {"2, 1, 2": "b, b", "1": "a", "1, x": None, "3": None, "2, 9, 1": "b, a"}
    every = dict(rows(decode_lists(texts, "list", lookup, "id", "name", all_tokens=True)))
    assert every["2, 1, 2"] == "b, a, b" and every["2, 9, 1"] is None


def _random_history(seed: int, n: int = 250):
    rng = random.Random(seed)
    data = [
        (rng.randint(1, 8), rng.randint(0, 4), dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 700)))
        for _ in range(n)
    ]
    return data + data[: n // 8]


def test_transition_counts_match_brute_force(spark):
    data = _random_history(2)
    df = spark.createDataFrame(data, "k BIGINT, s BIGINT, t DATE")
    pairs = {}
    for k1, s1, t1 in data:
        for k2, s2, t2 in data:
            if k1 == k2 and s1 != s2 and t1 < t2:
                pairs[(s1, s2)] = pairs.get((s1, s2), 0) + 1
    got = transition_counts(df, "k", "t", "s", adjacent=False, states=[0, 1, 2, 3, 4])
    assert {(a, b): n for a, b, n in rows(got)} == pairs
    steps = {}
    for k in {r[0] for r in data}:
        seq = sorted({(t, s) for kk, s, t in data if kk == k})
        for (t1, s1), (t2, s2) in zip(seq, seq[1:]):
            if s1 != s2:
                steps[(s1, s2)] = steps.get((s1, s2), 0) + 1
    assert {(a, b): n for a, b, n in rows(transition_counts(df, "k", "t", "s"))} == steps


def test_month_end_holdings_match_brute_force(spark):
    data = _random_history(4)
    df = spark.createDataFrame(data, "k BIGINT, s BIGINT, t DATE")
    lo, hi = min(r[2] for r in data), max(r[2] for r in data)

    def month_end(d: dt.date) -> dt.date:
        nxt = dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)
        return nxt - dt.timedelta(days=1)

    want = {}
    m = month_end(lo)
    while m <= month_end(hi):
        for k in {r[0] for r in data}:
            dates = [t for kk, _, t in data if kk == k and t <= m]
            if dates:
                last = max(dates)
                for s in {s for kk, s, t in data if kk == k and t == last}:
                    want[(m, s)] = want.get((m, s), 0) + 1
        m = month_end(m + dt.timedelta(days=1))
    got = {(m, s): n for m, s, n in rows(month_end_holdings(df, "k", "t", "s"))}
    assert got == want


@pytest.mark.parametrize("text, tokens", [("3", ["3"]), ("3, 1", ["3", "1"]), ("1, 4, 2", ["1", "2"]), (",3", ["", "3"])])
def test_split_list_first_and_last(spark, text, tokens):
    from patronage.functions import split_list

    df = spark.createDataFrame([(text,)], "l STRING")
    assert df.select(split_list("l")).first()[0] == tokens


def test_spines_dense_counts_and_categories(spark):
    from patronage.operators import category_counts, date_spine, dense_counts, integer_spine

    counts = spark.createDataFrame([(1, 5), (3, 2)], "h BIGINT, n BIGINT")
    filled = dense_counts(integer_spine(spark, "h", 0, 5), counts, "h", ["n"])
    assert sorted(rows(filled)) == [(0, 0), (1, 5), (2, 0), (3, 2), (4, 0)]
    bounds = spark.createDataFrame([(dt.date(2021, 2, 27), dt.date(2021, 3, 2))], "lo DATE, hi DATE")
    days = [r[0] for r in date_spine(bounds, "lo", "hi", "d").collect()]
    assert days == [dt.date(2021, 2, 27), dt.date(2021, 2, 28), dt.date(2021, 3, 1), dt.date(2021, 3, 2)]
    empty = spark.createDataFrame([(None, None)], "lo DATE, hi DATE")
    assert date_spine(empty, "lo", "hi", "d").count() == 0
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 2), ("c", None)], "g STRING, v BIGINT")
    got = df.groupBy("g").agg(*category_counts(df, "v", [1, 2, 9], ["one", "two", "nine"]))
    assert sorted(rows(got)) == [("a", 1, 1, 0), ("b", 0, 1, 0), ("c", 0, 0, 0)]


def test_equal_width_histogram_edges(spark):
    from patronage.operators import equal_width_histogram

    df = spark.createDataFrame([(0,), (29,), (30,), (359,), (360,), (1000,), (None,)], "days BIGINT")
    got = rows(equal_width_histogram(df, "days", 30, 12).orderBy("bucket"))
    assert got == [(1, "0-30", 2), (2, "30-60", 1), (12, "330-360", 1), (13, "360-390", 2)]


def test_workspace_requires_a_shared_folder(spark):
    from patronage.workspace import input_digest, job_dir

    assert job_dir(spark, "job", "/data/x/").endswith(f"/patronage/job/{input_digest('/data/x')}")
    assert input_digest("/data/x") != input_digest("/data/y")
