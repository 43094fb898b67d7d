"""State histories: an entity (key) enters states (e.g. plans) at times (dates).

Every operator starts from ``state_grain``: the rows counted per
(key, state, time).  That aggregation is partial (map-side), and it bounds a
key's rows by its distinct (state, date) pairs, so even a key holding a large
share of the raw rows gives a small window partition.  Pair counts are running
sums over range frames on that grain; no self-join or pair emission is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N = "n"


def state_grain(df: DataFrame, key: str, time: str, state: str, require_state: bool = True) -> DataFrame:
    """Rows with non-NULL key and time (and state, when ``require_state``) counted
    per (key, state, time) into column ``n``."""
    cond = F.col(key).isNotNull() & F.col(time).isNotNull()
    if require_state:
        cond = cond & F.col(state).isNotNull()
    return df.where(cond).groupBy(key, state, time).agg(F.count(F.lit(1)).alias(N))


def pairs_into_period(
    grain: DataFrame, key: str, time: str, state: str, in_period: Column
) -> DataFrame:
    """Per state s: ordered pairs (a, b) of rows of one key with a.state = s,
    b.state != s, b.time >= a.time and ``in_period`` true for b.

    Returns ``state, pairs`` (pairs may be 0)."""
    later = F.sum(F.when(in_period, F.col(N)).otherwise(F.lit(0)))
    frame = (Window.currentRow, Window.unboundedFollowing)
    by_key = Window.partitionBy(key).orderBy(time).rangeBetween(*frame)
    by_key_state = Window.partitionBy(key, state).orderBy(time).rangeBetween(*frame)
    counted = grain.withColumn("__all", later.over(by_key)).withColumn("__same", later.over(by_key_state))
    return counted.groupBy(state).agg(
        F.sum(F.col(N) * (F.col("__all") - F.col("__same"))).cast("bigint").alias("pairs")
    )


def earlier_count(grain: DataFrame, key: str, time: str, condition: Column) -> Column:
    """Window expression: rows of the same key matching ``condition`` with a
    strictly earlier ``time`` (a date)."""
    w = Window.partitionBy(key).orderBy(F.unix_date(F.col(time))).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return F.coalesce(F.sum(F.when(condition, F.col(N)).otherwise(F.lit(0))).over(w), F.lit(0))


def next_distinct_time(key: str, time: str) -> Column:
    """Window expression: the key's earliest ``time`` (a date) strictly after this one."""
    w = Window.partitionBy(key).orderBy(F.unix_date(F.col(time))).rangeBetween(
        1, Window.unboundedFollowing
    )
    return F.min(time).over(w)


def transition_counts(
    df: DataFrame,
    key: str,
    time: str,
    state: str,
    adjacent: bool = True,
    states: Sequence | None = None,
) -> DataFrame:
    """Counts of ordered pairs of different states within a key.

    ``adjacent``: repeated (key, state, time) rows are collapsed, rows are
    ordered by (time, state), and each consecutive pair with different states
    is one transition.  Otherwise every pair (a, b) with a.time < b.time and
    different states counts, repeated rows separately; the possible states
    must then be listed in ``states``.  Returns ``from_state, to_state,
    transitions``.
    """
    grain = state_grain(df, key, time, state)
    if adjacent:
        w = Window.partitionBy(key).orderBy(time, state)
        steps = grain.select(
            F.col(state).alias("from_state"), F.lead(state).over(w).alias("to_state")
        )
        return (
            steps.where(F.col("to_state").isNotNull() & (F.col("from_state") != F.col("to_state")))
            .groupBy("from_state", "to_state")
            .agg(F.count(F.lit(1)).alias("transitions"))
        )
    if not states:
        raise ValueError("non-adjacent transition counts need the list of states")
    counted = grain.withColumns(
        {f"__c{i}": earlier_count(grain, key, time, F.col(state) == F.lit(s)) for i, s in enumerate(states)}
    )
    before = F.array(
        *[F.struct(F.lit(s).alias("from_state"), F.col(f"__c{i}").alias("c")) for i, s in enumerate(states)]
    )
    pairs = counted.select(F.col(state).alias("to_state"), N, F.explode(before).alias("p"))
    return (
        pairs.where((F.col("p.from_state") != F.col("to_state")) & (F.col("p.c") > 0))
        .groupBy(F.col("p.from_state").alias("from_state"), "to_state")
        .agg(F.sum(F.col(N) * F.col("p.c")).cast("bigint").alias("transitions"))
    )


def time_to_event(grain: DataFrame, key: str, time: str, event: Column) -> DataFrame:
    """Grain rows matching ``event`` with ``days``: days from the key's first
    time (over all its rows) to the row's time.  The minimum is taken before
    the filter."""
    first = F.min(time).over(Window.partitionBy(key))
    return grain.withColumn("days", F.datediff(F.col(time), first)).where(event)


def equal_width_histogram(
    df: DataFrame, value: str, width: int, buckets: int, weight: str | None = None, lo: int = 0
) -> DataFrame:
    """Counts per bucket ``b = least(floor((value - lo) / width), buckets) + 1``:
    ``[lo, lo+width)``, ... and everything from ``lo + buckets*width`` up in the
    last.  Labels read like '0-30'.  Returns ``bucket, label, count`` for the
    non-empty buckets; ``weight`` names a column of row counts to sum."""
    b = F.least(F.floor((F.col(value) - F.lit(lo)) / F.lit(width)), F.lit(buckets)) + 1
    w = F.lit(1) if weight is None else F.col(weight)
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(b.cast("bigint").alias("bucket"))
        .agg(F.sum(w).cast("bigint").alias("count"))
    )
    label = F.concat(
        (F.lit(lo) + (F.col("bucket") - 1) * width).cast("string"),
        F.lit("-"),
        (F.lit(lo) + F.col("bucket") * width).cast("string"),
    )
    return counted.select("bucket", label.alias("label"), "count")


def month_end_holdings(df: DataFrame, key: str, time: str, state: str) -> DataFrame:
    """Distinct keys in each state at every month end.

    A key's states at month end m are those on its latest time <= m.  Month
    ends run from that of the earliest time to that of the latest.  Each
    distinct (key, time) opens a holding of its states from its own month end
    until the month end of the key's next time; these +1/-1 steps are summed
    per (state, month end), so the work follows the number of plan changes, not
    keys times months.  Returns ``month_end, state, holders`` with holders > 0.
    """
    grain = state_grain(df, key, time, state).drop(N)
    with_next = grain.withColumn("__next", next_distinct_time(key, time))
    opens = with_next.select(state, F.last_day(time).alias("month_end"), F.lit(1).alias("delta"))
    closes = with_next.where(F.col("__next").isNotNull()).select(
        state, F.last_day("__next").alias("month_end"), F.lit(-1).alias("delta")
    )
    steps = (
        opens.unionByName(closes)
        .groupBy(state, "month_end")
        .agg(F.sum("delta").alias("delta"))
        .where(F.col("delta") != 0)
    )
    by_state = Window.partitionBy(state).orderBy("month_end")
    last_month = grain.agg(F.last_day(F.max(time))).scalar()
    levels = steps.select(
        state,
        "month_end",
        F.sum("delta").over(by_state.rowsBetween(Window.unboundedPreceding, 0)).alias("holders"),
        F.lead("month_end").over(by_state).alias("__until"),
    ).where(F.col("holders") > 0)
    start_month = F.trunc(F.col("month_end"), "month")
    end_month = F.coalesce(
        F.add_months(F.trunc(F.col("__until"), "month"), -1), F.trunc(last_month, "month")
    )
    months = levels.select(
        F.explode(F.sequence(start_month, end_month, F.expr("interval 1 month"))).alias("__month"),
        state,
        F.col("holders").cast("bigint").alias("holders"),
    )
    return months.select(F.last_day("__month").alias("month_end"), state, "holders")
