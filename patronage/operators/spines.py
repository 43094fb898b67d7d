"""Counts that list empty buckets.

The facts are aggregated first (partial aggregation happens map-side), and the
small result is then joined to a spine of every bucket.  A spine is built by
Spark from a range or from the data's own bounds, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def integer_spine(spark: SparkSession, name: str, start: int, end: int) -> DataFrame:
    """One row per integer in ``[start, end)``, in column ``name``."""
    return spark.range(start, end).select(F.col("id").alias(name))


def date_spine(bounds: DataFrame, low: str, high: str, name: str) -> DataFrame:
    """One row per day from ``low`` to ``high`` inclusive of the one-row ``bounds``;
    empty when the bounds are NULL.  Its size follows the calendar span, not
    the number of facts."""
    return bounds.where(F.col(low).isNotNull() & F.col(high).isNotNull()).select(
        F.explode(F.sequence(F.col(low), F.col(high))).alias(name)
    )


def dense_counts(
    spine: DataFrame,
    counts: DataFrame,
    on: str | Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Left-join aggregated ``counts`` to ``spine`` and fill missing counts with 0."""
    joined = spine.join(counts, on=on, how="left")
    fills: dict[str, Column] = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in value_cols}
    return joined.withColumns(fills)


def category_counts(
    df: DataFrame,
    column: Column | str,
    values: Sequence,
    names: Sequence[str],
    weight: Column | None = None,
) -> list[Column]:
    """Aggregate expressions counting rows whose ``column`` equals each value,
    zero when none (a pivot into named columns, in one aggregation)."""
    col = F.col(column) if isinstance(column, str) else column
    w = F.lit(1) if weight is None else weight
    return [
        F.coalesce(F.sum(F.when(col == F.lit(v), w).otherwise(F.lit(0))), F.lit(0))
        .cast("bigint")
        .alias(name)
        for v, name in zip(values, names)
    ]
