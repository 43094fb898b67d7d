"""Exact ranks over a whole table, without one window over all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 200


def counts_below(df: DataFrame, value: str, ranges: int = RANGES) -> DataFrame:
    """For each distinct non-NULL ``value``, the number of rows ``below`` it.

    Rows are first counted per value, so equal values cost one row however many there are.
    The values are cut into ranges at approximate quantiles. A running count within each range
    plus the size of the ranges before it is exact wherever the cuts fall, and no task orders
    more than one range. The cuts are computed at once, so ``df`` should be cheap to read again."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    cuts = counts.agg(F.percentile_approx(value, [i / ranges for i in range(1, ranges)])).first()[0] or []
    passed = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(value))
    ranged = counts.withColumn("range", F.size(passed) if cuts else F.lit(0))
    before = (Window.unboundedPreceding, -1)
    # One row per range.
    earlier = F.sum("size").over(Window.orderBy("range").rowsBetween(*before))
    sizes = ranged.groupBy("range").agg(F.sum("n").alias("size")).select("range", earlier.alias("earlier"))
    within = F.sum("n").over(Window.partitionBy("range").orderBy(value).rowsBetween(*before))
    below = F.coalesce("earlier", F.lit(0)) + F.coalesce("within", F.lit(0))
    return ranged.withColumn("within", within).join(sizes, "range").select(value, below.cast("bigint").alias("below"))
