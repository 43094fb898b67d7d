"""Gapless numbers within groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPLITS = 256


def number_rows(rows: DataFrame, group: str, order: list[str], name: str, splits: int = SPLITS) -> DataFrame:
    """``rows`` with the column ``name``: 0, 1, 2, ... within each value of ``group``.

    A group is split by the hash of ``order`` into parts that are numbered on their own,
    each from where the parts before it end. ``rows`` is read twice and must give the same
    rows both times."""
    split = rows.withColumn("split", F.pmod(F.xxhash64(*order), F.lit(splits)))
    sizes = split.groupBy(group, "split").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy(group).orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "split", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy(group, "split").orderBy(*order))
    return (
        split.join(starts, [group, "split"])
        .withColumn(name, (F.col("first") + place - 1).cast("long"))
        .drop("split", "first")
    )
