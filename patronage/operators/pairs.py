"""Items that occur together in baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(baskets: DataFrame, items: str) -> DataFrame:
    """For every two items that share a basket, ``item_a`` < ``item_b``, the number of baskets
    with both, ``together``.

    ``items`` is an array column of distinct items, so a basket gives at most as many pairs as
    the catalogue has, however often the items were bought. Pairs are counted before the shuffle."""
    first = baskets.select(F.col(items).alias("items"), F.explode(items).alias("item_a"))
    later = F.filter("items", lambda item: item > F.col("item_a"))
    pairs = first.select("item_a", F.explode(later).alias("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))
