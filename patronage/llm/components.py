"""Connected components of links between documents, in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and the smallest id it is connected to, ``component``, for every linked id.

    ``links`` has the columns ``a`` and ``b``. Each round points all larger neighbours of an
    id at its smallest neighbour, then does the same with the smaller ones, until every id
    points straight at the smallest of its component. Rounds are kept in the checkpoint
    folder, so a lost executor does not repeat them."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.filter("a != b").distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = links.distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (
            links.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("link"))
            .select(F.col("link.a").alias("a"), F.col("link.low").alias("b"))
            .filter("a != b")
            .distinct()
            .checkpoint()
        )
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = seen
