"""Rows dealt out to partitions whose number follows the size of the input.

Spark merges small shuffle partitions by their compressed bytes.  Short keys and dates
compress so well that a merged partition can hold many millions of rows, which windows and
joins then sort in one task.  Partitions of a given number are not merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PARTITION_ROWS = 250_000


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` together, in partitions for about ``PARTITION_ROWS`` of its
    ``rows`` each, but at least one per core."""
    partitions = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // PARTITION_ROWS))
    return df.repartition(partitions, *keys)
