"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts can't be divided. Best-fit decreasing packs them: sorted by size, each
group enters the bin with the least room that still fits it, which a balanced tree of the
open bins finds. This happens in two steps, so that no task sees all groups: tasks first pack
their own groups into small cells of a fixed capacity; then the cells, whose number depends
on the number of shards only, are packed into the shards.

A group larger than an even share gets a shard of its own, and the others share the rest.

Defined results for odd input: a null text has no bytes and equals the empty text; rows may
repeat and ids may be null, every row gets a place; with fewer groups than shards, some
shards stay empty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.numbering import number_rows

SHARDS = 40
ROW_BYTES = 16
CELLS_PER_SHARD = 128
_LEAF = 256


class OpenBins:
    """The room left in open bins, as a balanced tree of two levels with small leaves."""

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.highest: list[tuple[int, int]] = []

    def add(self, room: int, bin_: int) -> None:
        at = min(bisect_left(self.highest, (room, bin_)), len(self.leaves) - 1)
        leaf = self.leaves[at]
        insort(leaf, (room, bin_))
        self.highest[at : at + 1] = [leaf[-1]]
        if len(leaf) > _LEAF:
            self.leaves[at : at + 1] = leaf[: _LEAF // 2], leaf[_LEAF // 2 :]
            self.highest[at : at + 1] = leaf[_LEAF // 2 - 1], leaf[-1]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        at = bisect_left(self.highest, (size, -1))
        if at == len(self.highest):
            return None
        leaf = self.leaves[at]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.highest[at] = leaf[-1]
        else:
            del self.highest[at]
            if len(self.leaves) > 1:
                del self.leaves[at]
        return found


def fill_cells(groups: DataFrame, capacity: int) -> DataFrame:
    """``groups`` (``digest``, ``size``) with the ``cell`` each is packed into.

    A cell bears the digest of its first group. Every task packs the groups it holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, names = OpenBins(), []
        for batch in batches:
            cells = []
            for digest, size in zip(batch["digest"].to_pylist(), batch["size"].to_pylist(), strict=True):
                room, cell = bins.take(size) or (capacity, len(names))
                if cell == len(names):
                    names.append(digest)
                if room > size:
                    bins.add(room - size, cell)
                cells.append(names[cell])
            yield pa.RecordBatch.from_arrays([batch["digest"], batch["size"], pa.array(cells)], ["digest", "size", "cell"])

    ordered = groups.select("digest", "size").repartition("digest").sortWithinPartitions(F.desc("size"), "digest")
    return ordered.mapInArrow(run, "digest string, size bigint, cell string")


def assign_shards(cells: list[tuple[int, str]], shards: int) -> dict[str, int]:
    """The shard of each cell, given as (size, name), by best-fit decreasing."""
    cells = sorted(cells, reverse=True)
    left, shard_of = sum(size for size, _ in cells), {}
    while cells and shards > len(shard_of) + 1 and cells[0][0] * (shards - len(shard_of)) > left:
        size, name = cells.pop(0)
        left -= size
        shard_of[name] = len(shard_of)
    first = len(shard_of)
    share, bins, rest = -(-left // (shards - first)), OpenBins(), []
    room = {}
    for shard in range(first, shards):
        room[shard] = share
        bins.add(share, shard)
    for size, name in cells:
        if found := bins.take(size):
            shard_of[name] = found[1]
            room[found[1]] -= size
            bins.add(found[0] - size, found[1])
        else:
            rest.append((size, name))
    for size, name in rest:  # what fits nowhere goes where it exceeds the share the least
        shard_of[name] = max(room, key=room.get)
        room[shard_of[name]] -= size
    return shard_of


def shard_rows(
    docs: DataFrame,
    shards: int = SHARDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    cells_per_shard: int = CELLS_PER_SHARD,
) -> DataFrame:
    """One row per document: ``id``, ``size``, ``text_crc32``, its ``shard`` and ``slot`` there."""
    spark = docs.sparkSession
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    rows = docs.select(
        docs[id_column].alias("id"),
        (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("digest"),
    )
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    packed = fill_cells(groups, -(-total // (shards * cells_per_shard))).checkpoint()
    # All but one cell of a task are at least half full, so this list is bounded.
    cells = packed.groupBy("cell").agg(F.sum("size").alias("size")).collect()
    shard_of = assign_shards([(row["size"], row["cell"]) for row in cells], shards)
    table = spark.createDataFrame(list(shard_of.items()), "cell string, shard int")
    places = packed.join(F.broadcast(table), "cell").select("digest", "shard")
    placed = rows.join(places, "digest").drop("digest")
    return number_rows(placed, "shard", ["id"], "slot")


def run_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shard of 40; the law is that shards have nearly equal bytes."""
    sharded = shard_rows(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return sharded.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
