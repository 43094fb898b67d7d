"""Packing tokenised documents into sequences of a fixed length, by best-fit decreasing.

Pieces of equal length can stand in for each other, so the packing is decided on the counts
per length alone: at most as many numbers as a sequence has tokens, however many documents
there are. Lengths are placed from the longest down, each into the open sequence with the
least room that still fits, which a segment tree over the remaining room finds in
logarithmic time. Many pieces of one length enter equally full sequences in one step. The
resulting runs are then handed to the actual pieces by their number within their length.

Defined results for odd input: a null text counts as empty; an empty text is the end mark
alone; rows may repeat and ids may be null, every row is packed.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.byte_bpe import RANKS_FILE, encoder_of, read_ranks
from patronage.llm.numbering import number_rows
from patronage.llm.tokens import parts

SEQUENCE_TOKENS = 2048
END = (0).to_bytes(4, "little")
_KNOWN_WORDS = 1 << 17
_RANK_BITS = 48


class RoomTree:
    """A segment tree over the room left in open sequences, from 0 to ``most`` tokens."""

    def __init__(self, most: int) -> None:
        self.width = 1 << most.bit_length()
        self.open = [0] * (2 * self.width)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(most + 1)]

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` sequences from number ``first`` on have this room left."""
        self.ranges[room].append((first, count))
        self._count(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self.ranges[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = room + self.width
        while node:
            self.open[node] += change
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        node = length + self.width
        while not self.open[node]:
            while node & 1:  # a right child: what follows lies above and to the right
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.width


def plan_runs(counts: dict[int, int], most: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where pieces go, from the number of pieces of each length.

    One row per run: length, number of its first piece within the length, its sequence, and
    the offset there. The pieces after it go to the sequences after it."""
    tree, runs, opened = RoomTree(most), [], 0
    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            room = tree.tightest(length)
            if room is None:
                fresh = max(1, (total - placed) // (most // length))
                tree.add(most, opened, fresh)
                opened += fresh
                room = most
            first, count = tree.take(room)
            taken = min(count, total - placed)
            runs.append((length, placed, first, most - room))
            tree.add(room - length, first, taken)
            if taken < count:
                tree.add(room, first + taken, count - taken)
            placed += taken
    return np.array(runs, np.int64).reshape(-1, 4)


class _Words(dict):
    """The ids of words that follow a space, each encoded when it is first met."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.encoder = encoder_of(tokens)

    def ids(self, text: str) -> bytes:
        ids = self.encoder.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = found = self.ids(" " + word)
        return found

    def text_ids(self, text: str) -> bytes:
        """The ids of a whole text: a space before other text always starts a new token."""
        start, *words = re.split(r" (?=\S)", text)
        return b"".join([self.ids(start), *map(self.__getitem__, words)])


def cut_pieces(
    docs: DataFrame,
    tokens: list[bytes],
    most: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The tokenised documents, each closed by an end mark, as pieces of at most ``most``.

    Longer ones are cut from the back, so that only the first piece may be shorter."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)  # as large as the vocabulary
    text = F.coalesce(docs[text_column].cast("string"), F.lit("")).alias("text")
    texts = docs.select(docs[id_column].alias("id"), text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words(shared.value)
        for batch in batches:
            for part in parts(batch, batch["text"]):
                rows: list[tuple[int, int, int, int, int]] = []
                for row, ids in enumerate(map(known.text_ids, part["text"].to_pylist())):
                    ids += END
                    n = len(ids) // 4
                    starts = [0, *range(n % most or most, n, most)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                        rows.append((row, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
                at, *columns = map(pa.array, zip(*rows, strict=True))
                columns[0] = columns[0].cast(pa.int32())
                names = ["id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([part["id"].take(at), *columns], names)

    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return texts.mapInArrow(run, schema)


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each one goes.

    ``pieces`` is read several times and must give the same rows each time."""
    counts = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most `most` rows
    runs = plan_runs({row["length"]: row["n"] for row in counts}, most)
    shared = pieces.sparkSession.sparkContext.broadcast(runs)

    @F.arrow_udf("bigint")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        lengths, firsts, sequences, offsets = shared.value.T
        order = np.lexsort((firsts, lengths))
        keys = (lengths[order] << _RANK_BITS) + firsts[order]
        length, number = length.to_numpy(), number.to_numpy()
        run = order[np.searchsorted(keys, (length << _RANK_BITS) + number, side="right") - 1]
        return pa.array((sequences[run] + number - firsts[run]) * most + offsets[run])

    numbered = number_rows(pieces, "length", ["id", "piece"], "number")
    placed = numbered.withColumn("place", place("length", "number"))
    return placed.select(
        *pieces.columns,
        F.floor(F.col("place") / most).alias("sequence_id"),
        (F.col("place") % most).alias("offset"),
    )


def run_packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise ``docs`` once, keep the pieces in the checkpoint folder, and pack them."""
    tokens = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    pieces = cut_pieces(docs, tokens)
    return pack(pieces.checkpoint()).withColumnRenamed("id", "doc_id")
