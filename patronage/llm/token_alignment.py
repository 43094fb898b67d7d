"""Which tokens of two tokenizers stand for the same bytes, and how often they do.

Both tokenizers cut the same bytes of a text. Where a token of one ends together with a token
of the other, the text is cut into groups; every token of a group's one side is linked with
every token of its other side. A pair of ids is worth the number of documents in which it is
linked anywhere, which tells stable matches from accidental ones.

Whole batches of texts are aligned by Arrow operations: the token lists are flattened with
their parent indices, cumulative sums give the byte at which each token ends, and a hash join
on (document, end) finds the common ends. Pairs are counted per batch by ``group_by``, and
Spark adds up the partial counts.

Every text is tokenised once. Its distinct pairs are written to the shared folder and read
again when their counts are known. The pairs found in most documents, ``FREQUENT`` at most,
are looked up in every task; the others are few per document and are joined.

Defined results for odd input: a text that is null or empty, or that one of the tokenizers
does not give back byte by byte (the piece model may normalise), has no tokens, only zeros and
an empty digest; rows may repeat and ids may be null, every row gives one row.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.byte_bpe import RANKS_FILE, encoder_of, read_ranks
from patronage.llm.tokens import parts
from patronage.workspace import shared_root

PIECES_FILE = "piece_bpe_32k.model"
FREQUENT = 1 << 20

_PAIRS = "row bigint, pairs array<bigint>, times array<bigint>"
_SUMS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""

    def one(piece: int) -> bytes:
        name = pieces.id_to_piece(piece)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(piece) else name.replace("▁", " ").encode()

    return [one(piece) for piece in range(pieces.vocab_size())]


@dataclass
class Tokenizers:
    """A byte-level BPE vocabulary and a piece model."""

    tokens: list[bytes]
    model: bytes

    @classmethod
    def read(cls, folder: str) -> Tokenizers:
        with open(os.path.join(folder, PIECES_FILE), "rb") as model:
            return cls(read_ranks(os.path.join(folder, RANKS_FILE)), model.read())

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)


class Side:
    """One tokenizer's ids with their bytes and printed numbers."""

    def __init__(self, values: list[bytes]) -> None:
        self.values = pa.array(values, pa.binary())
        self.sizes = pc.binary_length(self.values).cast(pa.int64())
        self.names = pa.array(map(str, range(len(values))))

    def joined(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.values.take(ids.values)), b"")

    def ends(self, ids: pa.ListArray, name: str) -> pa.Table:
        """Every token with its document, the byte there at which it ends, and its number."""
        document = pc.list_parent_indices(ids)
        total = pc.cumulative_sum(self.sizes.take(ids.values))
        before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(ids.offsets[:-1])
        end = pc.subtract(total, before.take(document))
        return pa.table({"document": document, "end": end, name: np.arange(len(document))})


def _lists(ids: list) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0), *ids]).astype(np.int32)))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sums of the values between neighbouring offsets."""
    return np.diff(np.append(0, np.cumsum(values))[offsets])


def align(left: pa.ListArray, right: pa.ListArray, a: Side, b: Side) -> tuple[pa.Table, pa.Table]:
    """The groups and the distinct linked pairs of texts that both sides cut completely.

    Groups come in order: ``document``, ``n_a``, ``n_b`` and ``name``. Pairs are ordered by
    document: ``document``, ``pair`` and ``times``, the number of links between the two ids."""
    keys = ["document", "end"]
    common = a.ends(left, "a").join(b.ends(right, "b"), keys, join_type="inner", use_threads=False).sort_by("a")
    groups = {"document": common["document"]}
    sides = []
    for side, ids, name in ((a, left, "a"), (b, right, "b")):
        offsets = np.append(0, common[name].to_numpy() + 1)
        groups[f"n_{name}"] = sizes = np.diff(offsets)
        lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), side.names.take(ids.values))
        groups[f"name_{name}"] = pc.binary_join(lists, ",")
        of_group = pa.table({"group": np.repeat(np.arange(len(sizes)), sizes), name: ids.values})
        sides.append(of_group.group_by(["group", name], use_threads=False).aggregate([([], "count_all")]))
    groups["name"] = pc.binary_join_element_wise(groups.pop("name_a"), groups.pop("name_b"), "|")
    # Ids that repeat in a group are joined once, so a long group without common ends stays small.
    links = sides[0].join(sides[1], "group", join_type="inner", right_suffix="_b", use_threads=False)
    pair = pc.add(pc.multiply(links["a"].cast(pa.int64()), len(b.values)), links["b"].cast(pa.int64()))
    times = pc.multiply(links["count_all"], links["count_all_b"])
    pairs = pa.table({"document": common["document"].take(links["group"]), "pair": pair, "times": times})
    pairs = pairs.group_by(["document", "pair"], use_threads=False).aggregate([("times", "sum")])
    return pa.table(groups), pairs.rename_columns(["document", "pair", "times"]).sort_by([("document", "ascending"), ("pair", "ascending")])


def _aligned(texts: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Per row its numbers of tokens, groups and links, and its distinct pairs."""
    # As large as the vocabularies; plain values, which tasks read without this package.
    shared = texts.sparkSession.sparkContext.broadcast((tokenizers.tokens, tokenizers.model))

    def one_part(texts: pa.Array, encoder, pieces, a: Side, b: Side) -> dict:
        texts = pc.fill_null(texts, "")
        spaced = pc.binary_join_element_wise("", texts, " ")
        left = _lists([encoder.encode_to_numpy(t, disallowed_special=()) for t in spaced.to_pylist()])
        right = _lists(pieces.encode(texts.to_pylist(), num_threads=1))
        whole = spaced.cast(pa.binary())
        usable = pc.and_(pc.equal(a.joined(left), whole), pc.equal(b.joined(right), whole))
        usable = pc.and_(usable, pc.greater(pc.binary_length(texts), 0))
        at = np.flatnonzero(usable.to_numpy(zero_copy_only=False))
        groups, pairs = align(left.filter(usable), right.filter(usable), a, b)
        documents = np.arange(len(at) + 1)
        groups_at = np.searchsorted(groups["document"].to_numpy(), documents)
        pairs_at = np.searchsorted(pairs["document"].to_numpy(), documents)
        n_a, n_b = groups["n_a"].to_numpy(), groups["n_b"].to_numpy()
        columns: dict = {}
        sums = {"n_a": n_a, "n_b": n_b, "n_groups": np.ones(len(n_a), np.int64), "n_links": n_a * n_b}
        for name, values in sums.items():
            columns[name] = np.zeros(len(texts), np.int64)
            columns[name][at] = _sums(values, groups_at)
        names = pa.ListArray.from_arrays(pa.array(groups_at.astype(np.int32)), groups["name"].combine_chunks())
        digests = np.full(len(texts), "", object)
        digests[at] = [hashlib.sha256(name.encode()).hexdigest() for name in pc.binary_join(names, ";").to_pylist()]
        columns["groups_sha256"] = digests
        sizes = np.zeros(len(texts) + 1, np.int32)
        sizes[at + 1] = np.diff(pairs_at)
        offsets = pa.array(np.cumsum(sizes, dtype=np.int32))
        for name, column in (("pairs", "pair"), ("times", "times")):
            columns[name] = pa.ListArray.from_arrays(offsets, pairs[column].combine_chunks().cast(pa.int64()))
        return columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Tokenizers(*shared.value)
        encoder, a, b = encoder_of(own.tokens), Side(own.tokens), Side(piece_bytes(own.pieces))
        for batch in batches:
            for part in parts(batch, batch["text"]):
                columns = {"row": part["row"], "id": part["id"]} | one_part(part["text"], encoder, own.pieces, a, b)
                yield pa.RecordBatch.from_pydict(columns)

    id_type = texts.schema["id"].dataType.simpleString()
    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    return numbered.mapInArrow(run, f"row bigint, id {id_type}, {_SUMS}, pairs array<bigint>, times array<bigint>")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """For every pair the number of ``documents`` that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({"pair": pc.list_flatten(batch["pairs"])})
            counted = pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from counted.rename_columns(["pair", "documents"]).to_batches()

    counted = aligned.select("pairs").mapInArrow(run, "pair bigint, documents bigint")
    return counted.groupBy("pair").agg(F.sum("documents").alias("documents"))


def _most_frequent(counts: DataFrame) -> DataFrame:
    """The pairs with the highest counts, ``FREQUENT`` at most: all above some power of two."""
    level = F.floor(F.log2("documents"))
    sizes = counts.groupBy(level.alias("level")).agg(F.count("*").alias("n")).collect()  # 63 rows at most
    lowest, room = 64, FREQUENT
    for row in sorted(sizes, reverse=True):
        room -= row["n"]
        if room < 0:
            break
        lowest = row["level"]
    return counts.filter(level >= lowest)


def align_tokens(
    docs: DataFrame, tokenizers: Tokenizers, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``id``, the numbers of tokens, groups and links, a digest of
    the groups, ``n_best``: links whose pair is the most frequent one of its left id, and
    ``count_sum``: the frequencies of all links."""
    spark = docs.sparkSession
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    folder = f"{shared_root(spark)}/patronage/token_alignment/{uuid.uuid4().hex}"
    _aligned(texts, tokenizers).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    counts = count_pairs(aligned).checkpoint()

    width = tokenizers.pieces.vocab_size()
    highest = np.zeros(len(tokenizers.tokens), np.int64)
    left = F.expr(f"pair div {width}").alias("left")
    for token, most in counts.groupBy(left).agg(F.max("documents")).collect():  # as large as the vocabulary
        highest[token] = most
    frequent = _most_frequent(counts).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast((frequent["pair"].to_numpy(), frequent["documents"].to_numpy(), highest))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, highest = shared.value
        known, documents = np.append(known, -1), np.append(documents, 0)
        for batch in batches:
            offsets = pc.list_value_length(batch["pairs"]).to_numpy()
            offsets = np.append(0, np.cumsum(offsets))
            pair, times = (pc.list_flatten(batch[name]).to_numpy() for name in ("pairs", "times"))
            at = np.searchsorted(known[:-1], pair)
            found = known[at] == pair
            count = np.where(found, documents[at], 0)
            best = found & (count == highest[pair // width])
            rare = pa.array(np.append(0, np.cumsum(_sums(~found, offsets))).astype(np.int32))
            columns = {
                "row": batch["row"],
                "n_best": _sums(times * best, offsets),
                "count_sum": _sums(times * count, offsets),
                "pairs": pa.ListArray.from_arrays(rare, pa.array(pair[~found])),
                "times": pa.ListArray.from_arrays(rare, pa.array(times[~found])),
            }
            yield pa.RecordBatch.from_pydict(columns | {name: batch[name] for name in kept})

    kept = [name for name in aligned.columns if name not in ("row", "pairs", "times")]
    types = ", ".join(f"{name} {aligned.schema[name].dataType.simpleString()}" for name in kept)
    looked_up = aligned.mapInArrow(look_up, f"row bigint, n_best bigint, count_sum bigint, {_PAIRS[12:]}, {types}")
    if frequent.num_rows == counts.count():
        return looked_up.select(*kept, "n_best", "count_sum")

    rare = looked_up.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    rare = rare.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(counts, "pair")
    most = counts.groupBy(left).agg(F.max("documents").alias("most"))
    rare = rare.withColumn("left", left).join(most, "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("documents") == F.col("most"), F.col("times")).otherwise(0)).alias("rare_best"),
        F.sum(F.col("documents") * F.col("times")).alias("rare_sum"),
    )
    total = [F.col(a) + F.coalesce(F.col(b), F.lit(0)) for a, b in (("n_best", "rare_best"), ("count_sum", "rare_sum"))]
    return looked_up.join(rare, "row", "left").select(*kept, total[0].alias("n_best"), total[1].alias("count_sum"))


def run_token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the byte-level tokens of every document with its pieces."""
    tokenizers = Tokenizers.read(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    aligned = align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizers)
    return aligned.withColumnRenamed("id", "doc_id")
