"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel.

A tokenizer first splits a text into pre-tokens by a pattern, then merges bytes within each.
Where a pre-token starts decides everything after it, so a text can't simply be cut. Long
texts are therefore cut into chunks that overlap. Every chunk is pre-tokenised from its own
start; where a boundary of one chunk is also one of the next, the two have fallen into step,
and the text can be cut there. The pieces between such cuts are encoded on their own.
Decoding concatenates the bytes that the ids stand for.

Defined results for odd input: a null text counts as empty and gives no ids; rows may repeat
and ids may be null, every row gives one row; a text whose chunks never fall into step (one
pre-token longer than the overlap) is encoded in one piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from patronage.llm.tokens import parts

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 15
OVERLAP = 1 << 12
#: A chunk's end can change the last boundaries before it, by at most a contraction's length.
UNSURE = 4


def read_ranks(path: str) -> list[bytes]:
    """The bytes of every token, in the order of their ids."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return [token for _, token in ranked]


def encoder_of(tokens: list[bytes], pattern: str = PATTERN) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _boundaries(chunks: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """Adds where pre-tokens start in the parts shared with the chunk before and after.

    Only starts right after a letter or digit count: how white space and marks are split
    depends on what follows them, which a cut there would hide."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        for batch in batches:
            shared: tuple[list, list] = [], []
            for start, text in zip(batch["start"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found = [m.start() for m in split.finditer(text)]
                found = np.array([at for at in found if at == 0 or text[at - 1].isalnum()], np.int64)
                for low, into in zip((0, chunk), shared, strict=True):
                    inside = (found >= low) & (found < low + overlap - UNSURE)
                    into.append(found[inside] + start)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["digest"], batch["start"], *map(pa.array, shared)],
                ["id", "digest", "start", "head", "tail"],
            )

    id_type = chunks.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, digest string, start bigint, head array<bigint>, tail array<bigint>"
    return chunks.select("id", "digest", "start", "text").mapInArrow(run, schema)


def cut_in_step(texts: DataFrame, pattern: str = PATTERN, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Pieces (``id``, ``digest``, ``copies``, ``start``, ``text``) of the distinct texts.

    Concatenated in order they give the text, and pre-tokenising them one by one gives the
    pre-tokens of the whole. ``texts`` holds ``id`` and ``text``."""
    if not UNSURE < overlap <= chunk:
        raise ValueError("the overlap must not be longer than a chunk, nor too short to compare")
    whole = (
        texts.groupBy("id", "text").agg(F.count("*").alias("copies")).withColumn("digest", F.sha2("text", 256))
    )
    starts = F.expr(f"sequence(0L, length(text) - 1L, {chunk}L)")
    chunks = whole.select("id", "digest", "text", F.explode(starts).alias("start"))
    chunks = chunks.withColumn("text", F.expr(f"substring(text, int(start) + 1, {chunk + overlap})"))
    steps = _boundaries(chunks.repartition("id", "digest", "start"), pattern, chunk, overlap)
    ordered = F.array_sort(F.collect_list(F.struct("start", "head", "tail")))
    steps = steps.groupBy("id", "digest").agg(ordered.alias("chunks"))
    common = F.expr(
        "transform(sequence(1, size(chunks)), i -> if(i = 1, 0L,"
        " array_min(array_intersect(chunks[i - 2].tail, chunks[i - 1].head))))"
    )
    cuts = steps.select(
        F.col("id").alias("cut_id"), F.col("digest").alias("cut_digest"), common.alias("cuts")
    ).withColumn("cuts", F.when(F.exists("cuts", F.isnull), F.array(F.lit(0).cast("bigint"))).otherwise(F.col("cuts")))
    same = F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("digest") == F.col("cut_digest"))
    placed = whole.join(cuts, same).select("id", "digest", "copies", "text", "cuts", F.posexplode("cuts"))
    end = F.coalesce(F.get("cuts", F.col("pos") + 1), F.length("text").cast("bigint"))
    piece = F.substring("text", (F.col("col") + 1).cast("int"), (end - F.col("col")).cast("int"))
    return placed.select("id", "digest", "copies", F.col("col").alias("start"), piece.alias("text"))


def encode(
    docs: DataFrame,
    tokens: list[bytes],
    id_column: str = "doc_id",
    text_column: str = "text",
    pattern: str = PATTERN,
    chunk: int = CHUNK,
    overlap: int = OVERLAP,
) -> DataFrame:
    """One row per row of ``docs``: ``id`` and ``ids``, the token ids as little-endian
    unsigned 32-bit integers in a row."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)  # as large as the vocabulary

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value, pattern)
        for batch in batches:
            for part in parts(batch, batch["text"]):
                ids = (encoder.encode_to_numpy(t, disallowed_special=()) for t in part["text"].to_pylist())
                ids = pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())
                yield part.drop_columns("text").append_column("ids", ids)

    @F.arrow_udf("binary")
    def joined(pieces: pa.Array) -> pa.Array:
        return pa.array([b"".join(each) for each in pieces.to_pylist()], pa.binary())

    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    texts = docs.select(docs[id_column].alias("id"), text.alias("text"))
    is_long = F.length("text") > chunk
    id_type = texts.schema["id"].dataType.simpleString()
    short = texts.filter(~is_long).mapInArrow(encoded, f"id {id_type}, ids binary")
    pieces = cut_in_step(texts.filter(is_long), pattern, chunk, overlap)
    pieces = pieces.repartition("id", "digest", "start").mapInArrow(
        encoded, f"id {id_type}, digest string, copies bigint, start bigint, ids binary"
    )
    ordered = F.array_sort(F.collect_list(F.struct("start", "ids")))
    long = (
        pieces.groupBy("id", "digest", "copies")
        .agg(ordered.getField("ids").alias("pieces"))
        .select("id", joined("pieces").alias("ids"), F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
        .drop("col")
    )
    return short.unionByName(long)


def decode(encoded: DataFrame, tokens: list[bytes], ids_column: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for part in parts(batch, batch[ids_column]):
                numbers = (np.frombuffer(each or b"", "<u4").tolist() for each in part[ids_column].to_pylist())
                texts = pa.array([b"".join(map(token, each)) for each in numbers], pa.binary())
                yield part.append_column("decoded", texts)

    return encoded.mapInArrow(decoded, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def run_byte_bpe(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of both say what came out."""
    tokens = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return decode(encode(docs, tokens), tokens).select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
