"""Near duplicates: documents whose sets of word n-grams have a high Jaccard similarity.

All n-grams have one global order. Two similar sets agree on most of the first n-grams in that
order, so they share short paths of it. These paths are the nodes of a prefix tree, and serve as
join keys: the rows of a node are the sets that run through it. Sets that meet in a node are
compared only if the n-grams before and after it could still make up the overlap that the
threshold needs. What is left is counted exactly on the complete sets.

Small sets are ordered from their rarest n-gram on, and enter the tree with as many single
n-grams as two similar sets can't both miss. Larger ones are ordered by hash and enter with
paths of ``DEPTH`` n-grams among their first ``FIRST``; at the threshold, two of them miss
each other with a chance of about one in a million. Where even that is too much, ``exact``
treats every set as a small one: nothing is missed, for more rows to shuffle.

A large family of near copies fills a node with many sets. Each set first meets its next
``PARTNERS`` sets there, which joins most of the family. Then the nodes that still hold
several components compare all sets of different components, in blocks. A bitmap of each set
tells how far two sets differ at least, so hardly any pair but the links leaves a block. That
second step takes time with the square of such a node, but no link is lost.

Defined results for odd input: a text without words, or null, has no n-grams and is linked
with nothing; one with fewer than ``N`` words has its whole sequence as one n-gram; equal
sets are compared once; rows may repeat; a document without an id joins the component of equal texts
that have one, links no others, and is else in none (null).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.components import connected_components
from patronage.llm.tokens import mix, parts, words

N = 5
PERCENT = 80
DEPTH = 4
FIRST = 64
SMALL = 100
PARTNERS = 7
BLOCK = 1000
BITMAP_WORDS = 8
MARKS = 1 << 24
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def ngram_sets(texts: pa.Array, n: int = N) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text as sorted 64-bit hashes."""
    found = words(texts)
    count = max(0, len(found.hashes) - n + 1)
    grams = np.zeros(count, np.uint64)
    for at in range(n):
        grams = grams * _FACTOR + found.hashes[at : at + count]
    grams = mix(grams)
    ends = np.searchsorted(found.text, np.arange(found.n_texts + 1))
    for low, high in zip(ends[:-1], ends[1:], strict=True):
        if high - low >= n:
            yield np.unique(grams[low : high - n + 1])
        elif high > low:
            whole = hashlib.blake2b(found.hashes[low:high].tobytes(), digest_size=8).digest()
            yield np.frombuffer(whole, np.uint64)
        else:
            yield np.empty(0, np.uint64)


def _bitmap(grams: np.ndarray) -> np.ndarray:
    """One bit per group of hashes: whether the set has an odd number of them."""
    bits = 64 * BITMAP_WORDS
    odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(texts: DataFrame, exact: bool) -> DataFrame:
    """Per document the size of its set, a digest and a bitmap of it, and its first n-grams by
    hash; all of them if the set is small or the search is to be ``exact``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, batch["text"]):
                sets = list(ngram_sets(part["text"]))
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                first = [(s if exact or len(s) <= SMALL else s[:FIRST]).view(np.int64) for s in sets]
                columns = [
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array([_bitmap(s) for s in sets], pa.list_(pa.int64())),
                    pa.array(first, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays([part["id"], *columns], ["id", "size", "digest", "bitmap", "first"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, size bigint, digest binary, bitmap array<bigint>, first array<bigint>")


def _small_nodes(sets: DataFrame) -> DataFrame:
    """The nodes of small sets: single n-grams, the rarest of each set."""
    grams = sets.select("id", "size", F.explode("first").alias("node"))
    ordered = (
        grams.join(grams.groupBy("node").agg(F.count("*").alias("n")), "node")
        .groupBy("id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("n", "node"))).alias("grams"))
    )
    needed = F.ceil(F.col("size") * PERCENT / 100)
    entered = F.slice("grams", F.lit(1), (F.col("size") - needed + 1).cast("int"))
    return ordered.select("id", "size", F.posexplode(entered).alias("start", "gram")).select(
        F.col("gram.node").alias("node"), "id", "size", F.col("start").cast("bigint").alias("start")
    )


def _large_nodes(sets: DataFrame) -> DataFrame:
    """The nodes of larger sets: paths of ``DEPTH`` n-grams that follow each other by hash."""
    sets = sets.filter(F.col("size") * 100 > SMALL * PERCENT)
    starts = F.sequence(F.lit(0), F.least(F.size("first"), F.lit(FIRST)) - DEPTH)
    path = F.transform(starts, lambda at: F.xxhash64(F.slice("first", at + 1, DEPTH)))
    return sets.select("id", "size", F.posexplode(path).alias("start", "node")).select(
        "node", "id", "size", F.col("start").cast("bigint").alias("start")
    )


def _could_overlap(a: str, b: str) -> Column:
    """Whether the n-grams before and after a shared node can make up the overlap needed."""
    before = F.least(f"{a}start", f"{b}start")
    after = F.least(F.col(f"{a}size") - F.col(f"{a}start"), F.col(f"{b}size") - F.col(f"{b}start"))
    return (100 + PERCENT) * (before + after) >= PERCENT * (F.col(f"{a}size") + F.col(f"{b}size"))


def _could_be_close(a: str, b: str) -> Column:
    """Whether the bitmaps allow the similarity: two sets differ in at least as many n-grams as
    their bitmaps do in bits."""
    words = [F.col(f"{a}bitmap")[at].bitwiseXOR(F.col(f"{b}bitmap")[at]) for at in range(BITMAP_WORDS)]
    different = reduce(add, map(F.bit_count, words))
    return (100 + PERCENT) * different <= (100 - PERCENT) * (F.col(f"{a}size") + F.col(f"{b}size"))


def _neighbours(tree: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of sets that follow each other in a node and could be similar."""
    following = Window.partitionBy("node").orderBy(F.xxhash64("id"), "id").rowsBetween(1, PARTNERS)
    met = tree.withColumn("others", F.collect_list(F.struct("id", "size", "start")).over(following))
    met = met.filter(F.size("others") > 0).withColumn("other", F.explode("others"))
    a, b = F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")
    pairs = met.filter(_could_overlap("", "other.")).select(a, b).filter("a != b").distinct()
    left = sets.select(F.col("id").alias("a"), F.struct("size", "bitmap").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.struct("size", "bitmap").alias("right"))
    return pairs.join(left, "a").join(right, "b").filter(_could_be_close("left.", "right.")).select("a", "b")


def _across_components(tree: DataFrame, sets: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of sets from different components that meet in a node with more sets than
    neighbours cover, and could be similar."""
    full = tree.withColumn("n", F.count("*").over(Window.partitionBy("node"))).filter(F.col("n") > PARTNERS + 1)
    full = full.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    full = full.checkpoint()
    mixed = full.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rows = full.join(mixed.filter("low < high").select("node"), "node").join(sets.select("id", "bitmap"), "id")
    blocks = F.ceil(F.col("n") / BLOCK)
    rows = rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    row = F.struct("id", "size", "start", "component", "bitmap")
    later = F.explode(F.sequence("block", F.col("blocks") - 1))
    earlier = F.explode(F.sequence(F.lit(0).cast("bigint"), "block"))
    left = rows.select("node", F.col("block").alias("i"), later.alias("j"), row.alias("left"))
    right = rows.select("node", earlier.alias("i"), F.col("block").alias("j"), row.alias("right"))
    apart = (F.col("left.component") != F.col("right.component")) & (
        (F.col("i") < F.col("j")) | (F.col("left.id") < F.col("right.id"))
    )
    met = left.join(right, ["node", "i", "j"]).filter(
        apart & _could_overlap("left.", "right.") & _could_be_close("left.", "right.")
    )
    return met.select(
        F.least("left.id", "right.id").alias("a"), F.greatest("left.id", "right.id").alias("b")
    ).distinct()


def _marked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id may be in ``wanted``, so that few others are shuffled.

    Ids are marked in a bitmap of ``MARKS`` bits, 4 MB at most however many there are."""
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    word, bit = F.shiftright(mark, 6).alias("word"), (mark % 64).cast("int")
    marks = wanted.select(word, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("bits"))
    marks = marks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return texts.join(F.broadcast(marks), word == marks["word"]).filter(F.getbit("bits", bit) == 1).select("id", "text")


def _verified(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose complete sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, batch["text"]):
                sets = [s.view(np.int64) for s in ngram_sets(part["text"])]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sets, pa.list_(pa.int64()))], ["id", "grams"])

    id_type = texts.schema["id"].dataType.simpleString()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = _marked(texts, wanted).join(wanted, "id", "left_semi").mapInArrow(run, f"id {id_type}, grams array<bigint>")
    left = sets.select(F.col("id").alias("a"), F.col("grams").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("grams").alias("right"))
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("left", "right"))
    return both.filter((100 + PERCENT) * common >= PERCENT * (F.size("left") + F.size("right"))).select("a", "b")


def label_near_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", exact: bool = False
) -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component_id``, the smallest id
    that it is linked with, directly or through others.

    ``exact`` also finds the one link in about a million that large sets may lose else."""
    texts = docs.select(
        docs[id_column].alias("id"), F.coalesce(docs[text_column].cast("string"), F.lit("")).alias("text")
    )
    sketches = _sketches(texts, exact).checkpoint()
    sets = (
        sketches.filter("digest is not null and id is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("size", "bitmap", "first")])
        .checkpoint()
    )
    if exact:
        tree = _small_nodes(sets).checkpoint()
    else:
        tree = _small_nodes(sets.filter(F.col("size") <= SMALL)).checkpoint().unionByName(_large_nodes(sets))
    components = connected_components(_verified(texts, _neighbours(tree, sets).checkpoint()))
    missing = _verified(texts, _across_components(tree, sets, components).checkpoint())
    found = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
    components = connected_components(found.unionByName(missing))
    named = sets.select("digest", "id").join(components, "id", "left")
    named = named.select("digest", F.coalesce("component", "id").alias("found"))
    return sketches.select("id", "size", "digest").join(named, "digest", "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("found", "id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each component: that with the smallest id."""
    others = label_near_copies(docs, id_column, text_column).filter("id != component_id")
    return docs.join(others, docs[id_column] == others["id"], "left_anti")


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component of near duplicates it belongs to."""
    found = label_near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumnRenamed("id", "doc_id")
