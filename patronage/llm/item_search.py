"""The documents that match short items best, scoring equal bags of words only once.

To an item only its own terms matter. Every document is therefore reduced to the terms that
some item has, with their counts, and a whole number ``m`` that stands for its length. Many
documents become equal that way: copies, near copies and short texts. They form one class,
found by hash and verified by comparing the complete bags. Each class is scored once, for all
items, and the best classes are expanded to their documents by ascending id.

A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``, and a document's score is the
sum over the item's terms of ``weight * ((10**9 * tf) div (1000 * tf + 8 * m))``. All of this is
whole numbers far below 2**53, so sums of doubles are exact and one matrix product scores many
classes against many items.

Items are taken in blocks of bounded size; each block is one pass over the documents. What
reaches the driver or every task is bounded by a block, never by the documents.

Defined results for odd input: a null text has no terms, neither has one of white space and
ASCII punctuation; such a document is never found, such an item finds nothing. Repeated item
ids are one item with the terms of all their texts, a null item id included. A document
without an id counts in the statistics but is never returned; repeated documents each take a
rank. Ids of documents must be whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.tokens import parts

BEST = 10
ITEMS = 1000
ITEM_BYTES = 1 << 19
CLASSES = 256
_TEXT_BYTES = 1 << 20

#: ASCII letters, lower-cased, and digits make up terms, and so does all beyond ASCII.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def term_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, some at a time."""
    text = text.translate(_TERM_BYTES)
    low = 0
    while low < len(text):
        high = text.find(b" ", low + _TEXT_BYTES)
        high = len(text) if high < 0 else high
        yield text[low:high].split()
        low = high


def _bags(texts: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n`` and its ``bag``: the known terms it has, in order,
    each with its count, as 32-bit integers in a row."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)  # the terms of one block of items

    def bag(text: bytes) -> tuple[int, bytes]:
        n, counts = 0, Counter()
        for terms in term_blocks(text):
            n += len(terms)
            counts.update(map(shared.value.get, terms))
        counts.pop(None, None)
        return n, np.array(sorted(counts.items()), "<i4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, batch["text"]):
                n, bags = zip(*(bag(text or b"") for text in part["text"].cast(pa.binary()).to_pylist()), strict=True)
                columns = [part["id"].cast(pa.int64()), pa.array(n, pa.int64()), pa.array(bags, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "bag"])

    return texts.mapInArrow(run, "id bigint, n bigint, bag binary")


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows, terms and counts of all entries of some bags."""
    rows = bags.to_pylist()
    term, count = np.frombuffer(b"".join(rows), "<i4").reshape(-1, 2).T
    return np.repeat(np.arange(len(rows)), [len(row) // 8 for row in rows]), term, count


def _document_frequencies(classes: DataFrame, terms: int) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, np.int64)
        for batch in batches:
            row, term, _ = _entries(batch["bag"])
            np.add.at(found, term, batch["documents"].to_numpy()[row])
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": seen, "df": found[seen]})

    counted = classes.select("bag", "documents").mapInArrow(run, "term bigint, df bigint")
    found = np.zeros(terms, np.int64)
    for term, df in counted.groupBy("term").agg(F.sum("df")).collect():  # one row per term of the items
        found[term] = df
    return found


def _best_classes(classes: DataFrame, weights: np.ndarray, has: np.ndarray, best: int) -> DataFrame:
    """For each item the ``best`` classes of each task, equal scores by their smallest id."""
    shared = classes.sparkSession.sparkContext.broadcast((weights, has))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, has = shared.value
        worst = np.ones(has.shape[1])
        top = np.empty((4, 0), np.int64)  # item, score, first id, class
        for batch in batches:
            for low in range(0, batch.num_rows, CLASSES):
                part = batch.slice(low, CLASSES)
                row, term, count = _entries(part["bag"])
                known, column = np.unique(term, return_inverse=True)
                count, m = count.astype(np.int64), part["m"].to_numpy()[row]
                values = np.zeros((part.num_rows, len(known)))
                values[row, column] = weights[term] * (10**9 * count // (1000 * count + 8 * m))
                scores = values @ has[known].astype(float)
                at, item = np.nonzero(scores >= worst)
                if not len(at):
                    continue
                found = [item, scores[at, item].astype(np.int64), part["first"].to_numpy()[at], part["class"].to_numpy()[at]]
                top = np.hstack([top, np.stack(found)])
                top = top[:, np.lexsort((top[2], -top[1], top[0]))]
                place = np.arange(top.shape[1]) - np.searchsorted(top[0], top[0])
                last = place == best - 1
                worst[top[0, last]] = top[1, last]
                top = top[:, place < best]
        yield pa.RecordBatch.from_arrays([pa.array(each) for each in top], ["item", "score", "first", "class"])

    schema = "item bigint, score bigint, first bigint, class bigint"
    found = classes.filter("first is not null").select("bag", "m", "first", "class").mapInArrow(run, schema)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= best).drop("place")


def _search_block(texts: DataFrame, terms_of: dict, item_type: str, best: int) -> DataFrame:
    vocabulary = {term: at for at, term in enumerate(sorted(set().union(*terms_of.values())))}
    has = np.zeros((len(vocabulary), len(terms_of)), bool)
    for item, terms in enumerate(terms_of.values()):
        has[[vocabulary[term] for term in terms], item] = True

    bags = _bags(texts, vocabulary).checkpoint()
    documents, length = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    m = F.expr(f"10 + (90 * n * {documents}L) div {max(1, length)}L").alias("m")
    bags = bags.filter("length(bag) > 0").select("id", m, "bag").withColumn("class", F.xxhash64("m", "bag"))
    classes = bags.groupBy("class", "m", "bag").agg(F.min("id").alias("first"), F.count("*").alias("documents"))
    classes = classes.checkpoint()
    frequencies = _document_frequencies(classes, len(vocabulary)).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequencies])
    found = _best_classes(classes, weights, has, best).checkpoint()

    wanted = classes.join(found.select("class", "first").distinct(), ["class", "first"])
    same = ["class", "m", "bag"]  # the hash finds the class, the rest verifies it
    members = bags.filter("id is not null").join(wanted.select(*same, "first"), same).select("class", "first", "id")
    number = F.row_number().over(Window.partitionBy("class", "first").orderBy("id"))
    members = members.withColumn("number", number).filter(F.col("number") <= best)
    ranked = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id")).alias("rank")
    expanded = found.join(members, ["class", "first"]).select("item", ranked, "id", "score").filter(F.col("rank") <= best)
    names = texts.sparkSession.createDataFrame(list(enumerate(terms_of)), f"at bigint, item {item_type}")
    return expanded.withColumnRenamed("item", "at").join(names, "at").select("item", "rank", "id", "score")


def search_items(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: ``item``, ``rank`` from 1, ``id`` and ``score``.

    Both tables have the columns ``id`` and ``text``."""
    items = items.select("id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    blocks = 1 + max(size["n"] // ITEMS, (size["bytes"] or 0) // ITEM_BYTES)
    found = []
    for block in range(blocks):
        terms_of: dict = {}
        for item, text in items.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect():
            terms_of.setdefault(item, set()).update(*term_blocks(text.encode()))
        found.append(_search_block(docs.select("id", "text"), terms_of, items.schema["id"].dataType.simpleString(), best))
    return reduce(DataFrame.unionByName, found)


def run_item_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumnRenamed("doc_id", "id")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet").withColumnRenamed("item_id", "id")
    found = search_items(docs, items)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
