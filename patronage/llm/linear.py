"""Sparse logistic regression on hashed features, for code that runs inside tasks.

Models are trained with follow-the-regularised-leader updates, one text at a time, which
leaves most weights at exactly zero. Scoring looks at the few features whose weight is not
zero and sums them per text.

A model is fitted on a sample of labelled rows that is bounded in rows and in bytes, so it is
trained in one task; the texts to score stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.tokens import parts

BUCKETS = 1 << 20
BIAS = 0
SAMPLE_BYTES = 64 << 20


def buckets_of(hashes: np.ndarray) -> np.ndarray:
    """Feature numbers from 1 on; 0 is the bias."""
    return (hashes % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


@dataclass
class Features:
    """Distinct features of each text of a batch, ordered by text, with their counts."""

    text: np.ndarray
    bucket: np.ndarray
    count: np.ndarray
    n_texts: int

    @classmethod
    def of(
        cls, text: np.ndarray, hashes: list[np.ndarray], n_texts: int, used: np.ndarray | None = None
    ) -> Features:
        """Features from several hashes per word. ``used`` marks the buckets that matter."""
        keys = []
        for each in hashes:
            bucket = buckets_of(each)
            if used is None:
                keys.append(text * BUCKETS + bucket)
            else:
                seen = used[bucket]
                keys.append(text[seen] * BUCKETS + bucket[seen])
        distinct, counts = np.unique(np.concatenate(keys), return_counts=True)
        return cls(distinct // BUCKETS, distinct % BUCKETS, counts, n_texts)

    def sums(self, weights: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The dot product of each text's features with the weights."""
        return np.bincount(self.text, weights[self.bucket] * values, minlength=self.n_texts)

    def examples(self, values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text, its features and their values, led by the bias."""
        ends = np.searchsorted(self.text, np.arange(self.n_texts + 1))
        buckets, values = self.bucket.astype(np.int32), values.astype(np.float32)
        return [
            (np.append(np.int32(BIAS), buckets[a:b]), np.append(np.float32(1), values[a:b]))
            for a, b in zip(ends[:-1], ends[1:], strict=True)
        ]


def probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, 700)))


def follow_the_leader(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    rate: float,
    l1: float,
    l2: float = 1.0,
    passes: int = 3,
    size: int = BUCKETS,
) -> np.ndarray:
    """Weights after so many passes over the examples, in the order given."""
    pulls, squares = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = pulls[at]
        shrunk = np.sign(pull) * l1 - pull
        return np.where(np.abs(pull) <= l1, 0, shrunk / ((1 + np.sqrt(squares[at])) / rate + l2))

    for _ in range(passes):
        for (at, values), label in zip(examples, labels, strict=True):
            current = weights(at)
            gradient = (probability(current @ values) - label) * values
            before = squares[at]
            after = before + gradient * gradient
            pulls[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / rate * current
            squares[at] = after
    return weights(slice(None)).astype(np.float32)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, columns: list[str], most: int, id_column: str = "doc_id"
) -> DataFrame:
    """Labelled texts in an order that only their ids decide, about ``most`` at the most.

    The ids' hashes choose the rows, so a larger table gives a thinner sample. They are compared
    in full: also a share of one in billions leaves some rows."""
    usable = labels.select(labels[id_column].alias("labelled_id"), *[labels[c] for c in columns])
    usable = usable.dropna()
    share = min(1.0, most / max(1, usable.count()))
    rank = F.xxhash64(F.lit("sample"), "labelled_id")
    highest = min(int(share * 2**64), 2**64 - 1) - 2**63
    chosen = usable.filter(rank <= highest)
    texts = docs.select(docs[id_column].alias("text_id"), docs["text"].alias("text"))
    # At most about `most` rows of a few numbers each, whatever the size of the tables.
    return texts.join(F.broadcast(chosen), F.col("text_id") == F.col("labelled_id")).select(
        rank.alias("rank"), "text", *columns
    )


def those_that_fit(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows, whole and in order, whose texts take ``most_bytes`` together; a text for which
    too little is left is passed over."""
    left = most_bytes
    for batch in batches:
        kept = []
        for row, size in enumerate(pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()):
            if size <= left:
                kept.append(row)
                left -= size
        if kept:
            yield batch.take(pa.array(kept))


def fit(
    sample: DataFrame, train: Callable[[pa.Table], np.ndarray], most_bytes: int = SAMPLE_BYTES
) -> np.ndarray | None:
    """Run ``train`` on the sample, or what ``most_bytes`` hold of it, in one task; None without any row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(those_that_fit(batches, most_bytes)):
            weights = train(pa.Table.from_batches(rows)).astype("<f4")
            yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()]})

    ordered = sample.repartition(1).sortWithinPartitions("rank", "text")
    found = ordered.mapInArrow(run, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], "<f4") if found else None


def score_column(
    spark: SparkSession,
    text: Column,
    weights: np.ndarray,
    score: Callable[[pa.Array, np.ndarray], np.ndarray],
) -> Column:
    """``score`` applied to whole batches of texts; the weights are of a fixed size."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        scores = [score(part, shared.value) for part in parts(texts, texts)]
        return pa.array(np.concatenate([np.empty(0), *scores]), pa.float64())

    return scored(text)
