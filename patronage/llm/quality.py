"""Text quality, by logistic regression on hashed word n-grams.

Words and runs of punctuation are the units. A text's features are its units and pairs of
neighbouring units, weighted by the root of their frequency, so that long and short texts
compare. A pair of equal units counts as one feature whatever the unit is: repetition is
then visible in words that no labelled text contains. Training uses follow-the-regularised-
leader updates on a bounded sample of labelled rows; scores are sparse dot products.

Defined results for odd input: a null text counts as empty, and an empty text scores what
the model gives a text without features. Label rows with a null are not used, repeated ones
count repeatedly. Without any labelled row, every text scores 1: nothing speaks against it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import linear
from patronage.llm.tokens import WORDS_AND_MARKS, mix, parts, words

MOST_EXAMPLES = 12_000
ACCEPTED = 0.7
_REPEATED = np.uint64(1)


def features(texts: pa.Array | pa.ChunkedArray, used: np.ndarray | None = None) -> tuple[linear.Features, np.ndarray]:
    """Hashed units and pairs of a batch of texts, with their values."""
    found = words(texts, WORDS_AND_MARKS)
    first, second = found.hashes[:-1], found.hashes[1:]
    pairs = np.where(first == second, _REPEATED, mix(first * np.uint64(3) + second))
    inside = np.flatnonzero(found.text[:-1] == found.text[1:])
    text = np.concatenate([found.text, found.text[1:][inside]])
    hashes = np.concatenate([found.hashes, pairs[inside]])
    made = linear.Features.of(text, [hashes], found.n_texts, used)
    return made, np.sqrt(made.count / np.maximum(1, found.counts())[made.text])


def _train(rows: pa.Table) -> np.ndarray:
    examples = []
    for part in parts(rows, rows["text"]):
        made, values = features(part["text"])
        examples += made.examples(values)
    labels = (rows["quality"].to_numpy() > 0).astype(float)
    return linear.follow_the_leader(examples, labels, rate=1.0, l1=0.5)


def _score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    made, values = features(texts, weights != 0)
    return linear.probability(weights[linear.BIAS] + made.sums(weights, values))


def fit(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> np.ndarray:
    """Learn ``quality`` (0 or 1) from about ``most_examples`` labelled texts at the most."""
    sample = linear.labelled_sample(docs, labels, ["quality"], most_examples)
    weights = linear.fit(sample, _train)
    if weights is None:
        weights = np.zeros(linear.BUCKETS, np.float32)
        weights[linear.BIAS] = np.inf
    return weights


def quality_score(spark: SparkSession, text: Column, weights: np.ndarray) -> Column:
    """How likely a text is of good quality, from 0 to 1."""
    return linear.score_column(spark, text, weights, _score)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, accepted: float = ACCEPTED, most_examples: int = MOST_EXAMPLES
) -> DataFrame:
    """The rows of ``docs`` whose text scores ``accepted`` or more."""
    weights = fit(docs, labels, most_examples)
    return docs.filter(quality_score(docs.sparkSession, docs["text"], weights) >= accepted)


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from three quarters of the labels.

    The other quarter, chosen by the id's checksum, is left out to test the scores."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")

    def held_out(ids: Column) -> Column:
        return F.crc32(ids.cast("string")) % 4 == 2

    weights = fit(docs, labels.filter(~held_out(labels["doc_id"])))
    scored = docs.select(
        "doc_id",
        held_out(docs["doc_id"]).alias("held_out"),
        quality_score(spark, docs["text"], weights).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
