"""Toxicity, by a chain of linear classifiers over categories.

The categories are predicted one after the other. Each model sees the text's words and word
beginnings, and the probabilities of the categories before it. While training, those
probabilities come from models that did not see the text (out-of-fold predictions), so a
later model learns how far it can trust an earlier one. Word beginnings catch insults that
are inflected. A word counts once per text, so one insult weighs the same in a long text.

Defined results for odd input: a null text counts as empty, and an empty text scores what
the models give a text without words. Label rows with a null are not used, repeated ones
count repeatedly. Without any labelled row, every probability is 0: nothing speaks against
a text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import linear
from patronage.llm.tokens import WORDS_AND_MARKS, mix, parts, words

#: The label columns in the order they are predicted. Poor text comes first, since what is
#: normal there (symbols, shouting) is a sign of abuse elsewhere.
CATEGORIES = ("quality", "toxic")
#: Those that reject a text; quality only helps to predict them.
TOXIC = ("toxic",)
MOST_EXAMPLES = 12_000
REJECTED = 0.5
FOLDS = 2
BEGINNINGS = (3, 4, 5, 6)


def features(texts: pa.Array | pa.ChunkedArray, used: np.ndarray | None = None) -> linear.Features:
    """Hashed words and word beginnings of a batch of texts."""
    found = words(texts, WORDS_AND_MARKS, BEGINNINGS)
    begun = [mix(p + np.uint64(n)) for n, p in zip(BEGINNINGS, found.prefixes, strict=True)]
    return linear.Features.of(found.text, [found.hashes, *begun], found.n_texts, used)


def _with_places(examples: list, categories: int) -> list:
    """The examples with one more feature per category, 0 until the category is predicted."""
    at = np.arange(linear.BUCKETS, linear.BUCKETS + categories, dtype=np.int32)
    none = np.zeros(categories, np.float32)
    return [(np.append(buckets, at), np.append(values, none)) for buckets, values in examples]


def _train(rows: pa.Table, categories: tuple[str, ...]) -> np.ndarray:
    size = linear.BUCKETS + len(categories)
    examples = []
    for part in parts(rows, rows["text"]):
        made = features(part["text"])
        examples += _with_places(made.examples(np.ones(len(made.bucket))), len(categories))
    fold = np.arange(rows.num_rows) % FOLDS
    chain = []
    learn = partial(linear.follow_the_leader, rate=1.0, l1=4.0, size=size)
    for place, category in enumerate(categories):
        labels = (rows[category].to_numpy() > 0).astype(float)
        chain.append(learn(examples, labels))
        if category == categories[-1]:
            break
        unseen = np.empty(rows.num_rows)
        for out in range(FOLDS):
            inside = np.flatnonzero(fold != out)
            weights = learn([examples[i] for i in inside], labels[inside])
            for i in np.flatnonzero(fold == out):
                unseen[i] = linear.probability(weights[examples[i][0]] @ examples[i][1])
        for (_, values), seen in zip(examples, unseen, strict=True):
            values[place - len(categories)] = seen
    return np.stack(chain)


def _score(texts: pa.Array, chain: np.ndarray, decisive: list[int]) -> np.ndarray:
    """The highest probability among the decisive categories."""
    made = features(texts, (chain[:, : linear.BUCKETS] != 0).any(axis=0))
    ones = np.ones(len(made.bucket))
    seen: list[np.ndarray] = []
    for weights in chain:
        logits = weights[linear.BIAS] + made.sums(weights, ones)
        for place, earlier in enumerate(seen):
            logits = logits + weights[linear.BUCKETS + place] * earlier
        seen.append(linear.probability(logits))
    return np.max([seen[place] for place in decisive], axis=0)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    categories: tuple[str, ...] = CATEGORIES,
    most_examples: int = MOST_EXAMPLES,
) -> np.ndarray:
    """Learn the chain from about ``most_examples`` labelled texts at the most.

    ``labels`` holds one 0/1 column per category. One row of weights per category comes back."""
    sample = linear.labelled_sample(docs, labels, list(categories), most_examples)
    weights = linear.fit(sample, partial(_train, categories=categories))
    if weights is None:
        weights = np.zeros((len(categories), linear.BUCKETS + len(categories)), np.float32)
        weights[:, linear.BIAS] = -np.inf
    return weights.reshape(len(categories), -1)


def toxicity_score(
    spark: SparkSession,
    text: Column,
    chain: np.ndarray,
    categories: tuple[str, ...] = CATEGORIES,
    toxic: tuple[str, ...] = TOXIC,
) -> Column:
    """How likely a text is toxic, from 0 to 1: its probability in the ``toxic`` category of the
    chain, or the highest if there are several."""
    decisive = [categories.index(category) for category in toxic]
    return linear.score_column(spark, text, chain, partial(_score, decisive=decisive))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, rejected: float = REJECTED, most_examples: int = MOST_EXAMPLES
) -> DataFrame:
    """The rows of ``docs`` whose text scores less than ``rejected``."""
    chain = fit(docs, labels, most_examples=most_examples)
    return docs.filter(toxicity_score(docs.sparkSession, docs["text"], chain) < rejected)


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its probability of being toxic and the verdict."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    chain = fit(docs, labels)
    scored = docs.select("doc_id", toxicity_score(spark, docs["text"], chain).alias("score"))
    return scored.withColumn("toxic", F.col("score") >= REJECTED)
