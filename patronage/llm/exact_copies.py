"""Exact duplicates of whole texts, by a tree merge of sorted digest runs.

Every text is reduced to its SHA-256 digest and byte length. The rows are dealt into
runs. Each run is first merged on its own, then runs meet in rounds: a round joins
``fan_in`` runs into one, merges equal digests, and retains the winning identifier and
the number of copies. A digest that a third of all rows share is therefore one row per
run before it ever meets the others, so no task gathers the copies of one text.

Only DataFrame expressions are used; Spark sorts and merges the runs.

Defined results for odd input:

* a null text counts as the empty text, and all empty texts are copies of each other;
* a null identifier loses to any other; copies that all lack one share ``keep_id`` null;
* rows that repeat both identifier and text share one verdict, since nothing tells them
  apart;
* an empty table gives an empty result; columns other than the two named are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RUNS = 64
FAN_IN = 8


def digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id``, the text's hex ``digest`` and its length in ``bytes``."""
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    return docs.select(
        docs[id_column].alias("id"),
        F.sha2(text, 256).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes"),
    )


def merge_runs(
    digested: DataFrame, keep_largest: bool = False, runs: int = RUNS, fan_in: int = FAN_IN
) -> DataFrame:
    """One row per distinct text: ``digest``, ``bytes``, ``keep_id`` and ``copies``.

    ``keep_id`` is the smallest identifier of the copies, or the largest if asked for.
    The length is part of the merge key, so that equal digests of texts of different
    length would stay apart."""
    if runs < 1 or fan_in < 2:
        raise ValueError("runs must be at least 1 and fan_in at least 2")

    def winner(column: str) -> Column:
        return (F.max if keep_largest else F.min)(column).alias("keep_id")

    level = digested.select(
        "digest", "bytes", F.pmod(F.xxhash64("id"), F.lit(runs)).alias("run"), "id"
    )
    level = level.groupBy("digest", "bytes", "run").agg(winner("id"), F.count("*").alias("copies"))
    while runs > 1:
        runs = -(-runs // fan_in)
        level = (
            level.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("digest", "bytes", "run")
            .agg(winner("keep_id"), F.sum("copies").alias("copies"))
        )
    return level.drop("run")


def label_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_largest: bool = False,
) -> DataFrame:
    """One row per document: ``id``, ``digest``, ``keep_id``, ``copies`` and ``kept``."""
    digested = digests(docs, id_column, text_column)
    merged = merge_runs(digested, keep_largest)
    return digested.join(merged, ["digest", "bytes"]).select(
        "id", "digest", "keep_id", "copies", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def drop_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_largest: bool = False,
) -> DataFrame:
    """The rows of ``docs`` whose text no other row with a winning identifier repeats.

    Identifiers must be unique and not null for exactly one row of each text to stay."""
    losers = label_copies(docs, id_column, text_column, keep_largest).filter(~F.col("kept"))
    return docs.join(losers, docs[id_column] == losers["id"], "left_anti")


def run_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays of it: the one with the largest id."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labelled = label_copies(docs, keep_largest=True)
    return labelled.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        F.col("copies").alias("group_size"),
        "kept",
        F.col("digest").alias("text_sha256"),
    )


EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
