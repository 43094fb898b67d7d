"""The whole corpus pipeline on small made-up texts with known verdicts."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"


def write(spark, folder: str, docs: list[tuple], labels: list[tuple]) -> str:
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in docs]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_document_meets_its_fate(spark, scratch):
    """The invented insult 'grobnik' is toxic, shouted text is poor; both are learned from labels."""
    draw = random.Random(3)

    def prose() -> list[str]:
        return ["".join(draw.choices("abcdefgh", k=4)) for _ in range(60)]

    docs, labels = [], []
    for i in range(1000):
        toxic, poor = i % 4 == 0, i % 4 == 1
        words = prose()
        if toxic:
            for at in draw.sample(range(60), 3):
                words[at] = "grobnik"
        docs.append((i, " ".join(word + "!!" * poor for word in words)))
        labels.append((i, int(not poor), int(toxic)))
    clean = {i for i, _ in docs if i % 4 > 1}
    original = prose()
    changed = [*original[:30], "changed", *original[31:]]
    docs += [(2000, " ".join(original)), (2001, " ".join(original)), (2002, " ".join(changed)), (2003, None), (2004, "")]
    folder = write(spark, scratch, docs, labels)
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {row.doc_id for row in packed}
    assert len(kept & clean) > 0.98 * len(clean)
    assert len({i for i in kept if i < 1000} - clean) < 0.02 * (1000 - len(clean))
    assert {i for i in kept if i >= 2000} - {2004} == {2001}
    assert sum(row.length for row in packed) > 60 * len(kept - {2004})


def test_empty_tables(spark, scratch):
    assert corpus_pipeline.run(spark, write(spark, scratch, [], [])).count() == 0


def test_stages_return_the_columns_of_documents(spark, scratch):
    folder = write(spark, scratch, [(1, "a b c"), (None, "d e f"), (2, "d e f")], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema == spark.read.parquet(f"{folder}/documents.parquet").schema
    assert {row.text for row in docs.collect()} == {"a b c", "d e f"}
