"""Text jobs against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patronage.llm import (
    byte_bpe,
    exact_copies,
    linear,
    packing,
    quality,
    revisits,
    sharding,
    shared_ngrams,
    toxicity,
)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up prose in which some texts repeat, exactly or with a few changed words."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(2, 6))) for _ in range(400)]
    found: dict[int, str | None] = {}
    for i in range(120):
        if i % 4 == 3:
            changed = (found[i - 1] or "a b c d e f").split(" ")
            for _ in range(draw.choice([0, 1, 2, 12])):
                changed[draw.randrange(len(changed))] = draw.choice(vocabulary)
            found[i] = " ".join(changed)
        else:
            found[i] = " ".join(draw.choices(vocabulary, k=draw.choice([3, 30, 120, 400]))).capitalize()
    return found | {200: None, 201: "", 202: " \n\t", 203: "one two", 204: "One  two", 205: "long " * 20_000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as a table with columns that clash with names the jobs use."""
    rows = [(i, text, "x", i, None) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, digest string, size bigint, id string")


@pytest.fixture(scope="module")
def tokens() -> list[bytes]:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    got = {r.id: (r.keep_id, r.copies, r.kept) for r in exact_copies.label_copies(docs, keep_largest=True).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())


def near_copies(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and component of every text, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        w = split(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_near_copies(docs, texts):
    got = {r.id: (r.n_shingles, r.component_id) for r in shared_ngrams.label_near_copies(docs).collect()}
    assert got == near_copies(texts)


@pytest.mark.parametrize(("length", "exact"), [(64, False), (170, False), (170, True)])
def test_near_copies_of_one_text_that_differ_from_each_other(spark, monkeypatch, length, exact):
    monkeypatch.setattr(shared_ngrams, "BLOCK", 16)
    if exact:  # which must then not depend on the paths of large sets
        monkeypatch.setattr(shared_ngrams, "FIRST", shared_ngrams.DEPTH)
    draw = random.Random(length)
    original = [f"w{n}" for n in range(length)]
    texts = {50: " ".join(original)}
    for i in range(100):
        changed = list(original)
        for at in draw.sample(range(5, length - 5), draw.choice([1, length // 50, length // 40, length // 30])):
            changed[at] = f"x{i}"
        texts.setdefault(i, " ".join(changed))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = shared_ngrams.label_near_copies(docs, exact=exact).collect()
    got = {r.id: (r.n_shingles, r.component_id) for r in found}
    assert got == near_copies(texts)
    assert 1 < len({component for _, component in got.values()}) < len(texts)


def test_encoding_matches_the_tokenizer_across_chunks(spark, texts, tokens):
    odd = ["a \n\n  b" * 30, "don't we'll " * 20, "z" * 300, "!! ?? 's " * 30, "é  7 " * 40, None, None]
    rows = [*texts.items(), *((None, text) for text in odd)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = byte_bpe.encode(docs, tokens, chunk=60, overlap=30)
    got = [(r.id or -1, bytes(r.ids), bytes(r.decoded)) for r in byte_bpe.decode(encoded, tokens).collect()]
    want = [
        (i or -1, np.array(tokenizer.encode(t or "").ids, "<u4").tobytes(), (t or "").encode()) for i, t in rows
    ]
    assert sorted(got) == sorted(want)


def test_packing_fills_sequences_without_gaps(docs, tokens):
    pieces = packing.cut_pieces(docs, tokens, most=128).checkpoint()
    placed = packing.pack(pieces, most=128).collect()
    assert len(placed) == pieces.count()
    sequences = defaultdict(list)
    for row in placed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(sequences) <= 1.02 * sum(row.length for row in placed) / 128 + 1


def test_best_fit_takes_the_tightest_sequence():
    runs = packing.plan_runs({7: 1, 6: 1, 3: 1, 4: 1}, 10)
    assert runs.tolist() == [[7, 0, 0, 0], [6, 0, 1, 0], [4, 0, 1, 6], [3, 0, 0, 7]]


def test_shards_keep_equal_texts_and_balance_bytes(docs, texts):
    small = docs.filter("doc_id != 205")
    rows = sharding.shard_rows(small, shards=4).collect()
    assert len(rows) == len(texts) - 1
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        text = (texts[r.id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[text].add(r.shard)
    assert all(len(shards) == 1 for shards in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_classifiers_learn_from_labels(spark):
    """Made-up texts: shouted junk is poor, and the invented insult 'grobnik' is toxic."""
    draw = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(40)]
        poor, toxic = i % 3 == 0, i % 4 == 0
        if toxic:
            words[draw.randrange(40)] = "grobnik" + draw.choice(["", "s", "en", "!"])
        rows.append((i, " ".join(w + "!!" * poor for w in words)))
        labels.append((i, int(not poor), int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    known = labels.filter("doc_id < 400")
    weights, chain = quality.fit(docs, known), toxicity.fit(docs, known)
    scored = docs.withColumns(
        {
            "good": quality.quality_score(spark, docs["text"], weights),
            "bad": toxicity.toxicity_score(spark, docs["text"], chain),
        }
    )
    unseen = scored.join(labels, "doc_id").filter("doc_id >= 400")
    right = unseen.agg(F.avg(((F.col("good") >= 0.5) == (F.col("quality") == 1)).cast("int")),
                       F.avg(((F.col("bad") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()
    assert min(right) > 0.97
    assert quality.drop_low_quality(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()


def test_revisits(spark):
    """Captures made up for the test: (id, url, time, revisit, headers)."""
    rows = [
        (1, "HTTP://Example.com:80", "2020-01-01 00:00:00", False, {"ETag": '"a"', "Content-Type": "text/html", "Age": "1"}),
        (2, "http://example.com/#top", "2020-03-01 00:00:00", True, {"etag": 'W/"a"', "Content-Type": "x", "age": "7"}),
        (3, "http://example.com/", "2020-03-02 00:00:00", False, {"etag": '"b"'}),
        (4, "http://example.com/", "2020-03-02 00:00:00", True, {"etag": '"a"'}),
        (5, "http://example.com/", "2020-03-03 00:00:00", True, {"etag": '"a"'}),
        (6, "http://example.com/other", "2020-03-03 00:00:00", True, None),
        (7, None, None, True, None),
        (8, None, None, False, None),
    ]
    captures = spark.createDataFrame(
        rows, "record_id bigint, url string, captured_at string, revisit boolean, headers map<string,string>"
    ).withColumn("captured_at", F.col("captured_at").cast("timestamp"))
    got = {r.record_id: (r.refers_to, r.outcome, r.headers) for r in revisits.resolve_revisits(captures).collect()}
    assert got == {
        2: (1, "resolved", {"etag": 'W/"a"', "content-type": "text/html", "age": "7"}),
        4: (1, "resolved", {"etag": '"a"', "content-type": "text/html", "age": "1"}),
        5: (None, "changed", None),
        6: (None, "no response", None),
        7: (None, "no response", None),
    }


def test_digest_is_of_the_whole_text(docs, texts):
    got = {r.id: r.digest for r in exact_copies.digests(docs).collect()}
    assert got == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}


@pytest.mark.parametrize("most", [50, 4, 1000])
def test_labelled_sample_shrinks_with_its_share_but_is_never_empty(spark, most):
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    found = linear.labelled_sample(docs, labels, ["quality"], most).count()
    assert 0 < found < 3 * most
    assert linear.labelled_sample(docs, labels, ["quality"], 100_000).count() == 100_000


def test_sample_passes_over_texts_that_do_not_fit():
    batches = [
        pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string()), "n": numbers})
        for texts, numbers in ((["x" * 50, None, "abc"], [1, 2, 3]), (["é" * 3, "ab"], [4, 5]), (["abcd"], [6]))
    ]
    kept = [n for batch in linear.those_that_fit(iter(batches), 10) for n in batch["n"].to_pylist()]
    assert kept == [2, 3, 4]
    assert sum(batch.num_rows for batch in linear.those_that_fit(iter(batches), 1000)) == 6


def test_follow_the_leader_equals_plain_updates():
    """Each weight is kept at zero until its gradients pull harder than the penalty."""
    draw = np.random.default_rng(4)
    rate, l1, l2 = 0.7, 0.3, 1.0
    examples = [(np.append(0, 1 + np.flatnonzero(draw.random(9) < 0.4)).astype(np.int32),) for _ in range(60)]
    examples = [(at, draw.random(len(at)).astype(np.float32)) for (at,) in examples]
    labels = draw.integers(0, 2, 60)
    pull, square = defaultdict(float), defaultdict(float)

    def weight(i: int) -> float:
        if abs(pull[i]) <= l1:
            return 0.0
        return -(pull[i] - math.copysign(l1, pull[i])) / ((1 + math.sqrt(square[i])) / rate + l2)

    for _ in range(2):
        for (at, values), label in zip(examples, labels.tolist(), strict=True):
            own = {i: (weight(i), float(v)) for i, v in zip(at.tolist(), values, strict=True)}
            error = 1 / (1 + math.exp(-sum(w * v for w, v in own.values()))) - label
            for i, (w, v) in own.items():
                gradient = error * v
                grown = math.sqrt(square[i] + gradient**2) - math.sqrt(square[i])
                pull[i] += gradient - grown / rate * w
                square[i] += gradient**2
    found = linear.follow_the_leader(examples, labels, rate, l1, l2, passes=2, size=10)
    assert found == pytest.approx([weight(i) for i in range(10)], rel=1e-4, abs=1e-6)


def test_earlier_categories_reach_later_ones_out_of_fold():
    """Made-up texts whose second category equals the first one, which their words tell."""
    draw = random.Random(1)
    kinds = draw.choices([0, 1], k=800)
    words = [("bad" if kind else "good") + str(draw.randrange(9)) for kind in kinds]
    rows = pa.table({"text": words, "first": kinds, "second": kinds})
    chain = toxicity._train(rows, ("first", "second"))
    assert chain.shape == (2, linear.BUCKETS + 2)
    assert chain[0, linear.BUCKETS] == 0 and chain[1, linear.BUCKETS] > 0
    assert (chain[:, linear.BUCKETS + 1] == 0).all()
    either = toxicity._score(pa.array(["bad3", "good3"]), chain, [0, 1])
    assert either[0] > 0.8 and either[1] < 0.5


def test_pieces_hold_the_ids_of_the_tokenizer_library(spark, docs, texts, tokens):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {}
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        starts = [0, *range(len(ids) % 128 or 128, len(ids), 128)]
        for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
            want[i, piece] = (a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
    pieces = packing.cut_pieces(docs, tokens, most=128)
    assert dict(pieces.dtypes)["piece"] == "int"
    assert {(r.id, r.piece): (r.start, r.length, r.ids_crc32) for r in pieces.collect()} == want


def test_near_copies_without_an_id(spark):
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (None, "g h i j k"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = [(r.id, r.n_shingles, r.component_id) for r in shared_ngrams.label_near_copies(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, 2, 5), (5, 2, 5), (None, 1, None), (None, 0, None)], key=str)
