"""Search by items against scoring every pair, on small made-up texts with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from patronage.llm import item_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def best_pairs(docs: list[tuple], items: list[tuple], best: int) -> set[tuple]:
    bags = [(i, Counter(terms(text))) for i, text in docs]
    documents = sum(1 for _, bag in bags if bag)
    length = sum(bag.total() for _, bag in bags)
    df = Counter(term for _, bag in bags for term in bag)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item].update(terms(text))
    found = set()
    for item, own in wanted.items():
        scores = []
        for i, bag in bags:
            m = 10 + 90 * bag.total() * documents // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * df[term] + 1)))
                * (10**9 * bag[term] // (1000 * bag[term] + 8 * m))
                for term in own
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)}
    return found


@pytest.mark.parametrize("items_at_once", [1000, 4])
def test_search_equals_scoring_every_pair(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(item_search, "ITEMS", items_at_once)
    monkeypatch.setattr(item_search, "CLASSES", 16)
    monkeypatch.setattr(item_search, "_TEXT_BYTES", 50)
    draw = random.Random(9)
    words = ["".join(draw.choices("abcé7", k=draw.randint(1, 4))) for _ in range(90)]
    docs: list[tuple] = [(i, draw.choice([" ", ", "]).join(draw.choices(words, k=draw.choice([1, 2, 9, 60])))) for i in range(400)]
    docs += [(1000 + i, docs[i % 7][1].upper()) for i in range(60)]
    docs += [(2000, None), (2001, ""), (2002, "?! -"), (None, docs[3][1]), (2003, "stopped_in-the\x7fmiddle " * 9)]
    items: list[tuple] = [(i, " ".join(draw.choices(words, k=draw.choice([1, 3, 8])))) for i in range(10)]
    items += [(3, "middle"), (20, None), (21, "..."), (None, docs[3][1]), (22, "unseen"), (5, items[5][1])]
    got = item_search.search_items(
        spark.createDataFrame([(*row, 1) for row in docs], "id bigint, text string, m int"),
        spark.createDataFrame([(*row, "x") for row in items], "id bigint, text string, item string"),
    ).collect()
    assert len(got) == len(set(got))
    assert {tuple(row) for row in got} == best_pairs(docs, items, 10)


def test_empty_tables(spark):
    texts = spark.createDataFrame([(1, "a b")], "id bigint, text string")
    assert item_search.search_items(texts.limit(0), texts).count() == 0
    assert item_search.search_items(texts, texts.limit(0)).count() == 0
