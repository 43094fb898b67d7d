"""Token alignment against a plain Python version, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from patronage.llm import token_alignment

TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "the the the", "Ünïcode çà et là, 你好世界!", None, "", " ", "\n\n\t x",
    "a" * 300, "<|endoftext|> <s> </s> <unk>", "naïve  double  spaces   here ", "▁ marks", "0123456789 " * 20, "\x00 null",
    "The quick brown fox", "The quick brown fox", "emoji 🙂🙂 end", "﻿bom", "ＡＢＣ ﬁne", "don't we'll",
]


@pytest.fixture(scope="module")
def tokenizers():
    return token_alignment.Tokenizers.read(os.environ["TOKENIZER_DIR"])


def plain_version(texts: list[str | None], tokenizers) -> list[tuple]:
    left_bpe = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    left_bpe.encode_special_tokens = True
    values = [tokenizers.tokens, token_alignment.piece_bytes(tokenizers.pieces)]
    found, documents = [], Counter()
    for text in texts:
        ids = [left_bpe.encode(" " + (text or ""), add_special_tokens=False).ids, tokenizers.pieces.encode(text or "")]
        joined = [b"".join(own[i] for i in side) for side, own in zip(ids, values, strict=True)]
        if not text or any(each != (" " + text).encode() for each in joined):
            found.append(([], [], [], Counter()))
            continue
        ends = [[sum(len(own[i]) for i in side[: n + 1]) for n in range(len(side))] for side, own in zip(ids, values, strict=True)]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [
            tuple([i for i, end in zip(side, own, strict=True) if low < end <= high] for side, own in zip(ids, ends, strict=True))
            for low, high in zip([0, *common], common, strict=False)
        ]
        links = Counter((a, b) for left, right in groups for a in left for b in right)
        documents.update(links.keys())
        found.append((*ids, groups, links))
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    rows = []
    for left, right, groups, links in found:
        name = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows.append((
            len(left), len(right), len(groups), links.total(), hashlib.sha256(name.encode()).hexdigest() if groups else "",
            sum(n for pair, n in links.items() if documents[pair] == highest[pair[0]]),
            sum(n * documents[pair] for pair, n in links.items()),
        ))
    return rows


@pytest.mark.parametrize("frequent", [1 << 20, 40, 0])
def test_alignment_equals_the_plain_version(spark, tokenizers, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    rows = [(i, text, "x", 0) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, pairs string, row int")
    got = token_alignment.align_tokens(docs, tokenizers).collect()
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert [tuple(r[name] for name in names) for r in sorted(got, key=lambda r: r.id)] == plain_version(TEXTS, tokenizers)
    assert sum(r.n_groups > 0 for r in got) > 10


def test_alignment_of_an_empty_table(spark, tokenizers):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_alignment.align_tokens(docs, tokenizers).count() == 0
