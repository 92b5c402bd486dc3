"""The trusted-text weights and scores, counted again word by word."""

from __future__ import annotations

import math
import re
import struct
from collections import Counter

import pytest
import xxhash

from listenhouse.llm import quality_rules

TEXTS = ["a b a b c", "the cat sat on the mat", None, "", "the dog sat", "zzz qqq\nzzz", "the cat", "é the"] * 3


def buckets(text):
    def after(number, seed):
        return xxhash.xxh64(struct.pack("<Q", number), seed=seed).intdigest()

    words = [xxhash.xxh64(w.encode(), seed=42).intdigest() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    pairs = [after(two, after(one, 42)) for one, two in zip(words, words[1:], strict=False)]
    pairs += [after(words[-1], 42)] if words else []
    return [((h - (1 << 64) if h >> 63 else h) % quality_rules.BUCKETS) for h in words + pairs]


@pytest.mark.parametrize("labels", [[(1, 1), (4, 1), (4, 1), (9, 0), (None, 1), (999, 1)], []])
def test_weights_and_scores(spark, labels):
    docs = spark.createDataFrame([*enumerate(TEXTS), (4, "a repeated id"), (None, "no id")], "doc_id long, text string")
    good = {i for i, quality in labels if quality == 1 and i is not None}
    rows = [tuple(r) for r in docs.collect()]
    every = Counter(b for _, text in rows for b in buckets(text))
    trusted = Counter(b for i, text in rows if i in good for b in buckets(text))
    size = quality_rules.BUCKETS
    weight = dict.fromkeys(every, 0.0)
    if trusted:
        for b, n in every.items():
            share = n / every.total()
            weight[b] = math.log((trusted[b] + size * share) / (trusted.total() + size) / share)
    judged = quality_rules.judge(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    want = sorted((text or "", round(sum(weight[b] for b in buckets(text)) / max(1, len(buckets(text))), 9)) for _, text in rows)
    assert sorted((r.text or "", round(r.score, 9)) for r in judged) == want
