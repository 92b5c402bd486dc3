"""Groups of equal texts, against a dictionary of whole texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from listenhouse.llm.exact_copies import copy_groups, equal_texts

SCHEMA = "doc_id long, text string, kept string"


def expected(rows):
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[text or ""].append(i)
    found = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return sorted(found, key=repr)


def groups_of(spark, rows):
    return sorted((tuple(r) for r in copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)


def test_groups_equal_whole_texts(spark):
    long = "a long text that goes on " * 4000
    texts = [None, "", " ", "a", "A", "a ", "é", "é", "x" * 16, "x" * 17, "x" * 80, long, long + ".", long[:-1]]
    rows = [(i, texts[i % len(texts)], "clashing name") for i in range(60)]
    rows += [(100 + i, "the same text " * 20, None) for i in range(300)]
    rows += [(1000 + i, f"{'a header that all of these share ' * 9}{i % 150}", None) for i in range(300)]
    assert groups_of(spark, rows) == expected(rows)


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "a", None), (1, "a", None), (None, "a", None), (None, "b", None), (2, "c", None)]
    assert groups_of(spark, rows) == expected(rows)


def test_no_rows(spark):
    assert groups_of(spark, []) == []


def test_texts_that_end_where_a_piece_ends_are_told_apart():
    texts = [b"x" * 16, b"x" * 16, b"x" * 15, b"x" * 80, b"x" * 80, b"x" * 81, b"", b""]
    assert sorted(equal_texts(texts)) == [[0, 1], [2], [3, 4], [5], [6, 7]]
