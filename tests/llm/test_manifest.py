"""Proofs of the document tree, against a tree built from lists."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from listenhouse.llm.manifest import prove_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def build(hashes):
    """The root over ``hashes`` and each one's path: its place in every run, and the run."""
    paths, level, places = [[] for _ in hashes], hashes, list(range(len(hashes)))
    while len(level) > 1:
        for i, place in enumerate(places):
            first = place - place % 8
            paths[i].append((place - first, level[first : first + 8]))
            places[i] = place // 8
        level = [digest(*level[i : i + 8]) for i in range(0, len(level), 8)]
    return level[0], paths


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row[:5])
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: build([leaf_of(r) for r in sorted(trees[lang])]) for lang in order}
    root, above = build([built[lang][0] for lang in order])
    found = []
    for lang, top in zip(order, above, strict=True):
        for row, path in zip(sorted(trees[lang]), built[lang][1], strict=True):
            folded, siblings = leaf_of((*row[:4], row[4] and row[4].replace("C", "c").replace("E", "e"))), []
            for place, run in path + top:
                siblings += run[:place] + run[place + 1 :]
                folded = digest(*run[:place], folded, *run[place + 1 :])
            found.append((row[0], leaf_of(row), built[lang][0], root, digest(*siblings), folded, folded == root))
    return sorted(found)


def text_of(i):
    return ["Changed", "same", None, "", "É stays, E changes"][i % 5]


CASES = {
    "several languages": [(i * 7 % 211, "web", [None, "en", "", "zh", "en"][i % 5], i, text_of(i)) for i in range(211)],
    "a language with one document": [(i, None, "de" if i == 4 else "en", None, text_of(i)) for i in range(9)],
    "more than eight languages": [(i, "web", f"l{i % 11}", i, text_of(i)) for i in range(30)],
    "one language": [(i, "web", "en", i, text_of(i)) for i in range(65)],
    "one document": [(5, "web", "en", 7, "Changed")],
    "no documents": [],
}


@pytest.mark.parametrize("name", CASES)
def test_proofs(spark, name):
    docs = spark.createDataFrame([(*row, "clashing name") for row in CASES[name]], SCHEMA)
    proofs = prove_documents(docs, present_text=F.translate("text", "CE", "ce"))
    want = expected(CASES[name]) if CASES[name] else []
    assert sorted(tuple(r) for r in proofs.collect()) == want


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(1, "web", "en", 1, "a", None)] * 3 + [(None, None, None, None, None, None)] * 2
    proofs = prove_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(proofs) == 5 and all(p["verified"] for p in proofs)
    assert len({p["root"] for p in proofs}) == 1
