"""All stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b + c for a in ("ba", "ko", "mi", "tu", "re") for b in ("la", "ne", "so", "vi") for c in ("", "n", "r", "s")]


def prose(seed, n=120):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n)).capitalize() + "."


def test_stages_keep_other_columns_and_drop_copies(spark, tmp_path):
    item = prose("benchmark", 12)
    texts = {i: prose(i) for i in range(40)}
    texts |= {100: texts[0], 101: texts[1] + " end", 102: None, 103: "", 104: f"{prose(104)} {item} {prose(105)}"}
    texts |= {200 + i: "$$$ ### *** " * 40 for i in range(10)}
    rows = [(i, text, None if i % 2 else "en", "web", len(text or ""), f"own {i}", i) for i, text in texts.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long, score string, n_words long"),
        "labels": ([(i, int(i < 200), 0) for i in texts if i not in (102, 103)], "doc_id long, quality int, toxic int"),
        "benchmark": ([("item", item), (None, None)], "item_id string, text string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        kept = spark.read.parquet(path)
        if name != "packing":
            assert kept.columns == docs.columns
            assert all((r.score, r.n_words) == (f"own {r.doc_id}", r.doc_id) for r in kept.collect())
            left.append({r.doc_id for r in kept.collect()})
            docs = kept
    assert left[-1] == set(range(40)) | {104}
    clean = {r.doc_id: r for r in docs.collect()}
    assert " ".join(item.split()[1:11]) not in clean[104].text
    assert clean[104].n_chars == len(clean[104].text)
    assert {r.doc_id for r in kept.collect()} == left[-1]
