"""The text operators against plain-Python versions of their rules, on small made-up texts."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from listenhouse.llm import (
    attention,
    decontamination,
    license_scan,
    lm_scoring,
    ngram_join,
    packing,
    quality_model,
    quality_rules,
    sharding,
    token_files,
    url_filter,
)
from listenhouse.llm.subwords import Encoder
from listenhouse.workspace import fresh_location

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SPACED = re.compile("[^\x20\x09-\x0d]+")
ALPHANUMERIC = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LONG = " ".join(f"word{i * i % 977}" for i in range(3000))
# Made up for the tests: odd, repeated, near-equal and empty texts.
TEXTS = [
    None, "", " \n\t ", "one", "One two", LONG, LONG + " tail", LONG.replace("word5 ", "other "), "café  au lait,\n\nà Paris",
    "a b c d e f g h a b c d e f g h", "Released under the MIT License. MIT license; Apache License 2.0", "日本語 の 文", "<|endoftext|> x\x1fy",
    *(f"the quick brown fox number {i % 4} jumps over the lazy dog near the old river bank at noon today ok" for i in range(12)),
]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "clash") for i, t in enumerate(TEXTS)] + [(3, "one", "en", "clash"), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3).persist()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_cached_encoding_equals_encoding_whole_texts(path):
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    odd = [*TEXTS, "  a   b  c   d é", "it's 'll x's a.b,c!? d×.", "\r\n\r\n x", "ΟΔΟΣ a"]
    own = Encoder(path)
    for _ in range(2):  # the second time, all words are known
        ids, starts = own.encode(pa.array(odd))
        for i, text in enumerate(odd):
            assert ids[starts[i] : starts[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids


def encoded(path: str, text: str | None, end: int) -> np.ndarray:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_packing_places_every_token_once(docs, rows, empty):
    limits = packing.Limits(tokens=64, segments=5)
    pieces = packing.pack_documents(docs, BYTE_BPE, 0, limits).collect()
    found = Counter((p.doc_id, p.start + i, t) for p in pieces for i, t in enumerate(np.frombuffer(p.ids, "<u4").tolist()))
    assert found == Counter((d, i, t) for d, text in rows for i, t in enumerate(encoded(BYTE_BPE, text, 0).tolist()))
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in map(sorted, sequences.values()):
        assert len(parts) <= 5 and sum(n for _, n in parts) <= 64
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
    assert packing.pack_documents(empty, BYTE_BPE, 0).count() == 0


def test_packing_limits_loss_bearing_tokens(spark):
    # Made-up instructions: a prompt without loss, then an answer.
    made = [(i, np.arange(n, dtype="<u4").tobytes(), bytes([0] * (n // 3) + [1] * (n - n // 3))) for i, n in enumerate([0, 1, 7, 50, 33, 90, 12])]
    limits = packing.Limits(tokens=40, segments=4, loss_tokens=15)
    pieces = packing.pack_examples(spark.createDataFrame(made, "doc_id long, ids binary, loss binary"), limits).collect()
    assert sum(p.length for p in pieces) == 193
    loss = Counter()
    for p in pieces:
        loss[p.sequence_id] += sum(p.loss)
    assert max(loss.values()) <= 15


def test_token_files_round_trip(spark, docs, rows, empty):
    for table, expected in ((docs, rows), (empty, [])):
        path = fresh_location(spark, "tokens")
        token_files.write_token_files(table, path, WORD_BPE, 1, files=4)
        back = token_files.token_checksums(token_files.read_token_files(spark, path)).orderBy("start").collect()
        sums = Counter((d, zlib.crc32(encoded(WORD_BPE, t, 1).tobytes())) for d, t in expected)
        assert Counter((r.doc_id, r.ids_crc32) for r in back) == sums
        assert [r.start for r in back] == [sum(x.n_tokens for x in back[:i]) for i in range(len(back))]
        ids = [-1 if r.doc_id is None else r.doc_id for r in back]
        assert ids == sorted(ids)


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_passages_of_items_are_found_and_cut(spark, docs, rows, empty, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [("a", "Fox number 1 jumps, over the LAZY dog near the old river bank"), ("b", "au lait"), ("c", None), ("d", ""), ("e", "au lait")]
    marked = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert len(marked) == len(rows)
    for r in marked:
        words, hit, names = ALPHANUMERIC.findall(lower(r.text)), set(), set()
        for name, text in items:
            item = ALPHANUMERIC.findall(lower(text))
            size = min(10, len(item))
            parts = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            at = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in parts]
            hit.update(k for i in at for k in range(i, i + size))
            names |= {name} if at else set()
        assert (r.n_words, r.n_hit, r.hit_items) == (len(words), len(hit), sorted(names))
        assert r.score in ("clash", None)
    frame = spark.createDataFrame(marked, decontamination.find_passages(docs, spark.createDataFrame(items, "item_id string, text string")).schema)
    cut = {r.doc_id: r.text for r in decontamination.remove_passages(frame).collect()}
    assert cut[8] == "café  ,\n\nà Paris" and cut[5] == LONG and 14 not in cut
    assert decontamination.find_passages(empty, spark.createDataFrame([], "item_id string, text string")).count() == 0


@pytest.mark.parametrize("batch_items", [1 << 18, 700])
def test_items_and_texts_with_one_prompt_in_common(spark, monkeypatch, batch_items):
    monkeypatch.setattr(decontamination, "BATCH_ITEMS", batch_items)
    prompt = "answer the following question with one of the four letters below"
    items = spark.createDataFrame([(f"i{i}", f"{prompt} item{i}") for i in range(300)], "item_id string, text string")
    texts = [(i, f"{prompt} text{i}" if i % 3 else f"text{i}") for i in range(600)]
    found = decontamination.find_passages(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), items).collect()
    every = sorted(f"i{i}" for i in range(300))
    assert [(r.doc_id, r.n_hit, r.hit_items) for r in found] == [(i, 11, every) if i % 3 else (i, 0, []) for i, _ in texts]


def test_rules_count_what_texts_repeat(docs, rows, empty):
    for r in quality_rules.measure(docs, [0.0] * quality_rules.BUCKETS).collect():
        words = SPACED.findall(r.text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and r.kept != r.base_failed
    assert quality_rules.measure(empty, [0.0] * quality_rules.BUCKETS).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(docs, rows, empty, spark):
    many = spark.range(5000).selectExpr("id as doc_id", "if(id % 3 = 0, 'the same', repeat('x', int(id % 97))) as text")
    out = sharding.shard(many, 7).collect()
    sizes = Counter()
    for r in out:
        sizes[r.shard] += r.size
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 0.01 * sum(sizes.values()) / 7 + 200
    for shard in sizes:
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(sum(r.shard == shard for r in out)))
    assert Counter((r.doc_id, r.text) for r in sharding.shard(docs, 3).collect()) == Counter(rows)
    assert sharding.shard(empty, 3).count() == 0


def test_similar_groups_equal_brute_force(spark, docs, rows, empty):
    base = LONG.split()[:120]
    near = [(1000 + i, " ".join([*base[: 5 * (i % 7)], f"new{i}", *base[5 * (i % 7) + i % 3 :]])) for i in range(60)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    sets = []
    for doc, text in [*rows, *near]:
        words = SPACED.findall(lower(text))
        sets.append((doc, {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((d for (d, _), h in zip(sets, group, strict=True) if h == g and d is not None), default=None) for g in group}
    expected = Counter((d, len(s), least[g]) for (d, s), g in zip(sets, group, strict=True))
    found = ngram_join.similar_groups(table, 4, 85).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert ngram_join.similar_groups(empty).count() == 0


def test_licenses(docs, empty):
    found = {r.doc_id: r for r in license_scan.license_report(docs).collect()}
    named = found[10]
    assert (named.n_base, named.first_word, named.last_word, named.base_labels) == (3, 3, 7, "apache,mit")
    assert "apache-2.0" in named.labels.split(",") and named.score == 0.95
    assert found[5].labels == "" and found[5].score == 0 and found[0].n_words == 0
    assert len(license_scan.signatures()) > 200 and license_scan.license_report(empty).count() == 0


def test_licenses_with_joined_spellings(spark):
    # Made up for the test.
    spellings = {
        "GPLv2": "gpl-2.0", "GPLv3": "gpl-3.0", "gpl3": "gpl-3.0", "GNU GPLv3": "gpl-3.0", "LGPLv2": "lgpl-2.0", "LGPLv2.1": "lgpl-2.1",
        "LGPLv3": "lgpl-3.0", "AGPLv3": "agpl-3.0", "MPLv1.1": "mpl-1.1", "MPLv2": "mpl-2.0", "MPL2.0": "mpl-2.0", "EUPLv1.2": "eupl-1.2",
        "CDDLv1.0": "cddl-1.0", "GPL v3": "gpl-3.0", "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa-4.0",
        "Creative Commons Attribution-Share Alike 3.0": "cc-by-sa-3.0", "Creative Commons Attribution-NoDerivatives 4.0": "cc-by-nd-4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa-4.0",
    }
    found = license_scan.scan(spark.createDataFrame([(name, f"It is {name}.") for name in spellings], "doc_id string, text string")).collect()
    assert {r.doc_id: [d.label for d in r.detections] for r in found} == {name: [label] for name, label in spellings.items()}
    for r in found:  # all rules find the same as those chosen by keywords
        assert [tuple(d) for d in r.detections] == license_scan.detect(f"It is {r.doc_id}.", license_scan.signatures())


def test_licenses_in_fields_quotes_and_broken_lines(spark):
    # Made up for the test.
    named = {
        '"license": "MIT",': {"mit"}, "License: GPL-2.0-only": {"gpl-2.0"}, "License: BSD": {"bsd"}, "license = 'Apache-2.0'": {"apache-2.0"},
        "See the “Apache License” for details": {"apache"}, "License: none yet": set(), "a license: mitigation first": set(),
        "Neither the name of the\nExample Company\nnor the names of its contributors may be used to endorse": {"bsd-3-clause"},
    }
    found = license_scan.scan(spark.createDataFrame([(text, text) for text in named], "doc_id string, text string")).collect()
    assert {r.doc_id: {d.label for d in r.detections} for r in found} == named
    for r in found:
        assert [tuple(d) for d in r.detections] == license_scan.detect(r.doc_id, license_scan.signatures())


def test_better_detections_suppress_what_they_contain():
    text = " ".join(f"copyright {1990 + i % 30} under the MIT license, BSD license or Apache License, Version 2.0" for i in range(60))
    rules = license_scan.signatures()
    spans = [(s.confidence, m.start(), m.end(), s.label) for s in rules for m in s.pattern.finditer(text)]
    kept = []
    for confidence, start, end, label in sorted(spans, key=lambda d: (-d[0], d[1] - d[2], d[1], d[3])):
        if not any(a <= start and end <= b for _, _, a, b in kept):
            kept.append((label, confidence, start, end))
    assert sorted(license_scan.detect(text, rules)) == sorted(kept) and len(kept) < len(spans)


def test_word_model_and_attention_probabilities(docs, rows, empty):
    found = lm_scoring.score_documents(docs, BYTE_BPE, 50256).collect()
    assert len(found) == len(rows)
    counts = Counter()
    for doc, text in rows:
        if doc is None or zlib.crc32(str(doc).encode()) % 5 != 1:
            counts.update([*SPACED.findall(lower(text)), None])
    total, texts = sum(counts.values()), dict(rows)
    for r in found:
        tokens = [*SPACED.findall(lower(texts[r.doc_id])), None]
        base = sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert lm_scoring.score_documents(empty, BYTE_BPE, 50256).count() == 0


def test_attention_model_learns_from_whole_texts(docs, rows):
    counts = np.zeros(50257)
    for _, text in rows:
        np.add.at(counts, encoded(BYTE_BPE, text, 50256), 1)
    expected = attention.make_classes(counts)
    classes, weights = lm_scoring.fit(docs, BYTE_BPE, 50256, rounds=1)
    assert (classes.of == expected.of).all() and np.allclose(classes.odds, expected.odds) and np.isfinite(weights).all()
    assert all((getattr(classes, name) == getattr(expected, name)).all() for name in ("start", "forks", "turns"))


def test_context_decides_about_every_single_id():
    # Made up: each of 200 equally frequent ids is always followed by the same one, often of a class with others.
    text = np.arange(60_001) * 7 % 200
    classes = attention.make_classes(np.bincount(text).astype(float))
    of = classes.of[text]
    pairs = np.bincount(of[:-1] * attention.CLASSES + of[1:], minlength=attention.CLASSES**2).reshape(attention.CLASSES, -1)
    start = attention.first_weights(pairs, classes)
    weights, uses = attention.train(start, classes, attention.training_windows([text[1:]], text[0]))
    assert uses[attention.ROWS : attention.ROWS + 200].sum() == uses[0] == 60_000

    ids = np.stack([np.full(200, 150), np.arange(200)], axis=1).ravel()
    for vector in (start, weights):
        chances = np.exp(attention.log_probabilities(vector, classes, ids, np.arange(0, 401, 2))[1::2])
        assert chances.sum() == pytest.approx(1, abs=1e-4)
    members = np.bincount(classes.of)[classes.of]
    found = attention.log_probabilities(weights, classes, text[:2001], np.array([0, 2001]))[1:]
    shared = members[text[1:2001]] > 1
    assert shared.sum() > 1000 and found[shared].mean() > -np.log(members[text[1:2001]][shared]).mean() / 2


def test_training_windows_predict_every_class_once():
    parts = [np.arange(n) % attention.CLASSES for n in (5, 0, 100, 64, 7)]
    found = [row for rows in attention.training_windows(parts, 9) for row in rows]
    assert np.concatenate([row[1:] for row in found]).tolist() == np.concatenate(parts).tolist()
    assert [row[0] for row in found] == [9, *(row[-1] for row in found[:-1])]


def test_quality_model_learns_from_labels(spark, empty):
    # Made-up texts: plain sentences are good, shouted ones are not.
    made = [(i, f"{'WORD!! ' * (i % 9 + 9)}{i}" if i % 3 == 0 else f"some plain words, number {i}, of text. " * (i % 7 + 1)) for i in range(600)]
    table = spark.createDataFrame(made, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality int")
    for r in quality_model.score_documents(table, labels).collect():
        assert r.predicted == int(r.doc_id % 3 > 0) and 0 <= r.score <= 1
    assert quality_model.keep_good(table, labels).count() == 400
    assert quality_model.score_documents(empty, labels.limit(0)).count() == 0


def test_urls_follow_the_longest_rule(spark):
    urls = [None, "", "no scheme", "http://A.com", "http://x.com/en/1", "http://www.x.com/en/1?q#f", "https://b.net/es/", "https://bcom/", "http://c.org/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("allow", "com/"), ("block", "x.com/en/"), ("allow", "www.x.com/en/"), ("block", "net/es/")]
    found = {r.page_id: (r.host, r.path, r["rule"], r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert [found[i][:3] for i in range(4)] == [("", "", None)] * 3 + [("a.com", "", None)]
    assert found[4] == ("x.com", "/en/1", "x.com/en/", "block") and found[5] == ("www.x.com", "/en/1", "www.x.com/en/", "allow")
    assert found[6][2:] == ("net/es/", "block") and found[7][2] is None and found[8][3] in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_every_host_suffix_has_its_own_counts(spark):
    # Made-up hosts: one is in a third of the URLs, and each of the others in two.
    hosts = [(f"www.site{i % 5000}.com", i % 5000 % 2 if i < 5000 else None) for i in range(10000)] + [("a.hot.org", 1)] * 5000
    found, n, bad = url_filter.with_suffix_counts(spark.createDataFrame(hosts, "host string, blocked int"))
    assert (n, bad) == (10000, 7500)
    expected = Counter((h, b, 5000, 5000) if h == "a.hot.org" else (h, b, 1, int(h[8:-4]) % 2) for h, b in hosts)
    assert Counter((r.host, r.blocked, r.suffix_n, r.suffix_bad) for r in found.collect()) == expected


def test_labels_of_single_hosts_do_not_hide_what_urls_look_like(spark):
    # Made-up URLs, each with a host of its own: four in five of the long ones are blocked.
    def url(i: int, long: bool, suffix: str) -> str:
        return f"http://h{i}.{suffix}/" + "x" * (60 if long else 10)

    blocked = [(i // 2 % 5 != 0) == (i % 2 == 1) for i in range(2000)]
    urls = [url(i, i % 2 == 1, "bad" if b else "fog") for i, b in enumerate(blocked)] + [url(i, i % 2 == 1, "new") for i in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, [("block", "bad/"), ("allow", "fog/")]).where("rule IS NULL").collect()
    right = sum((r.verdict == "block") == ("x" * 60 in r.url) for r in found)
    assert len(found) == 400 and right > 380
