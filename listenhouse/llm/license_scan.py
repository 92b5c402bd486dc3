"""Detect licences named in texts with ordered signature rules.

A rule is a regular expression with a confidence, and it runs only on texts that have one
of its keywords as a word. Where detections overlap, the rule with the higher confidence,
then the longer match, suppresses every detection that lies inside its own; so "Apache License,
Version 2.0" is not also an unversioned Apache license.
"""

from __future__ import annotations

import bisect
import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenhouse.llm.textbatches import ALPHANUMERIC, flat, hash_spans, runs, split_words

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
"""Labels of phrases that count wherever their words stand in a row."""
PHRASE_CONFIDENCE = 0.5
PLAIN = ALPHANUMERIC & (np.arange(256) < 0x80)
"""Bytes of the words that are compared with the rules' keywords."""

# Label, SPDX identifier and how texts name the license. "@" stands for an optional "the".
LICENSES = r"""
apache-1.1 | Apache-1\.1 | apache (?:software )?licen[sc]e,? (?:version |v)?1\.1
apache-2.0 | Apache-2\.0 | apache (?:software )?licen[sc]e,? \(?(?:version |v)?2(?:\.0)?
mit | MIT | (?:mit|expat|x11) licen[sc]e
mit-0 | MIT-0 | mit no attribution
isc | ISC | isc licen[sc]e
bsd-2-clause | BSD-2-Clause | (?:simplified bsd|freebsd|bsd[ -](?:2|two)[ -]clause|(?:2|two)[ -]clause bsd)(?: licen[sc]e)?
bsd-3-clause | BSD-3-Clause | (?:new bsd|modified bsd|bsd[ -](?:3|three)[ -]clause|(?:3|three)[ -]clause bsd)(?: licen[sc]e)?
bsd-4-clause | BSD-4-Clause | (?:original bsd|bsd[ -](?:4|four)[ -]clause|(?:4|four)[ -]clause bsd)(?: licen[sc]e)?
0bsd | 0BSD | (?:zero[ -]clause bsd|bsd zero[ -]clause)(?: licen[sc]e)?
gpl-1.0 | GPL-1\.0(?:-only|-or-later|\+)? | gnu general public licen[sc]e,? (?:version |v)1
gpl-2.0 | GPL-2\.0(?:-only|-or-later|\+)? | (?:gnu general public licen[sc]e|gnu gpl|gpl),? ?\(?(?:version |v)?2(?:\.0)?
gpl-3.0 | GPL-3\.0(?:-only|-or-later|\+)? | (?:gnu general public licen[sc]e|gnu gpl|gpl),? ?\(?(?:version |v)?3(?:\.0)?
lgpl-2.0 | LGPL-2\.0(?:-only|-or-later|\+)? | (?:gnu library general public licen[sc]e|lgpl),? ?(?:version |v)?2(?:\.0)?
lgpl-2.1 | LGPL-2\.1(?:-only|-or-later|\+)? | (?:gnu lesser general public licen[sc]e|lgpl),? ?(?:version |v)?2\.1
lgpl-3.0 | LGPL-3\.0(?:-only|-or-later|\+)? | (?:gnu lesser general public licen[sc]e|lgpl),? ?(?:version |v)?3(?:\.0)?
agpl-3.0 | AGPL-3\.0(?:-only|-or-later|\+)? | (?:gnu affero general public licen[sc]e|agpl),? ?(?:version |v)?3(?:\.0)?
gfdl-1.2 | GFDL-1\.2(?:-only|-or-later)? | gnu free documentation licen[sc]e,? (?:version |v)?1\.2
gfdl-1.3 | GFDL-1\.3(?:-only|-or-later)? | gnu free documentation licen[sc]e,? (?:version |v)?1\.3
mpl-1.1 | MPL-1\.1 | (?:mozilla public licen[sc]e|mpl),? ?(?:version |v)?1\.1
mpl-2.0 | MPL-2\.0 | (?:mozilla public licen[sc]e|mpl),? ?(?:version |v)?2(?:\.0)?
epl-1.0 | EPL-1\.0 | eclipse public licen[sc]e,?(?: -)? ?(?:version |v)?1(?:\.0)?
epl-2.0 | EPL-2\.0 | eclipse public licen[sc]e,?(?: -)? ?(?:version |v)?2(?:\.0)?
cddl-1.0 | CDDL-1\.0 | (?:common development and distribution licen[sc]e|cddl)(?:,? ?(?:version |v)?1\.0)?
cpl-1.0 | CPL-1\.0 | common public licen[sc]e(?:,? ?(?:version |v)?1\.0)?
eupl-1.1 | EUPL-1\.1 | (?:european union public licen[sc]e|eupl),? ?(?:version |v)?\.?1\.1
eupl-1.2 | EUPL-1\.2 | (?:european union public licen[sc]e|eupl),? ?(?:version |v)?\.?1\.2
artistic-1.0 | Artistic-1\.0(?:-Perl)? | artistic licen[sc]e,? (?:version |v)?1\.0
artistic-2.0 | Artistic-2\.0 | artistic licen[sc]e,? (?:version |v)?2\.0
bsl-1.0 | BSL-1\.0 | boost software licen[sc]e(?:,? ?-? ?(?:version |v)?1\.0)?
busl-1.1 | BUSL-1\.1 | business source licen[sc]e(?:,? ?(?:version |v)?1\.1)?
zlib | Zlib | zlib(?:/libpng)? licen[sc]e
libpng | Libpng | libpng licen[sc]e
unlicense | Unlicense | @unlicen[sc]e
wtfpl | WTFPL | (?:do what the f\w+ you want to public licen[sc]e|wtfpl)
cc0-1.0 | CC0-1\.0 | (?:cc0(?:[ -]?1\.0)?|creative commons zero)
cc-by-2.0 | CC-BY-2\.0 | (?:cc[ -]by|creative commons attribution)[ -]2\.0
cc-by-3.0 | CC-BY-3\.0 | (?:cc[ -]by|creative commons attribution)[ -]3\.0
cc-by-4.0 | CC-BY-4\.0 | (?:cc[ -]by|creative commons attribution)[ -]4\.0
cc-by-sa-3.0 | CC-BY-SA-3\.0 | (?:cc[ -]by-sa|creative commons attribution[ -]share ?alike)[ -]3\.0
cc-by-sa-4.0 | CC-BY-SA-4\.0 | (?:cc[ -]by-sa|creative commons attribution[ -]share ?alike)[ -]4\.0
cc-by-nd-4.0 | CC-BY-ND-4\.0 | (?:cc[ -]by-nd|creative commons attribution[ -]no ?derivatives)[ -]4\.0
cc-by-nc-3.0 | CC-BY-NC-3\.0 | (?:cc[ -]by-nc|creative commons attribution[ -]non-?commercial)[ -]3\.0
cc-by-nc-4.0 | CC-BY-NC-4\.0 | (?:cc[ -]by-nc|creative commons attribution[ -]non-?commercial)[ -]4\.0
cc-by-nc-sa-4.0 | CC-BY-NC-SA-4\.0 | (?:cc[ -]by-nc-sa|creative commons attribution[ -]non-?commercial[ -]share ?alike)[ -]4\.0
cc-by-nc-nd-4.0 | CC-BY-NC-ND-4\.0 | (?:cc[ -]by-nc-nd|creative commons attribution[ -]non-?commercial[ -]no ?derivatives)[ -]4\.0
odbl-1.0 | ODbL-1\.0 | (?:open (?:data commons open )?database licen[sc]e|odbl)
odc-by-1.0 | ODC-By-1\.0 | (?:open data commons attribution licen[sc]e|odc-by)
pddl-1.0 | PDDL-1\.0 | (?:public domain dedication and licen[sc]e|pddl)
ofl-1.1 | OFL-1\.1 | sil open font licen[sc]e(?:,? (?:version |v)?1\.1)?
python-2.0 | Python-2\.0 | (?:python software foundation|psf) licen[sc]e
php-3.01 | PHP-3\.01 | php licen[sc]e,? (?:version |v)?3\.01
postgresql | PostgreSQL | postgresql licen[sc]e
openssl | OpenSSL | openssl licen[sc]e
ncsa | NCSA | (?:university of illinois/ncsa|ncsa) (?:open source )?licen[sc]e
ms-pl | MS-PL | microsoft public licen[sc]e
ms-rl | MS-RL | microsoft reciprocal licen[sc]e
osl-3.0 | OSL-3\.0 | open software licen[sc]e,? (?:version |v)?3\.0
afl-3.0 | AFL-3\.0 | academic free licen[sc]e,? (?:version |v)?3\.0
upl-1.0 | UPL-1\.0 | universal permissive licen[sc]e
vim | Vim | vim licen[sc]e
ecl-2.0 | ECL-2\.0 | educational community licen[sc]e
sspl-1.0 | SSPL-1\.0 | server side public licen[sc]e
elastic-2.0 | Elastic-2\.0 | elastic licen[sc]e,? (?:version |v)?2(?:\.0)?
openrail-m | OpenRAIL-M | openrail(?:\+\+)?-m
"""

# Label, confidence, keywords and a passage of the license's own text, or a general remark.
PASSAGES = r"""
mit | 0.9 | granted | permission is hereby granted, free of charge, to any person obtaining a copy
isc | 0.9 | copy | permission to use, copy, modify, and(?:/or)? distribute this software for any purpose
bsd | 0.8 | redistribution | redistribution and use in source and binary forms, with or without modification
bsd-3-clause | 0.9 | endorse | neither the name of [\s\S]{1,80}? nor the names of its contributors may be used to endorse
bsd-4-clause | 0.9 | advertising | all advertising materials mentioning features or use of this software
gpl | 0.9 | redistribute | you can redistribute it and/or modify it under @terms of @gnu general public licen[sc]e
lgpl | 0.9 | redistribute | you can redistribute it and/or modify it under @terms of @gnu lesser general public licen[sc]e
agpl | 0.9 | redistribute | you can redistribute it and/or modify it under @terms of @gnu affero general public licen[sc]e
zlib | 0.9 | warranty | this software is provided 'as-is', without any express or implied warranty
unlicense | 0.9 | unencumbered | this is free and unencumbered software released into the public domain
apache | 0.6 | apache | apache (?:software )?licen[sc]e
gpl | 0.6 | gpl gnu | gnu (?:general public licen[sc]e|gpl)
lgpl | 0.6 | lgpl lesser | (?:lesser general public licen[sc]e|\blgpl\b)
agpl | 0.6 | agpl affero | (?:affero general public licen[sc]e|\bagpl\b)
bsd | 0.5 | bsd | bsd(?:-style)? licen[sc]e
cc-by | 0.5 | cc creative | (?:cc[ -]by\b|creative commons attribution)
public-domain | 0.6 | domain | (?:released|placed|dedicated) (?:in|into|to) @public domain
proprietary | 0.4 | reserved | all rights reserved
copyright | 0.3 | copyright | copyright (?:\(c\)|©)? ?\d{4}
"""

FAMILIES = ("apache", "bsd", "gpl", "lgpl", "agpl", "mpl", "proprietary")
"""What a field such as ``License: BSD`` may name without a version."""
_FIELD = r"""(?<![\w-])licen[sc]ed?["']?\s*[:=]\s*["'(]?"""


@dataclass(frozen=True)
class Signature:
    label: str
    confidence: float
    keywords: tuple[str, ...]
    pattern: re.Pattern[str]


def _signature(label: str, confidence: float, keywords: str, pattern: str) -> Signature:
    spaced = pattern.replace("@", "(?:the )?").replace(" ?", r"\s*").replace(" ", r"\s+").replace(r")?\s+", r")?\s*")
    return Signature(label, confidence, tuple(keywords.split()), re.compile(spaced, re.IGNORECASE))


@functools.cache
def signatures() -> tuple[Signature, ...]:
    """All rules, the most certain first: tags, grants, bare names and URLs of every license, and passages."""
    words = "license licence licensed licenced released distributed"
    found = []
    for line in LICENSES.strip().splitlines():
        label, spdx, name = line.split(" | ")
        found += [
            _signature(label, 1.0, "spdx", rf"spdx-license-identifier:\s*{spdx}(?![\w.+-]*\w)"),
            _signature(label, 0.95, words, rf"(?:licen[sc]ed|released|distributed|available|published) under (?:@terms of )?@{name}(?![\w-])"),
            _signature(label, 0.9, re.match("[A-Za-z0-9]+", spdx)[0].lower(), _FIELD + rf"{spdx}(?![\w.+-]*\w)"),
            _signature(label, 0.7, f"{words} {_first_words(name, spdx)}", rf"(?<![\w-])@{name}(?![\w-])"),
            _signature(label, 0.8, "opensource spdx org", rf"(?:opensource|spdx)\.org/licenses/{spdx}(?![\w-])"),
        ]
    for family in FAMILIES:
        found.append(_signature(family, 0.6, family, _FIELD + rf"{family}(?![\w.+-]*\w)"))
    for line in PASSAGES.strip().splitlines():
        label, confidence, keywords, passage = line.split(" | ", 3)
        found.append(_signature(label, float(confidence), keywords, passage))
    return tuple(sorted(found, key=lambda s: -s.confidence))


def _first_words(name: str, spdx: str) -> str:
    """Plain words with which the name may start, also with the version joined on, as in ``gplv3``.

    A text with the name has one of them.
    """
    plain = set(re.findall(r"[a-z0-9]{2,}", re.sub(r"\\.|\[.*?\]", " ", name)))
    joined = {f"{word}{v}{major}" for word in plain for v in ("", "v") for major in re.findall(r"-(\d)", spdx)}
    return " ".join(sorted(plain | joined))


def detect(text: str, rules: list[Signature]) -> list[tuple[str, float, int, int]]:
    """Label, confidence, start and end of each detection that no better one contains."""
    spans = [(s.confidence, m.start(), m.end(), s.label) for s in rules for m in s.pattern.finditer(text)]
    kept: list[tuple[str, float, int, int]] = []
    # Kept detections that no other one contains: both their starts and their ends ascend.
    starts: list[int] = []
    ends: list[int] = []
    for confidence, start, end, label in sorted(spans, key=lambda d: (-d[0], d[1] - d[2], d[1], d[3])):
        before = bisect.bisect_right(starts, start)
        if before and ends[before - 1] >= end:
            continue
        kept.append((label, confidence, start, end))
        inner = slice(bisect.bisect_left(starts, start), bisect.bisect_right(ends, end))
        starts[inner], ends[inner] = [start], [end]
    return sorted(kept, key=lambda d: d[2])


def _hashes(words: list[str]) -> np.ndarray:
    joined = np.frombuffer("".join(words).encode(), np.uint8)
    lengths = np.array([len(w.encode()) for w in words])
    return hash_spans(joined, np.cumsum(lengths) - lengths, lengths)


def scan(docs: DataFrame) -> DataFrame:
    """The licenses that each whole text names.

    ``docs`` needs ``doc_id`` and ``text``; rows with a null or empty text have no
    detections, and repeated rows have each their own result. One row per document:
    ``doc_id``, ``n_words``, ``phrases`` (label and word number of each of ``PHRASES``, in
    order) and ``detections`` (label, confidence, start and end character).
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = signatures()
        keywords = sorted({k for rule in rules for k in rule.keywords})
        keys = _hashes(keywords)
        by_key = np.argsort(keys)
        wanted = {p: _hashes(p.split()) for p in PHRASES}
        for run in runs(batches, "text"):
            texts = run.column("text")
            words = split_words(texts, ALPHANUMERIC)
            hashes = words.hashes()
            text = np.repeat(np.arange(len(texts)), np.diff(words.first))
            phrases: list[list[dict]] = [[] for _ in range(len(texts))]
            for phrase, parts in wanted.items():
                at = np.flatnonzero(hashes[: max(len(hashes) - len(parts) + 1, 0)] == parts[0])
                for k, part in enumerate(parts[1:], 1):
                    at = at[hashes[at + k] == part]
                at = at[text[at] == text[at + len(parts) - 1]]
                for i, n in zip(text[at].tolist(), (at - words.first[text[at]]).tolist(), strict=True):
                    phrases[i].append({"label": PHRASES[phrase], "word": n})
            if (flat(texts)[0] >= 0x80).any():  # other signs, such as curly quotes, stick to words otherwise
                words_only = split_words(texts, PLAIN)
                hashes, text = words_only.hashes(), np.repeat(np.arange(len(texts)), np.diff(words_only.first))
            place = np.minimum(np.searchsorted(keys[by_key], hashes), len(keys) - 1)
            known = np.flatnonzero(keys[by_key][place] == hashes)
            present: dict[int, set[str]] = {}
            for i, k in set(zip(text[known].tolist(), by_key[place[known]].tolist(), strict=True)):
                present.setdefault(i, set()).add(keywords[k])
            detections: list[list[dict]] = [[] for _ in range(len(texts))]
            for i, has in present.items():
                chosen = [rule for rule in rules if not has.isdisjoint(rule.keywords)]
                detections[i] = [
                    {"label": label, "confidence": confidence, "start": start, "end": end}
                    for label, confidence, start, end in detect(texts[i].as_py(), chosen)
                ]
            yield pa.RecordBatch.from_arrays(
                [
                    run.column("doc_id"),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.array([sorted(p, key=lambda d: d["word"]) for p in phrases], pa.list_(_struct(label=pa.string(), word=pa.int64()))),
                    pa.array(detections, pa.list_(_struct(label=pa.string(), confidence=pa.float64(), start=pa.int64(), end=pa.int64()))),
                ],
                names=["doc_id", "n_words", "phrases", "detections"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find,
        f"doc_id {kind}, n_words long, phrases array<struct<label: string, word: long>>, "
        "detections array<struct<label: string, confidence: double, start: long, end: long>>",
    )


def _struct(**fields: pa.DataType) -> pa.DataType:
    return pa.struct(list(fields.items()))


def license_report(docs: DataFrame) -> DataFrame:
    """``scan`` as one flat row per document; ``score`` is the best confidence, or 0."""
    starts = F.transform("phrases", lambda p: p["word"])
    base = F.transform("phrases", lambda p: p["label"])
    found = F.transform("detections", lambda d: d["label"])
    best = F.array_max(F.transform("detections", lambda d: d["confidence"]))
    least = F.when(F.size("phrases") > 0, PHRASE_CONFIDENCE).otherwise(0.0)
    return scan(docs).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, found)), ",").alias("labels"),
        F.greatest(least, F.coalesce(best, F.lit(0.0))).alias("score"),
    )
