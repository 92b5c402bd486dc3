"""A quality classifier whose every decision can be read off small tables.

The model is a generalised additive one with pairwise interactions. Each feature of a text
falls into a bin, and the score adds up one table entry per feature and per chosen pair of
features. The tables grow by boosting: shallow trees over the bins take turns, feature by
feature, so that no feature takes what another explains as well.

Features of all texts are computed in one pass and stored; fitting takes a bounded sample
of labelled rows on the driver, and scoring looks up tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenhouse.llm.textbatches import NOT_SPACE, flat, runs, split_words

SAMPLE_ROWS = 50_000
"""Labelled rows that a fit takes at most, the same ones every time."""
THRESHOLD = 0.3

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_STOP = np.isin(_BYTES, [ord(c) for c in ".,;:!?"])
_OTHER = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_DIGIT & ~_STOP & ~np.array([chr(i).isalpha() for i in range(256)])
FEATURES = (
    "log_words", "word_length", "upper", "digits", "stops", "signs", "beyond_ascii", "short_words", "long_words",
    "signs_only", "repeats_last", "distinct_words", "lines", "closed_words",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; all but the first are 0 for texts without words."""
    data, starts = flat(texts)
    words = split_words(texts, NOT_SPACE, lower=False)
    hashes, lengths = words.hashes(), np.diff(words.ends)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    count = np.diff(words.first)
    letters = np.maximum(np.diff(words.ends[words.first]), 1)

    def per_byte(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[data])])[starts]) / letters

    def per_word(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[words.first]) / np.maximum(count, 1)

    last = words.letters[words.ends[1:] - 1] if len(words) else np.zeros(0, np.uint8)
    solid = np.concatenate([[0], np.cumsum(~(_OTHER | _STOP)[words.letters])])
    same = np.zeros(len(words), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((hashes, text))
    fresh = np.ones(len(words), bool)
    fresh[order[1:]] = (hashes[order[1:]] != hashes[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    return np.stack(
        [
            np.log1p(count),
            per_word(lengths),
            per_byte(_UPPER),
            per_byte(_DIGIT),
            per_byte(_STOP),
            per_byte(_OTHER),
            per_byte(_BYTES >= 0x80),
            per_word(lengths <= 3),
            per_word(lengths > 9),
            per_word(np.diff(solid[words.ends]) == 0),
            per_word(same),
            per_word(fresh) * np.minimum(1, np.sqrt(count / 200)),  # long texts repeat words anyway
            per_byte(_BYTES == 0x0A),
            per_word(_STOP[last]),
        ],
        axis=1,
    ).astype(np.float32)


def _steps(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values of a tree over ordered bins."""
    out = np.full(len(gradient), gradient.sum() / (weight.sum() + 1.0))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g**2 / (w + 1.0) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1.0)
        cut = int(np.argmax(gain)) + 1
        out[:cut] = _steps(gradient[:cut], weight[:cut], depth - 1)
        out[cut:] = _steps(gradient[cut:], weight[cut:], depth - 1)
    return out


def _quarters(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf values of a tree over two features: cut the first, then either side on the second."""
    best, out = -1.0, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        halves = []
        for part in (slice(None, cut), slice(cut, None)):
            g, w = gradient[part].sum(axis=0), weight[part].sum(axis=0)
            halves.append((part, _steps(g, w, 1), g))
        gain = sum(float((values * g).sum()) for _, values, g in halves)
        if gain > best:
            best = gain
            for part, values, _ in halves:
                out[part] = values
    return out


@dataclass
class QualityModel:
    """``edges`` hold each feature's bin borders; the tables hold what each bin adds."""

    edges: list[np.ndarray]
    base: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(features), self.base)
        for i, table in enumerate(self.single):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return 1.0 / (1.0 + np.exp(-total))


def fit(features: np.ndarray, good: np.ndarray, rounds: int = 60, pairs: int = 6, rate: float = 0.2, bins: int = 24) -> QualityModel:
    """Boost the tables on rows with label ``good`` (0 or 1). Without rows, every score is 0.5."""
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) if len(column) else np.zeros(0) for column in features.T]
    share = (good.sum() + 1) / (len(good) + 2)
    model = QualityModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    binned = model.bins(features)
    total = np.full(len(good), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1.0 / (1.0 + np.exp(-total))
        return good - chance, chance * (1 - chance)

    for _ in range(rounds):
        for i, table in enumerate(model.single):
            gradient, weight = slopes()
            sums = (np.bincount(binned[:, i], x, len(table)) for x in (gradient, weight))
            step = rate * _steps(*sums, depth=2)
            table += step
            total += step[binned[:, i]]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(edges[i]) + 1, len(edges[j]) + 1
        cell = binned[:, i] * shape[1] + binned[:, j]
        return tuple(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in slopes())

    def gain(pair: tuple[int, int]) -> float:
        gradient, weight = grid(*pair)
        return float((_quarters(gradient, weight) * gradient).sum())

    for pair in sorted(combinations(range(len(edges)), 2), key=gain, reverse=True)[:pairs]:
        model.pairs[pair] = np.zeros((len(edges[pair[0]]) + 1, len(edges[pair[1]]) + 1))
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * _quarters(*grid(i, j))
            table += step
            total += step[binned[:, i], binned[:, j]]
    return model


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "text"):
            rows = text_features(run.column("text"))
            flat_rows = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(FEATURES)).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([run.column("doc_id"), flat_rows], names=["doc_id", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, features array<float>")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on(features: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on the labelled rows of ``with_features`` that are not held out, ``sample_rows`` at most."""
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    rows = features.where(~held_out()).join(known, "doc_id")
    sample = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows).select("features", "quality").toPandas()
    matrix = np.array(sample["features"].tolist(), np.float32).reshape(len(sample), len(FEATURES))
    return fit(matrix, sample["quality"].to_numpy(np.float64))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The chance of each document to be labelled good, from its text alone.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and ``quality``, and
    other values than 0 and 1 don't count. One row per document, repeated rows and null
    ids too: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``THRESHOLD`` on).
    A null text scores like an empty one.
    """
    features = with_features(docs).checkpoint()
    shared = docs.sparkSession.sparkContext.broadcast(fit_on(features, labels))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            scores = pa.array(shared.value.score(matrix))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = features.mapInArrow(look_up, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``score_documents`` predicts to be good, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_on(with_features(docs), labels))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "text"):
            yield run.filter(pa.array(shared.value.score(text_features(run.column("text"))) >= THRESHOLD))

    return docs.mapInArrow(good, docs.schema)
