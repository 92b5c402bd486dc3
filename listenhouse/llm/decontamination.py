"""Find and remove passages of evaluation items in training documents.

The items' texts become a set of hashed word windows that every task holds in memory.
Each document's windows are looked up there, and a hit counts once its words agree with
the item's one by one. Memory stays bounded for any number of items: they are dealt to
blocks of limited size, and each block takes one pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenhouse.llm.textbatches import ALPHANUMERIC, flat, runs, spans, split_words, windows

BLOCK_BYTES = 16 << 20
"""Bytes of item texts whose windows a task holds at once."""
BATCH_ITEMS = 1 << 18
"""Item ids that the texts of one output batch list, but for a single text with more."""
ADDED = ("n_words", "n_hit", "hit_items", "hit_spans")


class ItemWindows:
    """The distinct windows of some items, by size: full windows, and shorter items as a whole."""

    def __init__(self, names: list[str], texts: pa.Array, size: int) -> None:
        words = split_words(texts, ALPHANUMERIC)
        self.words = words.hashes()
        self.names, named = np.unique(np.array(names, dtype=object), return_inverse=True)
        lengths = np.diff(words.first)
        item = np.repeat(np.arange(len(names)), lengths)
        self.sets = []
        owners, ends, total, distinct = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], 0, 0
        for width in sorted({size, *(int(n) for n in lengths if 0 < n < size)}):
            at = np.arange(max(len(self.words) - width + 1, 0))
            whole = item[at] == item[at + width - 1]
            at = at[whole & ((lengths[item[at]] == width) if width < size else True)]
            keys = windows(self.words, width)[at]
            order = np.argsort(keys, kind="stable")
            keys, at = keys[order], at[order]
            fresh = np.ones(len(at), bool)
            fresh[1:] = keys[1:] != keys[:-1]
            for k in range(width):
                fresh[1:] |= self.words[at[1:] + k] != self.words[at[:-1] + k]
            first = np.flatnonzero(fresh)
            seen = np.zeros(1 << 22, bool)
            seen[(keys & np.uint64(len(seen) - 1)).astype(np.int64)] = True
            self.sets.append((width, keys[first], at[first], distinct, seen))
            owners.append(named[item[at]])
            ends.append(np.append(first[1:], len(at))[: len(first)] + total)
            total, distinct = total + len(at), distinct + len(first)
        self.owners, self.ends = np.concatenate(owners), np.concatenate(ends)

    def find(self, words: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per size: where windows of ``words`` equal an item's, and that window's number. ``text`` numbers each word's text."""
        for width, keys, places, number, seen in self.sets:
            found = windows(words, width)
            at = np.flatnonzero(seen[(found & np.uint64(len(seen) - 1)).astype(np.int64)])
            at = at[text[at] == text[at + width - 1]]
            low = np.searchsorted(keys, found[at], side="left")
            many = np.searchsorted(keys, found[at], side="right") - low
            pairs = spans(low, many)  # several only where hashes collide
            at = np.repeat(at, many)
            equal = np.ones(len(at), bool)
            for k in range(width):
                equal &= words[at + k] == self.words[places[pairs] + k]
            yield width, at[equal], pairs[equal] + number

    def items(self, numbers: np.ndarray) -> np.ndarray:
        """The distinct ids, in order, of the items that have any of these windows."""
        starts = self.ends[numbers]
        return self.names[np.unique(self.owners[spans(starts, self.ends[numbers + 1] - starts)])]


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Mark the words of ``docs`` that lie in a window of ``size`` words of a benchmark item.

    Words are runs of letters and digits, ASCII letters lower-cased. An item of fewer words
    is one window; an item or document without words, or with a null text, has none.
    ``docs`` needs ``text`` and keeps all its columns and rows; ``benchmark`` needs
    ``item_id`` and ``text``. Added, in place of columns of these names: ``n_words``,
    ``n_hit`` (words in any occurrence), ``hit_items`` (the items' ids as strings, distinct
    and sorted) and ``hit_spans`` (start and end bytes of the passages in the text, in turn).
    """
    if size < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    items = items.where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = max(1, math.ceil(2 * total / BLOCK_BYTES))  # twice, as the blocks differ in size
    out = docs.drop(*ADDED)
    plain = out.columns
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        rows = part.toArrow()  # one block is bounded
        texts = pa.concat_arrays([pa.array([], rows.schema.field("text").type), *rows.column("text").chunks])
        found = ItemWindows(rows.column("item_id").to_pylist(), texts, size)
        shared = docs.sparkSession.sparkContext.broadcast(found)
        out = _mark(out, plain, shared, first=block == 0)
    return out


def _with_items(rows: pa.RecordBatch, items: list[list[str]], plain: list[str]) -> pa.RecordBatch:
    return rows.append_column("hit_items", pa.array(items, pa.list_(pa.string()))).select([*plain, *ADDED])


def _mark(docs: DataFrame, plain: list[str], shared, first: bool) -> DataFrame:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "text"):
            words = split_words(run.column("text"), ALPHANUMERIC)
            text = np.repeat(np.arange(run.num_rows), np.diff(words.first))
            begin = words.at
            end = begin + np.diff(words.ends)
            base = flat(run.column("text"))[1]
            edges = np.zeros(len(words) + 1, np.int64)
            if not first:
                for i, old in enumerate(run.column("hit_spans").to_pylist()):
                    inner = np.array(old, np.int64) + base[i]
                    np.add.at(edges, np.searchsorted(begin, inner[0::2]), 1)
                    np.add.at(edges, np.searchsorted(begin, inner[1::2]), -1)
            met = [np.zeros((2, 0), np.int64)]
            for width, at, window in shared.value.find(words.hashes(), text):
                np.add.at(edges, at, 1)
                np.add.at(edges, at + width, -1)
                met.append(np.unique(np.stack([text[at], window]), axis=1))
            pairs = np.concatenate(met, axis=1)
            pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
            own = np.searchsorted(pairs[0], np.arange(run.num_rows + 1))
            hit = np.cumsum(edges[:-1]) > 0
            before = np.concatenate([[0], np.cumsum(hit)])
            same = np.zeros(len(words), bool)
            same[1:] = hit[1:] & hit[:-1] & (text[1:] == text[:-1])
            opens = np.flatnonzero(hit & ~same)
            closes = np.flatnonzero(hit & ~np.append(same[1:], False))
            bounds = np.stack([begin[opens] - base[text[opens]], end[closes] - base[text[closes]]], axis=1).ravel()
            lists = 2 * np.searchsorted(text[opens], np.arange(run.num_rows + 1))
            done = pa.RecordBatch.from_arrays(
                [
                    *(run.column(name) for name in plain),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.array(before[words.first[1:]] - before[words.first[:-1]], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(bounds, pa.int64())),
                ],
                names=[*plain, "n_words", "n_hit", "hit_spans"],
            )
            # One text can list all items, so the lists of a run are made and passed on in parts.
            start, size, items = 0, 0, []
            for i in range(run.num_rows):
                names = shared.value.items(pairs[1, own[i] : own[i + 1]]).tolist() if own[i] < own[i + 1] else []
                if not first and (old := run.column("hit_items")[i].as_py()):
                    names = sorted({*old, *names})
                if items and size + len(names) > BATCH_ITEMS:
                    yield _with_items(done.slice(start, i - start), items, plain)
                    start, size, items = i, 0, []
                items.append(names)
                size += len(names)
            yield _with_items(done.slice(start), items, plain)

    kinds = (T.LongType(), T.LongType(), T.ArrayType(T.StringType()), T.ArrayType(T.LongType()))
    added = [T.StructField(name, kind) for name, kind in zip(ADDED, kinds, strict=True)]
    return docs.mapInArrow(mark, T.StructType([*docs.select(*plain).schema.fields, *added]))


def remove_passages(marked: DataFrame, drop_above: float = 0.5) -> DataFrame:
    """Cut the marked passages out of the texts of ``find_passages``.

    A document of which more than ``drop_above`` of the words are hit goes as a whole.
    Texts without a hit stay as they are.
    """
    kept = marked.where(F.col("n_hit") <= F.lit(drop_above) * F.col("n_words"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = batch.column("text").to_pylist()
            for i, bounds in enumerate(batch.column("hit_spans").to_pylist()):
                if bounds:
                    whole = texts[i].encode()
                    starts, ends = [0, *bounds[1::2]], [*bounds[0::2], len(whole)]
                    texts[i] = b"".join(whole[a:b] for a, b in zip(starts, ends, strict=True)).decode()
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return kept.mapInArrow(cut, kept.schema)


def contamination_report(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """One row per document: its words, hit words and the items they come from, as a digest."""
    return find_passages(docs.select("doc_id", "text"), benchmark, size).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
