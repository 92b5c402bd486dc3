"""Link documents whose sets of word n-grams have a high Jaccard similarity, exactly.

Equal sets count as one. Every set is ordered with its rare n-grams first; two similar sets
then share two n-grams among the first few, so only those few are joined, and pairs that meet
at one of them alone are dropped. Length, position and suffix filters drop most others before
their whole sets are compared.

Large groups of near copies don't turn into all their pairs. First every set is compared
with a few others only, the same ones wherever they have a leading n-gram. What links is one
component from then on, and the join goes on only between sets of different components, so no
link between components is lost, whatever the order of the n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenhouse.llm.components import connected_components
from listenhouse.llm.textbatches import NOT_SPACE, hash_spans, mix, runs, split_words, windows

FREQUENT = 1 << 20
"""N-grams with more than one ``FREQUENT``-th of all occurrences are ordered by their count."""
DRAWS = 6
"""Sets of each leading n-gram that all others with it are compared with at first."""
SKETCH_BITS = 4096
"""Bits of a set's parity sketch: each n-gram of the set flips the bit that its hash names."""
BITMAP_BITS = 27


@dataclass
class _Sets:
    """The n-gram occurrences of several texts, unordered."""

    grams: np.ndarray
    text: np.ndarray
    keys: np.ndarray
    """One hash per text of its id and n-grams."""


def _read_sets(run: pa.RecordBatch, size: int) -> _Sets:
    words = split_words(run.column("text"), NOT_SPACE)
    hashes, counts = words.hashes(), np.diff(words.first)
    owner = np.repeat(np.arange(run.num_rows), counts)
    grams = windows(hashes, size)
    whole = owner[: len(grams)] == owner[size - 1 :] if len(grams) else np.zeros(0, bool)
    grams, text = grams[whole], owner[: len(grams)][whole]
    for short in range(1, size):
        few = np.flatnonzero(counts == short)
        if len(few):
            grams = np.concatenate([grams, windows(hashes, short)[words.first[few]] ^ np.uint64(short)])
            text = np.concatenate([text, few])
    order = np.argsort(text, kind="stable")
    grams, text = grams[order], text[order]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
    bounds = np.searchsorted(text, np.arange(run.num_rows + 1))
    names = [repr(name).encode() for name in run.column("doc_id").to_pylist()]
    lengths = np.array([len(n) for n in names], np.int64)
    ids = hash_spans(np.frombuffer(b"".join(names), np.uint8), np.cumsum(lengths) - lengths, lengths)
    return _Sets(grams, text, mix(sums[bounds[1:]] - sums[bounds[:-1]] + ids))


def _frequent(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, sorted, and their counts. Rarer ones are left out per task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            grams, counts = np.unique(np.concatenate(waiting), return_counts=True)
            many = counts > 2
            total = pa.array([0, *grams[many].view(np.int64)], pa.int64()), pa.array([counts.sum(), *counts[many]], pa.int64())
            waiting.clear()
            return pa.RecordBatch.from_arrays(list(total), names=["gram", "n"])

        for run in runs(batches, "text"):
            waiting.append(_read_sets(run, size).grams)
            if sum(map(len, waiting)) > 4_000_000:
                yield counted()
        if waiting:
            yield counted()

    counts = docs.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()
    total = counts.where("gram = 0").agg(F.sum("n")).first()[0] or 0  # the row of gram 0 counts all
    found = counts.where((F.col("gram") != 0) & (F.col("n") * FREQUENT > total)).toArrow()  # at most FREQUENT rows
    grams = found.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], found.column("n").to_numpy()[order]


def _sketches(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The parity sketches of several sets, end to end; set ``i`` is ``grams[first[i]:first[i + 1]]``."""
    bits = (grams % np.uint64(SKETCH_BITS)).astype(np.int64)
    parts = [np.zeros(0, np.int64)]
    for at in range(0, len(first) - 1, 128):  # keeps the counts small
        some = first[at : at + 129]
        owner = np.repeat(np.arange(len(some) - 1), np.diff(some))
        flips = np.bincount(owner * SKETCH_BITS + bits[some[0] : some[-1]], minlength=(len(some) - 1) * SKETCH_BITS)
        parts.append(np.packbits((flips & 1).astype(np.uint8)).view(np.int64))
    return np.concatenate(parts)


def _signed(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document its set's id, size, parity sketch and leading n-grams."""
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = frequent.value
        for run in runs(batches, "text"):
            sets = _read_sets(run, size)
            often = np.zeros(len(sets.grams), np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, sets.grams), len(common) - 1)
                often = np.where(common[at] == sets.grams, counts[at], 0)
            order = np.lexsort((sets.grams, often, sets.text))
            grams, text = sets.grams[order], sets.text[order]
            fresh = np.ones(len(grams), bool)
            fresh[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
            grams, text = grams[fresh], text[fresh]
            first = np.searchsorted(text, np.arange(run.num_rows + 1))
            n = np.diff(first)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
            set_ids = mix(sums[first[1:]] - sums[first[:-1]])
            sketch = _sketches(grams, first)
            edges = np.arange(run.num_rows + 1, dtype=np.int32) * (SKETCH_BITS // 64)
            leading = np.minimum(n, n - (percent * n + 99) // 100 + 2)
            chosen = np.arange(len(grams)) - first[text] < leading[text]
            starts = np.concatenate([[0], np.cumsum(leading)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    run.column("doc_id"),
                    pa.array(sets.keys.view(np.int64)),
                    pa.array(set_ids.view(np.int64)),
                    pa.array(n, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(sketch)),
                    pa.ListArray.from_arrays(pa.array(starts), pa.array(grams[chosen].view(np.int64))),
                ],
                names=["doc_id", "row_key", "set_id", "n", "sketch", "leading"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"doc_id {kind}, row_key long, set_id long, n long, sketch array<long>, leading array<long>").checkpoint()


def _may_differ(x: Column, y: Column, percent: int) -> Column:
    """The most n-grams that only one of two linked sets may have."""
    total = x["n"] + y["n"]
    return total - 2 * F.ceil(percent * total / (100 + percent) - 1e-9)


_FOLDS = [f"fold{i}" for i in range(8)]
"""A shorter sketch in eight numbers, which travels with each leading n-gram of undecided sets."""


def _fold(i: int) -> Column:
    parts = [F.get("sketch", F.lit(at)) for at in range(i, SKETCH_BITS // 64, len(_FOLDS))]
    return reduce(lambda one, other: one.bitwiseXOR(other), parts)


def _flips(x: Column, y: Column) -> Column:
    """Bits in which two parity sketches differ: at most the n-grams that only one set has."""
    return F.aggregate(F.zip_with(x, y, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)


def _may_link(percent: int) -> Column:
    """Filters on a pair ``x``, ``y`` that share a leading n-gram."""
    x, y = F.col("x"), F.col("y")
    total, differ = x["n"] + y["n"], _may_differ(x, y, percent)
    length = F.least(x["n"], y["n"]) * 100 >= F.greatest(x["n"], y["n"]) * percent
    reach = F.least(x["at"], y["at"]) + F.least(x["n"] - x["at"], y["n"] - y["at"])
    return length & (2 * reach >= total - differ) & (F.bit_count(x["folded"].bitwiseXOR(y["folded"])) <= differ)


def _meet_often(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of set ids that meet at two leading n-grams, one row each.

    Linked sets have two in common there, unless they are so small that one is all they need.
    """
    x, y = F.col("x"), F.col("y")
    need = F.least(F.lit(2), F.ceil(percent * F.greatest(x["n"], y["n"]) / 100 - 1e-9))
    ids = pairs.select(F.greatest(x["set_id"], y["set_id"]).alias("a"), F.least(x["set_id"], y["set_id"]).alias("b"), need.alias("need"))
    return ids.groupBy("a", "b").agg(F.count("*").alias("met"), F.first("need").alias("need")).where("met >= need").select("a", "b")


def _close(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of set ids whose whole sketches allow a link."""
    side = sets.select("set_id", F.struct("n", "sketch").alias("side"))
    both = pairs.join(side.toDF("a", "x"), "a").join(side.toDF("b", "y"), "b")
    x, y = F.col("x"), F.col("y")
    return both.where(_flips(x["sketch"], y["sketch"]) <= _may_differ(x, y, percent)).select("a", "b")


def _packed(grams: np.ndarray) -> bytes:
    """The first 48 bits of each n-gram's hash, sorted; equal bytes lie together and compress well."""
    return np.unique(grams >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def _unpacked(data: pa.Buffer) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(6, -1)
    wide = np.zeros((planes.shape[1], 8), np.uint8)
    wide[:, :6] = planes.T
    return wide.view("<u8").ravel()


def _verified(pairs: DataFrame, docs: DataFrame, keys: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of set ids that are similar indeed.

    Only sets in pairs are read again, each from one document (``keys``). A bitmap of fixed
    size tells which; it may let others through, which then find no pair.
    """
    needed = pairs.select(F.col("a").alias("set_id")).union(pairs.select(F.col("b").alias("set_id"))).distinct()
    bit = F.shiftrightunsigned("row_key", 64 - BITMAP_BITS)
    bits = needed.join(keys, "set_id").select(F.shiftright(bit, 15).alias("bucket"), F.pmod(bit, F.lit(1 << 15)).alias("bit"))
    rows = bits.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()  # 16 MB at most
    bitmap = np.zeros((1 << (BITMAP_BITS - 15), 1 << 12), np.uint8)
    for row in rows:
        bitmap[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "text"):
            sets = _read_sets(run, size)
            at = (sets.keys >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
            first = np.searchsorted(sets.text, np.arange(run.num_rows + 1))
            chosen = np.flatnonzero((wanted.value[at >> 3] >> (at & 7)) & 1)
            grams = [_packed(sets.grams[first[i] : first[i + 1]]) for i in chosen]
            columns = [pa.array(sets.keys[chosen].view(np.int64)), pa.array(grams, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["row_key", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                one, two = (_unpacked(batch.column(c)[i].as_buffer()) for c in ("grams_a", "grams_b"))
                shared = len(np.intersect1d(one, two, assume_unique=True))
                similar[i] = 100 * shared >= percent * (len(one) + len(two) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    texts = docs.mapInArrow(read, "row_key long, grams binary")
    named = pairs.join(keys.toDF("a", "key_a"), "a").join(keys.toDF("b", "key_b"), "b")
    one = named.join(texts.toDF("key_a", "grams_a"), "key_a").select("a", "b", "key_b", "grams_a")
    both = one.join(texts.toDF("key_b", "grams_b"), "key_b").select("a", "b", "grams_a", "grams_b")
    return both.mapInArrow(compare, "a long, b long").distinct().checkpoint()


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of linked documents that each document belongs to.

    Words are what stands between white space, ASCII letters lower-cased. Documents link
    when their sets of ``size`` consecutive words are similar to at least ``percent`` in a
    hundred. A text with fewer words has one n-gram, all its words; a null text or one
    without words has none and is a group of its own. ``docs`` needs ``doc_id`` and ``text``.
    Every row gets a result, repeated rows and null ids too: ``doc_id``, ``row_key`` (a hash
    of id and text), ``n_shingles`` (size of its set), ``component_id`` (smallest id of the
    group) and ``kept`` (true for the rows of one id and text in each group).
    """
    if size < 1 or not 0 < percent <= 100:
        raise ValueError("size must be at least 1 and percent from 1 to 100")
    docs = docs.select("doc_id", "text")
    signed = _signed(docs, size, percent)
    filled = signed.where("n > 0")
    keys = filled.groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    sets = filled.groupBy("set_id").agg(*(F.first(c).alias(c) for c in ("n", "sketch", "leading")))
    folded = F.aggregate("sketch", F.lit(0).cast("long"), lambda all_, one: all_.bitwiseXOR(one))
    places = sets.select("set_id", "n", folded.alias("folded"), F.posexplode("leading").alias("at", "gram"))
    # Counted in place, so that the leading n-grams are shuffled once.
    shared = places.withColumn("sets", F.count("*").over(Window.partitionBy("gram"))).where("sets > 1")
    places = shared.drop("sets").checkpoint()

    here = F.struct("set_id", "n", "folded", "at")
    draws = places.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(DRAWS)))).groupBy("gram", "draw")
    draws = draws.agg(F.min_by(here, F.xxhash64("draw", "set_id")).alias("y")).select("gram", "y").distinct()
    met = places.select("gram", here.alias("x")).join(draws, "gram").where((F.col("x.set_id") != F.col("y.set_id")) & _may_link(percent))
    trials = _close(_meet_often(met, percent), sets, percent).checkpoint()
    links = _verified(trials, docs, keys, size, percent)
    stars = connected_components(links)

    labelled = places.join(stars.toDF("set_id", "root"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    # The component of a set picked as if at random is mostly the largest one with that n-gram.
    picked = F.min_by("root", F.xxhash64("gram", "set_id")).alias("main")
    split = labelled.groupBy("gram").agg(F.min("root").alias("r"), F.max("root").alias("s"), picked).where("r != s").select("gram", "main")
    side = F.struct("set_id", "n", "folded", "at", "root", *_FOLDS)
    folds = sets.select("set_id", *(_fold(i).alias(name) for i, name in enumerate(_FOLDS)))
    open_places = labelled.join(split, "gram").join(folds, "set_id").select("gram", "main", side.alias("x")).checkpoint()
    others = open_places.where("x.root != main").select("gram", "x")
    every = open_places.select("gram", "main", F.col("x").alias("y"))
    ordered = (F.col("y.root") == F.col("main")) | (F.col("x.set_id") < F.col("y.set_id"))
    x, y = F.col("x"), F.col("y")
    flips = sum((F.bit_count(x[name].bitwiseXOR(y[name])) for name in _FOLDS), F.lit(0))
    alike = _may_link(percent) & (flips <= _may_differ(x, y, percent))
    pairs = others.join(every, "gram").where((x["root"] != y["root"]) & ordered & alike)
    rest = _close(_meet_often(pairs, percent).join(trials, ["a", "b"], "left_anti"), sets, percent).checkpoint()
    more = _verified(rest, docs, keys, size, percent)
    stars = connected_components(links.union(more)).toDF("set_id", "root")

    heads = filled.groupBy("set_id").agg(F.min(F.struct("doc_id", "row_key")).alias("head"), F.min("doc_id").alias("least"))
    heads = heads.join(stars, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    groups = heads.groupBy("root").agg(F.min("head").alias("top"), F.min("least").alias("component_id"))
    by_set = heads.select("set_id", "root").join(groups, "root").select("set_id", "component_id", F.col("top.row_key").alias("top"))
    alone = signed.where("n = 0").select("doc_id", "row_key", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return filled.join(by_set, "set_id").select(
        "doc_id", "row_key", F.col("n").alias("n_shingles"), "component_id", (F.col("row_key") == F.col("top")).alias("kept")
    ).union(alone)


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of ``similar_groups``, the one with the smallest id.

    All columns stay. Documents without words are all different, but for repeated rows.
    """
    kept = similar_groups(docs, size, percent).where("kept").select(F.col("row_key").alias("_row_key")).distinct()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "text"):
            yield run.append_column("_row_key", pa.array(_read_sets(run, size).keys.view(np.int64)))

    schema = T.StructType([*docs.schema.fields, T.StructField("_row_key", T.LongType())])
    return docs.mapInArrow(sign, schema).join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(*docs.columns)
