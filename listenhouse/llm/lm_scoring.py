"""Score texts by language models learned from the corpus itself.

Two models are learned from all documents but a held-out fifth. The plain one counts words.
The other is a causal self-attention model over subword ids: each task improves the model on
the whole texts of its partition, and the mean of all tasks' weights starts the next round. Weights
of a single id count in that mean as often as a task met the id.

Word counts grow with the corpus and stay distributed. Only words above a fixed share of all
tokens, of which there can be ``FREQUENT`` at most, are sent to the tasks; the counts of all
other words are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenhouse.llm import attention
from listenhouse.llm.subwords import encoder
from listenhouse.llm.textbatches import NOT_SPACE, flat, runs, split_words

FREQUENT = 1 << 22
ROUNDS = 3
END = np.uint64(0)
"""Stands for the end of a text among word hashes."""


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a hash, 0 for the ends of texts) and its count ``n`` in whole texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n, pa.int64())], names=["word", "n"])

        for run in runs(batches, "text"):
            waiting += [split_words(run.column("text"), NOT_SPACE).hashes(), np.full(run.num_rows, END)]
            if sum(map(len, waiting)) > 4_000_000:
                yield counted()
        if waiting:
            yield counted()

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``ids``: the bytes of every whole text's subword ids and its end, in the smallest type for them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "text"):
            ids, starts = encoder(tokenizer).encode_with_end(run.column("text"), end_id)
            ids = ids.astype(np.min_scalar_type(end_id))
            texts = [ids[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], names=["ids"])

    return docs.select("text").mapInArrow(encode, "ids binary")


def _read_ids(batches: Iterator[pa.RecordBatch], end_id: int) -> Iterator[np.ndarray]:
    for run in runs(batches, "ids"):
        yield flat(run.column("ids"))[0].view(np.min_scalar_type(end_id))


def _count(tokens: DataFrame, size: int, numbers: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> np.ndarray:
    """How often each number below ``size`` is among those that ``numbers`` makes of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(size, np.int64)
        for some in numbers(batches):
            n += np.bincount(some, minlength=size)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], names=["at", "n"])

    counts = np.zeros(size)
    for row in tokens.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():  # size at most
        counts[row["at"]] = row["n"]
    return counts


def fit(docs: DataFrame, tokenizer: str, end_id: int, rounds: int = ROUNDS) -> tuple[attention.Classes, np.ndarray]:
    """Learn the attention model from the whole text of every document."""
    tokens = _token_ids(docs, tokenizer, end_id).checkpoint()
    classes = attention.make_classes(_count(tokens, end_id + 1, lambda batches: _read_ids(batches, end_id)))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return attention.training_windows(_read_ids(batches, end_id), end_id)

    def pairs(batches: Iterator[pa.RecordBatch], of: np.ndarray = classes.of) -> Iterator[np.ndarray]:
        for rows in windows(batches):
            yield (of[rows[:, :-1]] * attention.CLASSES + of[rows[:, 1:]]).ravel()

    weights = attention.first_weights(_count(tokens, attention.CLASSES**2, pairs).reshape(attention.CLASSES, -1), classes)
    names = [f"w{i}" for i in range(attention.WIDTH)]
    mean = [(F.sum(F.col(name) * F.col("uses")) / F.sum("uses")).cast("float").alias(name) for name in names]
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((classes, weights))

        def improve(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            classes, before = shared.value
            after, uses = attention.train(before, classes, windows(batches))
            at = np.flatnonzero(uses)
            columns = [pa.array(at), pa.array(uses[at]), *(pa.array(column) for column in after[at].T.copy())]
            yield pa.RecordBatch.from_arrays(columns, names=["at", "uses", *names])

        schema = ", ".join(["at long", "uses long", *(f"{name} float" for name in names)])
        found = tokens.mapInArrow(improve, schema).groupBy("at").agg(*mean).toArrow()  # one row for each of the weights' at most
        weights[found.column("at").to_numpy()] = np.stack([found.column(name).to_numpy() for name in names], axis=1)
    return classes, weights


def score_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Log10 probabilities of whole texts under both models.

    ``docs`` needs ``doc_id`` and ``text``. ``tokenizer`` is a file whose ids are below
    ``end_id``, which ends each text. One row per document, repeated rows and null ids too:
    ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` of the word counts and ``score`` of the
    attention model. A null text is an empty one, that is an end alone.
    """
    docs = docs.select("doc_id", "text")
    training = docs.where(~held_out())
    counts = word_counts(training).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") * FREQUENT > total).toArrow()  # FREQUENT rows at most
    words = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    classes, weights = fit(training, tokenizer, end_id)
    known = (words[order], frequent.column("n").to_numpy()[order])
    shared = docs.sparkSession.sparkContext.broadcast((known, classes, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (words, n), classes, weights = shared.value
        logs = np.log10(n + 0.5)
        for run in runs(batches, "text"):
            text = run.column("text")
            split = split_words(text, NOT_SPACE)
            hashes = np.insert(split.hashes(), split.first[1:], END)
            first = split.first + np.arange(run.num_rows + 1)
            found, value = np.zeros(len(hashes), bool), np.zeros(len(hashes))
            if len(words):
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                found = words[at] == hashes
                value = np.where(found, logs[at], 0.0)
            sums = np.concatenate([[0], np.cumsum(value)])
            hits = np.concatenate([[0], np.cumsum(found)])
            rare = pa.ListArray.from_arrays(pa.array((first - hits[first]).astype(np.int32)), pa.array(hashes[~found].view(np.int64)))
            ids, starts = encoder(tokenizer).encode_with_end(text, end_id)
            ids = np.insert(ids, starts[:-1], end_id)  # what stands before a text is an end, too
            starts = starts + np.arange(len(starts))
            chances = attention.log_probabilities(weights, classes, ids, starts)
            whole = np.add.reduceat(chances.astype(np.float64), starts[:-1]) / np.log(10)
            yield pa.RecordBatch.from_arrays(
                [
                    run.column("doc_id"),
                    pa.array(np.diff(first), pa.int64()),
                    pa.array(hits[first[1:]] - hits[first[:-1]], pa.int64()),
                    pa.array(sums[first[1:]] - sums[first[:-1]]),
                    pa.array(whole),
                    rare,
                ],
                names=["doc_id", "n_tokens", "found", "part", "score", "rare"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.mapInArrow(score, f"doc_id {kind}, n_tokens long, found long, part double, score double, rare array<long>")
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 0.5)).alias("logs"))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    n_known = F.col("found") + more
    unseen = (F.col("n_tokens") - n_known) * F.log10(F.lit(0.5))
    base = F.col("part") + logs + unseen - F.col("n_tokens") * F.log10(F.lit(total + 0.5 * (distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        held_out().alias("held_out"),
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        "score",
    )
