"""Pack token sequences for training under several limits at once.

Every training sequence has room for a number of tokens, of segments (pieces of different
examples) and of tokens that bear loss; in instruction data the prompts bear none. Each
sequence is a bin with three capacities. It takes, again and again, the piece with the
largest dot product of its needs and the room left, so that a piece goes where it uses up
what is plentiful. Where nothing fits any more, a longer piece is cut to fill the rest.

Each task packs the rows of its own partition, so nothing is shuffled. Only the last
sequence of a partition can be left with much padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenhouse.llm.subwords import encoder
from listenhouse.llm.textbatches import runs

POOL = 4096
"""Pieces among which a sequence chooses."""
LEAST_FILL = 8
"""A sequence with less room than this many tokens is closed rather than filled by a cut."""


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int | None = None
    """``None``: as many as tokens."""

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens or 1) < 1:
            raise ValueError("every limit must be at least 1")


@dataclass
class _Piece:
    row: tuple[object, int]
    start: int
    ids: np.ndarray
    loss: np.ndarray | None

    def bearing(self) -> int:
        return len(self.ids) if self.loss is None else int(self.loss.sum())

    def reach(self, tokens: int, loss_tokens: int) -> int:
        """How many of the first tokens stay within both limits."""
        if self.loss is None:
            return min(len(self.ids), tokens, loss_tokens)
        return int(np.searchsorted(np.cumsum(self.loss[:tokens], dtype=np.int64), loss_tokens, side="right"))

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        loss = (None, None) if self.loss is None else (self.loss[:length], self.loss[length:])
        return (
            _Piece(self.row, self.start, self.ids[:length], loss[0]),
            _Piece(self.row, self.start + length, self.ids[length:], loss[1]),
        )


class _Packer:
    """Sequences of one partition; ``placed`` gathers (piece, sequence, offset)."""

    def __init__(self, limits: Limits, first_sequence: int) -> None:
        self.limits = limits
        self.most_loss = limits.loss_tokens or limits.tokens
        self.sequence = first_sequence
        self.pool: list[_Piece] = []
        self.placed: list[tuple[_Piece, int, int]] = []

    def add(self, piece: _Piece) -> None:
        while len(piece.ids) >= self.limits.tokens or piece.bearing() > self.most_loss:
            head, piece = piece.cut(piece.reach(self.limits.tokens, self.most_loss))
            if len(head.ids) == self.limits.tokens:
                self.placed.append((head, self.sequence, 0))
                self.sequence += 1
            else:
                self.pool.append(head)
        if len(piece.ids):
            self.pool.append(_Piece(piece.row, piece.start, piece.ids.copy(), piece.loss))
        if len(self.pool) >= POOL:
            self.fill(POOL // 2)

    def fill(self, keep: int) -> None:
        """Close sequences until at most ``keep`` pieces wait."""
        pool = self.pool
        size = np.array([len(p.ids) for p in pool], np.int64)
        loss = np.array([p.bearing() for p in pool], np.int64)
        waiting = np.ones(len(pool), bool)
        most = self.limits
        count = len(pool)
        while count > keep:
            room, segments, room_loss, offset = most.tokens, most.segments, self.most_loss, 0
            while count and room and segments:
                fits = waiting & (size <= room) & (loss <= room_loss)
                score = size * (room / most.tokens**2) + loss * (room_loss / self.most_loss**2) + segments / most.segments**2
                best = int(np.argmax(np.where(fits, score, -1.0)))
                if fits[best]:
                    piece = pool[best]
                    waiting[best] = False
                    count -= 1
                else:
                    best = int(np.argmax(np.where(waiting, size, -1)))
                    length = pool[best].reach(room, room_loss)
                    if length < LEAST_FILL:
                        break
                    piece, pool[best] = pool[best].cut(length)
                    size[best], loss[best] = len(pool[best].ids), pool[best].bearing()
                self.placed.append((piece, self.sequence, offset))
                offset += len(piece.ids)
                room -= len(piece.ids)
                room_loss -= piece.bearing()
                segments -= 1
            self.sequence += 1
        self.pool = [pool[i] for i in np.flatnonzero(waiting)]

    def take(self, id_type: pa.DataType) -> pa.RecordBatch:
        placed, self.placed = self.placed, []
        columns = {
            "doc_id": pa.array([p.row[0] for p, _, _ in placed], id_type),
            "start": pa.array([p.start for p, _, _ in placed], pa.int64()),
            "length": pa.array([len(p.ids) for p, _, _ in placed], pa.int64()),
            "ids": pa.array([p.ids.tobytes() for p, _, _ in placed], pa.binary()),
            "loss": pa.array([None if p.loss is None else p.loss.tobytes() for p, _, _ in placed], pa.binary()),
            "doc_tokens": pa.array([p.row[1] for p, _, _ in placed], pa.int64()),
            "sequence_id": pa.array([s for _, s, _ in placed], pa.int64()),
            "offset": pa.array([o for _, _, o in placed], pa.int64()),
        }
        return pa.RecordBatch.from_pydict(columns)


def _packed(rows: DataFrame, limits: Limits, pieces) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(limits, TaskContext.get().partitionId() << 40)
        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for part in pieces(batch):
                for piece in part:
                    packer.add(piece)
                if packer.placed:
                    yield packer.take(id_type)
        packer.fill(0)
        if packer.placed:
            yield packer.take(id_type)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        pack,
        f"doc_id {kind}, start long, length long, ids binary, loss binary, doc_tokens long, sequence_id long, offset long",
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits()) -> DataFrame:
    """Encode whole texts and pack them; every token bears loss.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document is its
    text's ids and then ``end_id``; a null or empty text is the end id alone. Repeated rows
    are packed each for itself. ``tokenizer`` is the path of a ``tokenizers`` file that
    every executor can open.

    One row per piece: ``doc_id``, ``start`` and ``length`` in the document, ``ids``
    (little-endian unsigned 32-bit), ``loss`` (null: every token bears loss),
    ``doc_tokens``, ``sequence_id`` and the piece's ``offset`` in that sequence.
    """

    def pieces(batch: pa.RecordBatch) -> Iterator[Iterator[_Piece]]:
        for run in runs(iter([batch]), "text"):
            ids, starts = encoder(tokenizer).encode_with_end(run.column("text"), end_id)
            ends = starts.tolist()
            names = run.column("doc_id").to_pylist()
            yield (_Piece((name, b - a), 0, ids[a:b], None) for name, a, b in zip(names, ends, ends[1:], strict=False))

    return _packed(docs.select("doc_id", "text"), limits, pieces)


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack examples that are encoded already, such as instructions with their answers.

    ``examples`` has ``doc_id``, ``ids`` (little-endian unsigned 32-bit) and ``loss`` (one
    byte for each id, 1 where it bears loss; null: all do). Null or empty ids give no
    piece. The result is that of ``pack_documents``.
    """

    def pieces(batch: pa.RecordBatch) -> Iterator[list[_Piece]]:
        found = []
        for name, ids, loss in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids", "loss")), strict=True):
            tokens = np.frombuffer(ids or b"", "<u4")
            bears = None if loss is None else np.frombuffer(loss, np.uint8)
            if bears is not None and len(bears) != len(tokens):
                raise ValueError(f"example {name!r} has {len(tokens)} ids and {len(bears)} loss marks")
            found.append(_Piece((name, len(tokens)), 0, tokens, bears))
        yield found

    return _packed(examples.select("doc_id", "ids", "loss"), limits, pieces)


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, tokens: int = 1024) -> DataFrame:
    """``pack_documents`` with a checksum of each piece's ids in place of the ids."""
    packed = pack_documents(docs, tokenizer, end_id, Limits(tokens=tokens))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
