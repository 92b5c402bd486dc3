"""Whole texts of an Arrow batch as flat numpy arrays.

Operators that read text inside ``mapInArrow`` look at the bytes of many texts at once.
The word patterns used here only exclude ASCII characters, so matching bytes gives the
same words as matching characters, and lower-casing A-Z touches ASCII bytes only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
"""Texts are handled in runs of about this many bytes; a longer text is a run of its own."""

_BYTES = np.arange(256)
SPACES = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
NOT_SPACE = ~SPACES
"""Bytes of words matching ``[^\\x20\\x09-\\x0D]+``."""
ALPHANUMERIC = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
"""Bytes of words matching ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` after lower-casing."""
_LONG = 64
_HEADS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
"""Masks that keep the first 0 to 8 of eight bytes."""
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and where each text starts (one entry more than texts)."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts.astype(np.int64) - int(starts[0])


def runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts have about ``CHUNK_BYTES`` together."""
    for batch in batches:
        _, starts = flat(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(starts, starts[row] + CHUNK_BYTES, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


@dataclass
class Words:
    """The words of several texts: word ``i`` is ``letters[ends[i]:ends[i + 1]]``."""

    letters: np.ndarray
    ends: np.ndarray
    at: np.ndarray
    """Byte position of each word in the joined texts."""
    first: np.ndarray
    """Number of each text's first word; one entry more than texts."""

    def __len__(self) -> int:
        return len(self.at)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same on every machine."""
        return hash_spans(self.letters, self.ends[:-1], np.diff(self.ends))

    def text(self, start: int, stop: int) -> list[bytes]:
        """The words from number ``start`` up to ``stop``."""
        return [self.letters[self.ends[i] : self.ends[i + 1]].tobytes() for i in range(start, stop)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, read eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    out = mix(lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ (eights[starts] & _HEADS[np.minimum(lengths, 8)]))
    rest = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG, 8):
        if not len(rest):
            break
        more = eights[starts[rest] + done] & _HEADS[np.minimum(lengths[rest] - done, 8)]
        out[rest] = mix(out[rest] * np.uint64(0x2545F4914F6CDD1D) + more)
        rest = rest[lengths[rest] > done + 8]
    for i in rest:  # few and long
        digest = hashlib.blake2b(data[starts[i] : starts[i] + lengths[i]], digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def split_words(texts: pa.Array, letters: np.ndarray, lower: bool = True) -> Words:
    """Words are the longest runs of bytes that ``letters`` marks, within one text."""
    data, starts = flat(texts)
    if lower:
        data = LOWER[data]
    inside = letters[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = starts[:-1][np.diff(starts) > 0]
    begins[full] = inside[full]
    last = starts[1:][np.diff(starts) > 0] - 1
    stops[last] = inside[last]
    at = np.flatnonzero(begins)
    ends = np.zeros(len(at) + 1, np.int64)
    np.cumsum(np.flatnonzero(stops) + 1 - at, out=ends[1:])
    return Words(np.ascontiguousarray(data[inside]), ends, at, np.searchsorted(at, starts))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that sums and neighbours of them stay apart."""
    values = values.copy()
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, in order; some cross text borders."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[k : k + n]
    return mix(out)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length`` of every pair, end to end."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)
