"""Subword ids of whole texts, from a public tokenizer file.

A corpus repeats its words, so each distinct word is encoded once per Python worker and
its ids are looked up from then on. The texts are cut where the tokenizers used here
always cut too: before white space, and between a letter and a sign. The ids are those
of encoding the whole text at once.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa

from listenhouse.llm.textbatches import SPACES, flat, hash_spans, spans

SLOTS = 1 << 20
"""Distinct words whose ids a worker remembers at most; a new word takes the slot of an old one."""

_ROW = 128
_PRINTABLE = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
_LETTERS = np.array([chr(i).isalpha() and i < 0x7F for i in range(256)])
_SIGNS = _PRINTABLE & np.array([not chr(i).isalnum() for i in range(256)])


class Encoder:
    """Encodes Arrow arrays of texts with the ``tokenizers`` file at ``path``."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives a task one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(SLOTS, np.uint64)
        self.begin = np.zeros(SLOTS, np.int32)
        self.count = np.zeros(SLOTS, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, end to end, and where each text's ids start (one entry more than texts)."""
        data, bounds = flat(texts)
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        # A byte before a cut must surely be no space: ASCII, or the end of a Latin letter.
        solid = _PRINTABLE[data]
        solid[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (SPACES[data[1:]] & solid[:-1]) | (_SIGNS[data[1:]] & _LETTERS[data[:-1]])
        cut[bounds] = True
        at = np.flatnonzero(cut)
        lengths = np.diff(at)
        words = hash_spans(data, at[:-1], lengths) | np.uint64(1)
        if len(self.ids) > 8 * SLOTS:
            self._forget()
        slots = (words >> np.uint64(20)).astype(np.int64) % SLOTS
        begin, count = self.begin[slots], self.count[slots]
        new = np.flatnonzero(self.words[slots] != words)
        if len(new):
            distinct, where, again = np.unique(words[new], return_index=True, return_inverse=True)
            first = new[where]
            lists = self._encode_each([data[at[i] : at[i + 1]].tobytes().decode() for i in first])
            counts = np.array([len(x) for x in lists], np.int32)
            begins = (len(self.ids) + np.cumsum(counts) - counts).astype(np.int32)
            self.ids = np.concatenate([self.ids, np.array([i for x in lists for i in x], np.uint32)])
            begin[new], count[new] = begins[again], counts[again]
            taken, one = np.unique(slots[first], return_index=True)
            self.words[taken], self.begin[taken], self.count[taken] = distinct[one], begins[one], counts[one]
        before = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        return self.ids[spans(begin, count)], before[np.searchsorted(at, bounds)]

    def _encode_each(self, words: list[str]) -> list[list[int]]:
        """The ids of every word. Plain words go to the tokenizer in rows, which is faster."""
        out: list[list[int]] = [[]] * len(words)
        plain = [i for i, word in enumerate(words) if word[0] == " " and word[1:].isalpha()]
        rows = [plain[k : k + _ROW] for k in range(0, len(plain), _ROW)]
        alone = set(range(len(words))).difference(plain)
        for row, found in zip(rows, self._batch(["".join(words[i] for i in row) for row in rows]), strict=True):
            ends = np.cumsum(np.bincount(found.word_ids, minlength=len(row))).tolist()
            if len(ends) != len(row):  # the tokenizer cuts some word further
                alone.update(row)
                continue
            ids, start = found.ids, 0
            for i, end in zip(row, ends, strict=True):
                out[i], start = ids[start:end], end
        rest = sorted(alone)
        for i, found in zip(rest, self._batch([words[i] for i in rest]), strict=True):
            out[i] = found.ids
        return out

    def _batch(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch(texts, add_special_tokens=False)

    def encode_with_end(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with ``end_id`` after the ids of each text."""
        ids, starts = self.encode(texts)
        return np.insert(ids, starts[1:], np.uint32(end_id)), starts + np.arange(len(starts))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for ``path``; later tasks of the same worker find its words."""
    return Encoder(path)
