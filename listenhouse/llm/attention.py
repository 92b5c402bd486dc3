"""A small causal self-attention model over subword ids, in numpy.

The network reads the last ids and predicts the next one in steps: first its class, then each
turn on the way to it in its class's binary tree. Frequent ids are classes of their own. So the
context decides about every single id, and the probabilities over all ids add up to one, at the
cost of a few dozen outputs.

All weights are rows of ``WIDTH`` numbers: the ``ROWS`` of the network, then one for each id that
is read, then one for each fork of the trees.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from listenhouse.llm.textbatches import spans

CLASSES = 64
SHARED = 16
"""Classes for all the less frequent ids together."""
WIDTH = 16
STRIDE = 16
"""Tokens that a window scores; it sees as many more before them."""
SPAN = 2 * STRIDE
BLOCK = 1024
SHAPES = {
    "embed": (CLASSES, WIDTH), "place": (SPAN, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
    "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES), "next": (CLASSES, CLASSES),
}
ROWS = sum(a * b for a, b in SHAPES.values()) // WIDTH

Weights = dict[str, np.ndarray]


@dataclass
class Classes:
    """``of``: each id's class. The way to id ``i`` within it is entries ``start[i]`` up to ``start[i + 1]``
    of ``forks`` and ``turns`` (1 or -1). ``odds``: each fork's natural log odds of turn 1 by counts alone."""

    of: np.ndarray
    start: np.ndarray
    forks: np.ndarray
    turns: np.ndarray
    odds: np.ndarray

    def ways(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all forks on the ways to ``ids``: the place in ``ids``, the fork and the turn."""
        lengths = self.start[ids + 1] - self.start[ids]
        at = spans(self.start[ids], lengths)
        return np.repeat(np.arange(len(ids)), lengths), self.forks[at], self.turns[at]


def make_classes(counts: np.ndarray) -> Classes:
    """Classes for ids with these counts, and a Huffman tree in each; an id never seen counts as half a one."""
    order = np.argsort(-counts, kind="stable")
    of = np.empty(len(counts), np.int64)
    single = CLASSES - SHARED
    of[order[:single]] = np.arange(single)
    rest = counts[order[single:]] + 0.5
    mass = np.cumsum(rest) - rest
    of[order[single:]] = single + np.minimum(SHARED * mass / max(rest.sum(), 1), SHARED - 1).astype(np.int64)
    size, odds = len(counts), []
    above, side = np.full(2 * size, -1), np.zeros(2 * size, np.int8)  # of ids, then of forks
    for members in np.split(order, np.flatnonzero(np.diff(of[order])) + 1):
        heap = [(float(counts[i]) + 0.5, int(i)) for i in members]
        heapq.heapify(heap)
        while len(heap) > 1:
            (few, left), fork = heapq.heappop(heap), size + len(odds)
            many, right = heapq.heapreplace(heap, (few + heap[0][0], fork))
            above[[left, right]], side[left], side[right] = fork, -1, 1
            odds.append(np.log(many / few))
    ids, at, ways = np.arange(size), np.arange(size), []
    while len(ids := ids[above[at] >= 0]):
        at = at[above[at] >= 0]
        ways.append((ids, above[at] - size, side[at]))
        at = above[at]
    owner, forks, turns = (np.concatenate(part) for part in zip((ids, ids, ids), *ways, strict=True))
    by_id = np.argsort(owner, kind="stable")
    start = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=size))])
    return Classes(of, start, forks[by_id].astype(np.int32), turns[by_id].astype(np.float32), np.array(odds, np.float32))


def unpack(vector: np.ndarray) -> Weights:
    out, at = {}, 0
    for name, shape in SHAPES.items():
        out[name] = vector[at : at + shape[0] * shape[1]].reshape(shape)
        at += out[name].size
    return out


def first_weights(pairs: np.ndarray, classes: Classes) -> np.ndarray:
    """The start of the training. ``pairs`` counts how often each class (row) is followed by each.

    Single ids and forks start at zero: ids are read as their classes, and turns follow the counts.
    """
    weights = np.zeros((ROWS + len(classes.of) + len(classes.odds), WIDTH), np.float32)
    weights[:ROWS] = np.random.default_rng(7).normal(0, 0.1, (ROWS, WIDTH))
    usual = (pairs.sum(axis=0) + 1) / (pairs.sum() + CLASSES)
    unpack(weights[:ROWS].reshape(-1))["next"][:] = np.log((pairs + 5 * usual) / (pairs.sum(axis=1, keepdims=True) + 5))
    return weights


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=-1, keepdims=True)
    return x


def training_windows(ids: Iterable[np.ndarray], before: int) -> Iterator[np.ndarray]:
    """Rows of ``SPAN + 1`` ids that cover all of ``ids``, end to end; the last may be shorter.

    A row starts with the last id of the row before, or ``before``, so each id is
    predicted exactly once.
    """
    left = np.array([before])
    for more in ids:
        left = np.concatenate([left, more])
        rows = (len(left) - 1) // SPAN
        if rows:
            yield np.lib.stride_tricks.sliding_window_view(left, SPAN + 1)[::SPAN][:rows]
            left = left[rows * SPAN :]
    if len(left) > 1:
        yield left[None]


def _sums(groups: np.ndarray, number: int, values: np.ndarray) -> np.ndarray:
    """The sum of the rows of ``values`` in each of ``number`` groups."""
    columns = np.ascontiguousarray(values.T)
    return np.array([np.bincount(groups, column, number) for column in columns], np.float32).T


def train(
    weights: np.ndarray, classes: Classes, runs: Iterable[np.ndarray], batch: int = 64, rate: float = 0.004, row_rate: float = 0.1
) -> tuple[np.ndarray, np.ndarray]:
    """New weights after one pass of gradient steps over all rows of ``training_windows``.

    With them comes how often each row of the weights was used. The network takes steps of
    ``rate``; the rows of ids and forks take steps of ``row_rate`` that shrink with their use.
    """
    weights = weights.copy()
    uses, number, squares = np.zeros(len(weights), np.int64), np.zeros(len(weights), np.int64), np.ones_like(weights)
    vector, read, forks = weights[:ROWS].reshape(-1), weights[ROWS:], weights[ROWS + len(classes.of) :]
    w = unpack(vector)
    slope, mean, square = np.zeros_like(vector), np.zeros_like(vector), np.zeros_like(vector)
    slopes = unpack(slope)
    future = np.triu(np.full((SPAN, SPAN), -1e9, np.float32), 1)
    ones = np.eye(CLASSES, dtype=np.float32)
    scale = np.float32(WIDTH**-0.5)
    flat = lambda t: t.reshape(-1, t.shape[-1])

    def learn(used: np.ndarray, change: np.ndarray) -> None:
        places = np.arange(len(used))
        number[used] = places
        distinct = used[number[used] == places]
        number[distinct] = places[: len(distinct)]
        groups = number[used]
        change = _sums(groups, len(distinct), change)
        square = squares.take(distinct, axis=0) + change**2
        squares[distinct] = square
        weights[distinct] -= np.float32(row_rate) * change / np.sqrt(square)
        uses[distinct] += np.bincount(groups)

    batches = (windows[at : at + batch] for windows in runs for at in range(0, len(windows), batch))
    for step, windows in enumerate(batches, 1):
        size = windows.shape[1] - 1
        rows = lambda t, size=size: t.reshape(-1, size, t.shape[-1])
        ids, targets = windows[:, :-1].ravel().astype(np.int64), windows[:, 1:].ravel().astype(np.int64)
        x, y = classes.of[ids], classes.of[targets]
        h = flat(rows(w["embed"].take(x, axis=0) + read.take(ids, axis=0)) + w["place"][:size])
        q, k, v = (rows(h @ w[name]) for name in ("query", "key", "value"))
        a = _softmax(q @ k.transpose(0, 2, 1) * scale + future[:size, :size])
        o = flat(a @ v)
        dz = _softmax(o @ w["out"] + w["next"].take(x, axis=0))
        dz[np.arange(len(y)), y] -= 1
        dz /= np.float32(len(y))
        owner, fork, turn = classes.ways(targets)
        state, weight = (h + o).take(owner, axis=0), forks.take(fork, axis=0)
        miss = -turn / (1 + np.exp(turn * (np.einsum("ij,ij->i", state, weight) + classes.odds[fork])))
        dr = _sums(owner, len(y), weight * miss[:, None]) / np.float32(len(y))
        do = dz @ w["out"].T + dr
        learn(fork + (ROWS + len(classes.of)), state * miss[:, None])
        ds = rows(do) @ v.transpose(0, 2, 1)
        ds -= rows(do * o).sum(axis=-1, keepdims=True)
        ds *= a * scale
        dq, dk, dv = flat(ds @ k), flat(ds.transpose(0, 2, 1) @ q), flat(a.transpose(0, 2, 1) @ rows(do))
        dh = dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T + dr
        seen = ones.take(x, axis=0).T
        slopes["embed"][:], slopes["next"][:], slopes["out"][:] = seen @ dh, seen @ dz, o.T @ dz
        slopes["query"][:], slopes["key"][:], slopes["value"][:] = h.T @ dq, h.T @ dk, h.T @ dv
        slopes["place"][:] = 0
        slopes["place"][:size] = rows(dh).sum(axis=0)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        vector -= np.float32(rate) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        learn(ids + ROWS, dh * np.float32(len(y)))
        uses[:ROWS] += len(y)
    return weights, uses


def log_probabilities(weights: np.ndarray, classes: Classes, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Natural log probability of each id but the first in each of several sequences.

    Sequence ``i`` is ``ids[starts[i]:starts[i + 1]]``; the entries of first ids are 0.
    Overlapping windows score every other id once.
    """
    w = unpack(weights[:ROWS].reshape(-1))
    forks = weights[ROWS + len(classes.of) :]
    scale = np.float32(WIDTH**-0.5)
    ids = ids.astype(np.int64)
    distinct, ids_read = np.unique(ids, return_inverse=True)
    read = w["embed"][classes.of[distinct]] + weights[ROWS + distinct]
    tables = {name: (read @ w[name], w["place"] @ w[name]) for name in ("query", "key", "value")}
    out = np.zeros(len(ids), np.float32)
    lengths = np.diff(starts) - 1
    many = -(-np.maximum(lengths, 0) // STRIDE)
    owner = np.repeat(np.arange(len(lengths)), many)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    begin = starts[owner] + place * STRIDE
    steps, back = np.arange(STRIDE), np.arange(SPAN) - STRIDE
    future = np.where(back[None, :] > steps[:, None], np.float32(-1e9), np.float32(0))
    for at in range(0, len(owner), BLOCK):
        here, first, end = begin[at : at + BLOCK, None], starts[owner[at : at + BLOCK], None], starts[owner[at : at + BLOCK] + 1, None]
        seen = here + back
        x = ids_read[np.clip(seen, first, end - 1)]
        k, v = (tables[name][0].take(x, axis=0) + tables[name][1] for name in ("key", "value"))
        now = x[:, STRIDE:]
        q = (tables["query"][0].take(now, axis=0) + tables["query"][1][STRIDE:]) * scale
        a = q @ k.transpose(0, 2, 1)
        a += future
        a += np.where(seen < first, np.float32(-1e9), np.float32(0))[:, None, :]
        o = _softmax(a) @ v
        z = o @ w["out"]
        z += w["next"].take(classes.of[distinct].take(now), axis=0)
        targets = here + steps + 1
        real = targets < end
        wanted = ids[np.minimum(targets, end - 1)]
        chosen = np.take_along_axis(z, classes.of[wanted][:, :, None], axis=2)[:, :, 0]
        top = z.max(axis=-1)
        z -= top[:, :, None]
        np.exp(z, out=z)
        state, wanted = (o + read.take(now, axis=0) + w["place"][STRIDE:])[real], wanted[real]
        way, fork, turn = classes.ways(wanted)
        right = turn * (np.einsum("ij,ij->i", state.take(way, axis=0), forks.take(fork, axis=0)) + classes.odds[fork])
        within = np.bincount(way, -np.logaddexp(0, -right), len(wanted))
        out[targets[real]] = (chosen - top - np.log(z.sum(axis=-1)))[real] + within
    return out
