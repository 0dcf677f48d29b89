"""A small gated recurrent language model in numpy.

The output softmax is factored: a word's class is predicted first, then the word among its class.
Classes are equal runs of the words by frequency; one more class stands for all rarer words.
Texts run side by side in lanes.  Each lane reads one text after the other, and the state goes on
from window to window until its text ends, in training as in scoring, so only the gradient is cut
at the window's border.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np

UNITS, CLASSES, CLASS_WORDS = 16, 32, 64
VOCABULARY = CLASSES * CLASS_WORDS  #: ids below it are words; it stands itself for any rarer word
WINDOW, LANES = 16, 512
RATE = 0.05


@dataclass
class Weights:
    """read: what each word adds to the three gates; the others as in the usual equations."""

    read: np.ndarray
    recur: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_word: np.ndarray
    word_bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]


def first_weights(counts: np.ndarray, rare: float) -> Weights:
    """Small random weights, and biases that make every word as likely as it is frequent."""
    draw = np.random.default_rng(7)
    small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
    words = np.zeros(VOCABULARY) + 0.1
    words[:len(counts)] += counts
    classes = np.append(words.reshape(CLASSES, CLASS_WORDS).sum(axis=1), rare + 0.1)
    log = lambda x: np.log(x).astype(np.float32)
    return Weights(small(VOCABULARY + 1, 3 * UNITS), small(UNITS, 3 * UNITS) * 2, np.zeros(3 * UNITS, np.float32), small(UNITS, CLASSES + 1),
                   log(classes / classes.sum()), small(CLASSES, UNITS, CLASS_WORDS), log(words.reshape(CLASSES, CLASS_WORDS)))


def lanes(lengths: np.ndarray, count: int = LANES) -> tuple[np.ndarray, np.ndarray]:
    """Deal texts to lanes, each to the shortest so far; gives a row of text numbers per lane, longest lane first."""
    order = np.argsort(-lengths, kind="stable")
    count = max(min(count, len(lengths)), 1)
    turns = -(-len(order) // count)
    dealt = np.full(turns * count, -1)
    dealt[:len(order)] = order
    dealt = dealt.reshape(turns, count)
    dealt[1::2] = dealt[1::2, ::-1]  # back and forth evens the lanes out
    total = np.where(dealt >= 0, lengths[dealt], 0).sum(axis=0)
    longest = np.argsort(-total, kind="stable")
    return dealt.T[longest], total[longest]


def windows(ids: np.ndarray, first: np.ndarray, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (previous ids, ids, places in ``ids``, whether a text begins, lanes at work) of each window, steps by lanes."""
    lengths = np.diff(first)
    dealt, total = lanes(lengths)
    texts = dealt[dealt >= 0]
    place = np.arange(lengths[texts].sum()) + np.repeat(first[:-1][texts] - np.cumsum(lengths[texts]) + lengths[texts], lengths[texts])
    before = np.concatenate(([end_id], ids[:-1]))
    begins = np.zeros(len(ids), dtype=bool)
    begins[first[:-1][lengths > 0]] = True
    before[begins] = end_id
    lane_first = np.cumsum(total) - total
    for start in range(0, int(total.max(initial=0)), WINDOW):
        working = int((total > start).sum())
        step = start + np.arange(min(WINDOW, int(total[0]) - start))[:, None]
        inside = step < total[:working]
        at = place[np.where(inside, lane_first[:working] + step, 0)]
        yield before[at], ids[at], at, begins[at], inside


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(w: Weights, before: np.ndarray, begins: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """The state after each step, and what the backward pass needs of it."""
    states, trace = np.empty((*before.shape, UNITS), np.float32), []
    read = w.read[before] + w.gate_bias
    for t in range(len(before)):
        if begins[t].any():
            state = np.where(begins[t][:, None], np.float32(0), state)
        recur = state @ w.recur
        gates = _sigmoid(read[t, :, :2 * UNITS] + recur[:, :2 * UNITS])
        keep, reset = gates[:, :UNITS], gates[:, UNITS:]
        fresh = np.tanh(read[t, :, 2 * UNITS:] + reset * recur[:, 2 * UNITS:])
        trace.append((state, keep, reset, fresh, recur[:, 2 * UNITS:]))
        state = fresh + keep * (state - fresh)
        states[t] = state
    return states, trace


def _exponentials(states: np.ndarray, to: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unscaled probabilities and their sums; states lie between -1 and 1, so a bound on the logits is enough."""
    logits = states @ to
    logits += bias
    np.minimum(logits, np.float32(60), out=logits)
    np.exp(logits, out=logits)
    return logits, logits.sum(axis=1)


def _by_class(classes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each word class that occurs."""
    order = np.argsort(classes, kind="stable")
    ends = np.searchsorted(classes[order], np.arange(CLASSES + 1))
    for k in np.flatnonzero(np.diff(ends)).tolist():
        yield k, order[ends[k]:ends[k + 1]]


def log_probabilities(w: Weights, ids: np.ndarray, first: np.ndarray, end_id: int) -> np.ndarray:
    """Natural log probability of every id given its text so far; of a rare word, that of being rare."""
    out, state = np.zeros(len(ids)), np.zeros((LANES, UNITS), np.float32)
    for before, now, at, begins, inside in windows(ids, first, end_id):
        states, trace = _run(w, before, begins, state[:before.shape[1]])
        state = states[-1]
        states, now, at = states[inside], now[inside], at[inside]
        classes = now // CLASS_WORDS
        odds, total = _exponentials(states, w.to_class, w.class_bias)
        chance = odds[np.arange(len(now)), classes] / total
        for k, rows in _by_class(classes):
            odds, total = _exponentials(states[rows], w.to_word[k], w.word_bias[k])
            chance[rows] *= odds[np.arange(len(rows)), now[rows] % CLASS_WORDS] / total
        out[at] = np.log(np.maximum(chance, np.float32(1e-30)))
    return out


def _gradients(w: Weights, before: np.ndarray, now: np.ndarray, begins: np.ndarray, inside: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """One window forward and back; returns the last state and a gradient for each weight array."""
    states, trace = _run(w, before, begins, state)
    seen, ids = states[inside], now[inside]
    classes, scale = ids // CLASS_WORDS, np.float32(1 / (WINDOW * LANES))  # a window with few lanes left weighs little
    error, total = _exponentials(seen, w.to_class, w.class_bias)
    error /= total[:, None]
    error[np.arange(len(ids)), classes] -= 1
    back = error @ w.to_class.T
    to_word, word_bias = np.zeros_like(w.to_word), np.zeros_like(w.word_bias)
    for k, rows in _by_class(classes):
        off, total = _exponentials(seen[rows], w.to_word[k], w.word_bias[k])
        off /= total[:, None]
        off[np.arange(len(rows)), ids[rows] % CLASS_WORDS] -= 1
        to_word[k], word_bias[k] = seen[rows].T @ off, off.sum(axis=0)
        back[rows] += off @ w.to_word[k].T
    from_output = np.zeros_like(states)
    from_output[inside] = back
    gates, recur, carried = np.empty((*before.shape, 3 * UNITS), np.float32), np.zeros_like(w.recur), np.zeros_like(state)
    for t in range(len(before) - 1, -1, -1):
        old, keep, reset, fresh, drive = trace[t]
        carried = carried + from_output[t]
        d_fresh = carried * (1 - keep) * (1 - fresh ** 2)
        d_keep = carried * (old - fresh) * keep * (1 - keep)
        d_reset = d_fresh * drive * reset * (1 - reset)
        gates[t] = np.concatenate((d_keep, d_reset, d_fresh), axis=1)
        through = np.concatenate((d_keep, d_reset, d_fresh * reset), axis=1)
        recur += old.T @ through
        carried = carried * keep + through @ w.recur.T
        carried[begins[t]] = 0
    order = np.argsort(before, axis=None, kind="stable")
    words, starts = np.unique(before.ravel()[order], return_index=True)
    flat = gates.reshape(-1, 3 * UNITS)
    read = words, np.add.reduceat(flat[order], starts, axis=0) * scale
    return states[-1], [read, *(g * scale for g in (recur, flat.sum(axis=0), seen.T @ error, error.sum(axis=0), to_word, word_bias))]


class Trainer:
    """Fits weights by Adagrad, one step for about as many words as a window with all lanes has.

    Where few lanes are left, gradients of several windows are summed up, so that one long text at
    the end doesn't pull the weights its way.
    """

    def __init__(self, weights: Weights):
        self.weights = Weights(*(a.copy() for a in weights.arrays()))
        self.squares = [np.full_like(a, 1e-4) for a in weights.arrays()]
        self.waiting = [np.zeros_like(a) for a in weights.arrays()]
        self.words = 0

    def learn(self, ids: np.ndarray, first: np.ndarray, end_id: int) -> None:
        """Go through whole texts once."""
        state = np.zeros((LANES, UNITS), np.float32)
        for before, now, _, begins, inside in windows(ids, first, end_id):
            state, ((words, read), *others) = _gradients(self.weights, before, now, begins, inside, state[:before.shape[1]])
            self.waiting[0][words] += read
            for waiting, gradient in zip(self.waiting[1:], others):
                waiting += gradient
            self.words += int(inside.sum())
            if 2 * self.words >= WINDOW * LANES:
                self._step()

    def _step(self) -> None:
        for array, squares, gradient in zip(self.weights.arrays(), self.squares, self.waiting):
            squares += gradient ** 2
            array -= RATE * gradient / np.sqrt(squares)
            gradient[...] = 0
        self.words = 0
