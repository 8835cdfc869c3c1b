"""Hashed maximum-entropy model of word sequences, with a class-factored softmax, in numpy.

Words come as kinds: SIDE * SIDE of them, in SIDE classes of SIDE kinds. The probability of a kind is
that of its class times its own among the class. Both come from features of the words before it: the
last word, the last two together, and single words further back. Features are hashed to rows of one
weight table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SIDE = 32
KINDS = SIDE * SIDE
START = KINDS  # stands before the first word
ROWS = 1 << 15
BATCH = 16_384  # words of one gradient step
SORTED = 16 * BATCH  # words that are scored together
FEW = 2048  # contexts whose weights fit the processor's cache

# What each feature looks at: how far back its words are, and whether it tells kinds of a class apart.
FEATURES = [((), False), ((1,), False), ((2,), False), ((1, 2), False), ((), True), ((1,), True), ((2,), True)]


def classes(neighbours: np.ndarray) -> np.ndarray:
    """A place for every kind, ``class * SIDE + number``, so that kinds with like neighbours share a class.

    ``neighbours`` counts, for every kind, the words around it. Kinds are split in half again
    and again, each time along the main direction of what is left.
    """
    shares = np.sqrt(neighbours / np.maximum(neighbours.sum(axis=1, keepdims=True), 1))
    parts = [np.arange(KINDS)]
    while len(parts) < SIDE:
        halves = []
        for part in parts:
            rows = shares[part] - shares[part].mean(axis=0)
            order = part[np.argsort(rows @ np.linalg.svd(rows, full_matrices=False)[2][0], kind="stable")]
            halves += np.split(order, 2)
        parts = halves
    place = np.empty(KINDS, np.int64)
    place[np.concatenate(parts)] = np.arange(KINDS)
    return place


def in_batches(words: np.ndarray, size: int = BATCH) -> Iterator[slice]:
    """Slices of ``size`` words, so that what is worked out for each word takes little memory."""
    for at in range(0, len(words), size):
        yield slice(at, min(at + size, len(words)))


def history(kinds: np.ndarray, position: np.ndarray, back: int, part: slice) -> np.ndarray:
    """The kind ``back`` words before each word of ``part``, START where the text begins later.

    ``position`` counts from the text's start.
    """
    before = kinds[np.arange(part.start, part.stop) - back]
    before[position[part] < back] = START
    return before


def contexts(places: np.ndarray, position: np.ndarray, part: slice) -> tuple[np.ndarray, np.ndarray]:
    """All that the features of each word's class look at, as one number, and all that those of its kind look at."""
    last, second = (history(places, position, back, part).astype(np.uint32) for back in (1, 2))
    before = last * np.uint32(KINDS + 1) + second
    return before, (places[part] // SIDE + 1).astype(np.uint32) * np.uint32((KINDS + 1) ** 2) + before


def weight_rows(code: np.ndarray, inner: int) -> list[np.ndarray]:
    """The weight row of each feature for these contexts; ``inner`` is 1 for those that tell kinds of a class apart."""
    code = code.astype(np.uint64)
    own, past = code // (KINDS + 1) ** 2, {1: code // (KINDS + 1) % (KINDS + 1), 2: code % (KINDS + 1)}
    rows = []
    for number, (backs, kind) in enumerate(FEATURES):
        if kind == inner:
            row = own + np.uint64(1000 * number)
            for back in backs:
                row = row * np.uint64(KINDS + 1) + past[back]
            rows.append((row * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.intp))
    return rows


class MaxEnt:
    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((ROWS, SIDE), np.float32) if weights is None else weights

    def _shares(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probabilities by the weights of these rows, one column for each context."""
        out = np.empty((SIDE, len(rows[0])), np.float32)
        for at in range(0, len(rows[0]), FEW):
            score = self.weights.take(rows[0][at:at + FEW], axis=0)
            for row in rows[1:]:
                score += self.weights.take(row[at:at + FEW], axis=0)
            score = np.ascontiguousarray(score.T)
            score -= score.max(axis=0)
            np.exp(score, out=score)
            np.divide(score, score.sum(axis=0), out=out[:, at:at + FEW])
        return out

    def log10(self, places: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each word's kind."""
        out = np.empty(len(places))
        for part in in_batches(places, SORTED):
            chance = np.ones(part.stop - part.start)
            for inner, code in enumerate(contexts(places, position, part)):
                right = places[part] % SIDE if inner else places[part] // SIDE
                order = np.argsort(code)  # brings equal contexts together, so that few are worked out twice
                for some in in_batches(order):
                    at = order[some]
                    different, which = np.unique(code[at], return_inverse=True)
                    chance[at] *= self._shares(weight_rows(different, inner))[right[at], which]
            out[part] = np.log10(np.maximum(chance, 1e-30))
        return out

    def learn(self, places: np.ndarray, position: np.ndarray, seen: np.ndarray, rate: float = 1.0) -> None:
        """One gradient step for each batch of words. ``seen`` sums up each row's squared gradients and damps its steps."""
        there, number = np.zeros(ROWS, bool), np.empty(ROWS, np.intp)  # the rows of one feature, numbered without gaps
        for part in in_batches(places):
            for inner, code in enumerate(contexts(places, position, part)):
                right = places[part] % SIDE if inner else places[part] // SIDE
                different, which, times = np.unique(code, return_inverse=True, return_counts=True)
                rows = weight_rows(different, inner)
                error = self._shares(rows) * times.astype(np.float32)
                np.subtract.at(error.reshape(-1), right.astype(np.int64) * len(different) + which, np.float32(1))
                for row in rows:
                    there[row] = True
                    touched = np.flatnonzero(there)
                    there[touched] = False
                    number[touched] = np.arange(len(touched))
                    mine = number[row]
                    step = np.empty((SIDE, len(touched)), np.float32)
                    for at, errors in enumerate(error):
                        step[at] = np.bincount(mine, errors, len(touched))
                    seen[touched] += np.einsum("ij,ij->j", step, step)
                    self.weights[touched] -= (rate * step / np.sqrt(seen[touched] + 1)).T
