"""Probabilities of words by mixing bit predictors over hashed contexts.

A word is coded bit by bit, with a blank after it. Each predictor counts the
ones and zeros that followed a context: the last one to four bytes, or all
bytes of the word so far. The predictions are added on the logistic scale, with
weights from a set that is chosen by how well the contexts are known. The
weights are those that predict all counted words best, and a last table corrects
the mixed probability by what such predictions came to. Both follow from sums
over the words (see `tally`), so any number of tasks can share the work.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tablecontracts.llm.words import mixed

#: Bytes of context of each predictor (None: the whole word so far), and the bits of its slot numbers.
_ORDERS = ((1, 15), (2, 17), (3, 18), (4, 18), (None, 19))
SLOTS = sum(1 << bits for _, bits in _ORDERS)
END = b"\n"
#: Longer words are coded in parts of this many bytes, each with fresh contexts.
_PART = 64
_GATES = len(_ORDERS) + 1
_BINS = 33
_CHUNK = 10_000
#: Imagined bits that speak for the first weights and for uncorrected probabilities.
_PRIOR = 20
_FIRST_WEIGHT = 0.3


def _parts(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The words' parts in byte order, some at a time: rows of bytes, their lengths, and the word of each."""
    parts = []
    for k, word in enumerate(words):
        whole = word if word == END else word.lower() + b" "
        parts += [(whole[at:at + _PART], k) for at in range(0, len(whole), _PART)]
    parts.sort()
    for k in range(0, len(parts), _CHUNK):
        own, owners = zip(*parts[k:k + _CHUNK], strict=True)
        rows = np.array(own)
        yield rows.view(np.uint8).reshape(len(own), -1), np.array([len(p) for p in own]), np.array(owners)


def _steps(rows: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Byte by byte, the bits that end each distinct beginning of the sorted rows.

    Rows that begin alike are predicted alike, so each beginning is looked at
    once. Gives the rows that are long enough, the first row of each beginning,
    and for its eight bits (all first bits, then all second ones and so on) the
    slots of all predictors and the bit.
    """
    new = np.arange(len(rows)) == 0
    whole, before = np.ones(1, np.uint64), np.zeros(1, np.int64)
    down = np.arange(8, 0, -1, dtype=np.uint64)[:, None]
    for at in range(rows.shape[1]):
        live = sizes > at
        new[1:] |= (rows[1:, at] != rows[:-1, at]) | ~live[:-1]
        first = np.flatnonzero(new & live)
        whole = whole[np.searchsorted(before, first, "right") - 1]
        byte = rows[first, at].astype(np.uint64)
        nodes = (byte + np.uint64(256)) >> down
        slots = np.empty((len(_ORDERS), 8, len(first)), np.int64)
        base = 0
        for k, (order, bits) in enumerate(_ORDERS):
            if order is None:
                context = whole
            else:
                context = np.full(len(first), min(at, order), np.uint64)
                for back in range(1, min(at, order) + 1):
                    context = context * np.uint64(257) + rows[first, at - back]
            context = mixed(context * np.uint64(len(_ORDERS)) + np.uint64(k))
            slots[k] = ((context ^ nodes) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
            slots[k] += base
            base += 1 << bits
        bit = (byte + np.uint64(256)) >> (down - np.uint64(1)) & np.uint64(1)
        yield live, first, slots.reshape(len(_ORDERS), -1), bit.ravel().astype(np.int64)
        whole, before = mixed(whole * np.uint64(257) + byte), first


def _weighted_steps(words: list[bytes], times: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slots, bits, and how often each occurs in words that occur `times` often."""
    for rows, sizes, owners in _parts(words):
        often = times[owners].astype(np.float64)
        for live, first, slots, bit in _steps(rows, sizes):
            yield slots, bit, np.tile(np.add.reduceat(often * live, first), 8)


def count_bits(words: list[bytes], times: np.ndarray) -> np.ndarray:
    """How often each slot saw a zero and a one, for words that occur `times` often: shape (2, SLOTS)."""
    counts = np.zeros(2 * SLOTS)
    for slots, bit, n in _weighted_steps(words, times):
        np.add.at(counts, (slots + bit * SLOTS).ravel(), np.tile(n, len(slots)))
    return counts.reshape(2, SLOTS)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -16, 16)))


def _votes(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logit that each pair of counts speaks for: 0 only where nothing was counted."""
    votes = np.log((np.maximum(ones, 0) + 0.05) / (np.maximum(zeros, 0) + 0.05))
    return np.where((votes == 0) & (zeros + ones > 0.5), 1e-30, votes).astype(np.float32)


class Mixer(NamedTuple):
    """Each slot's vote, the weight sets and the correcting table."""

    votes: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def log2_of(self, words: list[bytes]) -> np.ndarray:
        """Log2 of the probability of each word with its closing blank (END: of a text's end)."""
        out = np.zeros(len(words))
        for rows, sizes, owners in _parts(words):
            total = np.zeros(len(rows))
            for live, first, slots, bit in _steps(rows, sizes):
                p = self._corrected(*_mixed(self.votes[slots], self.weights))
                costs = np.log2(np.where(bit, p, 1 - p).reshape(8, -1).prod(axis=0))
                total[live] += costs[np.searchsorted(first, np.flatnonzero(live), "right") - 1]
            out += np.bincount(owners, total, len(words))
        return out

    def _corrected(self, gates: np.ndarray, logit: np.ndarray) -> np.ndarray:
        p = (_squash(logit) + self.refined[gates, _bins(logit)]) / 2
        return np.clip(p, 1e-6, 1 - 1e-6)


def _mixed(votes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight set of each column of votes (how many contexts are known) and the mixed logit."""
    gates = (votes != 0).sum(axis=0, dtype=np.int8)
    return gates, sum(own * np.take(weight, gates) for own, weight in zip(votes, weights.T, strict=True))


def _bins(logit: np.ndarray) -> np.ndarray:
    return np.rint((np.clip(logit, -8, 8) + 8) * ((_BINS - 1) / 16)).astype(np.int64)


def without_one(counts: np.ndarray) -> np.ndarray:
    """Each slot's vote when a zero (first row) or a one (second row) that it saw is left out."""
    return np.stack([_votes(counts[0] - 1, counts[1]), _votes(counts[0], counts[1] - 1)])


class Tally(NamedTuple):
    """Sums over the bits of words, for each weight set: minus their log probability, its slope and curvature, and
    how often a zero and a one followed each prediction."""

    costs: np.ndarray
    slopes: np.ndarray
    curves: np.ndarray
    hits: np.ndarray

    @classmethod
    def empty(cls) -> Tally:
        k = len(_ORDERS)
        return cls(np.zeros(_GATES), np.zeros((_GATES, k)), np.zeros((_GATES, k, k)), np.zeros((_GATES, 2, _BINS)))


def tally(weights: np.ndarray, left: np.ndarray, words: list[bytes], times: np.ndarray) -> Tally:
    """The sums for words that occur `times` often, each occurrence predicted without itself (`left`: see `without_one`)."""
    out = Tally.empty()
    for slots, bit, n in _weighted_steps(words, times):
        votes = left.ravel()[slots + bit * SLOTS]
        gates, logit = _mixed(votes, weights)
        p = _squash(logit)
        out.costs[:] -= np.bincount(gates, n * np.log(np.where(bit, p, 1 - p)), _GATES)
        slopes, curves = n * (bit - p), n * p * (1 - p)
        for gate in np.flatnonzero(np.bincount(gates)):
            own = np.flatnonzero(gates == gate)
            x = votes[:, own].astype(np.float64)
            out.slopes[gate] += x @ slopes[own]
            out.curves[gate] += (x * curves[own]) @ x.T
        out.hits.ravel()[:] += np.bincount((gates * np.int64(2) + bit) * _BINS + _bins(logit), n, out.hits.size)
    return out


class Fit:
    """The best weights of each set so far, and those to try next.

    Every trial is a Newton step from the best weights, or half the last one
    if that went too far. Each weight set has its own bits, so each is judged by
    itself.
    """

    def __init__(self) -> None:
        self.best = self.next = np.full((_GATES, len(_ORDERS)), _FIRST_WEIGHT)
        self.costs, self.hits = np.full(_GATES, np.inf), Tally.empty().hits

    def add(self, sums: Tally) -> None:
        """Take the sums over all words for the weights `next`."""
        pull = self.next - _FIRST_WEIGHT
        costs = sums.costs + _PRIOR / 2 * (pull ** 2).sum(axis=1)
        better = costs < self.costs
        curves = sums.curves + _PRIOR * np.eye(len(_ORDERS))
        steps = np.linalg.solve(curves, (sums.slopes - _PRIOR * pull)[:, :, None])[:, :, 0]
        self.best = np.where(better[:, None], self.next, self.best)
        self.costs = np.where(better, costs, self.costs)
        self.hits = np.where(better[:, None, None], sums.hits, self.hits)
        # Rounded, so that the order in which tasks were added up does not matter.
        self.next = np.round(np.where(better[:, None], self.next + steps, (self.best + self.next) / 2), 6)

    def mixer(self, counts: np.ndarray) -> Mixer:
        """The mixer of the best weights, corrected by what their predictions came to."""
        middle = _squash(np.linspace(-8, 8, _BINS))
        hits = self.hits + np.stack([1 - middle, middle]) * _PRIOR
        return Mixer(_votes(*counts), self.best, hits[:, 1] / hits.sum(axis=1))
