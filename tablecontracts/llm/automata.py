"""Probabilistic automata learned from example strings by merging prefix-tree states.

The examples form a prefix tree with counts. Going out from the root, each
state is merged into an accepted one whose continuations have the same
frequencies, within the error that the counts allow (Hoeffding's bound), and is
accepted itself if there is none. What is left describes the examples' format.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

_SMOOTHING = 0.01
_SYMBOLS = 70


def shape(value: str) -> str:
    """The value with letters and digits as classes: a (a-f), g (other lower case), A, 0."""
    return value.translate(_CLASSES)


_CLASSES = str.maketrans({c: k for k, own in (("a", "abcdef"), ("g", "ghijklmnopqrstuvwxyz"),
                                              ("A", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("0", "0123456789"))
                          for c in own})


class Automaton:
    """States with the count of strings that pass them, end in them and leave by each symbol."""

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self.passed, self.ended = [0], [0]
        self.next: list[dict[str, int]] = [{}]
        self.left: list[dict[str, int]] = [{}]
        for example in examples:
            self._add(shape(example))
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._generalize()
        del self._bound

    def _add(self, word: str) -> None:
        state = 0
        for symbol in word:
            self.passed[state] += 1
            self.left[state][symbol] = self.left[state].get(symbol, 0) + 1
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.next)
                self.passed.append(0)
                self.ended.append(0)
                self.next.append({})
                self.left.append({})
            state = self.next[state][symbol]
        self.passed[state] += 1
        self.ended[state] += 1

    def _generalize(self) -> None:
        accepted = [0]
        known = {0}
        while True:
            border = [(self.left[a][s], a, s) for a in accepted for s, t in self.next[a].items() if t not in known]
            if not border:
                return
            _, origin, symbol = max(border)
            state = self.next[origin][symbol]
            like = next((a for a in accepted if self._compatible(a, state)), None)
            if like is None:
                accepted.append(state)
                known.add(state)
            else:
                self.next[origin][symbol] = like
                self._fold(like, state)

    def _differ(self, x: int, n: int, y: int, m: int) -> bool:
        return abs(x / n - y / m) > self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.passed[a], self.passed[b]
            if self._differ(self.ended[a], n, self.ended[b], m):
                return False
            for symbol in self.left[a].keys() | self.left[b].keys():
                if self._differ(self.left[a].get(symbol, 0), n, self.left[b].get(symbol, 0), m):
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    todo.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree's counts to the states that its strings now pass."""
        todo = [(into, state)]
        while todo:
            a, b = todo.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            for symbol, count in self.left[b].items():
                self.left[a][symbol] = self.left[a].get(symbol, 0) + count
                if symbol in self.next[a]:
                    todo.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def log2_likelihood(self, value: str) -> float:
        """Log2 probability of the value's format; what no example did counts as very unlikely."""
        total, state = 0.0, 0
        unseen = math.log2(_SMOOTHING / _SYMBOLS)
        for symbol in shape(value):
            if state is None:
                total += unseen
                continue
            total += self._log2(self.left[state].get(symbol, 0), state)
            state = self.next[state].get(symbol)
        return total + (unseen if state is None else self._log2(self.ended[state], state))

    def _log2(self, count: int, state: int) -> float:
        return math.log2((count + _SMOOTHING) / (self.passed[state] + _SMOOTHING * (_SYMBOLS + 1)))
