"""Token ids of text pieces, encoded once per distinct piece.

A tokenizer that first splits text into words gives a word the same ids
wherever it stands. Long texts repeat their words, so each process keeps the
ids of the pieces it has met and looks the rest up by hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from tablecontracts.llm.words import Text, span_hashes

_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: Signs that can close a word; < | > also stand in the names of special tokens.
_SIGNS = np.zeros(256, bool)
_SIGNS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) not in "<|>'"]] = True
_MOST_SIGNS = 4


def without_signs(text: Text, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans with up to four closing ASCII signs cut off as pieces of their own.

    Signs are only cut right after a letter (ASCII or Latin-1) or an ASCII
    digit: word splitting always separates the two.
    """
    data = text.data
    cut = ends.copy()
    for _ in range(_MOST_SIGNS):
        cut -= (cut > starts) & _SIGNS[data[cut - 1]]
    last, previous = data[cut - 1], data[np.maximum(cut - 2, 0)]
    latin = (previous == 0xC3) & (last != 0x97) & (last != 0xB7)
    at = np.flatnonzero((cut > starts) & (cut < ends) & (_ALNUM[last] | latin))
    new_ends = ends.copy()
    new_ends[at] = cut[at]
    return np.insert(starts, at + 1, cut[at]), np.insert(new_ends, at + 1, ends[at])


def gathered(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices values[begins[i]:begins[i] + sizes[i]], end to end."""
    if not len(sizes):
        return values[:0]
    shift = begins - (np.cumsum(sizes) - sizes)
    return values[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


class PieceTable:
    """Ids of the pieces met so far; starts anew beyond `most` pieces.

    `encode` gets new pieces and returns their ids end to end, and how many each has.

    With `fold`, pieces that differ only in the case of A-Z share their ids,
    but for those with a "<": names of special tokens are told by their case.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], fold: bool = False,
                 most: int = 1_500_000, dtype: type = np.int32):
        self.encode, self.fold, self.most, self.dtype = encode, fold, most, dtype
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int32)
        self.begins = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int32)
        self.ids = np.zeros(0, self.dtype)

    def learn(self, found: list[tuple[Text, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """The slot of every piece of each (text, starts, ends), after encoding the new ones together."""
        if len(self.keys) > self.most:
            self.clear()
        coded, pieces, fresh = [], [], []
        for text, starts, ends in found:
            codes, keys = pd.factorize(self._hashes(text, starts, ends))
            first = np.empty(len(keys), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            # Sorted, since a sorted search in the known keys is several times as fast.
            order = np.argsort(keys)
            keys, first = keys[order], first[order]
            place = np.empty(len(keys), np.int64)
            place[order] = np.arange(len(keys))
            slots = self._slots(keys)
            new = np.flatnonzero(slots < 0)
            raw = text.data.tobytes()
            pieces += [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
            fresh.append(keys[new])
            coded.append((place[codes], keys, slots, new))
        if pieces:
            keys, at = np.unique(np.concatenate(fresh), return_index=True)
            self._add(keys, *self.encode([pieces[i] for i in at.tolist()]))
        for _, keys, slots, new in coded:
            slots[new] = self._slots(keys[new])
        return [slots[codes] for codes, _, slots, _ in coded]

    def tokens(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all these pieces end to end, and how many each has."""
        sizes = self.sizes[slots]
        return gathered(self.ids, self.begins[slots], sizes), sizes

    def _hashes(self, text: Text, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = span_hashes(text, starts, ends, self.fold)
        named = np.flatnonzero(text.data == ord("<")) if self.fold else ()
        if len(named):
            at = np.unique(np.searchsorted(starts, named, "right") - 1)
            hashes[at] = span_hashes(text, starts, ends, fold=False)[at] ^ np.uint64(1)
        return hashes

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.slots[at], -1)

    def _add(self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        slots = np.arange(len(keys), dtype=np.int32) + len(self.sizes)
        at = np.searchsorted(self.keys, keys)
        self.keys, self.slots = np.insert(self.keys, at, keys), np.insert(self.slots, at, slots)
        self.begins = np.append(self.begins, np.cumsum(sizes) - sizes + len(self.ids))
        self.sizes, self.ids = np.append(self.sizes, sizes.astype(np.int32)), np.append(self.ids, ids.astype(self.dtype))
