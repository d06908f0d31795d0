"""Words of Arrow text columns as arrays of 64-bit hashes.

Texts are split on ASCII bytes only, so the UTF-8 buffer of an Arrow column
can be cut and hashed for all its rows at once, without a Python object per
word. A word's hash depends on its bytes alone: it is the same in every batch,
task and run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)

#: Classes of bytes; words are runs of one class, and bytes of class 0 stand between words.
#: Words between white space:
SPACED = np.ones(256, np.uint8)
SPACED[[0x20, *range(0x09, 0x0E)]] = 0
#: Words of letters and digits (any byte beyond ASCII counts as a letter):
PLAIN = np.zeros(256, np.uint8)
PLAIN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
#: The same, with runs of signs as words of their own:
SIGNED = np.where(PLAIN, PLAIN, 2 * SPACED).astype(np.uint8)

#: A-Z as a-z; every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread evenly over all 64 bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_FOLDED = _CODES[LOWER]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_STEP, _BACK)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


class Text(NamedTuple):
    """The bytes of a column's rows, end to end, and where each row starts."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of all rows in order: hash, first byte, end byte; row i has words first[i]:first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_of(column: pa.Array) -> Text:
    """The column's text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return Text(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Text(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices with about `most` bytes of text; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            base = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, base + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def span_hashes(text: Text, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """One hash for the bytes of each span; with `fold`, A-Z count as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(text.data))
    sums = np.zeros(len(text.data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _CODES)[text.data] * up[:len(text.data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_spans(text: Text, classes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of the longest runs of bytes of one class, within each row."""
    n = len(text.data)
    here = classes[text.data]
    # The class of each byte's neighbour, or 0 across rows.
    before = np.zeros(n + 1, np.uint8)
    before[1:] = here
    before[text.offsets] = 0
    after = np.zeros(n + 1, np.uint8)
    after[:n] = here
    after[text.offsets] = 0
    inside = here > 0
    return np.flatnonzero((here != before[:n]) & inside), np.flatnonzero((here != after[1:]) & inside) + 1


def find_words(text: Text, classes: np.ndarray = SPACED) -> Words:
    """The words of all rows; A-Z count as a-z in their hashes."""
    starts, ends = word_spans(text, classes)
    return Words(span_hashes(text, starts, ends), starts, ends, np.searchsorted(starts, text.offsets))


def hash_of(word: str) -> np.uint64:
    """The hash that a word has in every text, A-Z as a-z."""
    data = np.frombuffer(word.encode(), np.uint8)
    return span_hashes(Text(data, np.array([0, len(data)])), np.array([0]), np.array([len(data)]))[0]


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every `size` neighbouring words; entry i starts at word i."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_STEP)
        out += hashes[k:n + k]
    return mixed(out)
