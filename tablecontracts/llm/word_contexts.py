"""Probabilities of whole texts by mixing predictors over previous words.

A text is coded word by word, from its start to its end. Each word is predicted
by its spelling, by its own frequency, and by what followed the previous word
and the previous two words. The counts are those of all other learned texts
plus what the text itself has shown so far, and the mixing weights adapt with
every word. A learned text is coded without its own occurrences, so its result
compares with that of a new text.

Counts are kept by a 48-bit hash of each run of words. Chunks of texts send the
sorted hashes of their distinct runs, as the gaps between them, to one group per
range of hashes and get back in the same order what other chunks hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontracts.llm.words import Text, find_words, hash_of, mixed, runs

#: Longest run of words that is counted: a word after the previous two.
LONGEST = 3
_START, _END = mixed(np.array([1], np.uint64))[0], hash_of("\n")
_RANGE_BYTES = 8 << 20
_HASH_BITS = 48
#: Known contexts (none, one word, two words), each by how often the longest was seen (1, 2 to 3, more).
#: In the first, hardly any word was seen yet, so that spelling alone counts.
_GATES = 9


class Runs(NamedTuple):
    """All runs that end at each token of a block of texts, in the order of their hashes.

    Every text is its words between a start and an end; row i has the tokens
    first[i]:first[i + 1]. `places` says where each run ends (the token, plus
    the number of tokens for each further word of the run).
    """

    first: np.ndarray
    hashes: np.ndarray
    places: np.ndarray

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each distinct hash begins, and the number of each run's hash."""
        new = np.ones(len(self.hashes), bool)
        new[1:] = self.hashes[1:] != self.hashes[:-1]
        return np.flatnonzero(new), np.cumsum(new, dtype=np.int32) - 1

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), np.diff(self.first))[self.places % self.places.dtype.type(self.first[-1])]


def unsorted_runs(text: Text) -> Runs:
    """The runs of one to `LONGEST` tokens within each text, in no order of their hashes."""
    words = find_words(text)
    first = words.first + 2 * np.arange(len(words.first))
    tokens = np.empty(int(first[-1]), np.uint64)
    tokens[np.arange(len(words.hashes)) + 2 * words.rows() + 1] = words.hashes
    tokens[first[:-1]], tokens[first[1:] - 1] = _START, _END
    at = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    hashes, places = [tokens], [np.arange(len(tokens))]
    for size in range(2, LONGEST + 1):
        ends = np.flatnonzero(at >= size - 1)
        hashes.append(runs(tokens, size)[ends - size + 1])
        places.append(ends + (size - 1) * len(tokens))
    return Runs(first, np.concatenate(hashes) >> np.uint64(64 - _HASH_BITS), np.concatenate(places))


def runs_of(text: Text) -> Runs:
    """The runs of one to `LONGEST` tokens within each text."""
    found = unsorted_runs(text)
    order = np.argsort(found.hashes)
    found = Runs(found.first, found.hashes[order], found.places[order])
    # Runs of one hash in text order: two fast sorts take less time than a stable one.
    _, codes = found.distinct()
    return found._replace(places=(np.sort(codes.astype(np.int64) << 32 | found.places) & 0xFFFFFFFF).astype(np.uint32))


def _distinct(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])


def _counted(own: Runs, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    flags = np.tile(np.repeat(learned, np.diff(own.first)).astype(bool), LONGEST)
    flagged = np.sort(own.hashes << np.uint64(1) | flags[own.places])
    begins = _distinct(flagged >> np.uint64(1))
    return flagged[begins] >> np.uint64(1), np.add.reduceat((flagged & np.uint64(1)).astype(np.int32), begins)


def counted_runs(blocks: Iterable[tuple[Runs, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of some blocks' runs, ascending, and how often the learned texts hold each.

    Each block is its runs and, for each text, whether it is learned (0 or 1).
    """
    found = [_counted(own, learned) for own, learned in blocks]
    every = np.sort(np.concatenate([hashes for hashes, _ in found]))
    every = every[_distinct(every)]
    times = np.zeros(len(every), np.int32)
    for hashes, own_times in found:
        times[np.searchsorted(every, hashes)] += own_times
    return every, times


def packed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on, compressed: small values take little room."""
    planes = values.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.int64)


def other_totals(texts: DataFrame, read: Callable[[pa.Scalar], Iterable[tuple[Text, np.ndarray]]]) -> DataFrame:
    """How often learned texts of other chunks hold each run of a chunk: chunk, part, totals (packed, by ascending hash).

    `texts` has a row for each chunk: chunk, size (bytes of text) and data, from
    which `read` gives blocks: their texts, and whether each is learned.
    """
    parts = 1 + (texts.agg(F.sum("size")).first()[0] or 0) // _RANGE_BYTES
    limits = np.array([-(-(k << _HASH_BITS) // parts) for k in range(parts + 1)], np.uint64)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch.column("chunk").to_pylist(), batch.column("data"), strict=True):
                hashes, times = counted_runs((unsorted_runs(text), learned) for text, learned in read(data))
                cuts = np.searchsorted(hashes, limits)
                own = [slice(a, b) for a, b in pairwise(cuts)]
                yield pa.RecordBatch.from_pydict({
                    "part": np.arange(parts), "chunk": np.full(parts, chunk),
                    "gaps": [packed(np.diff(hashes[x], prepend=low)) for x, low in zip(own, limits[:-1], strict=True)],
                    "times": [packed(times[x]) for x in own]})

    def add(table: pa.Table) -> pa.Table:
        hashes = [np.cumsum(unpacked(x.as_py())) for x in table["gaps"]]
        times = np.concatenate([unpacked(x.as_py()) for x in table["times"]])
        cuts = np.cumsum([len(x) for x in hashes])[:-1]
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes)
        begins = _distinct(hashes[order])
        if len(begins):
            sums = np.add.reduceat(times[order], begins)
            times[order] = np.repeat(sums, np.diff(np.append(begins, len(order)))) - times[order]
        return pa.table({"chunk": table["chunk"], "part": table["part"],
                         "totals": pa.array([packed(x) for x in np.split(times, cuts)], pa.binary())})

    return (texts.select("chunk", "data").mapInArrow(send, "part long, chunk long, gaps binary, times binary")
            .groupBy("part").applyInArrow(add, "chunk long, part long, totals binary"))


def joined_totals(table: pa.Table) -> np.ndarray:
    """One chunk's totals from its rows of `other_totals`."""
    return np.concatenate([unpacked(x.as_py()).astype(np.int32) for x in table.sort_by("part")["totals"]])


def log2_of_texts(found: Runs, totals: np.ndarray, learned: np.ndarray, spelled: np.ndarray, size: int) -> np.ndarray:
    """Log2 of the probability of each text.

    `totals` has the count of each distinct run in all learned texts, `spelled`
    the log2 probability of each token's spelling, and `size` is the number of
    learned tokens.
    """
    first, n = found.first, int(found.first[-1])
    if not n:
        return np.zeros(0)
    # Runs of one hash stand in text order, so those of one text are neighbours.
    _, codes = found.distinct()
    rows = found.rows()
    new = np.ones(len(rows), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])
    begins = np.flatnonzero(new)
    group = np.cumsum(new, dtype=np.int32) - 1
    own = np.diff(np.append(begins, len(rows)))[group]
    seen = np.zeros(LONGEST * n)
    seen[found.places] = totals[codes] - own * learned[rows] + (np.arange(len(rows)) - begins[group])
    seen = seen.reshape(LONGEST, n)
    lengths = np.diff(first)
    at = np.arange(n) - np.repeat(first[:-1], lengths)
    others = np.maximum(size - np.repeat(learned * (lengths - 1), lengths), 0) + at - 1
    context = np.stack([others, *(np.roll(s, 1) for s in seen[:-1])])
    context[2:, at == 1] = 0
    chances = np.empty((n, LONGEST + 1))
    chances[:, 0] = np.exp2(spelled)
    chances[:, 1:] = (seen / np.maximum(context, 1)).T
    known = (context[1:] > 0).sum(axis=0)
    longest = context[known, np.arange(n)]
    gates = known * 3 + (longest > 1) + (longest > 3)
    return _adapted(chances, gates, first)


def _adapted(chances: np.ndarray, gates: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log2 of each text's probability, all texts side by side, with weights that follow what predicted well."""
    order = np.argsort(-np.diff(first), kind="stable")
    begins, lengths = first[:-1][order], np.diff(first)[order]
    weights = np.zeros((len(order), _GATES, LONGEST + 1))
    for gate in range(_GATES):
        weights[:, gate, :gate // 3 + 2 if gate else 1] = 1
    weights = weights.reshape(-1, LONGEST + 1)
    offsets = np.arange(len(order)) * _GATES
    mixture = np.ones(len(chances))
    live = np.searchsorted(-lengths, -np.arange(int(lengths[0])), "left")
    for step in range(1, int(lengths[0])):
        at = begins[:live[step]] + step
        slots = offsets[:live[step]] + gates[at]
        own = weights[slots]
        shares = own * chances[at]
        total = shares.sum(axis=1)
        mixture[at] = total / own.sum(axis=1)
        weights[slots] = own + shares / total[:, None]
    return np.add.reduceat(np.log2(mixture), first[:-1])
