"""Documents that hold benchmark items, found by greedy string tiling.

A document and an item are compared where they share a run of words. Their
longest common run is marked in both, then the longest among what is left, and
so on down to the shortest run that counts. The marked tiles may stand in any
order, so a passage whose parts were moved around is still found. An item leaks
where tiles cover enough of its words. An item shorter than the shortest run that
counts leaks where a document holds it word for word.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontracts.llm.words import Words, blocks, find_words, runs, text_of
from tablecontracts.sources.tables import TableFolder

LEAST_RUN = 5
_BITS = 20


class ItemIndex:
    """Benchmark items as word hashes, and the places of every run of `LEAST_RUN` words; shorter items as one run each."""

    def __init__(self, items: pa.Table):
        words = find_words(text_of(items["text"]))
        self.ids = items["item_id"].to_pylist()
        self.sizes = np.diff(words.first)
        keys = runs(words.hashes, LEAST_RUN)
        rows = words.rows()[:len(keys)]
        places = np.arange(len(keys)) - words.first[rows]
        inside = places + LEAST_RUN <= self.sizes[rows]
        keys, rows, places = keys[inside], rows[inside], places[inside]
        order = np.argsort(keys, kind="stable")
        self.keys, self.rows, self.places = keys[order], rows[order], places[order]
        self.marks = np.zeros(1 << _BITS, bool)
        self.marks[self.keys >> np.uint64(64 - _BITS)] = True
        #: By number of words: the hashes of the short items in order, and their rows.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in range(1, LEAST_RUN):
            own = np.flatnonzero(self.sizes == size)
            if len(own):
                keys = runs(words.hashes, size)[words.first[own]]
                order = np.argsort(keys, kind="stable")
                self.short[size] = keys[order], own[order]

    def _short_leaks(self, words: Words) -> set[tuple[int, int]]:
        """Row and item, for each short item that a text holds whole."""
        found = set()
        for size, (known, items) in self.short.items():
            keys = runs(words.hashes, size)
            first, last = np.searchsorted(known, keys, "left"), np.searchsorted(known, keys, "right")
            at = np.flatnonzero(last > first)
            rows = np.searchsorted(words.first, at, "right") - 1
            inside = at + size <= words.first[rows + 1]
            for row, a, b in np.unique(np.stack([rows, first[at], last[at]])[:, inside], axis=1).T.tolist():
                found.update((row, item) for item in items[a:b].tolist())
        return found

    def leaks(self, texts: pa.Array, threshold: float) -> list[tuple[int, int, float, int]]:
        """Row, item, covered share and number of tiles, for each item that a text holds."""
        words = find_words(text_of(texts))
        keys = runs(words.hashes, LEAST_RUN)
        at = np.flatnonzero(self.marks[keys >> np.uint64(64 - _BITS)])
        first = np.searchsorted(self.keys, keys[at], "left")
        counts = np.searchsorted(self.keys, keys[at], "right") - first
        at, first, counts = at[counts > 0], first[counts > 0], counts[counts > 0]
        rows = np.searchsorted(words.first, at, "right") - 1
        inside = at + LEAST_RUN <= words.first[rows + 1]
        at, first, counts, rows = at[inside], first[inside], counts[inside], rows[inside]
        entry = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
        seeds = np.stack([np.repeat(rows, counts), self.rows[entry], np.repeat(at - words.first[rows], counts),
                          self.places[entry]])
        # By document and item, then along diagonals, where neighbouring seeds form one run.
        seeds = seeds[:, np.lexsort((seeds[3], seeds[2] - seeds[3], seeds[1], seeds[0]))]
        cuts = np.flatnonzero(np.any(seeds[:2, 1:] != seeds[:2, :-1], axis=0)) + 1
        found = [(row, item, 1.0, 1) for row, item in sorted(self._short_leaks(words))]
        for own in np.split(seeds, cuts, axis=1) if seeds.shape[1] else ():
            item = int(own[1, 0])
            size = int(self.sizes[item])
            # Tiles cannot cover more words than the seeds touch.
            touched = np.zeros(size + 1, np.int64)
            np.add.at(touched, own[3], 1)
            np.add.at(touched, np.minimum(own[3] + LEAST_RUN, size), -1)
            if np.count_nonzero(np.cumsum(touched)[:size]) >= threshold * size:
                covered, tiles = tile(own[2], own[3])
                if covered >= threshold * size:
                    found.append((int(own[0, 0]), item, covered / size, tiles))
        return found


def tile(text_at: np.ndarray, item_at: np.ndarray) -> tuple[int, int]:
    """Words covered by greedy tiles, and the number of tiles.

    The arguments are the places of all common runs of `LEAST_RUN` words,
    ordered along diagonals. Of equally long runs the first in the text wins.
    """
    breaks = np.flatnonzero((np.diff(text_at) != 1) | (np.diff(item_at) != 1)) + 1
    starts = np.concatenate([[0], breaks])
    sizes = np.diff(np.concatenate([starts, [len(text_at)]])) + LEAST_RUN - 1
    heap = [(-n, a, b) for n, a, b in zip(sizes.tolist(), text_at[starts].tolist(), item_at[starts].tolist(), strict=True)]
    heapq.heapify(heap)
    in_text: set[int] = set()
    in_item: set[int] = set()
    tiles = 0
    while heap:
        size, a, b = heapq.heappop(heap)
        size = -size
        free = [k for k in range(size) if a + k not in in_text and b + k not in in_item]
        if len(free) == size:
            in_text.update(range(a, a + size))
            in_item.update(range(b, b + size))
            tiles += 1
            continue
        # What is left of a partly marked run waits for its turn by its new length.
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= LEAST_RUN:
                    heapq.heappush(heap, (start - k, a + free[start], b + free[start]))
                start = k
    return len(in_item), tiles


def _indexes(items: DataFrame, block_bytes: int) -> Iterator[ItemIndex]:
    """Indexes of all items, each over a block of about `block_bytes` of text."""
    items = items.select("item_id", "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // block_bytes)
    for k in range(n):
        yield ItemIndex(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).toArrow())


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, block_bytes: int = 8 << 20) -> DataFrame:
    """Each document that holds a benchmark item: doc_id, item_id, coverage, tiles.

    An item (columns item_id, text) is held where tiles of five or more words
    cover `threshold` of its words; words stand between white space and A-Z
    count as a-z. Items of under five words are held where all their words stand
    together. Null texts and items without words match nothing.
    Repeated rows give repeated results. However large the benchmark is, its
    items go to the executors in blocks of about `block_bytes`, and every
    document is compared with every block.
    """
    kinds = docs.select("doc_id").schema[0].dataType, items.select("item_id").schema[0].dataType
    schema = f"doc_id {kinds[0].simpleString()}, item_id {kinds[1].simpleString()}, coverage double, tiles long"
    out = None
    for index in _indexes(items, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches):
                found = shared.value.leaks(batch.column("text"), threshold)
                ids = batch.column("doc_id").take(pa.array([f[0] for f in found], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([shared.value.ids[f[1]] for f in found], items_type),
                     pa.array([f[2] for f in found], pa.float64()), pa.array([f[3] for f in found], pa.int64())],
                    ["doc_id", "item_id", "coverage", "tiles"])

        items_type = pa.array(index.ids).type
        part = docs.select("doc_id", "text").mapInArrow(search, schema)
        out = part if out is None else out.unionAll(part)
    return out if out is not None else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, block_bytes: int = 8 << 20) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item (see `find_leaks`)."""
    for index in _indexes(items, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches):
                clean = np.ones(len(batch), bool)
                clean[[f[0] for f in shared.value.leaks(batch.column("text"), threshold)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(search, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus that holds a benchmark item, with the item."""
    tables = TableFolder(spark, folder)
    return find_leaks(tables.table("documents"), tables.table("benchmark"))
