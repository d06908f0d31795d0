"""Which of very many 64-bit keys occur often, as bitmaps of bounded size.

Tasks count their keys in numpy and send one row for each range of keys; a range
is added up by itself. A key's bit is set wherever it occurs often enough. Rare
keys may share a set bit, so a bitmap serves to leave out work, never to count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablecontracts.llm.words import blocks

#: A bitmap has 2 ** 27 bits: 16 MB.
BITS = 27
_MOST_HELD = 4 << 20


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[starts], np.add.reduceat(counts[order].astype(np.int64), starts) if len(starts) else counts[:0]


def _as_bytes(keys: np.ndarray) -> bytes:
    """Ascending keys as the gaps between them, all first bytes before all second ones: that takes less room in a shuffle."""
    return np.diff(keys, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


def frequent_bits(frame: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray], least: list[int],
                  block_bytes: int = 1 << 20) -> list[np.ndarray]:
    """For each count in `least`, a bitmap in which all keys with so many places are set.

    `keys_of` returns the keys of a block of rows of `frame`, which has a column text.
    """
    parts = 4 * int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = min((parts - 1).bit_length(), BITS - 3)
    bits = BITS - range_bits

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, counts = _summed(*(np.concatenate(x) for x in zip(*held)))
        ranges = np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits)
        at = [*np.searchsorted(keys, ranges).tolist(), len(keys)]
        # Keys of one range differ after its bits; 32 of these tell them apart well enough.
        short, counts = (keys << np.uint64(range_bits) >> np.uint64(32)).astype(np.uint32), np.minimum(counts, 255).astype(np.uint8)
        rows = [(k, _as_bytes(short[a:b]), counts[a:b].tobytes()) for k, (a, b) in enumerate(zip(at, at[1:])) if b > a]
        columns = list(zip(*rows)) or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                          ["part", "keys", "counts"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in blocks(batches, most=block_bytes):
            held.append(np.unique(keys_of(batch), return_counts=True))
            size += len(held[-1][0])
            if size > _MOST_HELD:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)

    def add(rows: pa.Table) -> pa.Table:
        keys, counts = _summed(np.concatenate([_from_bytes(k) for k in rows["keys"].to_pylist()]),
                               np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint8))
        maps = []
        for n in least:
            found = np.zeros(1 << bits, bool)
            found[keys[counts >= n] >> np.uint32(32 - bits)] = True
            maps.append(np.packbits(found, bitorder="little").tobytes())
        return pa.table([rows["part"][:1], *(pa.array([m], pa.binary()) for m in maps)], ["part", *names])

    names = [f"bits{k}" for k in range(len(least))]
    found = (frame.mapInArrow(count, "part long, keys binary, counts binary").groupBy("part")
             .applyInArrow(add, f"part long, {', '.join(f'{n} binary' for n in names)}").toArrow())
    out = [np.zeros((1 << range_bits, 1 << bits - 3), np.uint8) for _ in least]
    for name, bitmap in zip(names, out):
        for part, data in zip(found["part"].to_pylist(), found[name]):
            bitmap[part] = np.frombuffer(data.as_buffer(), np.uint8)
    return [bitmap.ravel() for bitmap in out]


def is_set(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    slots = keys >> np.uint64(65 - (8 * len(bitmap)).bit_length())
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)
