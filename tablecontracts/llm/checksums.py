"""CRC-32C checksums of many byte strings at once, and their masked form."""

from __future__ import annotations

import numpy as np

_POLYNOMIAL = 0x82F63B78
_WIDTH = 64


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(_POLYNOMIAL), table >> 1)
    return table.astype(np.uint32)


_BYTE = _byte_table()


def _after_zeros(crc: np.ndarray, halves: np.ndarray) -> np.ndarray:
    """Checksums moved over zero bytes by a table for each half of their bits."""
    return halves[0][crc & 0xFFFF] ^ halves[1][crc >> 16]


def _zero_tables() -> list[np.ndarray]:
    """Table k moves a checksum over 2**k zero bytes."""
    single = np.stack([np.arange(1 << 16, dtype=np.uint32) << np.uint32(16 * half) for half in range(2)])
    tables = [_BYTE[single & 255] ^ (single >> 8)]
    while 1 << len(tables) <= _WIDTH:
        tables.append(_after_zeros(tables[-1], tables[-1]))
    return tables


_ZEROS = _zero_tables()
_FIRST = np.arange(1 << 16, dtype=np.uint32)
_PAIR = _after_zeros(_BYTE[_FIRST & 255], _ZEROS[0]) ^ _BYTE[_FIRST >> 8]


def crc32c(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32C of each data[starts[i]:ends[i]] (uint8 data)."""
    sizes = ends - starts
    rows = -(-sizes // _WIDTH)
    first = np.cumsum(rows) - rows
    padded = np.zeros(int(rows.sum()) * _WIDTH, np.uint8)
    # Each string stands at the end of its rows: zeros in front leave a checksum that starts at 0 alone.
    to = (first + rows) * _WIDTH - sizes
    for at, a, b in zip(to.tolist(), starts.tolist(), ends.tolist(), strict=True):
        padded[at:at + b - a] = data[a:b]
    # The usual start value of all ones is the same as inverting the first four bytes.
    for k in range(4):
        long = sizes > k
        padded[to[long] + k] ^= 255
    crc = _PAIR[padded.view("<u2")].reshape(-1, _WIDTH // 2)
    for table in _ZEROS[1:6]:
        crc = _after_zeros(crc[:, ::2], table) ^ crc[:, 1::2]
    crc = crc[:, 0]
    total = np.zeros(len(sizes), np.uint32)
    order = np.argsort(-rows, kind="stable")
    counts = -rows[order]
    for k in range(int(rows.max(initial=0))):
        live = order[:np.searchsorted(counts, -k, "left")]
        total[live] = _after_zeros(total[live], _ZEROS[6]) ^ crc[first[live] + k]
    for i in np.flatnonzero(sizes < 4):
        value = 0xFFFFFFFF
        for byte in data[starts[i]:ends[i]].tolist():
            value = int(_BYTE[(value ^ byte) & 255]) ^ (value >> 8)
        total[i] = value
    return ~total


def masked(crc: np.ndarray) -> np.ndarray:
    """Checksums turned and shifted, so that checksummed data may itself hold checksums."""
    crc = crc.astype(np.uint32)
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)
