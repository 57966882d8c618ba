"""Whole texts as numpy arrays inside Arrow batches: words, hashes of words, and names of runs of units.

Names are polynomial hashes modulo 2**64, so the name of any run of units comes
from two prefix sums. They depend on the content alone and are equal wherever
the same units stand, in any task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 1
SECOND_BASE = 0xC2B2AE3D27D4EB4F | 1
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BYTE_NAMES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit names over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int = BASE) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        both = []
        for b in (base, pow(base, -1, 2**64)):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        _powers[base] = (both[0], both[1])
    up, down = _powers[base]
    return up[:n], down[:n]


class Names:
    """Names of any run [begin, end) of a sequence of unit hashes."""

    def __init__(self, units: np.ndarray, base: int = BASE):
        up, self.down = powers(len(units) + 1, base)
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * up[:-1], out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.down[begin] + (end - begin).astype(np.uint64))


def chunks(column: pa.Array, most_rows: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text or binary column into (first row, bytes, row offsets) of about CHUNK_BYTES; a null is empty.

    A text is never cut: one longer than a chunk is a chunk of its own. most_rows: limit on a chunk's rows.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        end = min(end, row + most_rows) if most_rows else end
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """The words of a chunk: runs of bytes other than space, tab, line feed, vertical tab, form feed and return.

    begin, end: byte positions; first: index of each row's first word, one more at the end.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, n = data, len(data)
        solid = ~SPACE[data]
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        edge[1:] |= ~np.append(solid[1:], False)
        end = np.flatnonzero(solid & edge[1:]) + 1
        edge[:] = False
        edge[offsets] = True
        edge[1:] |= ~solid
        self.begin, self.end = np.flatnonzero(solid & edge[:-1]), end
        self.first = np.searchsorted(self.begin, offsets)

    def hashes(self) -> np.ndarray:
        return Names(BYTE_NAMES[self.data]).of(self.begin, self.end)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each run of `width` neighbours."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[:-rest], x[rest:]) if rest else x
