"""Hashes of every word, word window or byte window of a batch of texts.

A text column arrives as one Arrow buffer. One running polynomial hash over
that buffer gives the hash of any slice by a subtraction, so a batch needs a
fixed number of NumPy passes however many windows it has. Arithmetic wraps at
64 bits; a final mix spreads the bits so that names can be dealt out by range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

MOST_POWERS = 1 << 22  # that are kept for later; a longer text gets its own
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i < n at least."""
    if len(_powers[0]) >= n:
        return _powers[0], _powers[1]
    found = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        found.append(np.cumprod(steps))
    if n <= MOST_POWERS:
        _powers[:] = found
    return found[0], found[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each begins (one more than texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def pieces(starts: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut texts into runs [i, j) of about ``most`` bytes, one text at least."""
    i = 0
    while i < len(starts) - 1:
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + most, "right")) - 1)
        yield i, j
        i = j


class Slices:
    """The hash of any byte range of ``data``."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def names(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the index of each text's first word (one more than texts).

    Words are runs of bytes other than ASCII white space; they end with their text.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = SPACES[data]
    begin = np.flatnonzero(~gap[:-1] & (edge[:-1] | np.concatenate(([True], gap[:-2]))))
    end = np.flatnonzero(~gap[:-1] & (edge[1:] | gap[1:])) + 1
    return begin, end, np.searchsorted(begin, starts)


def windows(word_names: np.ndarray, size: int) -> np.ndarray:
    """The name of the ``size`` words from each word on; only full windows."""
    n = len(word_names) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(word_names) + 1)
    sums = np.zeros(len(word_names) + 1, np.uint64)
    np.cumsum(word_names * up[: len(word_names)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:n])
