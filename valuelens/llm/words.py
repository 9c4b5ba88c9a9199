"""Hashes of the words of a whole Arrow batch at once.

A word is a run of bytes other than blank, tab and line ends; A-Z count as a-z.  The hash of a word is a
polynomial over its bytes, taken from running sums over the text buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, _BLOCK * 2), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive rows holding about a megabyte; a long text stands alone."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _BLOCK, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words begin and end; a word never crosses from one row into the next."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~blank[data]
    change = inside[1:] != inside[:-1]
    joins = offsets[1:-1]
    joins = joins[(joins > 0) & (joins < len(data))]
    joins = np.unique(joins[inside[joins] & inside[joins + 1]])
    edges = np.flatnonzero(change)
    if len(joins):
        edges = np.sort(np.concatenate([edges, joins, joins]))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, index of each row's first word with the total last)."""
    starts, ends = word_spans(data, offsets, blank)
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Distinct hashes, ascending, of the runs of ``length`` words of one text; a shorter text is one run."""
    if not len(words):
        return words
    length = min(length, len(words))
    runs = words[:len(words) - length + 1].copy()
    for k in range(1, length):
        runs = runs * np.uint64(_BASE) + words[k:len(words) - length + 1 + k]
    return np.unique(mix(runs + np.uint64(length)))
