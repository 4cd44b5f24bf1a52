"""Vectorised scanning of a text column inside Arrow tasks.

A batch's texts lie back to back in one UTF-8 buffer.  The helpers cut it into blocks of whole
texts, so memory stays bounded by the block size (or one text, if longer), and find words,
hashes and per-text sums with array operations instead of loops over characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# Bytes that separate words: the space and the ASCII controls from tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

# Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (first row, end row, bytes, bounds) for runs of whole texts; text i of a block is
    ``bytes[bounds[i]:bounds[i + 1]]``.  Nulls read as empty texts."""
    column = pc.fill_null(column, "")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        end = min(end, n, row + 8192)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive ``bounds``."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def word_spans(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all maximal runs without separator bytes, and each text's range of words."""
    inside = ~separator[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    first, last = bounds[:-1][filled], bounds[1:][filled] - 1
    opens[first], closes[last] = inside[first], inside[last]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit content hashes of byte spans: equal bytes give equal hashes wherever they lie."""
    n = len(data) + 1
    if len(_powers[0]) < n:
        _powers[0] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n, BLOCK_BYTES + 1), _BASE)]))
        _powers[1] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n, BLOCK_BYTES + 1), _INVERSE)]))
    prefix = np.zeros(n, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[0][: n - 1], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def windows(item_bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First item and text of every window of ``length`` consecutive items within one text."""
    counts = np.maximum(np.diff(item_bounds) - length + 1, 0)
    shift = item_bounds[:-1] - (np.cumsum(counts) - counts)
    return np.repeat(shift, counts) + np.arange(counts.sum()), np.repeat(np.arange(len(counts)), counts)


def window_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive hashes that begins at ``first``."""
    if len(first) == 0:
        return np.zeros(0, np.uint64)
    runs = hashes[: len(hashes) - length + 1].copy()
    for k in range(1, length):
        runs = runs * _BASE + hashes[k : len(hashes) - length + 1 + k]
    return mix(runs[first])
