"""Hash the words of many texts at once with NumPy, inside Spark tasks.

Words are runs of bytes other than ASCII white space; A-Z count as a-z.
Every word gets a 64-bit hash: a polynomial over random byte codes, read off a
running sum, then mixed.  Equal words hash equally in every task and session.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C15 | 3
END_OF_TEXT = np.uint64(0x5851F42D4C957F2D)


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20260301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[list(WHITE_SPACE)] = 0
    return codes


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


CODES = _byte_codes()
POWERS = _powers(BASE, BLOCK_BYTES)
INVERSE_POWERS = _powers(pow(BASE, -1, 2**64), BLOCK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer; spreads nearby inputs over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the row boundaries in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    if column.buffers()[2] is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)
    return data[bounds[0]: bounds[-1]], bounds - bounds[0]


def _block_ends(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes at row ends or white space into blocks of bounded size."""
    start = 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        if end < len(data):
            row_end = int(bounds[np.searchsorted(bounds, end, "right") - 1])
            if row_end > start:
                end = row_end
            else:
                spaces = np.flatnonzero(CODES[data[start:end]] == 0)
                if len(spaces):
                    end = start + int(spaces[-1]) + 1
                else:  # one word longer than a block
                    row_end = int(bounds[np.searchsorted(bounds, end, "right")])
                    rest = np.flatnonzero(CODES[data[end:row_end]] == 0)
                    end = end + int(rest[0]) if len(rest) else row_end
        yield start, end
        start = end


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all rows in order, and each row's boundaries in them."""
    data, bounds = text_bytes(column)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, high in _block_ends(data, bounds):
        codes = CODES[data[low:high]]
        size = high - low
        powers, inverse = (POWERS, INVERSE_POWERS) if size <= BLOCK_BYTES else (
            _powers(BASE, size), _powers(pow(BASE, -1, 2**64), size))
        inside = codes != 0
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = bounds[np.searchsorted(bounds, low, "right"): np.searchsorted(bounds, high, "left")] - low
        cuts = cuts[(cuts > 0) & (cuts < size)]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        codes *= powers[:size]
        sums = np.cumsum(codes, dtype=np.uint64)
        before = sums[first] - codes[first]
        hashes.append(mix((sums[last] - before) * inverse[first]))
        starts.append(first + low)
    all_starts = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(all_starts, bounds, "left")


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words; fewer words give the one whole run."""
    if not len(words):
        return words
    count = max(1, len(words) - width + 1)
    out = np.full(count, min(width, len(words)), np.uint64)
    for k in range(min(width, len(words))):
        out = (out ^ words[k: k + count]) * np.uint64(BASE)
        out ^= out >> np.uint64(29)
    return mix(out)
