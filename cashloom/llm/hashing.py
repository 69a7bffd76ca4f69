"""Hashes of words, shingles and windows, computed for a whole block of text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BLANKS = b" \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BLANK = np.zeros(256, bool)
BLANK[list(BLANKS)] = True


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ups = np.full(size, BASE, np.uint64)
    downs = np.full(size, INVERSE, np.uint64)
    ups[0] = downs[0] = 1
    return np.multiply.accumulate(ups), np.multiply.accumulate(downs)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
    size = 1 << max(16, int(len(data)).bit_length())
    ups, downs = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * ups[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * downs[starts])


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(marked.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word of a text; words end at blanks, A-Z equal a-z."""
    starts, ends = runs(~BLANK[data])
    return starts, ends, range_hashes(LOWER[data], starts, ends)


def shingles(hashes: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for every ``width`` words in a row; a shorter text is one shingle, an empty one has none."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    out = hashes[: len(hashes) - width + 1].copy()
    for k in range(1, width):
        out = out * np.uint64(BASE) + hashes[k : len(hashes) - width + 1 + k]
    return mix(out + np.uint64(width))


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest key, leftmost of equals, in every window of ``width`` keys.

    Compares the upper 32 bits of each key.
    """
    count = len(keys) - width + 1
    if count < 1:
        return np.zeros(0, np.int64)
    out = []
    step = max(width, 1 << 15)
    for begin in range(0, count, step):
        part = keys[begin : min(begin + step, count) + width - 1]
        packed = (part & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(part), dtype=np.uint64)
        padded = np.full(-(-len(part) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        padded[: len(part)] = packed
        blocks = padded.reshape(-1, width)
        left = np.minimum.accumulate(blocks, axis=1).ravel()
        right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(part) - width + 1
        best = np.minimum(right[:n], left[width - 1 : width - 1 + n])
        out.append((best & np.uint64(0xFFFFFFFF)).astype(np.int64) + begin)
    return np.concatenate(out)
