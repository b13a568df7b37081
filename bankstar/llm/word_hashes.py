"""64-bit hashes of words and word runs, for many texts at once.

A word's hash is a sum of byte values times powers of an odd number, modulo 2^64, so
running sums over the whole buffer give the hashes of all words together.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 & ~7 | 5
INVERSE = pow(BASE, -1, 1 << 64)

_bytes = np.random.default_rng(7).integers(1, 1 << 64, 256, np.uint64)
_bytes[65:91] = _bytes[97:123]  # A-Z count as a-z
_gap = np.zeros(256, bool)
_gap[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base^0 to base^(count-1), at least; kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(1 << max(20, int(count).bit_length()), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known)
    return known


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray, limit: int = 2_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in ``data``, and where each text's words start
    (one more entry than texts). A-Z count as lower case.

    Works on about ``limit`` bytes at a time, to keep the arrays small.
    """
    hashes, starts, first = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        part, bounds = hash_words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        starts.append(bounds[1:] + starts[-1][-1])
        hashes.append(part)
        first = last
    return np.concatenate(hashes), np.concatenate(starts)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = word_ranges(~_gap[data], offsets)
    return range_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def word_ranges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all runs of bytes marked ``inside``, none across two texts."""
    first = np.zeros(len(inside) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.concatenate([[False], inside[:-1]])))
    return starts, np.flatnonzero(inside & (first[1:] | ~np.concatenate([inside[1:], [False]]))) + 1


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end)."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_bytes[data] * powers(BASE, len(data))[:len(data)])])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])


def shingle_sets(words: np.ndarray, bounds: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``width`` words in a row, as signed integers.

    A text with fewer words has one hash, of all its words; one without words has none.
    """
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    ends = np.repeat(bounds[1:], np.diff(bounds))
    at = np.arange(len(words))
    runs = np.zeros(len(words), np.uint64)
    for k in range(width):
        here = mixed(padded[k:k + len(words)] + np.uint64(k + 1))
        runs = runs * np.uint64(BASE) + np.where(at + k < ends, here, np.uint64(0))
    runs = mixed(runs).view(np.int64)
    return [np.unique(runs[a:max(b - width + 1, min(a + 1, b))]) for a, b in zip(bounds[:-1], bounds[1:])]
