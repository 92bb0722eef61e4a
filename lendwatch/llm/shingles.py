"""Word shingles of whole texts as hashed sets, computed on bytes with numpy."""

from __future__ import annotations

import numpy as np

from lendwatch.llm.blocks import mix

SHINGLE_WORDS = 5
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), wrapping at 64 bits."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words after lower-casing A-Z: their hashes, how many stand before each text's start, their first byte and end.

    A word is a run of bytes other than space and the control characters 9 to
    13. The hash is a polynomial in scrambled byte values, taken from running sums.
    """
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    solid = np.concatenate(([False], ~((lower == 32) | ((lower >= 9) & (lower <= 13))), [False]))
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    begins = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    stops = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    values = mix(np.arange(1, 257, dtype=np.uint64) * BASE)[lower]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(data)), out=sums[1:])
    back = powers(INVERSE, len(data) + 1)
    return mix((sums[stops] - sums[begins]) * back[begins] + (stops - begins).astype(np.uint64)), np.searchsorted(begins, ends), begins, stops


def shingle_sets(data: np.ndarray, ends: np.ndarray, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted within it, and where each text's set starts and ends.

    A text of fewer than ``words`` words has its whole sequence as one
    shingle; a text without words has none.
    """
    hashes, first, _, _ = word_hashes(data, ends)
    count = np.diff(first)
    sizes = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    owner = np.repeat(np.arange(len(count)), sizes)
    offset = np.concatenate(([0], np.cumsum(sizes)))
    start = first[owner] + np.arange(offset[-1]) - offset[owner]
    padded = np.concatenate((hashes, np.zeros(words, np.uint64)))
    total = np.zeros(len(start), np.uint64)
    for k in range(words):
        inside = start + k < first[owner + 1]
        total = total * BASE + np.where(inside, padded[start + k], np.uint64(k))
    total = mix(total)
    order = np.lexsort((total, owner))
    total, owner = total[order], owner[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    total, owner = total[new], owner[new]
    return total, np.searchsorted(owner, np.arange(len(count) + 1))
