"""Word shingles of whole texts as 64-bit hashes, computed on byte arrays."""

from __future__ import annotations

import numpy as np

# Odd multipliers of the polynomial over a word's bytes and of the mixer.
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of ``text``; A-Z count as a-z, words end at ASCII white space."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower().strip(), dtype=np.uint8)
    edge = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.cumprod(np.full(int(place.max()) + 1, BASE))
    terms = mixed(data.astype(np.uint64) + np.uint64(1)) * powers[place]
    terms[IS_SPACE[data]] = 0
    return mixed(np.add.reduceat(terms, starts) + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``words`` words.

    A text with fewer words has its whole sequence as the only shingle; one
    without words (or null) has none.
    """
    hashes = word_hashes(text) if text else np.zeros(0, dtype=np.uint64)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = mixed(total + hashes[i: len(hashes) - width + 1 + i]) * BASE
    return np.unique(mixed(total + np.uint64(width)))
