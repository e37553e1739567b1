"""Word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import string

import numpy as np
from xxhash import xxh3_64_intdigest

_PUNCTUATION = string.punctuation.encode()
_ORDER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None, punctuation: bool = True) -> np.ndarray:
    """A hash per word; words end at ASCII white space, and A-Z count as a-z.

    Without ``punctuation``, ASCII punctuation is taken out first.
    """
    raw = text.encode().lower() if text else b""
    words = (raw if punctuation else raw.translate(None, _PUNCTUATION)).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words, in text order; fewer words make one run."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    runs = words[:count].copy()
    for k in range(1, size):
        runs = (runs ^ runs >> np.uint64(29)) * _ORDER + words[k:k + count]
    return runs


def shingle_set(text: str | None, size: int) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(text), size))
