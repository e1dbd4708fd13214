"""Shingles and MinHash labels of texts."""

from __future__ import annotations

import numpy as np

from fleetpulse.llm.hashing import HashedText, mix, runs

#: Tries of the forest, and minimum hashes in a label; each takes one byte, the first the highest.
TREES = 16
DEPTH = 8
#: Shingles mixed with all hash functions at once.
CHUNK = 2048
#: Odd multipliers, one per hash function; the same everywhere.
SEEDS = np.random.default_rng(1).integers(0, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str, width: int = 5) -> np.ndarray:
    """The sorted hashes of a text's runs of ``width`` words, in lower case.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = HashedText(text.lower()).words()
    return np.unique(runs(words, min(width, len(words)))) if len(words) else words


def labels(found: np.ndarray) -> np.ndarray:
    """One label per trie: the low bytes of ``DEPTH`` minimum hashes, the first on top."""
    low = np.full(len(SEEDS), np.iinfo(np.uint64).max)
    for k in range(0, len(found), CHUNK):
        part = found[k : k + CHUNK, None]
        low = np.minimum(low, ((part ^ (part >> np.uint64(29))) * SEEDS).min(0))
    return mix(low).reshape(TREES, DEPTH).astype(np.uint8)[:, ::-1].copy().view(np.int64).ravel()
