"""Hashes of all words and lines of a text at once, in numpy."""

from __future__ import annotations

import numpy as np

#: Odd base of the rolling hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Powers:
    """Powers of the base and of its inverse, extended when a longer text comes."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            n = max(size, 2 * len(cls.up), 1 << 16)
            for name, base in (("up", BASE), ("down", INVERSE)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))
        return cls.up, cls.down


def byte_values(fold: bool) -> np.ndarray:
    """A random 64-bit value per byte; ``fold`` gives letters of either case one value, and all digits one."""
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
        values[ord("0") : ord("9") + 1] = values[ord("0")]
    return values


EXACT, FOLDED = byte_values(fold=False), byte_values(fold=True)
#: ASCII white space, which separates words.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(data: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """Rolling-hash sums of bytes, from which :func:`part_hashes` takes any part."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * Powers.reach(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def part_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes between each start and end; equal bytes hash alike wherever they lie."""
    return mix((sums[ends] - sums[starts]) * Powers.reach(len(sums))[1][starts])


class HashedText:
    """The words of a text as positions in its UTF-8 bytes, and hashes of any of its parts."""

    def __init__(self, text: str):
        self.data = np.frombuffer(text.encode(), dtype=np.uint8)
        edge = np.diff(np.concatenate([[True], IS_SPACE[self.data], [True]]).astype(np.int8))
        self.starts, self.ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        self.sums = prefix_sums(self.data)

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return part_hashes(self.sums, starts, ends)

    def words(self, values: np.ndarray | None = None) -> np.ndarray:
        """The hash of every word, of its bytes or of what ``values`` makes of them."""
        return part_hashes(self.sums if values is None else prefix_sums(self.data, values), self.starts, self.ends)


def runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring word hashes."""
    size = len(words) - width + 1
    total = np.zeros(max(size, 0), dtype=np.uint64)
    for k in range(width if size > 0 else 0):
        total = total * np.uint64(BASE) + words[k : k + size]
    return mix(total)
