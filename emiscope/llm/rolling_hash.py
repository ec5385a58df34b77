"""Hashes of any substrings of a text in constant time each."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20)
_BYTE_VALUES = _RANDOM.integers(0, 2 ** 64, (2, 256), dtype=np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


class _Powers:
    """Powers of a base and of its inverse modulo 2**64, as far as the longest text needs."""

    def __init__(self, base: int):
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 2 ** 64))
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            for name, base in (("up", self.base), ("down", self.inverse)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))


_POWERS = [_Powers(base) for base in _BASES]


class RollingHash:
    """Hashes of any substrings of one text, each in constant time."""

    def __init__(self, data: np.ndarray, which: int = 0):
        self.powers = _POWERS[which]
        self.powers.reach(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[which][data] * self.powers.up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.powers.down[start]
        value ^= value >> np.uint64(29)
        value *= _SPREAD
        return value ^ (value >> np.uint64(32))
