"""Vectorized hashes of stretches of bytes, equal for equal content wherever it stands."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, as long as the longest text so far."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def need(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up), 1 << 16)
            factors = np.full((2, size), 1, dtype=np.uint64)
            factors[0, 1:], factors[1, 1:] = _BASE, _INVERSE
            cls.up, cls.down = np.cumprod(factors, axis=1, dtype=np.uint64)


class Stretches:
    """Hashes of any stretches of one text, from running sums of a polynomial.

    ``table`` picks one of several independent hash functions.
    """

    _codes = np.random.default_rng(2024).integers(0, 1 << 64, (2, 256), dtype=np.uint64)

    def __init__(self, data: np.ndarray, table: int = 0):
        _Powers.need(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self._codes[table][data] * _Powers.up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * _Powers.down[starts]

    def windows(self, length: int) -> np.ndarray:
        """Hash of the window at every position."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * _Powers.down[:n]
