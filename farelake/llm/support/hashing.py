"""Rabin-Karp hashes of slices of a sequence, modulo 2**64."""

from functools import cache

import numpy as np

# Two unrelated odd multipliers; each gives its own family of hashes.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95

# Number of powers each worker caches per base, enough for all but very long sequences.
_NUM_CACHED_POWERS = 1 << 19


class RabinKarp:
    """Computes the polynomial hash of any slice of the values from one table of prefix sums.

    Equal slices have equal hashes regardless of position, within a sequence or across sequences.
    """

    def __init__(self, values: np.ndarray, base: int = FIRST_BASE) -> None:
        self._powers = _powers(base, len(values) + 1)
        self._prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * _powers(pow(base, -1, 2**64), len(values)), out=self._prefix[1:]
        )

    def stretches(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the hash of each ``values[start:stop]``."""
        return _mix_bits(
            (self._prefix[stops] - self._prefix[starts]) * self._powers[stops]
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``width`` values."""
        hashes = self._prefix[width:] - self._prefix[:-width]
        hashes *= self._powers[width:]
        return _mix_bits(hashes)


def _powers(base: int, count: int) -> np.ndarray:
    return (
        _cached_powers(base)[:count]
        if count <= _NUM_CACHED_POWERS
        else _compute_powers(base, count)
    )


@cache
def _cached_powers(base: int) -> np.ndarray:
    return _compute_powers(base, _NUM_CACHED_POWERS)


def _compute_powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, out=factors)


def _mix_bits(hashes: np.ndarray) -> np.ndarray:
    """XOR the high bits into the weak low bits. This is a bijection, so it adds no collisions."""
    hashes ^= hashes >> np.uint64(32)
    return hashes
