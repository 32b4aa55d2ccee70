"""Hashes of many spans of text at once, in array operations."""

from __future__ import annotations

import numpy as np

BYTE_CODES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype="uint64")
STEP = np.uint64(0x9E3779B97F4A7C15)


def inverse(odd: int) -> np.uint64:
    """The number that gives 1 when multiplied with ``odd`` modulo 2**64."""
    return np.uint64(pow(int(odd), -1, 1 << 64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, "uint64")
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number, so that sums of such numbers have no structure."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, bytes of a text that ends in white space."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.diff(np.concatenate([[True], space]).astype("int8"))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


class Spans:
    """Hashes of any spans of some bytes, from running sums: equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(BYTE_CODES[data] * powers(STEP, len(data))[:-1])])
        self.back = powers(inverse(STEP), len(data))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype("uint64"))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in ``data``, bytes of a text that ends in white space."""
    starts, ends = word_bounds(data)
    return Spans(data).hashes(starts, ends), starts
