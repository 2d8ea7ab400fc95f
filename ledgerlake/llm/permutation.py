"""A keyed permutation of the numbers below n that needs no table."""

from __future__ import annotations

import numpy as np

ROUNDS = 6


class FeistelPermutation:
    """Maps each of 0 .. size - 1 to another of them, and back.

    A Feistel network permutes the next power of four; a result that is not below
    ``size`` is mapped again until it is (cycle walking), under four times on average.
    """

    def __init__(self, size: int, key: int):
        self.size = size
        self.half_bits = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half_bits)) - 1)
        self.keys = np.random.Generator(np.random.PCG64(key)).integers(0, 2**64, ROUNDS, np.uint64)

    def _mix(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        x = (half + key) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return (x >> np.uint64(32)) & self.mask

    def _forward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half_bits, x & self.mask
        for key in self.keys:
            left, right = right, left ^ self._mix(right, key)
        return left << self.half_bits | right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half_bits, x & self.mask
        for key in self.keys[::-1]:
            left, right = right ^ self._mix(left, key), left
        return left << self.half_bits | right

    def _walk(self, numbers: np.ndarray, step) -> np.ndarray:
        x = step(np.asarray(numbers).astype(np.uint64))
        while (outside := x >= self.size).any():
            x[outside] = step(x[outside])
        return x.astype(np.int64)

    def slots(self, numbers: np.ndarray) -> np.ndarray:
        """Where each number goes."""
        return self._walk(numbers, self._forward)

    def numbers(self, slots: np.ndarray) -> np.ndarray:
        """Which number went to each slot."""
        return self._walk(slots, self._backward)
