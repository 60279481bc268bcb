"""Keyed permutations of a bounded integer range (Black and Rogaway 2002)."""

import hashlib
import math

ROUNDS = 10


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """Map ``value`` through a keyed permutation of ``range(size)`` with no fixed points.

    The cipher defines a secret cyclic order, and each value maps to its successor in that order.
    Different tweaks produce independent permutations.
    """
    return _step_permutation(value, 1, size, key, tweak)


def unpermute(value: int, size: int, key: bytes, tweak: str) -> int:
    """Invert ``permute``."""
    return _step_permutation(value, -1, size, key, tweak)


def _step_permutation(
    value: int, direction: int, size: int, key: bytes, tweak: str
) -> int:
    cipher = _FeistelCipher(size, key, tweak)
    return cipher.decrypt((cipher.encrypt(value) + direction) % size)


class _FeistelCipher:
    """A Feistel network over two-digit numbers in base ``ceil(sqrt(size))``.

    Uses cycle walking: the network is reapplied until the result falls within ``range(size)``.
    """

    def __init__(self, size: int, key: bytes, tweak: str):
        self._size = size
        self._base = math.isqrt(size - 1) + 1
        self._width = self._base.bit_length() // 8 + 9
        self._keyed = hashlib.shake_256(hashlib.sha256(key).digest())
        self._keyed.update(f"{tweak}/{size:x}/".encode())

    def _mask(self, round_index: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(bytes([round_index]) + half.to_bytes(self._width))
        return int.from_bytes(hasher.digest(self._width))

    def encrypt(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._base)
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + self._mask(round_index, right)) % self._base,
                )
            if (value := left * self._base + right) < self._size:
                return value

    def decrypt(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._base)
            for round_index in reversed(range(ROUNDS)):
                left, right = (right - self._mask(round_index, left)) % self._base, left
            if (value := left * self._base + right) < self._size:
                return value
