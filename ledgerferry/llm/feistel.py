"""Keyed permutations of the integers in [0, size) for any domain size."""

import hashlib
from math import isqrt

N_ROUNDS = 10


class FeistelPermutation:
    """A Feistel network over pairs of digits in base `ceil(sqrt(size))`.

    Uses keyed BLAKE2b as the round function and cycle walking to keep results within the
    domain. Each `tweak` selects an independent permutation.
    """

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size, self._base = size, isqrt(size - 1) + 1
        domain = repr((tweak, size)).encode()
        self._mixer = hashlib.blake2b(domain, key=hashlib.sha256(key).digest())

    def encrypt(self, number: int) -> int:
        left, right = divmod(number, self._base)
        while True:
            for round_index in range(N_ROUNDS):
                left, right = right, (left + self._mix(round_index, right)) % self._base
            if (number := left * self._base + right) < self._size:
                return number

    def decrypt(self, number: int) -> int:
        left, right = divmod(number, self._base)
        while True:
            for round_index in reversed(range(N_ROUNDS)):
                left, right = (right - self._mix(round_index, left)) % self._base, left
            if (number := left * self._base + right) < self._size:
                return number

    def neighbour(self, number: int, direction: int) -> int:
        """Return the successor (1) or predecessor (-1) in keyed order, never `number` itself."""
        return self.decrypt((self.encrypt(number) + direction) % self._size)

    def _mix(self, round_index: int, half: int) -> int:
        hasher = self._mixer.copy()
        hasher.update(b"%d:%d" % (round_index, half))
        return int.from_bytes(hasher.digest())
