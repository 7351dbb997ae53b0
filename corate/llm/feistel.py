"""Keyed permutations of finite domains using a Feistel network (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """Maps each value in a domain to its successor in a keyed order; ``step=-1`` is the inverse.

    Values are ordered by their Feistel ciphertexts. This forms a single cycle over the whole
    domain, so, unlike the cipher itself, the mapping never makes a value its own pseudonym.
    """

    secret: bytes = field(repr=False)
    step: int = 1

    def apply(
        self,
        tweak: str,
        fields: Sequence,
        domains: Sequence[Sequence],
        is_valid: Callable[[list], bool] = lambda fields: True,
    ) -> list:
        """Permute a multi-field value, keeping each field within its own domain.

        Values that fail ``is_valid`` are skipped, so valid values map to valid values. ``fields``
        must itself be valid. Each ``tweak`` gives an independent ordering.
        """
        size = math.prod(map(len, domains))
        cipher = _FeistelCipher(
            hashlib.sha256(self.secret).digest(), f"{tweak}/{size:x}/", size
        )
        plaintext = 0
        for value, domain in zip(fields, domains):
            plaintext = plaintext * len(domain) + domain.index(value)
        ciphertext = cipher.encrypt(plaintext)
        while True:
            ciphertext = (ciphertext + self.step) % size
            plaintext, result = cipher.decrypt(ciphertext), []
            for domain in reversed(domains):
                plaintext, digit = divmod(plaintext, len(domain))
                result.insert(0, domain[digit])
            if is_valid(result):
                return result


class _FeistelCipher:
    """A balanced Feistel network over the smallest square >= ``size``, with cycle walking."""

    def __init__(self, key: bytes, tweak: str, size: int) -> None:
        self._prefix = key + tweak.encode()
        self._size = size
        self._side = math.isqrt(size - 1) + 1

    def encrypt(self, value: int) -> int:
        """Encrypt ``value`` to a ciphertext that is also in ``range(size)``."""
        while True:
            left, right = divmod(value, self._side)
            for round_no in range(ROUNDS):
                left, right = right, (left + self._mask(round_no, right)) % self._side
            if (value := left * self._side + right) < self._size:
                return value

    def decrypt(self, value: int) -> int:
        """Decrypt a ciphertext produced by ``encrypt``."""
        while True:
            left, right = divmod(value, self._side)
            for round_no in reversed(range(ROUNDS)):
                left, right = (right - self._mask(round_no, left)) % self._side, left
            if (value := left * self._side + right) < self._size:
                return value

    def _mask(self, round_no: int, half_block: int) -> int:
        hasher = hashlib.shake_256(b"%b%x/%x" % (self._prefix, round_no, half_block))
        return int.from_bytes(hasher.digest(self._side.bit_length() // 8 + 16))
