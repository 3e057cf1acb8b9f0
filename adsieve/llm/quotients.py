"""Counting quotient filters: exact counts of packed word sequences in little room.

A sequence of word numbers is packed into one or more integers.  The first is permuted, so that keys spread evenly,
and cut into the range that a filter covers, a quotient and a remainder.  A filter keeps
how many keys share each quotient, and the remainders in order.  As the permutation can be undone
and the remainder is whole, no two sequences are ever taken for each other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ODD, OTHER = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
U = np.uint64


@dataclass(frozen=True)
class Packing:
    """How sequences of ``length`` word numbers of ``width`` bits fill 64-bit integers."""

    length: int
    width: int

    @property
    def groups(self) -> list[range]:
        """Places of the words in each integer."""
        each = 64 // self.width
        return [range(k, min(k + each, self.length)) for k in range(0, self.length, each)]

    @property
    def bits(self) -> int:
        return self.width * len(self.groups[0])

    def pack(self, words: list[np.ndarray]) -> np.ndarray:
        """One row of integers for each sequence; ``words`` holds the numbers at each place."""
        rows = np.zeros((len(words[0]), len(self.groups)), dtype=U)
        for column, places in enumerate(self.groups):
            for shift, place in enumerate(places):
                rows[:, column] |= words[place].astype(U) << U(shift * self.width)
        rows[:, 0] = self._permute(rows[:, 0] ^ self._salt(rows))
        return rows

    def unpack(self, rows: np.ndarray) -> np.ndarray:
        """The word numbers, one row for each sequence."""
        plain = rows.copy()
        plain[:, 0] = self._restore(rows[:, 0]) ^ self._salt(rows)
        low = U((1 << self.width) - 1)
        return np.stack([plain[:, c] >> U(k * self.width) & low for c, places in enumerate(self.groups) for k in range(len(places))], axis=1).astype(np.int64)

    @property
    def _mask(self) -> np.uint64:
        return U((1 << self.bits) - 1)

    def _salt(self, rows: np.ndarray) -> np.ndarray:
        """What the later integers mix into the first."""
        mixed = np.zeros(len(rows), dtype=U)
        for column in range(1, rows.shape[1]):
            mixed = (mixed ^ rows[:, column]) * U(ODD)
            mixed ^= mixed >> U(32)
        return mixed & self._mask

    def _permute(self, x: np.ndarray) -> np.ndarray:
        x = x * U(ODD) & self._mask
        x = x ^ x >> U(self.bits // 2 + 1)
        return x * U(OTHER) & self._mask

    def _restore(self, x: np.ndarray) -> np.ndarray:
        x = x * U(pow(OTHER, -1, 1 << self.bits)) & self._mask
        x = x ^ x >> U(self.bits // 2 + 1)
        return x * U(pow(ODD, -1, 1 << self.bits)) & self._mask


def combine(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in order with the sums of their counts."""
    if not len(rows):
        return rows, counts
    order = np.lexsort(rows.T[::-1]) if rows.shape[1] > 1 else np.argsort(rows[:, 0], kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]).any(axis=1))))
    return rows[first], np.add.reduceat(counts[order], first)


def encode(rows: np.ndarray, counts: np.ndarray, bits: int) -> dict:
    """A filter of distinct rows in order, whose first integers agree above the lowest ``bits``."""
    quotient_bits = min(bits, max(0, len(rows).bit_length() - 1))
    left = bits - quotient_bits
    head = rows[:, 0] & U((1 << bits) - 1)
    quotient = (head >> U(left) if left < 64 else np.zeros(len(rows))).astype(np.int64)
    shared = np.bincount(quotient, minlength=1 << quotient_bits)
    remainder = (head & U((1 << left) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-left // 8)]
    return {
        "entries": len(rows), "shared": shared.astype("<u2" if shared.max() < 1 << 16 else "<u4").tobytes(), "remainders": remainder.tobytes(), "rest": rows[:, 1:].astype("<u8").tobytes(),
        "counts": np.minimum(counts, 255).astype(np.uint8).tobytes(), "large": counts[counts >= 255].astype("<i8").tobytes()}


def decode(found: dict, bits: int, high: int, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows and counts of a filter; ``high`` is what its first integers have above the lowest ``bits``."""
    entries = found["entries"]
    quotient_bits = min(bits, max(0, entries.bit_length() - 1))
    left = bits - quotient_bits
    shared = np.frombuffer(found["shared"], dtype="<u2" if len(found["shared"]) == 2 << quotient_bits else "<u4")
    remainder = np.zeros((entries, 8), dtype=np.uint8)
    remainder[:, :-(-left // 8)] = np.frombuffer(found["remainders"], dtype=np.uint8).reshape(entries, -1)
    rows = np.empty((entries, columns), dtype=U)
    quotient = np.repeat(np.arange(len(shared), dtype=U), shared)
    rows[:, 0] = remainder.view("<u8")[:, 0] | (quotient << U(left) if left < 64 else U(0)) | U(high << bits)
    rows[:, 1:] = np.frombuffer(found["rest"], dtype="<u8").reshape(entries, columns - 1)
    counts = np.frombuffer(found["counts"], dtype=np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(found["large"], dtype="<i8")
    return rows, counts
