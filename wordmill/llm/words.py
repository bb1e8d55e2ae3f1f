"""Word and shingle hashes of whole columns of text, computed on their bytes with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * MULTIPLIER + np.uint64(seed))


@dataclass(frozen=True)
class WordKind:
    """Which bytes belong to words, and the value each byte adds to a hash."""

    inside: np.ndarray
    values: np.ndarray

    @classmethod
    def without(cls, *ranges: tuple[int, int]) -> WordKind:
        """Words are runs of bytes outside ``ranges``; A-Z hash as a-z."""
        inside = np.ones(256, bool)
        for low, high in ranges:
            inside[low : high + 1] = False
        values = random_words(256, 7)
        inside[65:91], values[65:91] = inside[97:123], values[97:123]
        return cls(inside, values)


SPACED = WordKind.without((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = WordKind.without((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


class WordHasher:
    """Finds the words of texts laid end to end, and a 64-bit hash of each.

    The hash of a word is a difference of running sums of byte values times powers of an
    odd number, so its cost does not depend on how many words there are.
    """

    def __init__(self, kind: WordKind):
        self.kind = kind
        self.powers = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            base, back = 0xD6E8FEB86659FD93, pow(0xD6E8FEB86659FD93, -1, 1 << 64)
            steps = [np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)]) for b in (base, back)]
            self.powers, self.inverse = (np.multiply.accumulate(s) for s in steps)

    def words(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and the index of each row's first word (with the total last)."""
        hashes, starts, _ = self.located(raw, offsets)
        return hashes, np.searchsorted(starts, offsets)

    def located(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all words with their first byte and the byte behind them."""
        if not len(raw):
            none = np.zeros(0, np.int64)
            return np.zeros(0, np.uint64), none, none
        self._grow(len(raw) + 1)
        inside = self.kind.inside[raw]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(raw))]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self.kind.values[raw] * self.powers[: len(raw)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64)), starts, ends


def runs(hashes: np.ndarray, length: int, seed: int = 11) -> np.ndarray:
    """A hash of every ``length`` consecutive words, in order."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, np.uint64(length))
    for k, factor in enumerate(random_words(length, seed) | np.uint64(1)):
        total += hashes[k : k + count] * factor
    return mix(total)


def shingle_set(hashes: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct ``length``-word shingles of one text; a shorter text is one shingle."""
    if 0 < len(hashes) < length:
        return runs(hashes, len(hashes))
    return np.unique(runs(hashes, length))
