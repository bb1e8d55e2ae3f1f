"""The nearest dictionary entry for a batch of words, by bit-parallel edit distances.

This is the per-task kernel of the nearest-dictionary-word search; Spark distributes the
words across tasks and ships each task a copy of the dictionary. Distances count
insertions, deletions and substitutions of one character (code point), each costing 1.

For entries of at most 64 characters it uses the bit-vector algorithm of G. Myers, "A
fast bit-vector algorithm for approximate string matching based on dynamic
programming" (JACM 46(3), 1999), in the global-distance form given by H. Hyyrö (2001):
one bit-vector column (32 or 64 bits) of the dynamic-programming matrix per word
character, vectorized over many pairs of a word and an entry. Longer entries use the plain
two-row dynamic program. Only entries whose letters and length allow a distance as small as
the best one found are compared at all; on a common dictionary that is a few in a hundred.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

_ONE = np.uint64(1)


def _plain_distance(a: str, b: str) -> int:
    """Two-row dynamic program, for entries too long for one machine word."""
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i] + [0] * len(b)
        for j, cb in enumerate(b, 1):
            cur[j] = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb))
        prev = cur
    return prev[-1]


class Dictionary:
    """A dictionary prepared for bit-parallel distance queries.

    Entries are kept in code-point order, so the first of several equally close entries
    is the lowest one.
    """

    def __init__(self, entries):
        self.entries = sorted(set(entries))
        lengths = np.array([len(e) for e in self.entries], dtype=np.int64)
        fits = lengths <= 64
        self.fit_idx = np.nonzero(fits)[0]
        self.long_idx = np.nonzero(~fits)[0]
        m = lengths[self.fit_idx].astype(np.uint64)
        self.m = m.astype(np.int32)
        self.empty = m == 0
        shift = np.where(m > 0, m - _ONE, np.uint64(0))
        high = np.where(m > 0, np.left_shift(_ONE, shift), np.uint64(0)).astype(np.uint64)
        below = np.left_shift(_ONE, np.minimum(m, np.uint64(63))) - _ONE
        ones = np.where(m >= 64, np.uint64(0xFFFFFFFFFFFFFFFF), below).astype(np.uint64)
        # Half-width lanes move half the memory when every entry fits in 32 positions;
        # bits above an entry's length never flow down, so they need no masking.
        self.dtype = np.uint32 if len(m) == 0 or int(m.max()) <= 32 else np.uint64
        self.one = self.dtype(1)
        self.high = high.astype(self.dtype)
        self.ones = ones.astype(self.dtype)
        codes = np.full((len(self.fit_idx), 64), -1, dtype=np.int64)
        for row, i in enumerate(self.fit_idx):
            e = self.entries[i]
            if e:
                codes[row, : len(e)] = [ord(ch) for ch in e]
        self.codes = codes
        self.bits = np.left_shift(_ONE, np.arange(64, dtype=np.uint64))
        self._peq: dict[int, np.ndarray] = {}

    def _match_mask(self, code: int) -> np.ndarray:
        """Per entry, the bit mask of positions holding character ``code``."""
        mask = self._peq.get(code)
        if mask is None:
            hits = self.codes == code
            mask = np.bitwise_or.reduce(np.where(hits, self.bits, np.uint64(0)), axis=1).astype(self.dtype)
            self._peq[code] = mask
        return mask

    def advance(self, pv, mv, score, eq, high):
        """The next column of entries that match the word's character where ``eq`` says."""
        xv = eq | mv
        xh = (((eq & pv) + pv) ^ pv) | eq
        ph = mv | ~(xh | pv)
        mh = pv & xh
        score = score + ((ph & high) != 0) - ((mh & high) != 0)
        ph = (ph << self.one) | self.one
        mh = mh << self.one
        return mh | ~(xv | ph), ph & xv, score


def _letters(text: str) -> int:
    """One bit for the first and one for the second character of each of 32 kinds."""
    found = 0
    for ch in text:
        first = 1 << ord(ch) % 32 * 2
        found |= first << 1 if found & first else first
    return found


class Shortlists:
    """Nearest entries found among those whose letters and length allow a small distance.

    An edit changes at most one letter of either string, so letters that one string has and
    the other lacks bound the distance from below. Entries are compared by rising bound,
    until none that is left could be closer than the best so far.
    """

    LANES = 1 << 19  # pairs of a word and an entry that are looked at together
    KINDS = 256  # kinds of words whose bounds before common letters are remembered

    def __init__(self, entries):
        self.dictionary = Dictionary(entries)
        self.entries = self.dictionary.entries
        self.letters = np.array([_letters(e) for e in self.entries], np.uint64)
        self.kinds = np.bitwise_count(self.letters).astype(np.int32)
        self.length = np.array([len(e) for e in self.entries], np.int32)
        self.lane = np.full(len(self.entries), -1)
        self.lane[self.dictionary.fit_idx] = np.arange(len(self.dictionary.fit_idx))
        self._most: dict[tuple[int, int], np.ndarray] = {}

    def _bounds(self, word: str) -> np.ndarray:
        """For every entry, a distance that ``word`` has at least."""
        letters = np.uint64(_letters(word))
        key = int(np.bitwise_count(letters)), len(word)
        if key not in self._most:
            longer = self.length - key[1]
            if len(self._most) >= self.KINDS:
                self._most.clear()
            most = np.maximum(key[0] + np.maximum(longer, 0), self.kinds + np.maximum(-longer, 0))
            self._most[key] = np.minimum(most, 255).astype(np.uint8)
        return self._most[key] - np.bitwise_count(self.letters & letters)

    def _distances(self, words: list[str], chars: np.ndarray, masks: np.ndarray, word: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """The distance of each pair of a word and an entry, given by their indexes. ``chars``
        holds each word's characters as rows of ``masks``, and -1 after its end."""
        d, out = self.dictionary, np.zeros(len(word), np.int64)
        lane = self.lane[entry]
        size = (chars >= 0).sum(axis=1)[word]
        for i in np.flatnonzero(lane < 0):
            out[i] = _plain_distance(words[word[i]], self.entries[entry[i]])
        # Longest words first: those that have ended leave from the back.
        pairs = np.argsort(-size, kind="stable")
        pairs = pairs[lane[pairs] >= 0]
        lane, word, size = lane[pairs], word[pairs], size[pairs]
        open_pairs = np.searchsorted(-size, -np.arange(chars.shape[1]))
        high, score = d.high[lane], d.m[lane]
        pv, mv = d.ones[lane], np.zeros(len(lane), d.dtype)
        for step, n in enumerate(open_pairs):
            if not n:
                break
            eq = masks[chars[word[:n], step], lane[:n]]
            pv, mv, score[:n] = d.advance(pv[:n], mv[:n], score[:n], eq, high[:n])
        out[pairs] = np.where(d.empty[lane], size, score)
        return out

    def nearest(self, words: list[str], lowest: bool = True) -> list[tuple[str, str | None, int | None]]:
        """For each word: (word, closest entry, distance). The lowest entry wins ties, or any
        of the closest ones if ``lowest`` is false, which takes fewer comparisons."""
        if not self.entries:
            return [(w, "", None) for w in words]
        words, out = sorted(set(words)), []
        codes = {ord(ch): i for i, ch in enumerate(sorted(set("".join(words))))}
        masks = np.stack([self.dictionary._match_mask(code) for code in codes] or [self.dictionary.ones])
        step = max(1, self.LANES // len(self.entries))
        for start in range(0, len(words), step):
            some = words[start : start + step]
            bounds = np.stack([self._bounds(w) for w in some])
            chars = np.full((len(some), max(map(len, some))), -1)
            for i, w in enumerate(some):
                chars[i, : len(w)] = [codes[ord(ch)] for ch in w]
            level = bounds.min(axis=1).astype(np.int64)
            best, match = np.full(len(some), np.iinfo(np.int64).max), np.zeros(len(some), np.int64)
            # Entries by rising bound, until no other entry can win.
            while len(open_words := np.flatnonzero(((level < best) | (level == best) & lowest) & (level <= 255))):
                at = np.flatnonzero(bounds[open_words] == level[open_words, None].astype(np.uint8))
                word, entry = open_words[at // len(self.entries)], at % len(self.entries)
                distance = self._distances(some, chars, masks, word, entry)
                order = np.lexsort((entry, distance, word))
                order = order[np.flatnonzero(np.diff(word[order], prepend=-1))]
                word, entry, distance = word[order], entry[order], distance[order]
                wins = (distance < best[word]) | (distance == best[word]) & (entry < match[word])
                best[word[wins]], match[word[wins]] = distance[wins], entry[wins]
                level[open_words] += 1
            out += [(w, self.entries[i], int(d)) for w, i, d in zip(some, match, best)]
        return out


def nearest_to(entries: list[str], lowest: bool = True) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A ``mapInPandas`` function: the nearest of ``entries`` for every ``word``; of several,
    the lowest or any."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shortlists = Shortlists(entries)
        for batch in batches:
            rows = shortlists.nearest(batch["word"].tolist(), lowest)
            yield pd.DataFrame(rows, columns=["word", "match", "distance"]).astype({"distance": "Int32"})

    return run
