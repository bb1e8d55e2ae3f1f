"""Shortest edit scripts between two lists of words.

The longest common subsequence is found with one long integer per word: its bits say, for all
places of the other text at once, where a longer match ends. Lists that are too long to keep
all these integers are cut in two where the best halves meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MAX_BITS = 1 << 31  # that are kept at a time


def _rows(a: list[str], b: list[str]) -> Iterator[int]:
    """For every prefix of ``a``: bits that are 0 where the common part with ``b`` grows."""
    places: dict[str, int] = {}
    for j, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    for word in a:
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
        yield row


def _lengths(a: list[str], b: list[str]) -> np.ndarray:
    """The length of the longest common subsequence of ``a`` and every prefix of ``b``."""
    row = (1 << len(b)) - 1
    for row in _rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def common_words(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places (i, j) of a longest common subsequence, in order."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    same = [(k, k) for k in range(start)]
    tail = [(len(a) - k, len(b) - k) for k in range(end, 0, -1)]
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if len(a) > 1 and len(a) * len(b) > MAX_BITS:
        half = len(a) // 2
        cut = int((_lengths(a[:half], b) + _lengths(a[half:][::-1], b[::-1])[::-1]).argmax())
        middle = common_words(a[:half], b[:cut])
        middle += [(half + i, cut + j) for i, j in common_words(a[half:], b[cut:])]
    else:
        rows, middle, j = list(_rows(a, b)), [], len(b) - 1
        for i in range(len(a) - 1, -1, -1):
            # The common part of a[: i + 1] and b[: j + 1] ends where it last grew.
            while j >= 0 and rows[i] >> j & 1:
                j -= 1
            if j < 0:
                break
            if i == 0 or rows[i - 1] >> j & 1:
                middle.append((i, j))
                j -= 1
        middle.reverse()
    return same + [(start + i, start + j) for i, j in middle] + tail


def edit_script(old: list[str], new: list[str]) -> list[tuple[str, list[str]]]:
    """('keep' | 'remove' | 'add', words) entries that turn ``old`` into ``new`` with as few
    words removed and added as possible."""
    edits: list[tuple[str, list[str]]] = []

    def put(op: str, words: list[str]) -> None:
        if words:
            if edits and edits[-1][0] == op:
                edits[-1][1].extend(words)
            else:
                edits.append((op, list(words)))

    i = j = 0
    for x, y in [*common_words(old, new), (len(old), len(new))]:
        put("remove", old[i:x])
        put("add", new[j:y])
        put("keep", old[x : x + 1])
        i, j = x + 1, y + 1
    return edits
