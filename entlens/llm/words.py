"""Words of many texts at once, as numpy arrays of byte positions and hashes.

A word is a run of bytes other than the space and the control characters
from tab to carriage return.  Hashes are 64-bit polynomials over the word's
bytes, and over a window's word hashes, taken from one running sum, so the
cost of a window does not grow with its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about so many bytes, which bounds the size of the arrays below.
GROUP_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD1342543DE82EF95
_WINDOW_STEP = 0xAF251AF3B0F025B5


def _powers(step: int, n: int) -> np.ndarray:
    out = np.full(n, step, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class PolynomialHash:
    """Hashes of ranges of a sequence: the sum of value times step ** place, moved back to place 0."""

    def __init__(self, step: int):
        self.step, self.inverse = step, pow(step, -1, 2**64)
        self.up = self.down = np.zeros(0, dtype=np.uint64)

    def prefix(self, values: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(values):
            n = max(len(values) + 1, 2 * len(self.up))
            self.up, self.down = _powers(self.step, n), _powers(self.inverse, n)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.up[: len(values)], out=sums[1:])
        return sums

    def ranges(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self.down[start])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@dataclass
class Words:
    """Words of a group of texts; text i has the words first[i] to first[i + 1] - 1."""

    data: np.ndarray
    text_start: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


class WordReader:
    """Splits Arrow string arrays into words; keeps its power tables between calls."""

    def __init__(self, fold_case: bool = False):
        self.values = _byte_values(fold_case)
        self.words, self.windows = PolynomialHash(_WORD_STEP), PolynomialHash(_WINDOW_STEP)
        self.space = np.zeros(256, dtype=bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True

    def groups(self, texts: pa.Array) -> Iterator[Words]:
        """The texts in order, in groups of about GROUP_BYTES; null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + GROUP_BYTES, "right")) - 1)
            to = min(to, len(texts))
            yield self.split(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to

    def split(self, data: np.ndarray, text_start: np.ndarray) -> Words:
        n = len(data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = ~self.space[data]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edge = text_start[(text_start > 0) & (text_start < n)]
        begins[edge] = inside[1:-1][edge]
        ends[edge - 1] = inside[1:-1][edge - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = self.words.prefix(self.values[data])
        return Words(data, text_start, np.searchsorted(start, text_start), start, end, self.words.ranges(sums, start, end))

    def window_hashes(self, words: Words, at: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hashes of the windows of ``size`` words that start at the words ``at``."""
        return self.windows.ranges(self.windows.prefix(words.hash), at, at + size)


def window_starts(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows of ``size`` words inside one text, and the text of each."""
    counts = np.maximum(words.counts - size + 1, 0)
    owner = np.repeat(np.arange(len(words)), counts)
    shift = np.cumsum(counts) - counts
    return np.arange(len(owner)) - shift[owner] + words.first[:-1][owner], owner
