"""Words and word shingles of whole Arrow text columns, hashed with numpy.

A word is a maximal run of bytes of one class and never crosses texts. Letters
A-Z hash like a-z. Hashes are 64 bits wide and the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def byte_class(excluded: bytes) -> np.ndarray:
    """A 256-entry table that is true for the bytes that belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


#: Words between blanks: space, and the control characters tab to carriage return.
BLANK_SEPARATED = byte_class(b" \t\n\v\f\r")
#: Words of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_POWER = _powers(_BASE, _BLOCK)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its texts; null is empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    width = np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(column: pa.Array, most: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Cut a column into runs of rows with about ``most`` bytes of text, one row at least."""
    _, at = utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, side="right")) - 1)
        yield first, last
        first = last


class Words:
    """The words of a text column: byte spans, hashes, and the first word of each text."""

    def __init__(self, column: pa.Array, in_word: np.ndarray):
        self.data, at = utf8(column)
        inside = in_word[self.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = np.unique(at[(at > 0) & (at < len(inside))])
        starts[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, at)  # of text i: first[i] to first[i + 1]
        self.hash = self._hashes()

    def _hashes(self) -> np.ndarray:
        out = np.zeros(len(self.start), np.uint64)
        i = 0
        while i < len(out):
            base = self.start[i]
            j = max(i + 1, int(np.searchsorted(self.end, base + _BLOCK, side="right")))
            block = self.data[base : self.end[j - 1]]
            power, inverse = _POWER, _INVERSE
            if len(block) > _BLOCK:  # one very long word
                power = _powers(_BASE, len(block))
                inverse = _INVERSE[:1]
            total = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(_CODES[block] * power[: len(block)], out=total[1:])
            s, e = self.start[i:j] - base, self.end[i:j] - base
            out[i:j] = (total[e] - total[s]) * inverse[s]
            i = j
        return mix(out)

    def runs(self, length: int) -> np.ndarray:
        """Hashes of ``length`` consecutive words by first word, regardless of where texts end."""
        n = max(0, len(self.hash) - length + 1)
        out = np.full(n, length, np.uint64)
        for k in range(length):
            out = out * np.uint64(_BASE) + self.hash[k : k + n]
        return mix(out)

    def shingle_sets(self, size: int) -> Iterator[np.ndarray]:
        """Per text, the sorted distinct hashes of its shingles of ``size`` words.

        A text with fewer words has its whole sequence as one shingle, a text
        without words has none.
        """
        runs = self.runs(size)
        for a, b in zip(self.first[:-1], self.first[1:], strict=True):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                short = np.uint64(b - a)
                for h in self.hash[a:b]:
                    short = np.uint64((int(short) * _BASE + int(h)) & _MASK)
                yield mix(np.array([short]))
            else:
                yield np.zeros(0, np.uint64)
