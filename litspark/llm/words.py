"""Words of whole Arrow text columns as NumPy arrays: positions and 64-bit hashes.

Texts are handled as UTF-8 bytes, many documents at a time, so no Python object is
made for a word.  ASCII capitals count as small letters; other bytes stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer document is handled alone.
CHUNK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Everything but blanks and the control characters tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: ASCII letters and every byte of a non-ASCII character.
LETTERS = ALPHANUMERIC.copy()
LETTERS[48:58] = False

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers[base]
    if len(known) < n:
        steps = np.full(1 << int(n - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if len(known) <= 8 * CHUNK_BYTES:
            _powers[base] = known
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class SliceHashes:
    """64-bit hashes of slices data[start:end]; equal slices have equal hashes."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _power(_BASE, len(data)), out=self.sums[1:])
        self.scale = _power(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.scale[starts])


@dataclass
class Words:
    """The words of several documents, one after the other.

    ``bounds[i]:bounds[i + 1]`` are the words of document i; ``data`` holds the
    lower-cased bytes, in which word j is ``starts[j]:ends[j]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices data[start:end] one after the other, and the n + 1 bounds between them."""
    bounds = np.r_[0, np.cumsum(ends - starts)]
    return data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)], bounds


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its rows; a null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """The maximal runs of bytes that ``letters`` marks, inside each document."""
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    first[filled] = inside[1:-1][filled]
    ends_of_docs = offsets[1:][np.diff(offsets) > 0] - 1
    last[ends_of_docs] = inside[1:-1][ends_of_docs]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, np.searchsorted(starts, offsets), starts, ends, SliceHashes(data).of(starts, ends))


def word_chunks(column: pa.Array, letters: np.ndarray) -> Iterator[tuple[slice, Words]]:
    """The words of a text column, by runs of rows of about CHUNK_BYTES."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        part = offsets[row : end + 1]
        yield slice(row, end), find_words(data[part[0] : part[-1]], part - part[0], letters)
        row = end


def shingle_sets(words: Words, size: int = 5) -> list[np.ndarray]:
    """Each document's sorted distinct hashes of ``size`` words in a row.

    A document of fewer words has one shingle, its whole sequence; one without words has none.
    """
    h, bounds = words.hashes, words.bounds
    n = max(0, len(h) - size + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled = mixed(rolled + h[k : n + k] + np.uint64(k + 1))
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            one = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                one = mixed(one * np.uint64(3) + h[k : k + 1])
            sets.append(one)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
