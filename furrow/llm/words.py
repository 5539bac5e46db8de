"""Words of many texts at once, as places and hashes in numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit numbers that spreads every bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD) | np.uint64(1)
    values[65:91] = values[97:123]  # A-Z count as a-z
    return values


_VALUES = _byte_values()
_WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Bytes that belong to words: all but white space, or letters, digits and parts of longer characters.
NOT_WHITE = ~_WHITE
ALPHANUMERIC = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins; one more entry gives the end."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words of some texts: ``start`` and ``size`` in bytes, 64-bit ``hash``, and ``first`` word of each text.

    ``first`` has one more entry, the number of words.  Hashes ignore the case of A-Z.
    A word also ends at each of the places ``cuts``, where the next one begins.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, member: np.ndarray = NOT_WHITE, cuts: np.ndarray | None = None):
        inside = member[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][np.diff(offsets) > 0]
        begins[edges] = inside[edges]
        if cuts is not None:
            begins[cuts] = inside[cuts]
        self.start = np.flatnonzero(begins)
        self.first = np.searchsorted(self.start, offsets)
        if not len(self.start):
            self.size, self.hash = np.zeros(0, np.int64), np.zeros(0, np.uint64)
            return
        word = np.cumsum(begins, dtype=np.int32) - 1
        place = np.arange(len(data), dtype=np.int64) - self.start[np.maximum(word, 0)]
        self.size = np.add.reduceat(inside, self.start, dtype=np.int64)
        powers = np.cumprod(np.full(int(self.size.max()), _ODD), dtype=np.uint64)
        value = np.where(inside, _VALUES[data], 0) * powers[np.minimum(np.maximum(place, 0), len(powers) - 1)]
        self.hash = mixed(np.add.reduceat(value, self.start, dtype=np.uint64) + self.size.astype(np.uint64))
