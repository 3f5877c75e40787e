"""Words, lines and hashes of many texts at once, as NumPy arrays over UTF-8.

Arrow hands a batch of texts to a task as one byte buffer with row offsets.
The functions here work on that buffer directly: a table lookup classifies
bytes, and a polynomial over a running sum gives the 64-bit hash of any span
in constant time.  No text is cut and no Python object is made per word.

Null texts count as empty.  A slice never splits a row, so memory follows the
longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)            # odd, so it has an inverse modulo 2^64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32                               # A-Z only

#: Bytes of words made of ASCII letters, digits and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Bytes of words separated by blanks and ASCII control white space.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[32, 9, 10, 11, 12, 13]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


#: A random number for each byte, equal for upper and lower case ASCII letters.
_BYTE_VALUES = mix(LOWER.astype(np.uint64) + np.uint64(1))
_EXACT_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BLOCK_BYTES = 1 << 18


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 2^bits of each."""
    def table(base: np.uint64) -> np.ndarray:
        out = np.full(1 << bits, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return table(_BASE), table(_BASE_INVERSE)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for each span, case kept as given.

    Equal spans have equal hashes wherever they stand."""
    up, down = _powers(max(16, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Consecutive rows of a text column: their bytes and where each row starts."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, kind: np.ndarray) -> Words:
        """Maximal runs of bytes of one ``kind`` (a table over bytes) inside each row."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = kind[self.data]
        row_start = np.zeros(len(self.data) + 1, dtype=bool)
        row_start[self.offsets] = True
        left, right = inside[:-1], inside[1:]
        starts = np.flatnonzero(right & (~left | row_start))
        ends = np.flatnonzero(left & (~right | row_start))
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans, with A-Z taken as a-z."""
        return self._hashes(_BYTE_VALUES, starts, ends)

    def exact_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans, upper and lower case told apart."""
        return self._hashes(_EXACT_BYTE_VALUES, starts, ends)

    def _hashes(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Work through spans, sorted by their start, in short
        blocks, so that a very long text needs little more memory than its words."""
        out, first = np.empty(len(starts), dtype=np.uint64), 0
        while first < len(starts):
            begin = int(starts[first])
            stop = max(first + 1, int(np.searchsorted(starts, begin + _BLOCK_BYTES)))
            data = self.data[begin:int(ends[first:stop].max())]
            out[first:stop] = span_hashes(values[data], starts[first:stop] - begin, ends[first:stop] - begin)
            first = stop
        return out


@dataclass
class Words:
    """Words of consecutive rows: byte spans, and the first word of each row."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    row_words: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)

    def lower(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last - 1`` with A-Z lower-cased, one blank between."""
        data = self.texts.data
        return b" ".join(data[self.starts[i]:self.ends[i]].tobytes() for i in range(first, last)).lower()


def text_slices(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[Texts]:
    """Cut a text column into runs of whole rows of about ``max_bytes`` each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        stop = min(len(column), max(row + 1, stop))
        yield Texts(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop
