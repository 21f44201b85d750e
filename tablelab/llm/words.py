"""Hashes of the words and word runs of an Arrow column of texts.

Words are runs of bytes between gaps, hashed for a whole chunk of texts at
once: a prefix sum of ``byte * base**i`` (modulo 2**64) gives the polynomial
hash of any range of bytes as one subtraction, and the same sum over word
hashes gives the hash of any run of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 15
_BASE = 0x9E3779B97F4A7C15
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LENGTH = np.uint64(0xD6E8FEB86659FD93)

# White space of ASCII: tab to carriage return, and the space.
SPACES = np.zeros(256, dtype=bool)
SPACES[[*range(0x09, 0x0E), 0x20]] = True

# Everything in ASCII that is neither a letter nor a digit.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base**0, base**1, ...`` modulo 2**64, at least ``size`` of them."""
    table = _powers.get(base)
    if table is None or table.size < size:
        steps = np.full(max(size, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, in place."""
    x ^= x >> np.uint64(30)
    x *= _M1
    x ^= x >> np.uint64(27)
    x *= _M2
    x ^= x >> np.uint64(31)
    return x


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, equal ranges alike wherever they lie."""
    n = values.size
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, n)[:n], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power_table(_INVERSE, n + 1)[starts])


class Chunk:
    """The words of some consecutive rows.

    ``first`` is the number of the first row; row ``i`` of the chunk holds the
    word hashes ``words[bounds[i]:bounds[i + 1]]``.  Word ``j`` is made of the
    bytes ``data[starts[j]:ends[j]]``.
    """

    def __init__(self, first: int, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.starts, self.ends = first, data, starts, ends
        self.words = _range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
        self.words += (ends - starts).astype(np.uint64) * _LENGTH
        self.bounds = bounds = np.searchsorted(starts, offsets)
        self.rows = np.repeat(np.arange(bounds.size - 1), np.diff(bounds))

    def text_of(self, word: int) -> bytes:
        return self.data[self.starts[word] : self.ends[word]].tobytes()

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``length`` words from each position, and whether they lie in one row."""
        count = max(0, self.words.size - length + 1)
        if not count:
            return np.empty(0, dtype=np.uint64), np.empty(0, dtype=bool)
        at = np.arange(count)
        return _range_hashes(self.words, at, at + length), self.rows[:count] == self.rows[length - 1 :]

    def shingle_sets(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct ``length``-word runs of every row, and where each row's begin.

        A row of fewer words has one element, its whole text; a row without
        words has none.  Elements are 48-bit hashes in ascending order.
        """
        runs, whole = self.runs(length)
        starts, ends = self.bounds[:-1], self.bounds[1:]
        short = np.flatnonzero((ends > starts) & (ends - starts < length))
        hashes = np.concatenate([runs[whole], _range_hashes(self.words, starts[short], ends[short])])
        rows = np.concatenate([self.rows[: whole.size][whole], short]).astype(np.uint64)
        elements = (rows << np.uint64(48)) | (hashes >> np.uint64(16))
        elements.sort()
        elements = elements[np.flatnonzero(np.diff(elements, prepend=~elements[:1]))]
        begins = np.searchsorted(elements, np.arange(starts.size + 1, dtype=np.uint64) << np.uint64(48))
        return elements & np.uint64((1 << 48) - 1), begins


def chunks(texts: pa.Array, gaps: np.ndarray = SPACES) -> Iterator[Chunk]:
    """Hash the words of ``texts`` (null: no words), about ``CHUNK_BYTES`` of text at a time.

    ``gaps`` tells which bytes part words.  A row is never cut, so a very long
    text is one chunk.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + CHUNK_BYTES, "right")) - 1)
        high = min(high, low + CHUNK_ROWS)
        part = data[offsets[low] : offsets[high]]
        yield _chunk(low, part, offsets[low : high + 1] - offsets[low], gaps)
        low = high


def _chunk(first: int, data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> Chunk:
    n = data.size
    gap = np.ones(n + 2, dtype=bool)
    gap[1:-1] = gaps[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(~gap[1:-1] & (gap[:-2] | edge[:-1]))
    ends = np.flatnonzero(~gap[1:-1] & (gap[2:] | edge[1:])) + 1
    return Chunk(first, data, starts, ends, offsets)
