"""Words of whole text columns, found and hashed with NumPy a block of bytes at a time.

UTF-8 keeps every byte of a multi-byte character above 127, so words that are separated by ASCII
characters can be found on the bytes themselves.  Texts are never cut: a block holds whole rows and
is as long as its longest text needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
SPACES = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but 0-9 and a-z; capitals are folded before.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets into the bytes) for runs of whole rows; NULL is empty."""
    if column.null_count:
        column = column.fill_null("")
    rows = len(column)
    if not rows:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset: column.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of a block: byte positions, hashes and, per row, the index of its first word."""
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


class Splitter:
    """Finds maximal runs of bytes that are no separators; with ``fold``, A-Z count as a-z."""

    def __init__(self, separators: bytes = SPACES, fold: bool = True):
        lower = np.arange(256)
        if fold:
            lower[65:91] += 32
        plain = np.ones(256, bool)
        plain[list(separators)] = False
        self.is_word = plain[lower]
        codes = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
        self.codes = np.where(self.is_word, codes[lower], _U(0))
        self._powers = np.ones(1, _U)

    def _power(self, longest: int) -> np.ndarray:
        if len(self._powers) <= longest:
            factors = np.full(2 * longest + 64, _BASE, _U)
            factors[0] = 1
            self._powers = np.cumprod(factors, dtype=_U)
        return self._powers

    def split(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        inside = self.is_word[data]
        if not inside.any():
            none = np.zeros(0, np.int64)
            return Words(none, none, np.zeros(0, _U), np.zeros(len(offsets), np.int64))
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]  # first bytes of the rows that have any
        begins[edges] = inside[edges]
        ends[edges[1:] - 1] = inside[edges[1:] - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        return Words(start, end, self.hashes(data, start, end), np.searchsorted(start, offsets))

    def hashes(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each non-empty byte range; the ranges are sorted and don't overlap."""
        gaps = np.diff(start, append=end[-1])
        place = np.arange(start[0], end[-1]) - np.repeat(start, gaps)
        values = self.codes[data[start[0]: end[-1]]] * self._power(int(gaps.max()))[place]
        cuts = np.empty(2 * len(start), np.int64)
        cuts[::2], cuts[1::2] = start - start[0], end - start[0]
        sums = np.add.reduceat(np.append(values, _U(0)), cuts)[::2]
        return mix(sums + (end - start).astype(_U))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words of a block, rows not respected."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, _U)
    total = np.zeros(count, _U)
    for k in range(size):
        total = total * _U(0xD6E8FEB86659FD93) + hashes[k: k + count]
    return mix(total)


def row_shingles(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per row its sorted distinct shingles; fewer words than ``size`` make one, no words none."""
    runs = windows(words.hash, size)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(runs[a: b - size + 1])
        elif b > a:
            yield ~windows(words.hash[a:b], b - a) ^ _U(b - a)
        else:
            yield np.zeros(0, _U)
