"""Whole texts as flat byte arrays, so that numpy can work on many documents at once.

A ``Slab`` holds the UTF-8 bytes of consecutive rows of an Arrow batch in one
array. Batches are cut into slabs of about ``SLAB_BYTES`` so that the working
arrays stay small whatever the batch size; one longer text makes one larger slab.
Null texts count as empty.

Words are maximal runs of characters other than space and the control
characters 9 to 13. Hashes are 64-bit: a polynomial over random byte values,
read from prefix sums, so that any substring's hash costs one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 20
_ROW_BITS = np.uint64(12)     # a slab has at most 2**12 rows
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, 2 * SLAB_BYTES)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if size == 2 * SLAB_BYTES:
            _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums whose differences give the hash of any substring of ``data``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=out[1:])
    return out


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the substrings [start, end), equal for equal bytes anywhere."""
    return mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(sums))[starts]
               + (ends - starts).astype(np.uint64))


@dataclass
class Slab:
    """Bytes of consecutive rows; row i is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words, in order."""
        inside = ~IS_SPACE[self.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        own = self.offsets[:-1][np.diff(self.offsets) > 0]
        starts[own] = inside[own]
        last = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        ends[last] = inside[last]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Words of row i are those numbered ``word_offsets[i]`` to ``word_offsets[i + 1]``."""
        return np.searchsorted(self.word_bounds[0], self.offsets)

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        sums = prefix_sums(LOWER_ASCII[self.data] if lower else self.data)
        return substring_hashes(sums, *self.word_bounds)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row are flagged."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.offsets])


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """For each element of a flat array cut at ``offsets``, the row it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flat_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and where each row starts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(at) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slabs(texts: pa.Array | pa.ChunkedArray, size: int = SLAB_BYTES) -> Iterator[Slab]:
    """Cut a column of texts into slabs of whole rows."""
    if len(texts) == 0:
        return
    data, offsets = flat_bytes(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, first + (1 << int(_ROW_BITS)))
        own = offsets[first:last + 1]
        yield Slab(first, data[own[0]:own[-1]], own - own[0])
        first = last


def distinct_per_row(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, hash) pairs of one slab, by row, then hash; hashes keep their top 52 bits."""
    keys = (rows.astype(np.uint64) << (np.uint64(64) - _ROW_BITS)) | (hashes >> _ROW_BITS)
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    return (keys >> (np.uint64(64) - _ROW_BITS)).astype(np.int64), keys << _ROW_BITS
