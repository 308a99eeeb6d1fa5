"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a maximal run of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return. Texts stay in the Arrow buffers in which Spark hands them over; no
Python string is made for a word. Memory is bounded by ``BLOCK_BYTES`` of text at a time,
or by the longest single text where that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# a random 64-bit value for each byte; the second table gives A-Z the values of a-z
_EXACT = np.random.default_rng(11).integers(1, 1 << 64, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(kind: str, base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    if kind not in _powers or len(_powers[kind]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind]


def rolling(values: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hash` hashes any span of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", _BASE, len(values))[:len(values)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end); equal spans have equal hashes wherever they lie."""
    return mix((sums[end] - sums[start]) * _power("down", _INVERSE, len(sums))[start])


def all_span_hashes(sums: np.ndarray, start: int, end: int, width: int) -> np.ndarray:
    """:func:`span_hash` of every span of ``width`` values inside [start, end)."""
    falling = _power("down", _INVERSE, len(sums))
    return mix((sums[start + width:end + 1] - sums[start:end + 1 - width]) * falling[start:end + 1 - width])


def byte_sums(data: np.ndarray) -> np.ndarray:
    """:func:`rolling` sums of raw bytes."""
    return rolling(_EXACT[data])


@dataclass
class Texts:
    """Some rows of a column: row i is ``data[bounds[i]:bounds[i + 1]]``; ``first`` is the
    position of row 0 in the batch."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """All words of ``Texts``: byte spans and hashes; row i has words
    ``splits[i]:splits[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    splits: np.ndarray


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The UTF-8 bytes of a string column in blocks of whole rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def words_of(texts: Texts, fold_case: bool = True) -> Words:
    """Find and hash every word. ``fold_case`` reads A-Z as a-z."""
    data, bounds = texts.data, texts.bounds
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    stops = np.zeros(len(data) + 1, bool)
    stops[1:] = inside[1:-1] & ~inside[2:]
    # a row ends its last word even if the next row goes on without a blank
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    touching = edges[inside[edges] & inside[edges + 1]]
    begins[touching] = True
    stops[touching] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(stops)
    sums = rolling((_FOLDED if fold_case else _EXACT)[data])
    return Words(start, end, span_hash(sums, start, end), np.searchsorted(start, bounds))


def window_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive values."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[k:k + n]
    return mix(out)
