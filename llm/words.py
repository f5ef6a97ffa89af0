"""Words of whole Arrow columns as 64-bit hashes, computed with NumPy.

The operators on word sequences (near copies, repeated passages) never build
a Python string for a word. They take a column of texts as one run of UTF-8
bytes, find the words in it and hash them all at once.

A word is a longest run of ASCII letters, ASCII digits and non-ASCII
characters; case is ignored. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_WORD_BYTE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of several texts, one after the other."""

    codes: np.ndarray  # uint64 hash of each word
    offsets: np.ndarray  # text i owns codes[offsets[i]:offsets[i + 1]]
    starts: np.ndarray  # byte position of each word in its text
    ends: np.ndarray  # byte position after each word in its text


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible mixing of all bits)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one piece has ``limit`` bytes of text, or list items, at most, or is one row."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        sizes = pc.fill_null(length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        start = 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column, and where each text begins and ends in them; null texts are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables[0]) < n:
        size = max(n, SLICE_BYTES)
        _tables[:] = powers(_BASE, size), powers(pow(_BASE, -1, 1 << 64), size)
    return _tables[0][:n], _tables[1][:n]


def words(column: pa.Array) -> Words:
    """The words of each text of a column."""
    # lower-casing may change the length of a few letters; positions must stay those of the text
    lower = pc.utf8_lower(column)
    data, bounds = utf8(column)
    low, low_bounds = utf8(lower)
    if not np.array_equal(bounds, low_bounds):
        low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    return _hashed(low, bounds, _WORD_BYTE[data])


def spaced_words(column: pa.Array) -> Words:
    """The longest runs of anything but ASCII white space in each text of a column; case counts."""
    data, bounds = utf8(column)
    return _hashed(data, bounds, ~_SPACE[data])


def _hashed(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> Words:
    """Words of texts that begin and end at ``bounds``, given which bytes belong to words."""
    n = len(data)
    first = np.zeros(n + 1, bool)
    first[bounds] = True  # a text's first byte never continues the text before it
    before = np.concatenate(([False], inside[:-1])) if n else inside
    starts = np.flatnonzero(inside & (~before | first[:n]))
    after = np.concatenate((inside[1:], [False])) if n else inside
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[:n], out=sums[1:], dtype=np.uint64)
    codes = mix((sums[ends] - sums[starts]) * down[starts])
    offsets = np.searchsorted(starts, bounds)
    shift = np.repeat(bounds[:-1], np.diff(offsets))
    return Words(codes, offsets, starts - shift, ends - shift)


def shingles(codes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` codes; the result is ``k - 1`` shorter than the input."""
    n = len(codes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    factor = powers(0xD6E8FEB86659FD93, k)
    for j in range(k):
        out += codes[j : j + n] * factor[j]
    return mix(out)
