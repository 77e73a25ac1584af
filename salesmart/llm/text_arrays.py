"""Whole Arrow columns of text as byte arrays, with words and shingles found by array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Text bytes handled at once; the temporary arrays take about 50 times as much memory.
SLICE_BYTES = 1 << 20
WORDS_AT_ONCE = 1 << 17

_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=U64) | U64(1)
_FOLDED = np.arange(256)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that each result bit depends on every input bit."""
    x = x ^ (x >> U64(33))
    x *= U64(0xFF51AFD7ED558CCD)
    x ^= x >> U64(33)
    x *= U64(0xC4CEB9FE1A85EC53)
    x ^= x >> U64(33)
    return x


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each row starts and ends; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most so many bytes together, or a single longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, stop
        row = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of characters without ASCII white space, and each row's first word."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    solid = ~_WHITE[data]
    filled = offsets[:-1] < offsets[1:]
    before = np.empty_like(solid)
    before[0], before[1:] = False, solid[:-1]
    before[offsets[:-1][filled]] = False
    after = np.empty_like(solid)
    after[-1], after[:-1] = False, solid[1:]
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(solid & ~before)
    return starts, np.flatnonzero(solid & ~after) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; fold_case reads A-Z as a-z."""
    codes = _BYTE_CODES[_FOLDED] if fold_case else _BYTE_CODES
    out = np.empty(len(starts), U64)
    for i in range(0, len(starts), WORDS_AT_ONCE):
        s, e = starts[i : i + WORDS_AT_ONCE], ends[i : i + WORDS_AT_ONCE]
        part = data[s[0] : e[-1]]
        powers = np.full(len(part), _BASE, U64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        sums = np.zeros(len(part) + 1, U64)
        np.cumsum(codes[part] * powers, out=sums[1:])
        powers[:] = _BASE_INVERSE
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        out[i : i + WORDS_AT_ONCE] = mix((sums[e - s[0]] - sums[s - s[0]]) * powers[s - s[0]] + (e - s).astype(U64))
    return out


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the words i to i + size - 1 at each i; the last size - 1 values read past the end as zeros."""
    out = np.zeros(len(words), U64)
    for j in range(min(size, len(words))):
        shifted = np.zeros(len(words), U64)
        shifted[: len(words) - j] = words[j:]
        out = mix(out * U64(3) + shifted)
    return out


def row_shingles(runs: np.ndarray, words: np.ndarray, first: int, stop: int, size: int) -> np.ndarray:
    """Sorted distinct shingles of one row; a row with fewer words has its whole sequence as one."""
    if stop - first >= size:
        return np.unique(runs[first : stop - size + 1])
    return hash_runs(words[first:stop], stop - first)[:1] + U64(stop - first) if stop > first else words[:0]


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The set of word shingles of each row, as sorted 64-bit hashes."""
    data, offsets = column_bytes(column)
    for row, stop in slices(offsets):
        part, at = data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        starts, ends, first = word_bounds(part, at)
        words = hash_words(part, starts, ends)
        runs = hash_runs(words, size)
        for i in range(stop - row):
            yield row_shingles(runs, words, first[i], first[i + 1], size)
